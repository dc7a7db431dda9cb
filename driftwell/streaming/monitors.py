"""Streaming threshold alerts and running profiles that do not require a baseline.

Monitors keep late rows by default. To bound state size at the cost of dropping some, pass in a stream with a
watermark on ``captured_at``: monitors that group by time then evict windows older than the watermark.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lag, lit, window

from driftwell.functions.cleaning import finite_or_null, null_as_false, is_finite
from driftwell.functions.utc import MICROS_PER_SECOND, micros_between
from driftwell.operators.profile import moments
from driftwell.reporting import log_table
from driftwell.schema import CAPTURED_AT, FEATURES
from driftwell.session import create_local_dataframe
from driftwell.streaming.jobs import EPOCH, PerBatchJob, UpsertJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Alarm:
    """Triggers an alert when a feature is strictly greater than the ``level`` threshold."""

    feature: str = "noise_level"
    level: float = 4000.0

    def exceeded_by(self, value: Column) -> Column:
        """Return true where the value exceeds the threshold, and false otherwise (including for nulls)."""
        return null_as_false(value > self.level)


HIGH_NOISE = Alarm()


def profile_columns(
    features: Sequence[str] = FEATURES, alarm: Alarm = HIGH_NOISE
) -> list[Column]:
    """Build aggregate expressions for ``n_rows``, the mean of each feature's finite values, and ``alert``.

    Non-finite values are excluded because one NaN makes the mean NaN, which Spark orders above any threshold.
    """
    return [
        count("*").alias("n_rows"),
        *(avg(finite_or_null(name)).alias(f"avg_{name}") for name in features),
        alarm.exceeded_by(avg(finite_or_null(alarm.feature))).alias("alert"),
    ]


class FileMonitor(PerBatchJob):
    """Appends a profile of each incoming sensor file. Stateless, since a file never spans micro-batches.

    With ``per_file=False``, it profiles each micro-batch as a whole and uses the epoch as ``batch_id``.
    This smooths out single-reading files, but makes alerts depend on arrival timing.
    """

    def __init__(
        self,
        readings: DataFrame,
        folder: str,
        per_file: bool = True,
        features: Sequence[str] = FEATURES,
        alarm: Alarm = HIGH_NOISE,
    ):
        self.per_file = per_file
        self.aggregates = profile_columns(features, alarm)
        empty_df = create_local_dataframe(readings.sparkSession, [], readings.schema)
        super().__init__(readings, folder, self._profiles(empty_df, 0).schema)

    def _profiles(self, batch_df: DataFrame, epoch: int) -> DataFrame:
        group_key = (
            "file_id" if self.per_file else lit(epoch).cast("bigint").alias("batch_id")
        )
        return batch_df.groupBy(group_key).agg(*self.aggregates)

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        self.table.write(self._profiles(batch_df, epoch), epoch)
        profiles = self.table.read(epoch, epoch).drop(EPOCH)
        log_table(f"Batch {epoch}", profiles.orderBy(desc("alert")))
        if n_alerts := profiles.filter("alert").count():
            log.warning("Batch %d raised %d alert(s)", epoch, n_alerts)


def upload_monitor(
    feed: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    alarm: Alarm = HIGH_NOISE,
) -> UpsertJob:
    """Profile each ``batch_id`` in the live feed, even if its rows span micro-batches or restarts."""
    last_received = F.max("received_at").alias("last_received_at")
    profiles = feed.groupBy("batch_id").agg(
        *profile_columns(features, alarm), last_received
    )
    return UpsertJob(profiles, ["batch_id"], folder)


def fleet_monitor(
    feed: DataFrame,
    folder: str,
    span: str = "6 hours",
    step: str = "1 hour",
    features: Sequence[str] = FEATURES,
    alarm: Alarm = HIGH_NOISE,
) -> UpsertJob:
    """Profile the whole fleet over sliding event-time windows on ``captured_at``."""
    profiles = feed.groupBy(window(CAPTURED_AT, span, step)).agg(
        *profile_columns(features, alarm)
    )
    return UpsertJob(
        profiles.selectExpr("window.start AS window_start", "* EXCEPT (window)"),
        ["window_start"],
        folder,
    )


def device_profiles(
    feed: DataFrame, folder: str, features: Sequence[str] = FEATURES
) -> UpsertJob:
    """Maintain running statistics per device and feature."""
    statistics = [column.alias(name) for name, column in moments(col("value")).items()]
    profiles = (
        feed.filter("device_id IS NOT NULL")
        .unpivot(["device_id", "received_at"], list(features), "feature", "value")
        .filter(is_finite("value"))
        .groupBy("device_id", "feature")
        .agg(*statistics, F.max("received_at").alias("last_received_at"))
    )
    return UpsertJob(profiles, ["device_id", "feature"], folder)


def _filter_complete_readings(feed: DataFrame, alarm: Alarm) -> DataFrame:
    """Keep rows that have a device ID, a capture time and a finite value for the alert rule's feature."""
    return feed.filter(f"device_id IS NOT NULL AND {CAPTURED_AT} IS NOT NULL").filter(
        is_finite(alarm.feature)
    )


class HourlyAlerts(UpsertJob):
    """Reports the hourly event-time windows in which a device's mean exceeds the alert threshold.

    All windows are stored, since late rows can move a mean above or back below the threshold.
    """

    def __init__(self, feed: DataFrame, folder: str, alarm: Alarm = HIGH_NOISE):
        self.alarm = alarm
        hourly_stats = (
            _filter_complete_readings(feed, alarm)
            .groupBy("device_id", window(CAPTURED_AT, "1 hour"))
            .agg(
                count("*").alias("n_rows"),
                avg(alarm.feature).alias(f"avg_{alarm.feature}"),
                F.max(alarm.feature).alias(f"max_{alarm.feature}"),
            )
            .selectExpr(
                "device_id",
                "window.start AS hour_start",
                "* EXCEPT (device_id, window)",
            )
        )
        super().__init__(hourly_stats, ["device_id", "hour_start"], folder)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(self.alarm.exceeded_by(col(f"avg_{self.alarm.feature}")))
        )


class AlertEpisodes(UpsertJob):
    """Sessionizes each device's above-threshold readings into episodes, split at gaps longer than ``gap_seconds``.

    The stream aggregates per device in tumbling windows of ``gap_seconds``, so a window never contains two episodes.
    Windows are merged at read time. Unlike a session window, this lets an arbitrarily late row merge two
    episodes, and rows from a high-volume device are partially aggregated before the shuffle.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        gap_seconds: int = 600,
        alarm: Alarm = HIGH_NOISE,
    ):
        self.gap_seconds = gap_seconds
        self.peak = f"peak_{alarm.feature}"
        stats = (
            _filter_complete_readings(feed, alarm)
            .filter(col(alarm.feature) > alarm.level)
            .groupBy("device_id", window(CAPTURED_AT, f"{gap_seconds} seconds"))
            .agg(
                F.min(CAPTURED_AT).alias("first_captured_at"),
                F.max(CAPTURED_AT).alias("last_captured_at"),
                count("*").alias("n_rows"),
                F.max(alarm.feature).alias(self.peak),
            )
            .selectExpr("window.start AS slot_start", "* EXCEPT (window)")
        )
        super().__init__(stats, ["device_id", "slot_start"], folder)

    def result(self) -> DataFrame:
        device_window = Window.partitionBy("device_id").orderBy("slot_start")
        gap_micros = micros_between(
            lag("last_captured_at").over(device_window), "first_captured_at"
        )
        stats = (
            super()
            .result()
            .withColumn(
                "opens",
                null_as_false(gap_micros > self.gap_seconds * MICROS_PER_SECOND),
            )
        )
        return (
            stats.withColumn("episode_no", count_if("opens").over(device_window))
            .groupBy("device_id", "episode_no")
            .agg(
                F.min("first_captured_at").alias("first_captured_at"),
                F.max("last_captured_at").alias("last_captured_at"),
                F.sum("n_rows").alias("n_rows"),
                F.max(self.peak).alias(self.peak),
            )
            .drop("episode_no")
        )
