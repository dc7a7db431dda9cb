"""Date-partitioned tables that support backfilling and reprocessing any set of days."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.drift.detectors import VOTE_COLUMNS, apply_detectors, vote
from driftwell.operators.drift.shared_baseline import compute_group_measures
from driftwell.operators.drift.sketches import (
    summarize_quantiles,
    compare_windows_to_baseline,
)
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import Wanted
from driftwell.operators.prepare import with_capture_date
from driftwell.schema import CAPTURE_DATE, FEATURES, LABEL
from driftwell.sources.tables import read_or_empty, replace_partitions, replace_table

SUMMARY_SCHEMA = "feature string, n_values long, points array<double>"


def backfill_drift_votes(
    baseline: DataFrame,
    current: DataFrame,
    table_path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the drift vote for each day in ``current``, overwrite those partitions, and return the full table.

    ``current`` must contain complete data for every day it covers.
    """
    required_measures = Wanted.for_vote(thresholds.distance)
    measures = compute_group_measures(
        baseline,
        with_capture_date(current),
        [CAPTURE_DATE],
        features,
        [label],
        required_measures,
    )
    verdicts = vote(apply_detectors(measures, thresholds), [CAPTURE_DATE], thresholds)
    output = verdicts.selectExpr(
        CAPTURE_DATE, "compared_rows AS n_rows", *VOTE_COLUMNS, "reason"
    )
    return replace_partitions(output, table_path, CAPTURE_DATE)


@dataclass(frozen=True)
class SummaryStore:
    """Store for baseline and daily quantile summaries (a few kilobytes each), retained after the raw data expires."""

    spark: SparkSession
    folder: str
    features: Sequence[str] = FEATURES

    def set_baseline(self, baseline: DataFrame) -> None:
        """Overwrite the baseline summary."""
        replace_table(
            summarize_quantiles(baseline, self.features), f"{self.folder}/baseline"
        )

    def add_days(self, readings: DataFrame) -> None:
        """Summarize complete days of readings, overwriting only those days' partitions."""
        daily = summarize_quantiles(
            with_capture_date(readings), self.features, [CAPTURE_DATE]
        )
        replace_partitions(daily, f"{self.folder}/days", CAPTURE_DATE)

    def window_drift(self, window_days: int = 7) -> DataFrame:
        """Estimate the Kolmogorov-Smirnov statistic for the rolling window ending on each stored day."""
        baseline = read_or_empty(self.spark, f"{self.folder}/baseline", SUMMARY_SCHEMA)
        daily = read_or_empty(
            self.spark, f"{self.folder}/days", f"{SUMMARY_SCHEMA}, {CAPTURE_DATE} date"
        )
        return compare_windows_to_baseline(baseline, daily, CAPTURE_DATE, window_days)
