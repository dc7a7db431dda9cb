"""Queries that run the streaming jobs over all available data in the stored feed and archived sensor files."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.classifier import Classifier
from driftwell.queries.inputs import readings
from driftwell.session import get_output_dir
from driftwell.sources.sensor_files import parse_archived_readings
from driftwell.sources.tables import stream_table
from driftwell.streaming import monitors
from driftwell.streaming.drift import DailyLabelDrift, daily_stability
from driftwell.streaming.feed import DeduplicationJob, ScoringJob
from driftwell.streaming.jobs import AppendJob

SPOOFED_BRIGHTNESS = 200.0


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_readings")


def _stream_file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archived_readings(stream_table(spark, data_dir, "stream_files"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each sensor file once into a typed readings table. ``driftwell load`` does this for a directory."""
    return AppendJob(
        _stream_file_readings(spark, data_dir), get_output_dir(spark, "ingest")
    ).catch_up()


def stream_noise_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor file and alert on high noise. ``driftwell watch`` does this for a directory."""
    return monitors.FileMonitor(
        _stream_file_readings(spark, data_dir), get_output_dir(spark, "files")
    ).catch_up()


def stream_threshold_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor files whose average brightness indicates spoofing or glare."""
    alert_rule = monitors.Alarm("mean_intensity", SPOOFED_BRIGHTNESS)
    monitor = monitors.FileMonitor(
        _stream_file_readings(spark, data_dir),
        get_output_dir(spark, "bright"),
        alarm=alert_rule,
    )
    return (
        monitor.catch_up()
        .filter("alert")
        .select("file_id", "n_rows", "avg_mean_intensity")
    )


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed so that redeliveries do not distort drift statistics."""
    return DeduplicationJob(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "readings")
    ).catch_up()


def stream_device_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute noise alerts per sensor and event-time hour, independent of upload time."""
    return monitors.HourlyAlerts(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "hours")
    ).catch_up()


def stream_sliding_fleet_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide feature means and noise alerts over a six-hour window that slides hourly."""
    return monitors.fleet_monitor(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "fleet")
    ).catch_up()


def stream_noise_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's high-noise readings into episodes, so that each incident raises one alert."""
    return monitors.AlertEpisodes(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "episodes")
    ).catch_up()


def stream_device_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running statistics for each sensor and feature."""
    return monitors.device_profiles(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "profiles")
    ).catch_up()


def stream_daily_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live feed's population stability index (PSI) per day and feature."""
    baseline = readings(spark, data_dir, "baseline")
    return daily_stability(
        _read_feed_stream(spark, data_dir), baseline, get_output_dir(spark, "stability")
    ).catch_up()


def stream_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live feed's daily label distribution with the baseline, including unseen labels."""
    baseline = readings(spark, data_dir, "baseline")
    return DailyLabelDrift(
        _read_feed_stream(spark, data_dir), baseline, get_output_dir(spark, "labels")
    ).catch_up()


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a baseline model, then use it to score every record in the live feed."""
    model_path = get_output_dir(spark, "serving-model")
    Classifier.train(readings(spark, data_dir, "baseline")).save(spark, model_path)
    return ScoringJob(
        _read_feed_stream(spark, data_dir),
        model_path,
        get_output_dir(spark, "predictions"),
    ).catch_up()
