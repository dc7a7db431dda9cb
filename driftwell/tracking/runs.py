"""Run types and tracking queries shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, struct, when

BASELINE_RUN = "baseline_training"
DETECTION_RUN = "drift_detection"
RETRAINING_RUN = "retrained_model"


def filter_finished_runs(runs: DataFrame, run_name: str) -> DataFrame:
    """Return the runs with the given name that finished successfully."""
    return runs.filter(
        (col("run_name") == run_name) & (col("run_status") == "FINISHED")
    )


def select_parameter(params: DataFrame, name: str) -> DataFrame:
    """Return ``run_id`` and the parameter's value, aliased to ``name``, for each run that logged it."""
    return params.filter(col("param_name") == name).select(
        "run_id", col("param_value").alias(name)
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest ``value`` per run, metric and feature, breaking timestamp ties by the largest value.

    NaN entries are ignored, so the value is null if every entry is NaN.
    """
    entry = when(~isnan("metric_value"), struct("logged_at", "metric_value"))
    return metrics.groupBy("run_id", "metric_name", "feature").agg(
        F.max(entry)["metric_value"].alias("value")
    )
