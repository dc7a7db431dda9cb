"""Reports on run history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from driftwell.functions.utc import seconds_between
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.ordering import add_window_aggregates, with_range_slices
from driftwell.schema import FEATURES
from driftwell.tracking.runs import (
    DETECTION_RUN,
    RETRAINING_RUN,
    filter_finished_runs,
    latest_metrics,
    select_parameter,
)


def run_overview(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """Summarize each run with its duration, metric count, training set size and final scores."""

    def build_score_column(name: str) -> Column:
        values = [
            expr(
                f"max(IF(metric_name = '{prefix}_{name}' AND feature IS NULL, value, NULL))"
            )
            for prefix in ("retrained", "baseline")
        ]
        return coalesce(*values).alias(name)

    scores = latest_metrics(metrics).groupBy("run_id")
    scores = scores.agg(
        count("*").alias("n_metrics"),
        build_score_column("accuracy"),
        build_score_column("f1_weighted"),
    )
    sizes = select_parameter(params, "training_samples").filter(
        col("training_samples").rlike(r"^[0-9]{1,18}\z")
    )
    return (
        runs.join(scores, "run_id", "left")
        .join(sizes, "run_id", "left")
        .select(
            "run_id",
            "experiment",
            "run_name",
            "run_status",
            seconds_between("started_at", "ended_at").alias("duration_seconds"),
            expr("coalesce(n_metrics, 0) AS n_metrics"),
            expr("try_cast(training_samples AS bigint) AS training_samples"),
            "accuracy",
            "f1_weighted",
        )
    )


def audit_retraining(
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    n_features: int = len(FEATURES),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recompute each finished detection run's votes from its drift flags and check whether retraining followed.

    ``outcome`` is ``retrained`` or ``missed`` if retraining was required, otherwise ``unwarranted`` or ``quiet``.
    """
    drift_flags = metrics.filter(
        col("metric_name").isin("ks_drift", "psi_drift", "report_drift_detected")
    )
    min_drifted_features = n_features * thresholds.drifted_share
    vote_conditions = [
        f"count_if(metric_name = 'ks_drift' AND feature IS NOT NULL) >= {min_drifted_features}",
        f"count_if(metric_name = 'psi_drift' AND feature IS NOT NULL) >= {min_drifted_features}",
        "count_if(metric_name = 'report_drift_detected' AND feature IS NULL) > 0",
    ]
    vote_count = expr(
        " + ".join(f"int({condition})" for condition in vote_conditions)
    ).alias("votes")
    votes = (
        latest_metrics(drift_flags)
        .filter("value = 1")
        .groupBy("run_id")
        .agg(vote_count)
    )
    retrain_counts = (
        select_parameter(params, "parent_drift_run_id")
        .join(filter_finished_runs(runs, RETRAINING_RUN), "run_id", "semi")
        .groupBy(col("parent_drift_run_id").alias("run_id"))
        .agg(count("*").alias("n_retrains"))
    )
    outcome_expr = f"""CASE WHEN votes >= {thresholds.votes_needed} THEN IF(n_retrains > 0, 'retrained', 'missed')
                       ELSE IF(n_retrains > 0, 'unwarranted', 'quiet') END AS outcome"""
    return (
        filter_finished_runs(runs, DETECTION_RUN)
        .join(votes, "run_id", "left")
        .join(retrain_counts, "run_id", "left")
        .fillna(0, ["votes", "n_retrains"])
        .selectExpr("run_id", "experiment", "votes", "n_retrains", outcome_expr)
    )


def feature_drift_history(
    runs: DataFrame, metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize the count and streak lengths of critical PSI values per experiment and feature.

    Runs with no PSI value for a feature are skipped and do not break its streak.
    """
    detections = filter_finished_runs(runs, DETECTION_RUN).select(
        "run_id", "experiment", "started_at"
    )
    psi_metrics = latest_metrics(
        metrics.filter("metric_name = 'psi' AND feature IS NOT NULL")
    )
    history = detections.join(psi_metrics.filter("value IS NOT NULL"), "run_id")
    history = history.withColumn("critical", col("value") > thresholds.psi_critical)

    keys = ["experiment", "feature"]
    order_cols = ["started_at", "run_id"]
    sliced_df = with_range_slices(
        history, [*keys, *order_cols], detections.count() * len(FEATURES)
    )
    # Gaps and islands: a running count of non-critical runs groups each one with the critical runs that follow it.
    running_counts = {
        "calm_before": ("sum", expr("int(NOT critical)")),
        "place": ("sum", lit(1)),
    }
    streaks = (
        add_window_aggregates(sliced_df, keys, order_cols, running_counts)
        .groupBy(*keys, expr("calm_before + int(NOT critical) AS stretch_no"))
        .agg(
            expr("count(*) AS n_runs"),
            expr("count_if(critical) AS streak"),
            expr("max(value) AS max_psi"),
            expr("max_by(value, place) AS latest_psi"),
        )
    )
    return streaks.groupBy(keys).agg(
        expr("sum(n_runs) AS n_runs"),
        expr("sum(streak) AS n_critical"),
        expr("max(max_psi) AS max_psi"),
        expr("max_by(latest_psi, stretch_no) AS latest_psi"),
        expr("max(streak) AS longest_streak"),
        expr("max_by(streak, stretch_no) AS current_streak"),
    )
