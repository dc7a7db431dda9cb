"""Production performance of registered model versions, computed from the log of reviewed predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from driftwell.functions.rounding import round_metric
from driftwell.functions.utc import DAY_SECONDS, MICROS_PER_SECOND, micros_between
from driftwell.operators.evaluation import confusion_counts, overall_scores
from driftwell.operators.joins import join_lookup
from driftwell.operators.ordering import add_window_aggregates, with_range_slices
from driftwell.session import materialize

VERSION_KEYS = ("model_name", "model_version")

WEEK_MICROS = 7 * DAY_SECONDS * MICROS_PER_SECOND


def _deduplicate_predictions(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the required columns and drop exact duplicates caused by retried writes."""
    return predictions.select(
        "prediction_id", *VERSION_KEYS, "label", "served_label", *extra_cols
    ).distinct()


def filter_reviewed_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions that have both a served label and a ground-truth label."""
    return predictions.filter("label IS NOT NULL AND served_label IS NOT NULL")


def confusion_counts_by_version(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts for each model version."""
    return confusion_counts(
        _deduplicate_predictions(predictions), "label", "served_label", VERSION_KEYS
    )


def accuracy_deltas(predictions: DataFrame) -> DataFrame:
    """Compare the accuracy of consecutive versions with reviewed predictions, each measured on its own traffic."""
    scores = overall_scores(
        confusion_counts_by_version(filter_reviewed_predictions(predictions)),
        VERSION_KEYS,
    )
    scores = materialize(scores.select(*VERSION_KEYS, "accuracy"))
    sliced_df = with_range_slices(scores, VERSION_KEYS, scores.count())
    aggregates = {"previous": ("max", struct("model_version", "accuracy"))}
    return add_window_aggregates(
        sliced_df, ["model_name"], ["model_version"], aggregates
    ).select(
        *VERSION_KEYS,
        "accuracy",
        col("previous.model_version").alias("previous_version"),
        col("previous.accuracy").alias("previous_accuracy"),
        round_metric(col("accuracy") - col("previous.accuracy")).alias(
            "accuracy_delta"
        ),
    )


def accuracy_by_age(predictions: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute pooled accuracy by model and number of full weeks since the serving version was registered."""
    joined_df = join_lookup(
        _deduplicate_predictions(filter_reviewed_predictions(predictions), "scored_at"),
        versions.select(*VERSION_KEYS, "created_at"),
        VERSION_KEYS,
    )
    return (
        joined_df.withColumn("age", micros_between("created_at", "scored_at"))
        .filter("age >= 0")
        .groupBy("model_name", expr(f"int(age div {WEEK_MICROS})").alias("age_weeks"))
        .agg(
            expr("count(DISTINCT model_version) AS n_versions"),
            expr("count(*) AS n_judged"),
            expr("count_if(label = served_label) / count(*) AS accuracy"),
        )
    )
