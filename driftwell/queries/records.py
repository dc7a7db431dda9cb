"""Queries over run history, model versions and the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators import evaluation
from driftwell.session import get_output_dir
from driftwell.sources.tables import load_table, replace_table
from driftwell.tracking import history, registry, serving
from driftwell.tracking.serving import VERSION_KEYS


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.confusion_counts_by_version(
        serving.filter_reviewed_predictions(
            load_table(spark, data_dir, "prediction_log")
        )
    )


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for each served model version."""
    counts_df = serving.confusion_counts_by_version(
        load_table(spark, data_dir, "prediction_log")
    )
    return evaluation.overall_scores(counts_df, VERSION_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model version, with macro and weighted averages."""
    return evaluation.classification_report(
        _load_confusion_counts(spark, data_dir), VERSION_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model version."""
    matrix_df = evaluation.confusion_matrix(
        _load_confusion_counts(spark, data_dir), VERSION_KEYS
    )
    return matrix_df.withColumnsRenamed(
        {"truth": "label", "answer": "served_label", "n": "n_predictions"}
    )


def accuracy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's serving accuracy with that of the previous version."""
    return serving.accuracy_deltas(load_table(spark, data_dir, "prediction_log"))


def accuracy_by_model_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by weeks since registration, to measure model decay and guide retraining frequency."""
    return serving.accuracy_by_age(
        *_load_tables(spark, data_dir, "prediction_log", "model_versions")
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's duration, training set size and final scores."""
    return history.run_overview(
        *_load_tables(spark, data_dir, "tracking_runs", "run_params", "run_metrics")
    )


def register_pending_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a model version for each finished but unregistered retraining run, and write the updated registry."""
    merged_df = registry.merge_pending_versions(
        *_load_tables(spark, data_dir, "tracking_runs", "model_versions")
    )
    registry_df = replace_table(merged_df, get_output_dir(spark, "registry"))
    return registry_df.select(*VERSION_KEYS, "run_id", "model_path", "is_new")


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model version to its retraining run and that run's parents, flagging incomplete lineage."""
    return registry.model_lineage(
        *_load_tables(spark, data_dir, "model_versions", "tracking_runs", "run_params")
    )


def retrain_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether retraining ran if and only if the logged drift flags required it."""
    return history.audit_retraining(
        *_load_tables(spark, data_dir, "tracking_runs", "run_params", "run_metrics")
    )


def feature_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise drift history per site and feature to identify recurring drift."""
    return history.feature_drift_history(
        *_load_tables(spark, data_dir, "tracking_runs", "run_metrics")
    )
