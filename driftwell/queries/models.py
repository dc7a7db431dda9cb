"""Queries that train, score and retrain the frame classifier on the stored readings datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftwell.operators.classifier import DEFAULT_FOREST, Classifier
from driftwell.operators.prepare import union_with_source
from driftwell.plans import detection, experiments
from driftwell.plans.settings import Settings
from driftwell.queries.inputs import (
    PRODUCTION_SETS,
    load_raw_images,
    load_reading_sets,
    readings,
)
from driftwell.schema import LABEL, RAW_KEY, READING_KEY
from driftwell.session import create_local_dataframe, get_output_dir, run_concurrently
from driftwell.tracking.runs import BASELINE_RUN, RETRAINING_RUN
from driftwell.tracking.store import RunStore


def _create_run_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, get_output_dir(spark, "records"))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the baseline and return its feature importances."""
    model = Classifier.train(readings(spark, data_dir, "baseline"))
    rows = [
        (name, importance, model.training_samples)
        for name, importance in model.importances.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, training_samples long"
    )


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the classifier, then score the current readings."""
    model_path = get_output_dir(spark, "model")
    Classifier.train(readings(spark, data_dir, "baseline")).save(spark, model_path)
    scored_df = Classifier.load(spark, model_path).score(
        readings(spark, data_dir, "current")
    )
    return scored_df.select(READING_KEY, LABEL, "scored", "prediction", "confidence")


def baseline_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the baseline, evaluate on clean production, and log the run with its model."""
    baseline_df, clean_df = load_reading_sets(
        spark, data_dir, "baseline", "clean"
    ).values()
    run = detection.train_baseline(_create_run_store(spark), baseline_df, clean_df)
    return create_local_dataframe(
        spark,
        [
            (
                BASELINE_RUN,
                detection.MODEL_TYPE,
                DEFAULT_FOREST.trees,
                run.training_samples,
                *run.scores,
            )
        ],
        f"run_name string, model_type string, n_estimators int, training_samples long, {experiments.SCORE_COLUMNS}",
    )


def drift_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run drift detection on current production, log the run, and return its metrics and retraining decision."""
    store = _create_run_store(spark)
    run = detection.detect_drift(
        store,
        readings(spark, data_dir, "baseline"),
        readings(spark, data_dir, "current"),
    )
    metrics_df = (
        store.metrics()
        .filter(col("run_id") == run.run_id)
        .select("metric_name", "feature", "metric_value")
    )
    return metrics_df.withColumns(
        {"retrain_triggered": lit(run.retrain), "drift_reason": lit(run.reason)}
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check clean and current production for drift; retrain and register only where the detectors vote to retrain."""
    store = _create_run_store(spark)
    baseline_df = readings(spark, data_dir, "baseline")
    production_dfs = load_reading_sets(spark, data_dir, *PRODUCTION_SETS)
    rows = []
    detection_tasks = [
        partial(detection.detect_drift, store, baseline_df, df)
        for df in production_dfs.values()
    ]
    for (name, production_df), drift_run in zip(
        production_dfs.items(), run_concurrently(spark, detection_tasks)
    ):
        run = detection.retrain(store, baseline_df, production_df, drift_run)
        metrics = (
            (run.adaptation_samples, run.training_samples, *run.scores)
            if run
            else (None,) * 5
        )
        rows.append((name, drift_run.retrain, drift_run.reason, *metrics))
    return create_local_dataframe(
        spark,
        rows,
        "dataset string, retrained boolean, reason string, adaptation_samples long, training_samples long, "
        + experiments.SCORE_COLUMNS,
    )


def retrain_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and retrained models on a holdout set of current readings."""
    return experiments.compare_on_holdout(
        *load_reading_sets(spark, data_dir, "baseline", "current").values()
    )


def model_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the baseline model's accuracy drop under each type of injected drift."""
    model = Classifier.train(readings(spark, data_dir, "baseline"))
    return experiments.stress_test_model(model, readings(spark, data_dir, "clean"))


def augmentation_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether augmenting the raw export improves the classifier, evaluating on non-synthetic rows."""
    return experiments.augmentation_benefit(
        load_raw_images(spark, data_dir), Settings(key=RAW_KEY)
    )


def classifier_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multivariate drift by how well a classifier separates each production dataset from the baseline."""
    production_dfs = load_reading_sets(spark, data_dir, *PRODUCTION_SETS)
    return experiments.classifier_drift_test(
        readings(spark, data_dir, "baseline"), production_dfs
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest automatic retraining week by week on current production."""
    baseline_df, current_df = load_reading_sets(
        spark, data_dir, "baseline", "current"
    ).values()
    return experiments.walk_forward(
        baseline_df, current_df, get_output_dir(spark, "walk-forward-model")
    )


def drift_report_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log drift detection runs for clean and current production, and return each run's stored distributions."""
    store = _create_run_store(spark)
    baseline_df = readings(spark, data_dir, "baseline")
    production_dfs = load_reading_sets(spark, data_dir, *PRODUCTION_SETS)
    runs = {
        name: detection.detect_drift(store, baseline_df, df)
        for name, df in production_dfs.items()
    }
    return union_with_source(
        {name: spark.read.parquet(run.distributions_path) for name, run in runs.items()}
    )


def trained_model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline model, retrain if triggered by drift, and return each run's stored classification report."""
    reading_dfs = load_reading_sets(
        spark, data_dir, "baseline", "clean", "current"
    ).values()
    result = detection.run_detection_stage(_create_run_store(spark), *reading_dfs)
    runs = {BASELINE_RUN: result.baseline, RETRAINING_RUN: result.retrained}
    report_dfs = {
        name: spark.read.parquet(run.class_report_path)
        for name, run in runs.items()
        if run
    }
    return union_with_source(report_dfs, "run_name")
