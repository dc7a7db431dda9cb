"""Stage 3: train a baseline model, detect drift, and retrain if the vote confirms it. Each step is a tracked run."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from driftwell.functions.rounding import REPORT_DECIMAL_PLACES, round_metric
from driftwell.operators.classifier import Classifier, Scores
from driftwell.operators.drift.detectors import apply_detectors, column_report, vote
from driftwell.operators.drift.distributions import compute_distributions
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.values import Samples, Wanted
from driftwell.operators.evaluation import classification_report_with_counts
from driftwell.operators.joins import collect_or_materialize
from driftwell.operators.prepare import ensure_key, union_all
from driftwell.operators.sampling import build_adaptation_set
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.reporting import report_table
from driftwell.session import create_local_dataframe, materialize, run_concurrently
from driftwell.sources.csv_tables import read_readings
from driftwell.sources.tables import replace_table
from driftwell.tracking.runs import BASELINE_RUN, DETECTION_RUN, RETRAINING_RUN
from driftwell.tracking.store import Run, RunStore

log = logging.getLogger(__name__)

MODEL_TYPE = "RandomForest"
AUTOMATIC_TRIGGER = "auto_drift_detection"

RUNS_SCHEMA = (
    "run_name string, run_id string, training_samples long, accuracy double, f1_weighted double, "
    "retrain_triggered boolean, drift_reason string, parent_baseline_run_id string, "
    "parent_drift_run_id string, accuracy_delta double, model_version long"
)


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. Only retraining sets ``model_version`` and, given a baseline run, ``accuracy_delta``."""

    run_id: str
    model_path: str
    class_report_path: str
    training_samples: int
    scores: Scores
    adaptation_samples: int | None = None
    accuracy_delta: float | None = None
    model_version: int | None = None


@dataclass(frozen=True)
class DetectionResult:
    """Result of a drift detection run. ``psi`` maps each feature to its unrounded population stability index."""

    run_id: str
    report_path: str
    distributions_path: str
    input_rows: int
    psi: dict[str, float | None]
    votes: int
    retrain: bool
    reason: str


@dataclass(frozen=True)
class DetectionStageResult:
    """Run results and input row count for one execution of the detection stage."""

    baseline: TrainingResult
    detection: DetectionResult
    retrained: TrainingResult | None
    input_rows: int

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return one row per run, with nulls in columns that do not apply to its run type."""

        def flatten_result(run: TrainingResult) -> dict[str, object]:
            return {**asdict(run), **run.scores._asdict()}

        reason = {"drift_reason": self.detection.reason}
        runs = {
            BASELINE_RUN: flatten_result(self.baseline),
            DETECTION_RUN: {
                "run_id": self.detection.run_id,
                "retrain_triggered": self.detection.retrain,
                **reason,
            },
        }
        if self.retrained:
            parent_ids = {
                "parent_baseline_run_id": self.baseline.run_id,
                "parent_drift_run_id": self.detection.run_id,
            }
            runs[RETRAINING_RUN] = {
                **flatten_result(self.retrained),
                **parent_ids,
                **reason,
            }
        schema = StructType.fromDDL(RUNS_SCHEMA)
        return create_local_dataframe(
            spark,
            [[name, *map(run.get, schema.names[1:])] for name, run in runs.items()],
            schema,
        )


def _train_and_evaluate(
    run: Run, train_df: DataFrame, evaluation: DataFrame, settings: Settings
) -> TrainingResult:
    """Train a model, then concurrently save it as a run artifact and compute overall and per-class metrics."""
    spark = train_df.sparkSession
    report_path = f"{run.artifact_path}/class_report"
    model = Classifier.train(
        train_df, settings.forest, settings.features, settings.label
    )
    run.log_params(
        training_samples=model.training_samples, class_report_path=report_path
    )

    def evaluate() -> Scores:
        confusion_df = collect_or_materialize(
            model.confusion(evaluation, settings.label)
        )
        zero_counts_df = create_local_dataframe(
            spark, [(label, label, 0) for label in model.labels], confusion_df.schema
        )
        replace_table(
            classification_report_with_counts(confusion_df.union(zero_counts_df)),
            report_path,
        )
        return Scores.of(confusion_df)

    scores, _ = run_concurrently(
        spark, [evaluate, lambda: model.save(spark, run.model_path)]
    )
    log.info("Trained on %d rows: %s", model.training_samples, scores)
    return TrainingResult(
        run.run_id, run.model_path, report_path, model.training_samples, scores
    )


def train_baseline(
    store: RunStore,
    baseline: DataFrame,
    clean: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Train on the baseline and evaluate on clean production data. The model is saved but not registered."""
    with store.run(BASELINE_RUN) as run:
        run.log_params(model_type=MODEL_TYPE, n_estimators=settings.forest.trees)
        result = _train_and_evaluate(run, baseline, clean, settings)
        run.log_metrics(
            baseline_accuracy=result.scores.accuracy,
            baseline_f1_weighted=result.scores.f1_weighted,
        )
    return result


def detect_drift(
    store: RunStore,
    baseline: DataFrame,
    current: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DetectionResult:
    """Run the three detectors and log their metrics, the vote, the column report and both datasets' distributions."""
    with store.run(DETECTION_RUN) as run:
        samples = Samples(baseline, current)
        measures_df = compute_measures(
            samples, settings.features, [settings.label], Wanted(bins=settings.bins)
        )
        drift_df = collect_or_materialize(
            apply_detectors(measures_df, settings.limits)
        ).coalesce(1)
        report_path, distributions_path = (
            f"{run.artifact_path}/{name}" for name in ("column_report", "distributions")
        )
        write_tasks = [
            lambda: report_table("Column report", column_report(drift_df), report_path),
            lambda: replace_table(
                compute_distributions(drift_df, samples, settings.label, settings.bins),
                distributions_path,
            ),
        ]
        run_concurrently(store.spark, write_tasks)

        rounded_cols = {
            name: round_metric(name) for name in ("ks_statistic", "ks_p_value", "psi")
        }
        feature_rows = (
            drift_df.filter("is_numeric")
            .withColumns({"exact_psi": col("psi"), **rounded_cols})
            .collect()
        )
        for row in feature_rows:
            run.log_metrics(
                row.column_name,
                ks_stat=row.ks_statistic,
                ks_pval=row.ks_p_value,
                ks_drift=row.ks_drift,
                psi=row.psi,
                psi_drift=row.psi_drift,
            )
        vote_result = vote(drift_df, limits=settings.limits).first()
        drift_share = round(vote_result.report_share, REPORT_DECIMAL_PLACES)
        run.log_metrics(
            report_drift_detected=vote_result.report_votes,
            report_drift_share=drift_share,
        )
        run.log_params(
            retrain_triggered=vote_result.retrain, drift_reason=vote_result.reason
        )
        run.log_params(report_path=report_path, distributions_path=distributions_path)
    log.info(
        "%s: %s",
        "Drift confirmed" if vote_result.retrain else "No retraining",
        vote_result.reason,
    )
    return DetectionResult(
        run.run_id,
        report_path,
        distributions_path,
        vote_result.baseline_rows + vote_result.compared_rows,
        {row.column_name: row.exact_psi for row in feature_rows},
        vote_result.votes,
        vote_result.retrain,
        vote_result.reason,
    )


def retrain(
    store: RunStore,
    baseline: DataFrame,
    current: DataFrame,
    detection: DetectionResult,
    baseline_run: TrainingResult | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    evaluation: DataFrame | None = None,
) -> TrainingResult | None:
    """If the vote triggered retraining, train on the baseline plus a sample of ``current`` and register the model.

    By default the model is evaluated on all of ``current``, including the sampled training rows, so data leakage
    inflates its scores. Pass a separate ``evaluation`` DataFrame for an unbiased estimate.
    """
    if not detection.retrain:
        return None
    features = settings.features
    label = settings.label
    key = settings.key
    with store.run(RETRAINING_RUN) as run:
        run.log_params(
            trigger=AUTOMATIC_TRIGGER,
            drift_reason=detection.reason,
            parent_drift_run_id=detection.run_id,
            parent_baseline_run_id=baseline_run and baseline_run.run_id,
        )
        keyed_df = ensure_key(current, key).select(key, *features, label)
        if key not in current.columns:
            # Sampling and training scan these rows repeatedly, and generating the key requires a shuffle and a hash.
            keyed_df = materialize(keyed_df)
        adaptation_df = build_adaptation_set(
            baseline.select(*features, label),
            keyed_df,
            [key],
            settings.adaptation_fraction,
            features,
            label,
            settings.seed,
        ).filter("in_training")
        baseline_train_df = adaptation_df.filter("dataset = 'baseline'").select(
            *features, label
        )
        # Materialize to avoid resampling the full current dataset on every scan of the training set.
        sample_df = materialize(
            adaptation_df.filter("dataset = 'current'").select(*features, label)
        )
        adaptation_samples = sample_df.count()
        result = _train_and_evaluate(
            run,
            union_all([baseline_train_df, sample_df]),
            current if evaluation is None else evaluation,
            settings,
        )
        scores = result.scores
        run.log_metrics(
            retrained_accuracy=scores.accuracy, retrained_f1_weighted=scores.f1_weighted
        )
        delta = accuracy_change(baseline_run.scores, scores) if baseline_run else None
        if delta is not None:
            run.log_metrics(accuracy_delta=delta)
    version = store.register(run)
    log.info("Registered version %d of %s", version, store.experiment)
    return replace(
        result,
        adaptation_samples=adaptation_samples,
        accuracy_delta=delta,
        model_version=version,
    )


def accuracy_change(before: Scores, after: Scores) -> float | None:
    """Return the difference between two rounded accuracies, or None if either is missing."""
    if before.accuracy is None or after.accuracy is None:
        return None
    return round(after.accuracy - before.accuracy, REPORT_DECIMAL_PLACES)


def detect_and_retrain(
    store: RunStore,
    baseline_csv: str,
    clean_csv: str,
    current_csv: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DetectionStageResult:
    """Run the detection stage on three CSV datasets, failing before any run starts if one is missing."""
    paths = (baseline_csv, clean_csv, current_csv)
    baseline, clean, current = (
        read_readings(store.spark, path, settings.features, settings.label)
        for path in paths
    )
    # The baseline and current datasets are scanned repeatedly, so materialize them to parse each CSV only once.
    return run_detection_stage(
        store, materialize(baseline), clean, materialize(current), settings
    )


def run_detection_stage(
    store: RunStore,
    baseline: DataFrame,
    clean: DataFrame,
    current: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DetectionStageResult:
    """Run baseline training, drift detection and conditional retraining on the given DataFrames."""
    baseline_run = train_baseline(store, baseline, clean, settings)
    detection = detect_drift(store, baseline, current, settings)
    retraining_run = retrain(
        store, baseline, current, detection, baseline_run, settings
    )
    return DetectionStageResult(
        baseline_run, detection, retraining_run, detection.input_rows + clean.count()
    )
