"""Main pipeline: augment, perturb, then detect drift and retrain, in a single Spark application."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from driftwell.plans.augmentation import Splits, augment_and_split
from driftwell.plans.detection import DetectionStageResult, run_detection_stage
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.plans.stress import build_stress_set, read_clean_set
from driftwell.plans.workspace import Workspace
from driftwell.session import create_local_dataframe, materialize
from driftwell.sources.csv_tables import read_readings
from driftwell.sources.tables import require_path
from driftwell.tracking.store import DEFAULT_EXPERIMENT, RunStore

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails, so downstream stages do not run. The original error is chained as the cause."""

    def __init__(self, stage: str, error: Exception):
        super().__init__(f"Stage '{stage}' failed: {error}")
        self.stage = stage


@dataclass(frozen=True)
class MonitorRun:
    """Results of each pipeline stage. ``splits`` is None if augmentation was skipped."""

    spark: SparkSession
    splits: Splits | None
    clean_rows: int
    drifted_rows: int
    outlier_rows: int
    outcome: DetectionStageResult

    def summary(self) -> DataFrame:
        """Return a single row with the dataset row counts, retraining decision and model scores."""
        splits = self.splits
        detection = self.outcome.detection
        retraining_run = self.outcome.retrained
        columns = {
            "raw_rows long": splits and splits.raw_rows,
            "kept_rows long": splits and splits.kept_rows,
            "baseline_rows long": splits and splits.baseline_rows,
            "clean_rows long": self.clean_rows,
            "drifted_rows long": self.drifted_rows,
            "votes int": detection.votes,
            "retrain boolean": detection.retrain,
            "reason string": detection.reason,
            "baseline_accuracy double": self.outcome.baseline.scores.accuracy,
            "retraining_rows long": retraining_run and retraining_run.training_samples,
            "retrained_accuracy double": retraining_run
            and retraining_run.scores.accuracy,
            "accuracy_delta double": retraining_run and retraining_run.accuracy_delta,
        }
        return create_local_dataframe(
            self.spark, [list(columns.values())], ", ".join(columns)
        )

    def by_feature(self) -> DataFrame:
        """Return one row per feature with its PSI, plus the row counts, retraining decision and model scores."""
        psi_structs = [
            struct(lit(name).alias("feature"), lit(psi).cast("double").alias("psi"))
            for name, psi in self.outcome.detection.psi.items()
        ]
        return self.summary().select(
            inline(array(*psi_structs)),
            *("raw_rows", "kept_rows", "baseline_rows", "clean_rows", "drifted_rows"),
            lit(self.outlier_rows).cast("long").alias("outlier_rows"),
            *(
                "votes",
                "retrain",
                "baseline_accuracy",
                "retraining_rows",
                "retrained_accuracy",
            ),
        )

    def stages(self) -> DataFrame:
        """Return one row per stage with its status and its input and output row counts."""
        splits = self.splits
        stage_result = self.outcome
        null_values = (None,) * 4
        augment_values = ("skipped", None, None)
        if splits:
            augment_values = (
                "done",
                splits.raw_rows,
                splits.baseline_rows + splits.clean_rows,
            )
        detection_values = (
            stage_result.detection.retrain,
            stage_result.detection.reason,
            stage_result.baseline.scores.accuracy,
            stage_result.retrained and stage_result.retrained.scores.accuracy,
        )
        return create_local_dataframe(
            self.spark,
            [
                (1, "augment", *augment_values, *null_values),
                (
                    2,
                    "perturb",
                    "done",
                    self.clean_rows,
                    self.drifted_rows,
                    *null_values,
                ),
                (3, "detect", "done", stage_result.input_rows, None, *detection_values),
            ],
            "stage_no int, stage string, stage_status string, input_rows long, output_rows long, "
            "retrain boolean, reason string, baseline_accuracy double, retrained_accuracy double",
        )


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    log.info("Starting stage '%s'", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error


def run_monitor(
    spark: SparkSession,
    workspace: Workspace,
    raw_csv: str | None = None,
    skip_augmentation: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> MonitorRun:
    """Check that the input paths exist, then run the three stages in order.

    With ``skip_augmentation``, the splits written to the workspace by a previous run are reused unchanged.
    The last stage reuses the DataFrames from upstream stages to avoid parsing their output files again.
    """
    splits = None
    features = settings.features
    label = settings.label
    if skip_augmentation:
        require_path(spark, workspace.baseline_csv, "baseline split of an earlier run")
        require_path(spark, workspace.clean_csv, "clean split of an earlier run")
    elif raw_csv is None:
        raise ValueError("Name the raw export, or skip augmentation")
    else:
        require_path(spark, raw_csv, "raw export")
        with _wrap_stage_errors("augment"):
            splits = augment_and_split(spark, raw_csv, workspace, settings)
    with _wrap_stage_errors("perturb"):
        clean = read_clean_set(spark, workspace, settings)
        drifted = build_stress_set(spark, workspace, settings, clean)
        row_counts = drifted.selectExpr(
            "count_if(NOT is_copy)", "count(*)", "count_if(is_outlier)"
        ).first()
    with _wrap_stage_errors("detect"):
        if splits:
            baseline, clean = splits.readings("baseline"), splits.readings("clean")
        else:
            baseline = materialize(
                read_readings(spark, workspace.baseline_csv, features, label)
            )
        store = RunStore(spark, workspace.records, experiment)
        stage_result = run_detection_stage(
            store, baseline, clean, drifted.select(*features, label), settings
        )
    return MonitorRun(spark, splits, *row_counts, stage_result)
