"""Run tracking and model registry storage, backed by Parquet tables under one directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, max_by, row_number, when

from driftwell.schema import TABLE_SCHEMAS
from driftwell.session import create_local_dataframe
from driftwell.sources.tables import exists, replace_folder
from driftwell.tracking.registry import MODEL_FOLDER, pending_versions

DEFAULT_EXPERIMENT = "frame_quality"

# Each run writes a start event and an end event, both using the tracking_runs schema.
SCHEMAS = {**TABLE_SCHEMAS, "run_events": TABLE_SCHEMAS["tracking_runs"]}


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class Run:
    """An active run. Parameters and metrics are buffered and written when it ends, on success or failure."""

    run_id: str
    artifact_path: str
    params: dict[str, str] = field(default_factory=dict)
    metrics: list[tuple] = field(default_factory=list)

    @property
    def model_path(self) -> str:
        """Path to the run's saved model."""
        return f"{self.artifact_path}/{MODEL_FOLDER}"

    def log_params(self, **params: object) -> None:
        """Log parameters as strings, skipping None values."""
        self.params.update(
            {name: str(value) for name, value in params.items() if value is not None}
        )

    def log_metrics(self, feature: str | None = None, **metrics: float | None) -> None:
        """Log metrics for one feature, or for the whole run if none is given. Booleans are stored as 1 and 0."""
        for name, value in metrics.items():
            self.metrics.append(
                (
                    self.run_id,
                    name,
                    feature,
                    None if value is None else float(value),
                    _now(),
                )
            )


@dataclass(frozen=True)
class RunStore:
    """Tracking store rooted at ``folder``. New runs belong to ``experiment``, which is also their model name.

    Each write uses its own directory, so jobs can log concurrently. A job that may be replayed sets ``occasion``
    as an idempotency key: run IDs are derived from it, so a retry overwrites the previous attempt.
    """

    spark: SparkSession
    folder: str
    experiment: str = DEFAULT_EXPERIMENT
    occasion: str | None = None

    @contextmanager
    def run(self, run_name: str) -> Iterator[Run]:
        """Track the enclosed block as a run, marked FINISHED, or FAILED if it raises. A killed job stays RUNNING."""
        run_uuid = (
            uuid.uuid5(uuid.NAMESPACE_URL, f"{self.occasion}/{run_name}")
            if self.occasion
            else uuid.uuid4()
        )
        run_id, started_at = run_uuid.hex, _now()
        run = Run(run_id, f"{self.folder}/artifacts/{self.experiment}/{run_id}")

        def write_event(status: str, ended_at: datetime | None) -> None:
            event = (
                run_id,
                self.experiment,
                run_name,
                status,
                started_at,
                ended_at,
                run.artifact_path,
            )
            self._add(
                "run_events", [event], f"{run_id}-{'end' if ended_at else 'start'}"
            )

        write_event("RUNNING", None)
        status = "FAILED"
        try:
            yield run
            status = "FINISHED"
        except Exception as error:
            run.log_params(error_note=f"{type(error).__name__}: {error}")
            raise
        finally:
            self._add(
                "run_params",
                [(run_id, name, value) for name, value in run.params.items()],
                run_id,
            )
            self._add("run_metrics", run.metrics, run_id)
            write_event(status, _now())

    def runs(self) -> DataFrame:
        """Return one row per run with its latest status."""
        latest_first = Window.partitionBy("run_id").orderBy(desc_nulls_last("ended_at"))
        events = self._read("run_events").withColumn(
            "_place", row_number().over(latest_first)
        )
        return events.filter("_place = 1").drop("_place")

    def params(self) -> DataFrame:
        """Return one row per run and parameter."""
        return self._read("run_params")

    def metrics(self) -> DataFrame:
        """Return one row per logged metric value."""
        return self._read("run_metrics")

    def versions(self) -> DataFrame:
        """Return the model registry, with one row per model name and version."""
        return self._read("model_versions")

    def import_versions(self, versions: DataFrame) -> None:
        """Append registry rows unchanged, for example when migrating from another registry."""
        versions.select(self.versions().columns).write.parquet(
            f"{self.folder}/model_versions/{uuid.uuid4().hex}"
        )

    def register(self, run: Run) -> int:
        """Register the run's model as the next version, or return its existing version.

        The output path includes the version, so a conflicting write fails instead of creating a duplicate.
        """
        model_versions = self.versions().filter(col("model_name") == self.experiment)
        run_version = when(col("run_id") == run.run_id, col("model_version"))
        latest_version, existing_version = model_versions.agg(
            F.max("model_version"), F.max(run_version)
        ).first()
        if existing_version is not None:
            return existing_version
        version = (latest_version or 0) + 1
        row = (self.experiment, version, run.run_id, _now(), run.model_path)
        self._rows("model_versions", [row]).write.parquet(
            f"{self.folder}/model_versions/v{version}-{self.experiment}"
        )
        return version

    def register_pending(self) -> None:
        """Register all finished retraining runs that have no version, e.g. after a crash before registration."""
        self.import_versions(pending_versions(self.runs(), self.versions()))

    def model_path(self, version: int | None = None) -> str:
        """Return the model path of a registered version, defaulting to the latest."""
        model_versions = self.versions().filter(col("model_name") == self.experiment)
        candidates = (
            model_versions
            if version is None
            else model_versions.filter(col("model_version") == version)
        )
        path = candidates.agg(max_by("model_path", "model_version")).first()[0]
        if path is None:
            raise LookupError(
                f"{self.experiment} has no registered version {version or ''}".rstrip()
            )
        return path

    def _rows(self, table: str, rows: list[tuple]) -> DataFrame:
        return create_local_dataframe(self.spark, rows, SCHEMAS[table]).coalesce(1)

    def _add(self, table: str, rows: list[tuple], subdir: str) -> None:
        if rows:
            replace_folder(
                self.spark,
                f"{self.folder}/{table}/{subdir}",
                self._rows(table, rows).write.parquet,
            )

    def _read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        if not exists(self.spark, path):
            return create_local_dataframe(self.spark, [], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            path, recursiveFileLookup=True
        )
