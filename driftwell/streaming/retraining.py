"""Continuous retraining: score the live feed, detect drift, and hot-swap in the retrained model."""

from dataclasses import astuple, dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from driftwell.operators.classifier import Classifier
from driftwell.operators.evaluation import confusion_counts, overall_scores
from driftwell.operators.prepare import normalize_labels
from driftwell.plans.detection import DetectionResult, detect_drift, retrain
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.session import create_local_dataframe, materialize
from driftwell.streaming.feed import DEDUPLICATION_KEYS
from driftwell.streaming.jobs import EPOCH, EpochTable, PerBatchJob
from driftwell.tracking.store import RunStore

MIN_VOTE_ROWS = 1_000

PREDICTION_COLUMNS = "prediction string, model_version long"
DECISION_COLUMNS = "n_rows long, served_version long, accuracy double, window_rows long, votes int, retrain boolean, reason string"
STATE_COLUMNS = "model_path string, model_version long, window_start long, baseline_start long, baseline_end long"


@dataclass(frozen=True)
class _RetrainingState:
    """State carried between micro-batches. The start and end fields are micro-batch IDs."""

    model_path: str
    model_version: int | None = None
    window_start: int = 0
    baseline_start: int | None = None
    baseline_end: int | None = None


class RetrainingLoop(PerBatchJob):
    """Scores each micro-batch with the active model and adds its readings to a drift detection window.

    Once the window reaches ``min_vote_rows``, the detectors compare it with the active baseline. If they vote to
    retrain, a model is trained on the original baseline plus a sample of the window, registered, and served from the
    next micro-batch. The window then becomes the active baseline, so persistent drift triggers only one retraining.

    All state is persisted in the row that each micro-batch writes last. A batch replayed after a failure is
    therefore scored by the same model and records the same runs and model version.
    """

    def __init__(
        self,
        feed: DataFrame,
        baseline: DataFrame,
        model_path: str,
        store: RunStore,
        folder: str,
        min_vote_rows: int = MIN_VOTE_ROWS,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        readings = normalize_labels(feed, settings.label)
        super().__init__(
            readings, folder, StructType.fromDDL(f"{DECISION_COLUMNS}, {STATE_COLUMNS}")
        )
        scored_schema = StructType(
            [*readings.schema, *StructType.fromDDL(PREDICTION_COLUMNS)]
        )
        self.predictions = EpochTable(
            self.spark, f"{folder}/predictions", scored_schema
        )
        self.baseline = baseline
        self.store = store
        self.min_vote_rows = min_vote_rows
        self.first_model_path = model_path
        # IDs are not unique in the feed, so rows in a window are identified by a content-based key.
        self.settings = replace(settings, key="row_key")
        self._loaded: dict[str, Classifier] = {}

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        state = self._state_before(epoch)
        scored_df = self._model(state.model_path).score(batch_df)
        version_col = lit(state.model_version).cast("long").alias("model_version")
        self.predictions.write(
            scored_df.select(*batch_df.columns, "prediction", version_col), epoch
        )
        counts = confusion_counts(
            self.predictions.read(epoch, epoch), self.settings.label
        )
        scores = overall_scores(counts).first()

        window_df = materialize(self._readings(state.window_start, epoch))
        n_window_rows = window_df.count()
        vote_result = (None, None, None)
        next_state = state
        if n_window_rows >= self.min_vote_rows:
            detection, next_state = self._vote(window_df, state, epoch)
            vote_result = (detection.votes, detection.retrain, detection.reason)
        decision = (
            scores.n_predictions,
            state.model_version,
            scores.accuracy,
            n_window_rows,
            *vote_result,
        )
        self.table.write(
            create_local_dataframe(
                self.spark, [decision + astuple(next_state)], self.table.schema
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return one row per micro-batch. A null version is the initial model; null votes mean no detection ran."""
        decision_cols = StructType.fromDDL(DECISION_COLUMNS).names
        return self.table.read().selectExpr(
            f"{EPOCH} AS batch_no", *decision_cols, "model_version AS next_version"
        )

    def _state_before(self, epoch: int) -> _RetrainingState:
        if epoch == 0:
            return _RetrainingState(self.first_model_path)
        previous_row = self.table.read(epoch - 1, epoch - 1).first()
        return _RetrainingState(
            *(previous_row[field.name] for field in fields(_RetrainingState))
        )

    def _vote(
        self, df: DataFrame, state: _RetrainingState, epoch: int
    ) -> tuple[DetectionResult, _RetrainingState]:
        active_baseline = self.baseline
        if state.baseline_start is not None:
            # Materialize because the detectors scan it several times, and each scan would shuffle to deduplicate.
            active_baseline = materialize(
                self._readings(state.baseline_start, state.baseline_end)
            )
        store = replace(self.store, occasion=f"{self.folder}/{epoch}")
        detection = detect_drift(store, active_baseline, df, self.settings)
        run = retrain(store, self.baseline, df, detection, settings=self.settings)
        if run is None:
            return detection, replace(state, window_start=epoch + 1)
        return detection, _RetrainingState(
            run.model_path, run.model_version, epoch + 1, state.window_start, epoch
        )

    def _readings(self, first: int, last: int) -> DataFrame:
        """Return the readings in a micro-batch range, deduplicated so that redeliveries do not bias detection."""
        required_cols = {
            *DEDUPLICATION_KEYS,
            *self.settings.features,
            self.settings.label,
        }
        columns = [name for name in self.stream.columns if name in required_cols]
        return self.predictions.read(first, last).select(columns).distinct()

    def _model(self, path: str) -> Classifier:
        if path not in self._loaded:
            self._loaded = {path: Classifier.load(self.spark, path)}
        return self._loaded[path]
