"""Tests for the sample used to retrain a model, using synthetic tables."""

from driftwell.plans import detection
from driftwell.queries.inputs import readings
from driftwell.tracking.store import RunStore
from tests.test_stored_inputs import capture_training_plan


def test_retraining_sample_is_materialized_once(spark, odd_dir, tmp_path, monkeypatch):
    baseline, current = (
        readings(spark, odd_dir, name) for name in ("baseline", "current")
    )
    drift_result = detection.DetectionResult(
        "run", "report", "distributions", 0, {}, 3, True, "drift"
    )
    plan = capture_training_plan(
        monkeypatch,
        detection.retrain,
        RunStore(spark, str(tmp_path)),
        baseline,
        current,
        drift_result,
    )
    assert "Union" in plan and plan.count("FileScan") == 1 and "xxhash64" not in plan
