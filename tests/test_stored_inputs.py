"""Tests that expensive intermediate results are materialized before repeated scans. All tables are synthetic."""

import pytest

from driftwell.operators.classifier import Classifier
from driftwell.plans import detection, experiments
from driftwell.queries import models
from driftwell.queries.inputs import readings
from driftwell.streaming import retraining
from driftwell.tracking.store import RunStore
from tests.helpers import get_executed_plan


class StepReached(Exception):
    """Raised to abort a job at the step under test. The message is the executed plan of that step's input."""


def capture_training_plan(monkeypatch, job, *args):
    def fake_train(df, *_):
        raise StepReached(get_executed_plan(df))

    monkeypatch.setattr(Classifier, "train", fake_train)
    # When a job trains several models, run only the last: its input has the most derived rows.
    monkeypatch.setattr(experiments, "run_concurrently", lambda _, jobs: jobs[-1]())
    with pytest.raises(StepReached) as exc_info:
        job(*args)
    return str(exc_info.value)


def test_backtest_materializes_samples_before_training(
    spark, odd_dir, tmp_path, monkeypatch
):
    baseline_df, clean_df = (
        readings(spark, odd_dir, name) for name in ("baseline", "clean")
    )
    drifted_df = clean_df.withColumns(
        {
            name: clean_df[name] * 9
            for name in ("mean_intensity", "contrast", "noise_level")
        }
    )
    plan = capture_training_plan(
        monkeypatch,
        experiments.walk_forward,
        baseline_df,
        drifted_df,
        str(tmp_path / "model"),
    )
    assert "Union" in plan and "xxhash64" not in plan


def test_window_promoted_to_baseline_is_deduplicated_once_per_vote(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fake_detect_drift(_, baseline_df, *__):
        raise StepReached(get_executed_plan(baseline_df))

    monkeypatch.setattr(retraining, "detect_drift", fake_detect_drift)
    clean_df = readings(spark, odd_dir, "clean")
    store = RunStore(spark, str(tmp_path / "records"))
    stream_df = spark.readStream.schema(clean_df.schema).parquet(str(tmp_path))
    loop = retraining.RetrainingLoop(
        stream_df, clean_df, "model", store, str(tmp_path / "loop")
    )
    loop.predictions.write(
        clean_df.selectExpr("*", "label AS prediction", "1L AS model_version"), 0
    )
    with pytest.raises(StepReached) as exc_info:
        loop._vote(clean_df, retraining._RetrainingState("model", 1, 1, 0, 0), 1)
    assert "Exchange" not in str(exc_info.value)


def test_retraining_materializes_surrogate_key_before_training(
    spark, odd_dir, tmp_path, monkeypatch
):
    baseline_df, current_df = (
        readings(spark, odd_dir, name).drop("reading_id")
        for name in ("baseline", "current")
    )
    drift_result = detection.DetectionResult(
        "run", "report", "distributions", 0, {}, 3, True, "drift"
    )
    plan = capture_training_plan(
        monkeypatch,
        detection.retrain,
        RunStore(spark, str(tmp_path)),
        baseline_df,
        current_df,
        drift_result,
    )
    assert "md5(" not in plan and "Exchange" not in plan


def test_augmentation_materializes_jittered_rows_before_training(
    spark, odd_dir, monkeypatch
):
    assert "xxhash64" not in capture_training_plan(
        monkeypatch, models.augmentation_benefit, spark, odd_dir
    )
