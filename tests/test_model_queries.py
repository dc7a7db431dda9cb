"""Check row counts and held-out accuracy of queries that train the full-size forest on the edge-case tables."""

import numpy as np
import pytest

from driftwell.queries import models, streams
from tests import brute_force
from tests.brute_force import nearest_mean_accuracy, usable
from tests.helpers import group_rows, records, run_queries_concurrently, table

QUERIES = (
    models.baseline_training_run,
    models.retrain_on_drift,
    models.feature_importances,
    models.trained_model_class_report,
    models.classifier_drift_test,
    streams.stream_score_readings,
)


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    return run_queries_concurrently(spark, QUERIES, odd_dir, {})


@pytest.fixture(scope="module")
def sets(odd_dir):
    return [
        table(odd_dir, f"{name}_readings") for name in ("baseline", "clean", "current")
    ]


def test_baseline_training_run(result_of, sets):
    baseline, clean, _ = sets
    (run,) = result_of(models.baseline_training_run).collect()
    assert run[:5] == (
        "baseline_training",
        "RandomForest",
        150,
        len(usable(baseline)),
        len(usable(clean)),
    )
    assert run.accuracy >= nearest_mean_accuracy(baseline, clean)


def test_retrains_only_on_drifted_dataset(result_of, sets):
    baseline, clean, current = sets
    clean_result, drifted_result = result_of(models.retrain_on_drift).collect()
    assert clean_result == (
        "clean",
        False,
        brute_force.vote(baseline, clean)[-1],
        *[None] * 5,
    )
    n_sampled = round(0.3 * len(usable(current)))
    row_counts = (n_sampled, len(usable(baseline)) + n_sampled, len(usable(current)))
    assert drifted_result[:6] == (
        "current",
        True,
        brute_force.vote(baseline, current)[-1],
        *row_counts,
    )
    assert drifted_result.accuracy >= nearest_mean_accuracy(baseline + current, current)


def test_feature_separating_all_classes_has_highest_importance(result_of):
    importances = {
        row.feature: row.importance
        for row in result_of(models.feature_importances).collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "sharpness"


def test_classifier_distinguishes_only_drifted_dataset_from_baseline(result_of):
    clean_result, drifted_result = result_of(models.classifier_drift_test).collect()
    assert (
        clean_result.auc == pytest.approx(0.5, abs=0.12) and drifted_result.auc > 0.65
    )


def test_stream_scoring_meets_reference_accuracy(result_of, odd_dir, sets):
    stream_rows = brute_force.normalize_labels(table(odd_dir, "stream_readings"))
    predictions = records(result_of(streams.stream_score_readings))
    assert len(predictions) == len(stream_rows)
    predictions_by_id = group_rows(predictions, "reading_id")
    accuracy = np.mean(
        [
            predictions_by_id[row["reading_id"]][0]["prediction"] == row["label"]
            for row in usable(stream_rows)
        ]
    )
    assert accuracy >= nearest_mean_accuracy(sets[0], stream_rows)


def test_each_training_run_stores_per_class_metrics(result_of, sets):
    baseline, clean, current = map(usable, sets)
    reports = group_rows(
        records(result_of(models.trained_model_class_report)), "run_name"
    )
    for run_name, eval_rows in {
        "baseline_training": clean,
        "retrained_model": current,
    }.items():
        rows_by_type = group_rows(reports[run_name], "row_type")
        supports = {row["label"]: 0 for row in baseline} | {
            k: len(v) for k, v in group_rows(eval_rows, "label").items()
        }
        assert {
            row["label"]: row["support"] for row in rows_by_type["class"]
        } == supports
        for row in rows_by_type["class"]:
            assert row["precision_score"] == pytest.approx(
                row["n_right"] / max(row["n_predicted"], 1)
            )
            assert row["recall_score"] == pytest.approx(
                row["n_right"] / max(row["support"], 1)
            )
        (macro,), (weighted,) = rows_by_type["macro"], rows_by_type["weighted"]
        assert macro["f1_score"] == pytest.approx(
            np.mean([row["f1_score"] for row in rows_by_type["class"]])
        )
        assert weighted["support"] == weighted["n_predicted"] == len(eval_rows)
        assert weighted["recall_score"] == pytest.approx(
            weighted["n_right"] / len(eval_rows)
        )
        assert weighted["recall_score"] >= nearest_mean_accuracy(baseline, eval_rows)
