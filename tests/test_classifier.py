"""Tests for the classifier, its evaluation metrics, and the experiments that use it."""

import math
import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from driftwell.operators.classifier import Classifier, Forest
from driftwell.operators.evaluation import (
    area_under_roc,
    classification_report,
    confusion_counts,
    overall_scores,
)
from driftwell.plans import experiments
from driftwell.plans.settings import Settings
from driftwell.queries import models
from driftwell.queries.inputs import load_raw_images, load_reading_sets, readings
from driftwell.schema import FEATURES
from driftwell.session import create_local_dataframe
from tests import brute_force
from tests.brute_force import nearest_mean_accuracy, usable
from tests.helpers import (
    NAN,
    FAST_SETTINGS,
    READINGS_SCHEMA,
    SMALL_FOREST,
    assert_rows,
    group_rows,
    records,
    table,
)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return {
        name: table(sample_dir, f"{name}_readings")
        for name in ("baseline", "clean", "current")
    }


@pytest.fixture(scope="module")
def sets(spark, sample_dir):
    return {
        name: readings(spark, sample_dir, name)
        for name in ("baseline", "clean", "current")
    }


@pytest.fixture(scope="module")
def model(sets):
    return Classifier.train(sets["baseline"], SMALL_FOREST)


def test_metrics_for_known_predictions(spark):
    pairs = [*zip("aaabbc", "aabbbb"), ("a", None), (None, "z")]
    counts = confusion_counts(
        create_local_dataframe(spark, pairs, "label string, prediction string")
    )
    assert_rows(overall_scores(counts), [(8, 6, 0.6667, 0.6222)])
    assert_rows(
        classification_report(counts),
        [
            ("class", "a", 1, 2 / 3, 0.8, 3),
            ("class", "b", 0.5, 1, 2 / 3, 2),
            ("class", "c", 0, 0, 0, 1),
            ("macro", None, 0.5, 5 / 9, 22 / 45, 6),
            ("weighted", None, 2 / 3, 2 / 3, 28 / 45, 6),
        ],
    )


def test_accuracy_rounds_half_to_even(spark):
    cases = {
        (1, 32): 0.0312,
        (3, 32): 0.0938,
        (1, 160): 0.0062,
        (3 * 10**11, 160 * 10**11): 0.0188,
    }
    cells = [
        (correct, n, "a", prediction, count)
        for correct, n in cases
        for prediction, count in (("a", correct), ("b", n - correct))
    ]
    counts = create_local_dataframe(
        spark, cells, "hits long, total long, truth string, answer string, n long"
    )
    scores = overall_scores(counts, ["hits", "total"]).select(
        "hits", "total", "accuracy"
    )
    assert_rows(scores, [(*case, accuracy) for case, accuracy in cases.items()])


def test_auc_equals_fraction_of_concordant_pairs(spark, any_scale):
    rng = random.Random(4)
    scored = [
        (round(rng.random() + 0.2 * positive, 1), positive)
        for positive in [True] * 70 + [False] * 130
    ]
    concordance = [
        (a > b) + (a == b) / 2 for a, _ in scored[:70] for b, _ in scored[70:]
    ]
    df = create_local_dataframe(spark, scored, "score double, positive boolean")
    assert_rows(
        area_under_roc(df, "score", "positive"), [(200, float(np.mean(concordance)))]
    )


def test_save_and_load_preserves_predictions(spark, sets, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    assert (loaded.features, loaded.labels) == (
        list(FEATURES),
        ["blur", "clear", "dark", "noisy"],
    )
    predictions = [
        m.score(sets["current"]).select("reading_id", "prediction", "confidence")
        for m in (model, loaded)
    ]
    assert_rows(predictions[1], predictions[0].collect())
    assert sum(loaded.importances.values()) == pytest.approx(1)


def test_training_is_independent_of_row_order_and_parallelism(
    spark, sets, model, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    retrained = Classifier.train(
        sets["baseline"].repartition(5, "device_id"), SMALL_FOREST
    )
    assert (
        len({m.groves[0].toDebugString.split("\n", 1)[1] for m in (model, retrained)})
        == 1
    )


def test_max_training_rows_preserves_class_proportions(sets, rows, model):
    train_rows = usable(rows["baseline"])
    quotas = [
        math.ceil(len(class_rows) * 400 / len(train_rows))
        for class_rows in group_rows(train_rows, "label").values()
    ]
    capped_model = Classifier.train(
        sets["baseline"], replace(SMALL_FOREST, max_training_rows=400)
    )
    assert (model.training_samples, capped_model.training_samples) == (
        len(train_rows),
        sum(quotas),
    )
    assert (
        capped_model.labels == model.labels
        and capped_model.groves[0].totalNumNodes < model.groves[0].totalNumNodes
    )
    assert capped_model.evaluate(sets["clean"]).accuracy >= nearest_mean_accuracy(
        rows["baseline"], rows["clean"]
    )


def test_sub_forests_differ_and_trees_are_weighted_equally(sets):
    forest = Classifier.train(sets["clean"], Forest(trees=53, max_depth=2))
    assert [sub_forest.getNumTrees for sub_forest in forest.groves] == [50, 3]
    assert (
        len(
            {
                sub_forest.trees[0].toDebugString.split("\n", 1)[1]
                for sub_forest in forest.groves
            }
        )
        == 2
    )
    row = forest.score(sets["clean"]).filter("scored").first()
    features = Vectors.dense([row[name] for name in FEATURES])
    tree_probs = [
        tree.predictProbability(features)
        for sub_forest in forest.groves
        for tree in sub_forest.trees
    ]
    assert row.probabilities == pytest.approx(np.mean(tree_probs, axis=0))


def test_full_forest_scores_all_current_readings_with_complete_features(
    spark, sample_dir, rows
):
    scored = {
        row.reading_id: row
        for row in models.train_and_score(spark, sample_dir).collect()
    }
    for row in rows["current"]:
        result = scored[row["reading_id"]]
        assert result.scored == all(
            brute_force.is_present(row[name]) for name in FEATURES
        )
        assert (
            0.25 <= result.confidence <= 1
            if result.scored
            else result.prediction is result.confidence is None
        )
    accuracy = np.mean(
        [
            scored[row["reading_id"]].prediction == row["label"]
            for row in usable(rows["current"])
        ]
    )
    assert accuracy >= nearest_mean_accuracy(rows["baseline"], rows["current"])


def test_class_weights_favour_minority_class_where_concentrated(spark):
    samples = [(0.0, "common")] * 900 + [(1.0, "common")] * 100 + [(1.0, "rare")] * 30
    df = create_local_dataframe(spark, samples, "x double, kind string")
    predictions = (
        Classifier.train(df, SMALL_FOREST, ["x"], "kind")
        .score(df)
        .select("x", "prediction")
        .distinct()
    )
    assert_rows(predictions, [(0.0, "common"), (1.0, "rare")])


def test_uninformative_feature_has_low_importance(spark):
    df = spark.range(1_000).selectExpr(
        "double(hash(id)) AS unrelated", "double(id) AS telling", "id < 300 AS kind"
    )
    assert (
        Classifier.train(
            df, SMALL_FOREST, ["unrelated", "telling"], "kind"
        ).importances["unrelated"]
        < 0.05
    )


def test_training_requires_at_least_one_valid_row(spark):
    samples = [
        (1, 1.0, 1.0, 1.0, 1.0, "a"),
        (2, NAN, 1.0, 1.0, 1.0, "b"),
        (3, 1.0, 1.0, 1.0, 1.0, None),
    ]
    df = create_local_dataframe(spark, samples, READINGS_SCHEMA)
    assert Classifier.train(df, SMALL_FOREST).evaluate(df) == (1, 1.0, 1.0)
    with pytest.raises(ValueError, match="No usable training rows"):
        Classifier.train(df.filter("reading_id > 1"), SMALL_FOREST)


def test_baseline_and_retrained_models_are_evaluated_on_same_holdout(sets, rows):
    before, after = experiments.compare_on_holdout(
        sets["baseline"], sets["current"], FAST_SETTINGS
    ).collect()
    n_baseline = len(usable(rows["baseline"]))
    n_current = len(usable(rows["current"]))
    assert before[:3] == ("baseline", n_baseline, n_current - round(0.3 * n_current))
    assert after[:3] == (
        "retrained",
        n_baseline + round(0.3 * n_current),
        n_current - round(0.3 * n_current),
    )
    assert (before.accuracy_gain, after.accuracy_gain) == (
        0,
        pytest.approx(after.accuracy - before.accuracy),
    )
    assert min(before.accuracy, after.accuracy) >= nearest_mean_accuracy(
        rows["baseline"], rows["current"]
    )


def test_injected_drift_reduces_accuracy(sets, rows, model):
    results = {
        row.scenario: row
        for row in experiments.stress_test_model(model, sets["clean"]).collect()
    }
    n = len(rows["clean"])
    n_copies = round(
        0.2 * sum(row["label"] in ("blur", "dark") for row in rows["clean"])
    )
    expected_counts = {
        "none": n,
        "covariates": n,
        "class_mix": n + n_copies,
        "outliers": n,
        "all": n + n_copies,
    }
    assert {name: row.n_rows for name, row in results.items()} == expected_counts
    assert results["none"][2:] == (*model.evaluate(sets["clean"]), 0)
    assert results["none"].accuracy >= nearest_mean_accuracy(
        rows["baseline"], rows["clean"]
    )
    assert results["all"].accuracy_loss == pytest.approx(
        results["none"].accuracy - results["all"].accuracy
    )
    assert results["all"].accuracy_loss > 0


def test_augmentation_is_evaluated_on_unaugmented_holdout(spark, sample_dir):
    eligible = brute_force.filter_eligible_rows(table(sample_dir, "image_features"))
    train_sizes = [
        int(len(class_rows) * 0.7)
        for class_rows in group_rows(eligible, "label").values()
    ]
    settings = Settings(key="image_id", forest=SMALL_FOREST)
    original, augmented = experiments.augmentation_benefit(
        load_raw_images(spark, sample_dir), settings
    ).collect()
    assert original[:3] == (
        "original",
        sum(train_sizes),
        len(eligible) - sum(train_sizes),
    )
    assert augmented[:3] == (
        "augmented",
        len(train_sizes) * max(train_sizes),
        len(eligible) - sum(train_sizes),
    )
    assert min(original.accuracy, augmented.accuracy) >= nearest_mean_accuracy(
        eligible, eligible
    )


def test_classifier_detects_multivariate_drift_with_unchanged_marginals(spark):
    def make_correlated_df(seed, slope):
        x = np.random.default_rng(seed).normal(size=1_500).tolist()
        return create_local_dataframe(
            spark,
            [(i, a, slope * a) for i, a in enumerate(x)],
            "id long, a double, b double",
        )

    tables = {
        "same": make_correlated_df(2, 1),
        "flipped": make_correlated_df(3, -1),
        "nothing": make_correlated_df(4, 1).limit(0),
    }
    result = experiments.classifier_drift_test(
        make_correlated_df(1, 1), tables, Settings(features=("a", "b"), key="id")
    )
    same, flipped, empty = result.collect()
    assert same == ("same", 2_100, 900, pytest.approx(0.5, abs=0.08))
    assert flipped.auc > 0.95
    assert empty == ("nothing", 1_050, 450, None)


def test_walk_forward_expands_training_set_when_drift_is_detected(
    spark, data_dir, tmp_path
):
    def get_week_start(row):
        return row["captured_at"] and row["captured_at"].date() - timedelta(
            row["captured_at"].weekday()
        )

    baseline = table(data_dir, "baseline_readings")
    current = table(data_dir, "current_readings")
    expected = []
    model_no = 1
    train_size = len(usable(baseline))
    for week, week_rows in sorted(group_rows(current, get_week_start).items()):
        retrain = brute_force.vote(baseline, week_rows)[4]
        expected.append((week, model_no, train_size, len(usable(week_rows)), retrain))
        model_no = model_no + retrain
        train_size = train_size + retrain * round(0.3 * len(usable(week_rows)))
    tables = load_reading_sets(spark, data_dir, "baseline", "current").values()
    result = experiments.walk_forward(*tables, f"{tmp_path}/model", FAST_SETTINGS)
    assert_rows(result.drop("accuracy"), expected)
    assert Classifier.load(spark, f"{tmp_path}/model").training_samples == train_size
    weeks = records(result)
    accuracy = np.average(
        [row["accuracy"] for row in weeks],
        weights=[row["evaluation_samples"] for row in weeks],
    )
    assert accuracy >= nearest_mean_accuracy(baseline, current)
