"""Tests for random forest training on tables larger than one slice and for batch scoring, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vectors

from driftwell.operators import counted_trees
from driftwell.operators.classifier import Classifier, Forest
from driftwell.operators.descent import Descent
from driftwell.operators.grove_files import as_voters
from driftwell.plans.stress import build_stress_set
from driftwell.plans.workspace import Workspace
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from driftwell.sources.csv_tables import write_readings
from tests.helpers import READINGS_SCHEMA, get_executed_plan, settings

FOREST = Forest(trees=6, max_depth=3)


@pytest.fixture(scope="module")
def points(spark):
    features_df = spark.range(3_000).selectExpr(
        "pmod(hash(id), 1000) / 1000 AS x", "double(id % 7) AS y"
    )
    return features_df.selectExpr(
        "*",
        "CASE WHEN x < 0.1 THEN 'rare' WHEN y < 3 THEN 'low' ELSE 'high' END AS kind",
    )


def train_classifier(df, rows_per_slice):
    with settings(df.sparkSession, {ROWS_PER_SLICE: rows_per_slice}):
        return Classifier.train(df, FOREST, ["x", "y"], "kind")


def test_large_table_training_uses_counts_and_is_independent_of_partitioning(
    points, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("Fitted row by row")
    )
    models = [
        train_classifier(points, 2_000),
        train_classifier(points.repartition(3, "y"), 150),
    ]
    assert (
        len({model.groves[0].toDebugString.split("\n", 1)[1] for model in models}) == 1
    )
    assert (
        models[0].training_samples == 3_000
        and models[0].evaluate(points, "kind").accuracy > 0.98
    )


def test_batch_scoring_matches_mllib_row_scoring(points, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("Scored row by row"),
    )
    model = train_classifier(points, 2_000)
    for row in model.score(points.limit(50)).collect():
        assert row.probabilities == list(
            model.groves[0].predictProbability(Vectors.dense(row.x, row.y))
        )


def test_deep_trees_match_mllib_and_deduplicate_split_conditions(spark, points):
    noisy_df = points.selectExpr("x", "y", "string(pmod(hash(x, y), 3)) AS kind")
    (sub_forest,) = Classifier.train(
        noisy_df, Forest(trees=2, max_depth=13), ["x", "y"], "kind"
    ).groves
    scorer = as_voters(spark, sub_forest)
    rows = np.array(noisy_df.select("x", "y").head(60))
    assert scorer.votes(rows.T).tolist() == [
        list(sub_forest.predictRaw(Vectors.dense(row))) for row in rows
    ]
    assert (
        len(Descent(*scorer.descent).tests)
        <= 2 * FOREST.bins
        < sub_forest.totalNumNodes
    )


@pytest.mark.parametrize("size", [1, 7, 240, 10**7])
def test_bootstrap_counts_follow_poisson_distribution(size):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    counts = counted_trees.bootstrap(hashes, np.full(len(hashes), size), 50)
    assert counts.mean() == pytest.approx(
        size, abs=0.02 * size**0.5
    ) and counts.var() == pytest.approx(size, rel=0.03)
    assert (counts == 0).mean() == pytest.approx(np.exp(-size), abs=0.005)
    assert abs(np.corrcoef(counts[:2])[0, 1]) < 0.1


@pytest.mark.parametrize("dense_counts", [50, counted_trees.MAX_DENSE_COUNTS])
def test_every_split_maximizes_gini_gain(spark, monkeypatch, dense_counts):
    monkeypatch.setattr(counted_trees, "MAX_DENSE_COUNTS", dense_counts)
    monkeypatch.setattr(
        counted_trees,
        "bootstrap",
        lambda hashes, sizes, trees: np.tile(sizes, (trees, 1)),
    )
    rng = np.random.default_rng(1)
    weights = np.array([1.0, 2.5, 0.7])
    histogram = np.array(
        [
            (a, b, label, rng.integers(1, 99))
            for a, b, label in np.ndindex(6, 6, 3)
            if a or not label
        ]
    )
    with settings(spark, {ROWS_PER_SLICE: 40}):
        df = create_local_dataframe(
            spark, histogram.tolist(), "a int, b int, _code int, _rows long"
        )
        nodes = counted_trees.grow_trees(
            df, weights, trees=2, max_depth=3, n_tried=2, bins=6, seed=0
        )

    def impurity(subset):
        weighted_counts = np.bincount(subset[:, 2], subset[:, 3], 3) * weights
        return (
            weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()
            if len(subset)
            else 0.0
        )

    queue = [(0, histogram, 0), (1, histogram, 0)]
    for node, subset, depth in queue:
        assert (
            nodes.counts[node].tolist()
            == np.bincount(subset[:, 2], subset[:, 3], 3).tolist()
        )
        if nodes.low[node] == node:
            assert depth == 3 or impurity(subset) == pytest.approx(0)
            continue
        splits = {
            (f, threshold): (
                subset[subset[:, f] <= threshold],
                subset[subset[:, f] > threshold],
            )
            for f, threshold in np.ndindex(2, 6)
        }
        gains = {
            split: impurity(subset) - sum(map(impurity, children))
            for split, children in splits.items()
        }
        chosen_split = (nodes.feature[node], nodes.cut[node])
        assert gains[chosen_split] == pytest.approx(max(gains.values()))
        assert gains[chosen_split] == pytest.approx(
            nodes.gain[node] * (nodes.counts[node] @ weights)
        )
        queue += [
            (nodes.low[node] + offset, child, depth + 1)
            for offset, child in enumerate(splits[chosen_split])
        ]


def test_stress_set_is_materialized_once(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    rows = [(i, 1.0 + i, 2.0, 3.0, 4.0, "blur") for i in range(20)]
    write_readings(
        create_local_dataframe(spark, rows, READINGS_SCHEMA), workspace.clean_csv
    )
    assert "xxhash64" not in get_executed_plan(build_stress_set(spark, workspace))
