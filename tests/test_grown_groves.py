"""Tests for scoring with trained trees and exporting them to MLlib. All rows and trees are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from driftwell.operators import counted_trees, grove_files
from driftwell.operators.classifier import Classifier, Forest
from driftwell.session import ROWS_PER_SLICE, rows_per_slice
from tests.helpers import records, settings


@pytest.mark.parametrize("max_depth", [0, 4])
def test_in_memory_trees_match_mllib_predictions_without_saving(
    spark, monkeypatch, max_depth
):
    df = spark.range(600).selectExpr(
        "id / 7 AS x", "double(id % 5) AS y", "pmod(hash(id), 2 + id % 2) AS kind"
    )
    with settings(spark, {ROWS_PER_SLICE: 500}):
        model = Classifier.train(
            df, Forest(trees=53, max_depth=max_depth), ["x", "y"], "kind"
        )
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassificationModel,
            "save",
            lambda *_: pytest.fail("Saved only to be read back"),
        )
        predictions = records(model.score(df).orderBy("x"))
    assert predictions == records(replace(model, grown=None).score(df).orderBy("x"))


def test_merges_leaves_with_same_prediction_and_numbers_nodes_depth_first():
    counts = np.array([[9, 6], [4, 5], [5, 1], [4, 0], [0, 5], [3, 0], [2, 1]], float)
    nodes = counted_trees.Nodes.leaves(0, np.zeros(7, int), counts)
    nodes.low[:3], nodes.cut[:3] = [1, 3, 5], [1, 0, 2]
    node_columns = grove_files.build_node_columns(
        nodes, np.array([0]), [np.array([0.5, 1.5, 2.5])], np.ones(2)
    )
    assert np.column_stack(node_columns[:5]).tolist() == [
        [0, 1, 4, 0, 1.5],
        [1, 2, 3, 0, 0.5],
        [2, -1, -1, -1, 0],
        [3, -1, -1, -1, 0],
        [4, -1, -1, -1, 0],
    ]
    assert node_columns.weighted.tolist() == counts[[0, 1, 3, 4, 2]].tolist()


def test_task_count_above_parallelism_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        counted_trees.tasks_for_cells(spark, cores * rows_per_slice(spark) + 1)
        == 2 * cores
    )
    assert counted_trees.tasks_for_cells(spark, 10) == 1
