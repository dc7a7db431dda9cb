"""Conversion between array-based trees and MLlib random forest models, via MLlib's persistence format."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from driftwell.operators.counted_trees import Nodes
from driftwell.operators.descent import Descent
from driftwell.operators.voting import VotingTrees
from driftwell.session import create_local_dataframe, new_scratch_path

# Later Spark versions can still load models saved in this version's format.
MLLIB_FORMAT_VERSION = "4.1.0"

TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class ForestNodeColumns(NamedTuple):
    """A forest's nodes, ordered by tree and then depth first. A leaf has -1 for its children, feature and gain."""

    number: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    n_drawn: np.ndarray
    weighted: np.ndarray

    def voters(self, max_depth: int) -> VotingTrees:
        """Convert to :class:`VotingTrees` for scoring. No tree may be deeper than ``max_depth``."""
        row_idx = np.arange(len(self.number))
        totals = sum(self.weighted.T)[:, None]
        children = np.column_stack(
            [
                np.where(child < 0, row_idx, row_idx - self.number + child)
                for child in (self.low, self.high)
            ]
        )
        class_probs = np.divide(
            self.weighted, totals, out=np.zeros(self.weighted.shape), where=totals > 0
        )
        roots = np.flatnonzero(self.number == 0)
        feature = self.feature.clip(0).astype(int)
        return VotingTrees(
            tuple(Descent.of(roots, max_depth, feature, self.threshold, children)),
            class_probs,
        )


def _number_nodes(
    nodes: Nodes, roots: np.ndarray, predictions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes reachable from ``roots`` in depth-first order, every node's id in its tree, and a split mask.

    As in MLlib, sibling leaves with the same prediction are pruned into a single leaf.
    """
    is_parent = nodes.low != np.arange(len(nodes.low))
    levels = []
    frontier = roots
    subtree_sizes = np.ones(len(is_parent), int)
    node_ids = np.zeros(len(is_parent), int)
    while len(parents := frontier[is_parent[frontier]]):
        levels.append((parents, nodes.low[parents]))
        frontier = np.append(nodes.low[parents], nodes.low[parents] + 1)
    for parents, left in reversed(levels):
        n_descendants = subtree_sizes[left] + subtree_sizes[left + 1]
        subtree_sizes[parents] += n_descendants * (
            (n_descendants > 2) | (predictions[left] != predictions[left + 1])
        )
    retained = roots
    for parents, left in levels:
        node_ids[left], node_ids[left + 1] = (
            node_ids[parents] + 1,
            node_ids[parents] + 1 + subtree_sizes[left],
        )
        retained_left = left[subtree_sizes[parents] > 1]
        retained = np.concatenate([retained, retained_left, retained_left + 1])
    return (
        retained[np.lexsort((node_ids[retained], nodes.tree[retained]))],
        node_ids,
        subtree_sizes > 1,
    )


def build_node_columns(
    nodes: Nodes,
    roots: np.ndarray,
    thresholds: Sequence[np.ndarray],
    weights: np.ndarray,
) -> ForestNodeColumns:
    """Convert the trees with the given roots to MLlib's saved node layout."""
    retained, node_ids, split_mask = _number_nodes(
        nodes, roots, (nodes.counts * weights).argmax(axis=1)
    )
    is_split = split_mask[retained]
    threshold = np.zeros(len(retained))
    counts = nodes.counts[retained]
    left, right = (
        np.where(is_split, node_ids[nodes.low[retained] + side * is_split], -1)
        for side in (0, 1)
    )
    feature, gain = (
        np.where(is_split, column[retained], -1)
        for column in (nodes.feature, nodes.gain)
    )
    for feature_idx, split_points in enumerate(thresholds):
        threshold[feature == feature_idx] = split_points[
            nodes.cut[retained[feature == feature_idx]]
        ]
    return ForestNodeColumns(
        node_ids[retained],
        left,
        right,
        feature,
        threshold,
        gain,
        counts.sum(axis=1),
        counts * weights,
    )


def _build_node_table(grove: ForestNodeColumns) -> pa.Table:
    """Build an Arrow table of the forest's nodes that matches ``NODE_SCHEMA``."""

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32), values
        )

    weighted = grove.weighted
    is_split = grove.low >= 0
    totals = grove.weighted.sum(axis=1)
    node_data = to_struct_array(
        id=grove.number,
        prediction=weighted.argmax(axis=1).astype(float),
        impurity=1
        - np.divide(
            (weighted**2).sum(axis=1),
            totals**2,
            out=np.ones(len(totals)),
            where=totals > 0,
        ),
        impurityStats=to_list_array(np.full(*weighted.shape), weighted.ravel()),
        rawCount=grove.n_drawn.astype(int),
        gain=grove.gain,
        leftChild=grove.low,
        rightChild=grove.high,
        split=to_struct_array(
            featureIndex=grove.feature,
            leftCategoriesOrThreshold=to_list_array(
                is_split, grove.threshold[is_split]
            ),
            numCategories=np.full(len(is_split), -1),
        ),
    )
    return pa.table({"treeID": np.cumsum(grove.number == 0) - 1, "nodeData": node_data})


def as_grove(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    grove: ForestNodeColumns,
    n_features: int,
) -> RandomForestClassificationModel:
    """Build an MLlib random forest model from the given trees and the estimator's params."""
    impurity = {"impurity": estimator.getImpurity()}
    explicit_params = {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }
    tree_ids = range(estimator.getNumTrees())
    model_path = new_scratch_path(spark, "grove")

    def build_metadata(
        model_type: str, uid: str, params: dict[str, object], **sizes: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": uid,
            "timestamp": 0,
        }
        return json.dumps(
            header
            | {
                "sparkVersion": MLLIB_FORMAT_VERSION,
                "paramMap": params,
                "defaultParamMap": {},
            }
            | sizes
        )

    sizes = {
        "numFeatures": n_features,
        "numClasses": grove.weighted.shape[1],
        "numTrees": len(tree_ids),
    }
    forest_metadata = build_metadata(
        "RandomForest", estimator.uid, explicit_params | impurity, **sizes
    )
    tree_rows = [
        (
            tree_id,
            build_metadata("DecisionTree", f"{estimator.uid}_{tree_id}", impurity),
            1.0,
        )
        for tree_id in tree_ids
    ]
    create_local_dataframe(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{model_path}/metadata")
    create_local_dataframe(spark, tree_rows, TREE_SCHEMA).coalesce(1).write.parquet(
        f"{model_path}/treesMetadata"
    )
    spark.createDataFrame(_build_node_table(grove), NODE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_path}/data")
    return RandomForestClassificationModel.load(model_path)


def as_voters(
    spark: SparkSession, grove: RandomForestClassificationModel
) -> VotingTrees:
    """Convert an MLlib random forest model to array-based trees."""
    model_path = new_scratch_path(spark, "grove")
    grove.save(model_path)
    nodes_df = (
        spark.read.schema(NODE_SCHEMA)
        .parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
    )
    split_exprs = (
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        "gain",
    )
    nodes = nodes_df.selectExpr(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        *split_exprs,
        "rawCount",
        "impurityStats",
    ).toArrow()
    _, *scalar_cols, stats = nodes.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).columns
    weighted = stats.combine_chunks().flatten().to_numpy().reshape(len(stats), -1)
    return ForestNodeColumns(
        *(column.to_numpy() for column in scalar_cols), weighted
    ).voters(grove.getMaxDepth())
