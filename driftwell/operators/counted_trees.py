"""Histogram-based random forest training for large tables, which avoids routing every row through every tree.

1. Trees see only binned features, so rows are aggregated into *cells*, one per combination of bins and class. There
   are never more cells than rows, and the number of cells grows sublinearly with the row count.
2. Bootstrapping samples each row Poisson(1) times, so a cell of n rows is sampled Poisson(n) times.
3. All trees grow one level per job. Each task builds histograms of its cells by node, feature, bin and class. These
   are shuffled by tree and summed, and only the best split of each node is collected.

Random draws are hashes of the cell and counts are integers, so the trees do not depend on partitioning.
"""

import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, lit

from driftwell.functions.draws import MANTISSA_BITS, HashRandom
from driftwell.operators.descent import Descent
from driftwell.operators.ordering import SLICE, with_slices
from driftwell.session import materialize, register_module_by_value, get_slice_count

register_module_by_value(__name__)

MIN_CELLS_PER_TASK = 20_000
CELLS_PER_STEP = 512

# Maximum size of a dense count array. Deep trees and high-cardinality labels are processed in chunks of this size.
MAX_DENSE_COUNTS = 1 << 21

# Smaller gains are treated as floating-point error.
MIN_GAIN = 1e-13

_NO_CUT = np.iinfo(np.int32).max
_SPLIT_SCHEMA = "node long, feature long, cut long, gain double, below array<double>, total array<double>"


class Nodes(NamedTuple):
    """The nodes of all trees in level order. ``counts`` holds the bootstrapped row count per class.

    Node ``i`` routes bins of ``feature[i]`` up to ``cut[i]`` to its left child ``low[i]``, and the rest to
    ``low[i] + 1``. A leaf points to itself.
    """

    tree: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    gain: np.ndarray
    counts: np.ndarray

    @classmethod
    def leaves(cls, first_id: int, tree: np.ndarray, counts: np.ndarray) -> "Nodes":
        """Create leaf nodes with consecutive IDs starting at ``first_id``."""
        n = len(tree)
        return cls(
            tree,
            np.zeros(n, int),
            np.full(n, _NO_CUT, np.int32),
            first_id + np.arange(n),
            np.zeros(n),
            counts,
        )

    def descent(self, trees: np.ndarray, depth: int) -> Descent:
        """Build the traversal tables for the given trees at their current depth."""
        children = np.column_stack([self.low, self.low + (self.cut != _NO_CUT)])
        return Descent.of(trees, depth, self.feature, self.cut, children)


def quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return midpoints between adjacent values that define at most ``bins`` bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) == 1:
        return distinct
    midpoints = np.minimum(
        distinct[:-1] / 2 + distinct[1:] / 2, np.nextafter(distinct[1:], -math.inf)
    )
    if len(distinct) <= bins:
        return midpoints
    cdf = np.cumsum(np.bincount(inverse, weights))[:-1] / weights.sum()
    return np.unique(
        midpoints[np.searchsorted((cdf[:-1] + cdf[1:]) / 2, np.arange(1, bins) / bins)]
    )


def bin_starts(thresholds: np.ndarray) -> list[float]:
    """Return the lower bound of each bin after the first. A value equal to a threshold falls in the lower bin."""
    return np.unique(np.nextafter(thresholds, sys.float_info.max)).tolist()


def count_cells(
    df: DataFrame,
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
    by: Sequence[str] = ("_code",),
) -> DataFrame:
    """Replace features with bin indices and count ``_rows`` per bin combination and group (the class by default)."""
    for name, edges in zip(features, thresholds):
        df = (
            with_slices(df, col(name).cast("double"), bin_starts(edges))
            .withColumn(name, col(SLICE))
            .drop(SLICE)
        )
    return df.groupBy(*features, *by).agg(count("*").alias("_rows"))


def _uniform(state: np.ndarray) -> np.ndarray:
    """Generate uniform values in [0, 1) with the SplitMix64 output function (Steele et al., 2014)."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) >> (64 - MANTISSA_BITS)) * 2.0**-MANTISSA_BITS


def bootstrap(seeds: np.ndarray, sizes: np.ndarray, trees: int) -> np.ndarray:
    """Sample Poisson bootstrap counts per tree and cell. Cells need random 64-bit ``seeds`` and ascending ``sizes``."""

    def tail_width(mean: int) -> int:
        return 10 * math.isqrt(mean) + 20

    max_size = int(sizes[-1])
    counts = np.empty(
        (trees, len(sizes)), np.min_scalar_type(max_size + tail_width(max_size))
    )
    strides = np.arange(trees, dtype=np.uint64)[:, None] * 0x9E3779B97F4A7C15
    means, starts = np.unique(sizes, return_index=True)
    for mean, start, end in zip(means.tolist(), starts, [*starts[1:], len(sizes)]):
        outcomes = np.arange(max(mean - tail_width(mean), 0), mean + tail_width(mean))
        log_weights = np.cumsum(np.log(mean / np.maximum(outcomes, 1)))
        cdf = np.cumsum(np.exp(log_weights - log_weights.max()))
        cdf /= cdf[-1]
        for chunk_start in range(start, end, CELLS_PER_STEP):
            chunk = slice(chunk_start, min(chunk_start + CELLS_PER_STEP, end))
            counts[:, chunk] = outcomes[
                cdf.searchsorted(
                    _uniform(seeds[chunk].view(np.uint64) + strides), "right"
                )
            ]
    return counts


def _pack_block(
    trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's cells and bootstrap counts as one binary value, so Spark skips per-element conversion."""
    if batches := [batch for batch in batches if batch.num_rows]:
        *bins, labels, sizes, seeds = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (np.concatenate(bins), labels, bootstrap(seeds, sizes, trees))
                    )
                ]
            }
        )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Keys that sum to zero may be omitted."""
    if keys.max() < MAX_DENSE_COUNTS:
        sums = np.bincount(keys, counts)
        unique_keys = np.flatnonzero(sums > 0)
        return unique_keys, sums[unique_keys]
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


@dataclass(frozen=True)
class _TreeLevel:
    """Split search for the frontier (last-level) nodes. A histogram key encodes a node, feature, bin and class.

    ``shared`` broadcasts the :class:`Descent` of the trees with frontier nodes as a plain tuple, each tree's first
    frontier node ID, and each frontier node's candidate features.
    """

    shared: Broadcast
    depth: int
    bins: int
    weights: np.ndarray

    def splits(self, blocks: DataFrame, tasks: int) -> DataFrame:
        """Find the best split for every frontier node."""
        histograms = blocks.mapInArrow(
            self._count, "tree int, counts binary"
        ).repartitionById(tasks, "tree")
        return histograms.groupBy("tree").applyInArrow(
            lambda group: self._best_splits(group), _SPLIT_SCHEMA
        )

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partial histogram of the frontier nodes for each block and tree."""
        descent, offsets, candidates = self.shared.value
        n_classes = len(self.weights)
        stride = self.bins * n_classes
        for block in (block for batch in batches for block in batch["block"]):
            bins, labels, bootstrap_counts = pickle.loads(block.as_buffer())
            bins = bins.reshape(-1, len(labels))
            cell_indices = np.arange(len(labels))
            bin_and_class = (
                (bins * n_classes + labels).ravel().astype(np.min_scalar_type(-stride))
            )
            for tree, nodes in zip(
                np.flatnonzero(np.diff(offsets)), Descent(*descent).ends(bins)
            ):
                # Number frontier nodes from 1. Counting the other cells under 0 is cheaper than filtering them out.
                nodes -= offsets[tree] - 1
                nodes.clip(0, len(candidates), out=nodes)
                subsets = np.pad(
                    candidates[
                        offsets[tree] - offsets[0] : offsets[tree + 1] - offsets[0]
                    ],
                    [(1, 0), (0, 0)],
                )
                node_keys, cell_counts, parts = (
                    nodes * stride,
                    bootstrap_counts[tree].astype(float),
                    [],
                )
                for i, features in enumerate(subsets.T):
                    indices = (features * len(labels)).take(nodes)
                    indices += cell_indices
                    keys, sums = _sum_by_key(
                        np.add(node_keys, bin_and_class.take(indices), out=indices),
                        cell_counts,
                    )
                    mask = (keys >= stride) & (sums > 0)
                    node, bin_class_key = np.divmod(keys[mask] - stride, stride)
                    parts.append(
                        (
                            (node * subsets.shape[1] + i) * stride + bin_class_key,
                            sums[mask],
                        )
                    )
                histogram = [np.concatenate(part) for part in zip(*parts)]
                if len(histogram[0]):
                    downcast = [
                        part.astype(np.min_scalar_type(int(part.max())))
                        for part in histogram
                    ]
                    yield pa.record_batch(
                        {
                            "tree": pa.array([tree], pa.int32()),
                            "counts": [pickle.dumps(downcast)],
                        }
                    )

    def _best_splits(self, histograms: pa.Table) -> pa.Table:
        """Return the best split by Gini gain for each frontier node of one tree, with left and total class counts."""
        *_, offsets, candidates = self.shared.value
        keys, counts = zip(
            *(pickle.loads(part.as_buffer()) for part in histograms["counts"])
        )
        keys, counts = _sum_by_key(
            np.concatenate(keys).astype(int), np.concatenate(counts)
        )
        shape = (candidates.shape[1], self.bins, len(self.weights))
        stride = math.prod(shape)
        first_node = offsets[histograms["tree"][0].as_py()]
        splits = []
        n_nodes = keys[-1] // stride + 1
        chunk_size = max(1, MAX_DENSE_COUNTS // stride)
        for start in range(0, n_nodes, chunk_size):
            n = min(chunk_size, n_nodes - start)
            chunk = slice(*keys.searchsorted([start * stride, (start + n) * stride]))
            left = (
                np.bincount(keys[chunk] - start * stride, counts[chunk], n * stride)
                .reshape(n, *shape)
                .cumsum(axis=2)
            )
            left = left.reshape(n, -1, len(self.weights))
            total = left[:, -1:]
            gains = (
                self._purity(left) + self._purity(total - left) - self._purity(total)
            ) / self._weight(total)
            node_idx = np.arange(n)
            best = gains.argmax(axis=1)
            nodes = first_node + start + node_idx
            split = {
                "node": nodes,
                "feature": candidates[nodes - offsets[0], best // self.bins],
                "cut": best % self.bins,
            }
            stats = {
                "gain": gains[node_idx, best],
                "below": list(left[node_idx, best]),
                "total": list(total[:, 0]),
            }
            splits.append(pa.table(split | stats))
        return pa.concat_tables(splits)

    def _weight(self, counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.einsum("nbc,c->nb", counts, self.weights), sys.float_info.min
        )

    def _purity(self, counts: np.ndarray) -> np.ndarray:
        """Return the total row weight multiplied by (1 - Gini impurity)."""
        return np.einsum("nbc,c->nb", counts**2, self.weights**2) / self._weight(counts)


def _apply_splits(nodes: Nodes, splits: pa.Table) -> Nodes:
    """Apply the splits whose gain exceeds ``MIN_GAIN`` and append the child nodes."""
    splits, n_classes = splits.sort_by("node"), nodes.counts.shape[1]
    node, feature, cut, gain = (column.to_numpy() for column in splits.columns[:4])
    left, total = (
        sums.combine_chunks().flatten().to_numpy().reshape(-1, n_classes)
        for sums in splits.columns[4:]
    )
    nodes.counts[node] = total
    has_gain = gain > MIN_GAIN
    first_id = len(nodes.tree)
    parents = node[has_gain]
    nodes.feature[parents], nodes.cut[parents], nodes.gain[parents] = (
        feature[has_gain],
        cut[has_gain],
        gain[has_gain],
    )
    nodes.low[parents] = first_id + 2 * np.arange(len(parents))
    counts = np.stack([left, total - left], axis=1)[has_gain].reshape(-1, n_classes)
    return Nodes(
        *map(
            np.concatenate,
            zip(nodes, Nodes.leaves(first_id, nodes.tree[parents].repeat(2), counts)),
        )
    )


def tasks_for_cells(spark: SparkSession, n_cells: int) -> int:
    """Choose a task count with at most one slice per task, in full waves because each level waits for its last task."""
    cores = spark.sparkContext.defaultParallelism
    tasks = max(
        get_slice_count(spark, n_cells),
        min(cores, math.ceil(n_cells / MIN_CELLS_PER_TASK)),
    )
    return tasks if tasks <= cores else cores * math.ceil(tasks / cores)


def grow_trees(
    cells: DataFrame,
    weights: np.ndarray,
    trees: int,
    max_depth: int,
    n_tried: int,
    bins: int,
    seed: int,
) -> Nodes:
    """Train bootstrapped, class-weighted trees on :func:`count_cells` output, with ``n_tried`` features per node."""
    spark = cells.sparkSession
    features = cells.columns[:-2]
    cells = materialize(cells)
    tasks = tasks_for_cells(spark, cells.count())
    # Co-locate nearby cells: they reach few distinct nodes, so each task has fewer counts to shuffle.
    coarse_bins = [
        floor(col(name) * n_buckets / bins) for n_buckets in (2, 4) for name in features
    ]
    partitioned_df = cells.repartitionByRange(
        tasks, *coarse_bins, *features, "_code"
    ).sortWithinPartitions("_rows")
    seeded_df = partitioned_df.withColumn(
        "_lot", HashRandom([*features, "_code"], seed).bits("bootstrap")
    )
    blocks = seeded_df.mapInArrow(partial(_pack_block, trees), "block binary").persist()

    rng = np.random.default_rng(seed % 2**64)
    nodes = Nodes.leaves(0, np.arange(trees), np.zeros((trees, len(weights))))
    frontier_start = 0
    try:
        for depth in range(max(max_depth, 1)):
            tree_ids = nodes.tree[frontier_start:]
            if not len(tree_ids):
                break
            candidates = rng.random((len(tree_ids), len(features))).argsort(axis=1)[
                :, :n_tried
            ]
            offsets = frontier_start + tree_ids.searchsorted(np.arange(trees + 1))
            level_bc = spark.sparkContext.broadcast(
                (tuple(nodes.descent(np.unique(tree_ids), depth)), offsets, candidates)
            )
            splits = _TreeLevel(level_bc, depth, bins, weights).splits(
                blocks, min(tasks, trees)
            )
            if not max_depth:
                splits = splits.withColumn("gain", lit(0.0))
            nodes, frontier_start = _apply_splits(nodes, splits.toArrow()), len(
                nodes.tree
            )
            level_bc.destroy()
    finally:
        blocks.unpersist()
    return nodes
