"""A median-split k-d tree (Bentley, 1975), used to partition classes into cells and to search within a cell."""

from typing import NamedTuple

import numpy as np

from driftwell.session import register_module_by_value

register_module_by_value(__name__)

LEAF_SIZE = 32
QUERY_BATCH_SIZE = 2_048


def squared_norm(offsets: np.ndarray) -> np.ndarray:
    """Sum the squares over the last axis, in feature order so that floating-point ties are reproducible."""
    return sum(offsets[..., axis] ** 2 for axis in range(offsets.shape[-1]))


class SplitTree(NamedTuple):
    """A k-d tree. Node ``i`` routes values below ``cut[i]`` on ``axis[i]`` to ``low[i]``, and others to ``low[i] + 1``.

    A leaf has ``low[i] == 0``.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> "SplitTree":
        """Split at the median of the widest axis until each leaf fits ``leaf_size`` or has only identical points."""
        nodes, queue = [], [points]
        for node, node_points in enumerate(queue):
            queue[node] = None
            spread = (
                np.ptp(node_points, axis=0)
                if len(node_points) > leaf_size
                else np.zeros(1)
            )
            if not spread.any():
                nodes.append((0, 0.0, 0))
                continue
            axis = spread.argmax()
            values = np.sort(node_points[:, axis])
            split_positions = np.flatnonzero(values[1:] > values[:-1]) + 1
            threshold = values[
                split_positions[np.abs(split_positions - len(values) / 2).argmin()]
            ]
            nodes.append((axis, threshold, len(queue)))
            is_left = node_points[:, axis] < threshold
            queue += [node_points[is_left], node_points[~is_left]]
        return cls(*map(np.array, zip(*nodes)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active := np.flatnonzero(self.low[nodes])).size:
            current = nodes[active]
            nodes[active] = self.low[current] + (
                points[active, self.axis[current]] >= self.cut[current]
            )
        return nodes

    def leaves_within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, leaf) index pairs where the leaf's bounding box intersects the point's search radius."""
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        box_offsets = np.zeros(points.shape)
        pairs = []
        while point_idx.size:
            is_leaf = self.low[nodes] == 0
            pairs.append(np.stack([point_idx[is_leaf], nodes[is_leaf]]))
            point_idx = point_idx[~is_leaf]
            nodes = nodes[~is_leaf]
            box_offsets = box_offsets[~is_leaf]
            offset = points[point_idx, self.axis[nodes]] - self.cut[nodes]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[nodes]] = offset
            crosses_split = squared_norm(far_offsets) <= sq_radius[point_idx]
            near = self.low[nodes] + (offset >= 0)
            far = self.low[nodes] + (offset < 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            nodes = np.concatenate([near, far[crosses_split]])
            box_offsets = np.concatenate([box_offsets, far_offsets[crosses_split]])
        point_idx, leaves = np.concatenate(pairs, axis=1)
        return point_idx, leaves


def nearest(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    sq_radius: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within squared distance ``sq_radius``, breaking ties by lowest id.

    Returns the query indices, point indices and squared distances, sorted nearest first for each query.
    """
    tree = SplitTree.grow(points, LEAF_SIZE)
    leaves = tree.leaf_of(points)
    leaf_order = np.argsort(leaves, kind="stable")
    leaf_sizes = np.bincount(leaves, minlength=len(tree.low))
    leaf_starts = np.cumsum(leaf_sizes) - leaf_sizes
    width = min(max(leaf_sizes.max(), k), len(points))
    sorted_points = points[leaf_order]
    id_rank = np.argsort(np.argsort(ids))[leaf_order]
    results = []
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        bound = sq_radius[start : start + QUERY_BATCH_SIZE]
        if width >= k:
            # Any k points give an upper bound on the k-th nearest distance; the query's own leaf gives a tight one.
            nearby = np.minimum(leaf_starts[tree.leaf_of(batch)], len(points) - width)[
                :, None
            ] + np.arange(width)
            sq_distances = squared_norm(sorted_points[nearby] - batch[:, None])
            bound = np.minimum(bound, np.partition(sq_distances, k - 1)[:, k - 1])
        query_idx, leaf_idx = tree.leaves_within(batch, bound)
        pair_idx, leaf_offset = np.nonzero(
            np.arange(width) < leaf_sizes[leaf_idx][:, None]
        )
        query_idx = query_idx[pair_idx]
        candidates = leaf_starts[leaf_idx][pair_idx] + leaf_offset
        sq_distances = squared_norm(sorted_points[candidates] - batch[query_idx])
        in_range = np.flatnonzero(sq_distances <= bound[query_idx])
        in_range = in_range[
            np.lexsort(
                (
                    id_rank[candidates[in_range]],
                    sq_distances[in_range],
                    query_idx[in_range],
                )
            )
        ]
        top_k = in_range[
            np.arange(len(in_range))
            - np.searchsorted(query_idx[in_range], query_idx[in_range])
            < k
        ]
        results.append(
            (
                query_idx[top_k] + start,
                leaf_order[candidates[top_k]],
                sq_distances[top_k],
            )
        )
    all_query_idx, all_point_idx, all_sq_distances = map(np.concatenate, zip(*results))
    return all_query_idx, all_point_idx, all_sq_distances
