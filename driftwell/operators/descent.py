"""Vectorized decision tree traversal using row bitsets, so that a node splits many rows in one instruction."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from driftwell.session import register_module_by_value

register_module_by_value(__name__)

# Each level can double the number of bitsets. Beyond this depth, it is cheaper to look up each row's next node.
SET_LEVELS = 10


def _build_routing_tables(
    root: int, depth: int, test_ids: np.ndarray, children: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the positions and test IDs of each level's internal nodes, and a lookup from path bits to end node."""
    levels = []
    nodes = np.array([root])
    node_by_path = np.array([root])
    for _ in range(depth):
        split_indices = np.flatnonzero(children[nodes, 0] != nodes)
        levels.append((split_indices, test_ids[nodes[split_indices]]))
        nodes = children[nodes[split_indices]].T.ravel()
        node_by_path = children[node_by_path].ravel()
    return levels, node_by_path


class Descent(NamedTuple):
    """Traversal tables for a set of trees. Node ``i`` splits on ``tests[test[i]]``, a (feature, threshold) pair."""

    routes: list[tuple[list, np.ndarray]]
    depth: int
    tests: list[tuple[int, float]]
    test: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls,
        roots: np.ndarray,
        depth: int,
        feature: np.ndarray,
        threshold: np.ndarray,
        children: np.ndarray,
    ) -> "Descent":
        """Build the tables. Node ``i`` routes values of ``feature[i]`` up to ``threshold[i]`` to ``children[i, 0]``.

        Both children of a leaf point to the leaf itself.
        """
        edges, edge_idx = np.unique(threshold, return_inverse=True)
        test_keys, test_ids = np.unique(
            feature * len(edges) + edge_idx, return_inverse=True
        )
        tests = list(
            zip(
                (test_keys // len(edges)).tolist(),
                edges[test_keys % len(edges)].tolist(),
            )
        )
        routes = [
            _build_routing_tables(root, min(depth, SET_LEVELS), test_ids, children)
            for root in roots
        ]
        return cls(routes, depth, tests, test_ids, children)

    def ends(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each row's end node, one array per tree. ``columns`` holds one array per feature."""
        row_idx = np.arange(len(columns[0]))
        right_masks = np.array(
            [
                np.packbits(columns[feature] > threshold)
                for feature, threshold in self.tests
            ]
        )
        mask_words = np.pad(right_masks, [(0, 0), (0, -right_masks.shape[1] % 8)]).view(
            np.uint64
        )
        parent_bitsets, bitsets = np.empty(
            (2, 2 ** min(self.depth, SET_LEVELS), mask_words.shape[1]), np.uint64
        )
        for levels, node_by_path in self.routes:
            bitsets[0], path_bits = ~np.uint64(0), np.zeros(len(row_idx), np.uint16)
            for split_indices, test_ids in levels:
                parent_bitsets, bitsets = bitsets, parent_bitsets
                left = parent_bitsets.take(
                    split_indices, axis=0, out=bitsets[: len(test_ids)], mode="clip"
                )
                right = mask_words.take(
                    test_ids,
                    axis=0,
                    out=bitsets[len(test_ids) : 2 * len(test_ids)],
                    mode="clip",
                )
                right &= left
                left ^= right
                path_bits += path_bits
                path_bits += np.unpackbits(
                    np.bitwise_or.reduce(right).view(np.uint8), count=len(row_idx)
                )
            nodes = node_by_path.take(path_bits)
            for _ in range(self.depth - len(levels)):
                nodes = self.children[
                    nodes,
                    (right_masks[self.test.take(nodes), row_idx >> 3] >> (~row_idx & 7))
                    & 1,
                ]
            yield nodes
