"""Tests for batch decision tree traversal, using synthetic trees and rows."""

import numpy as np
import pytest

from driftwell.operators.descent import SET_LEVELS, Descent


@pytest.mark.parametrize("n_rows", [0, 1, 203])
@pytest.mark.parametrize("depth", [0, 3, SET_LEVELS, SET_LEVELS + 3])
def test_batch_traversal_matches_row_by_row_traversal(depth, n_rows):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_leaf = (nodes >= len(nodes) // 2) | (nodes % 11 == 5)
    children = np.where(is_leaf[:, None], nodes[:, None], 2 * nodes[:, None] + [1, 2])
    feature = rng.integers(0, 3, len(nodes))
    threshold = rng.integers(0, 9, len(nodes)) / 2
    columns = rng.choice([0, 1, 2, 3, 4, np.nan, np.inf], (3, n_rows))
    roots = nodes[[0, -1]]

    def find_leaf(node, row):
        while not is_leaf[node]:
            node = children[node, int(row[feature[node]] > threshold[node])]
        return node

    actual = Descent.of(roots, depth, feature, threshold, children).ends(columns)
    assert [leaves.tolist() for leaves in actual] == [
        [find_leaf(root, row) for row in columns.T] for root in roots
    ]
