import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwell.operators import neighbours
from driftwell.operators.kdtree import nearest
from driftwell.operators.neighbours import APPROXIMATE, class_neighbours
from driftwell.queries import resampling
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from tests import brute_force, helpers
from tests.helpers import READINGS_SCHEMA, assert_rows, group_rows, records, table


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10_000),
    st.integers(1, 300),
    st.integers(1, 5),
    st.sampled_from([0, 1, 8]),
)
def test_nearest_matches_brute_force(seed, size, k, decimals):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.lognormal(0, [0.5, 1, 3], (count, 3)).round(decimals)
        for count in (size, 20)
    )
    ids = rng.permutation(size)
    max_sq_dists = rng.choice([math.inf, 4.0, 0.0], len(queries))
    expected = []
    for query_idx, query in enumerate(queries):
        top_k = sorted(zip(((points - query) ** 2).sum(axis=1), ids))[:k]
        expected += [
            (query_idx, key, sq_dist)
            for sq_dist, key in top_k
            if sq_dist <= max_sq_dists[query_idx]
        ]
    query_indices, point_indices, sq_dist = nearest(
        points, ids, queries, max_sq_dists, k
    )
    assert list(zip(query_indices, ids[point_indices], sq_dist)) == expected


@pytest.fixture(scope="module")
def awkward_points(spark):
    """Edge cases: a lattice with tied distances, many duplicates, differences that underflow, outliers and a tiny class."""
    rng = np.random.default_rng(2)
    points = [
        (*point, "lattice")
        for point in rng.integers(0, 4, (300, 4)).astype(float).tolist()
    ]
    points += [(0.0, -0.0, rng.choice([0.0, 1e-200]), 0.0, "tails") for _ in range(400)]
    points += [
        (*point, "tails")
        for point in rng.lognormal(0, [0.3, 0.3, 4, 2], (500, 4)).tolist()
    ]
    points += [(float(i), 0.0, 1e6 * i, 0.0, "tiny") for i in range(4)]
    return create_local_dataframe(
        spark,
        [(int(key), *p) for key, p in zip(rng.permutation(len(points)), points)],
        READINGS_SCHEMA,
    )


@pytest.mark.parametrize("rows_per_slice", [250_000, 400, 16])
def test_exact_neighbours_do_not_depend_on_the_cells(
    spark, awkward_points, rows_per_slice
):
    exact_knn = brute_force.neighbours(records(awkward_points), "reading_id", 3)
    expected = [
        (key, rank + 1, neighbour_id, dist)
        for key, top_k in exact_knn.items()
        for rank, (dist, neighbour_id) in enumerate(top_k)
    ]
    with helpers.settings(spark, {ROWS_PER_SLICE: rows_per_slice}):
        assert_rows(
            class_neighbours(awkward_points, "reading_id", 3).drop("label"), expected
        )


def assert_within_tolerance(actual, rows, key):
    exact_knn = brute_force.neighbours(rows, key, 3)
    rows_by_id = {row[key]: row for row in rows}
    ranks = sorted((row[key], row["neighbour_rank"]) for row in actual)
    assert ranks == [
        (query_id, rank) for query_id in sorted(exact_knn) for rank in (1, 2, 3)
    ]
    assert len(
        {
            (row[key], row["neighbour_id"])
            for row in actual
            if row[key] != row["neighbour_id"]
        }
    ) == len(actual)
    for label, pairs in group_rows(actual, "label").items():
        for row in pairs:
            endpoints = [rows_by_id[row[key]], rows_by_id[row["neighbour_id"]]]
            assert endpoints[1]["label"] == label
            assert row["distance"] == pytest.approx(
                math.dist(*brute_force.feature_matrix(endpoints))
            )
        within_tolerance = [
            row["distance"] <= 1.1 * exact_knn[row[key]][row["neighbour_rank"] - 1][0]
            for row in pairs
        ]
        assert np.mean(within_tolerance) >= 0.9


def test_approximate_neighbours_meet_tolerance_regardless_of_partitioning_and_slice_size(
    spark, awkward_points
):
    small_cell_config = replace(APPROXIMATE, cell_points=50)
    actual = records(
        class_neighbours(awkward_points, "reading_id", 3, tolerance=small_cell_config)
    )
    assert_within_tolerance(actual, records(awkward_points), "reading_id")
    with helpers.settings(spark, {ROWS_PER_SLICE: 400}):
        rerun_df = class_neighbours(
            awkward_points.repartition(5, "contrast"),
            "reading_id",
            3,
            tolerance=small_cell_config,
        )
        assert_rows(rerun_df, [row.values() for row in actual])


def test_unsplittable_cells_are_searched_in_shards(spark, awkward_points, monkeypatch):
    def nearest_with_size_limit(points, *args):
        if len(points) > 200:
            raise MemoryError(f"A task got {len(points)} points")
        return nearest(points, *args)

    monkeypatch.setattr(neighbours, "MAX_SLICES", 2)
    monkeypatch.setattr(neighbours, "nearest", nearest_with_size_limit)
    test_exact_neighbours_do_not_depend_on_the_cells(spark, awkward_points, 800)


def test_class_knn_approx(spark, data_dir):
    actual = records(resampling.class_knn_approx(spark, data_dir))
    assert_within_tolerance(
        actual,
        brute_force.filter_eligible_rows(table(data_dir, "image_features")),
        "image_id",
    )


def test_merges_candidates_only_for_points_near_cell_boundaries(spark, monkeypatch):
    original_merge = neighbours._merged
    merge_counts = []
    monkeypatch.setattr(
        neighbours,
        "_merged",
        lambda hits, place: merge_counts.append(hits.count())
        or original_merge(hits, place),
    )
    collinear_df = spark.range(2_000).selectExpr(
        "format_string('%04d', id) AS name", "double(id) AS x", "'line' AS label"
    )
    with helpers.settings(spark, {ROWS_PER_SLICE: 4_000}):
        actual_df = class_neighbours(collinear_df, "name", 1, ["x"]).select(
            "name", "neighbour_id"
        )
        assert_rows(actual_df, [(f"{i:04}", f"{abs(i - 1):04}") for i in range(2_000)])
    assert 0 < sum(merge_counts) < 50
