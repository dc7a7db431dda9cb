import math

import numpy as np
import pytest

from driftwell.llm import queries, vector_search
from driftwell.llm.vector_search import (
    ColumnBlocks,
    SearchConfig,
    adaptive_scan,
    measure_recall,
    nearest_neighbours,
)
from tests.helpers import INF, NAN, assert_rows, table
from tests.llm.corpus import create_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
EXHAUSTIVE_SEARCH = SearchConfig(target_recall=1.0, significance=math.inf)


def brute_force_knn(rows, query_rows, k=10):
    for query_id, query in query_rows:
        nearest = sorted(
            (math.dist(query, vector), i) for i, vector in rows if i != query_id
        )[:k]
        yield from (
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(nearest, start=1)
        )


def generate_clustered_vectors(n, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, dimensions))[rng.integers(20, size=n)]
    return (centres + 0.5 * rng.normal(size=(n, dimensions))).astype(np.float32)


def test_sample_queries_reach_90_percent_recall_with_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    expected = list(
        brute_force_knn(
            vectors.items(), [row for row in vectors.items() if row[0] % 100 == 0]
        )
    )
    actual = sorted(collect_rows(queries.embedding_neighbours(spark, sample_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        score == pytest.approx(math.dist(vectors[q], vectors[i]), rel=1e-12)
        for q, _, i, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_small_segments_and_query_blocks_give_exact_results_on_skewed_data(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "VALUES_PER_GROUP", 40 * 30)
    points = generate_clustered_vectors(900, 40)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result_df = nearest_neighbours(
        create_df(spark, rows, VECTORS_SCHEMA),
        create_df(spark, rows[::10], VECTORS_SCHEMA),
        EXHAUSTIVE_SEARCH,
    )
    assert_rows(result_df, brute_force_knn(rows, rows[::10]))


def test_recall_meets_target_when_index_is_fitted_on_small_sample(spark):
    vectors = create_df(
        spark,
        list(enumerate(generate_clustered_vectors(5_000, 48).tolist())),
        VECTORS_SCHEMA,
    )
    assert (
        0.9
        <= measure_recall(
            vectors, vectors.filter("vec_id % 50 = 0"), SearchConfig(sample_rows=1_000)
        )
        <= 1
    )


def test_hypothesis_test_prunes_candidates_on_first_block():
    points = generate_clustered_vectors(500, 64).astype(float)
    index = vector_search.fit_index(points, len(points), SearchConfig())
    stored = ColumnBlocks(points, index, 16)
    query = ColumnBlocks(points[:1], index, 16)
    distances = np.linalg.norm(points - points[0], axis=1)

    def get_candidates(significance):
        return adaptive_scan(
            query,
            np.array([0]),
            np.sort(distances)[10:11],
            stored,
            slice(0, 500),
            significance,
        )[1]

    assert set(get_candidates(2.1)) == set(distances.argsort()[:11])
    # Overwrite the later blocks with the query's values so that only the first block can prune a row.
    for block in range(1, 4):
        stored.blocks[block][:], stored.norms[block][:] = (
            query.blocks[block],
            query.norms[block],
        )
    assert len(get_candidates(2.1)) < len(get_candidates(INF)) / 2


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        *[(3, [0.0, -1.0])] * 2,
        (4, [1.0, 0.0]),
        (6, [2.0**100, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [NAN, 1.0],
        [-INF, 1.0],
        [None, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = create_df(
        spark,
        [*valid, *enumerate(invalid, start=10), (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
        ["id", "list", "score"],
    )
    assert_rows(
        nearest_neighbours(vectors, vectors),
        brute_force_knn(valid, dict(valid).items()),
    )


def test_empty_or_single_row_inputs_return_no_neighbours(spark):
    single_row_df = create_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    for vectors_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(nearest_neighbours(vectors_df, query_df), [])


def test_duplicate_vectors_are_collapsed_before_scanning(spark, monkeypatch):
    rows = [
        *[(0, [1.0, 2.0])] * 30,
        *((i, [1.0, 2.0]) for i in range(1, 500)),
        (500, [1.0, 3.0]),
        (501, [9.0, 9.0]),
    ]
    query_rows = [rows[0], rows[33], rows[400], *rows[-2:]]
    result_df = nearest_neighbours(
        create_df(spark, rows, VECTORS_SCHEMA),
        create_df(spark, query_rows, VECTORS_SCHEMA),
    )
    assert_rows(result_df, brute_force_knn(rows, query_rows))
    vectors_df = create_df(spark, rows, "id long, vector array<float>")
    digests = vector_search._sample_vectors(vectors_df, share=1.0, seed=0)[
        "digest"
    ].to_numpy()
    assert (
        vector_search._collapse_duplicate_vectors(vectors_df, digests, k=10).count()
        == 10 + 10 + 2
    )


def test_segment_is_replicated_only_for_queries_that_probe_it(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VALUES_PER_GROUP", 20)
    segments = create_df(spark, [(0, 0), (1, 1), (2, 2)], "segment long, id long")
    probes = create_df(
        spark, [*((0, i) for i in range(25)), (1, 0)], "segment long, id long"
    )
    replicated_segments, assigned_probes = vector_search._assign_blocks(
        segments, probes, dimensions=2
    )
    assert_rows(
        replicated_segments.select("segment", "block"), [(0, 0), (0, 1), (0, 2), (1, 0)]
    )
    assert assigned_probes.join(replicated_segments, ["segment", "block"]).count() == 26


@pytest.mark.parametrize("target", [0.5, 0.9, 0.99])
def test_estimate_n_probes_returns_minimum_for_target_recall(spark, target):
    points = generate_clustered_vectors(2_000, 8).astype(float)
    centroids = vector_search.fit_index(points, len(points), SearchConfig()).centroids
    probe_order = (
        np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1).tolist()
    )
    rows = list(enumerate(points.tolist()))
    indexed_df = create_df(
        spark,
        [(i, vector, probe_order[i][0]) for i, vector in rows],
        "id long, vector array<float>, list int",
    )
    n_probes = vector_search.estimate_n_probes(
        indexed_df,
        indexed_df.filter("id % 20 = 0"),
        centroids,
        SearchConfig(target_recall=target),
    )
    probe_ranks = np.array(
        [
            probe_order[query].index(probe_order[i][0])
            for query, _, i, _ in brute_force_knn(rows, rows[::20])
        ]
    )
    assert (
        (probe_ranks < n_probes - 1).mean() <= target <= (probe_ranks < n_probes).mean()
    )


def test_recall_meets_target_for_out_of_distribution_queries(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    points = np.repeat(
        centres / np.linalg.norm(centres, axis=1, keepdims=True), 40, axis=0
    )
    rows = list(
        enumerate(
            (points + 0.05 * rng.normal(size=points.shape)).astype(np.float32).tolist()
        )
    )
    query_rows = list(
        enumerate(
            (0.01 * rng.normal(size=(60, 32))).astype(np.float32).tolist(),
            start=len(rows),
        )
    )
    result_df = nearest_neighbours(
        create_df(spark, rows, VECTORS_SCHEMA),
        create_df(spark, query_rows, VECTORS_SCHEMA),
        SearchConfig(trial_queries=30),
    )
    expected = {row[::2] for row in brute_force_knn(rows, query_rows)}
    assert len(expected & {row[::2] for row in collect_rows(result_df)}) >= 0.9 * len(
        expected
    )
