"""Tests for computing drift measures of two large samples from sorted runs. All data is synthetic."""

import numpy as np
import pytest

from driftwell.operators.drift.counting import count_all_groups
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.values import Samples, Wanted
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from tests.helpers import INF, NAN, assert_rows, records, settings

NUMERIC_COLUMNS = [
    "alike",
    "shifted",
    "tied",
    "twenty",
    "more",
    "faulty",
    "far",
    "one_sided",
    "absent",
]


def create_sample_df(spark, seed, n_rows):
    rng = np.random.default_rng(seed)
    columns = [
        rng.normal(size=n_rows).tolist(),
        rng.lognormal(seed, 2, n_rows).tolist(),
        (rng.integers(0, 701, n_rows) / 10).tolist(),
        (rng.integers(0, 20 - 5 * seed, n_rows) / 1).tolist(),
        (rng.integers(0, 21 - 5 * seed, n_rows) / 1).tolist(),
        rng.choice([None, NAN, INF, -INF, -0.0, 0.0, 1.0], n_rows).tolist(),
        (rng.normal(size=n_rows) * rng.choice([1, 1e120], n_rows)).tolist(),
        rng.normal(size=n_rows).tolist() if seed else [None] * n_rows,
        [None] * n_rows,
        rng.choice([None, "", "blur", f"only {seed}"], n_rows).tolist(),
    ]
    return create_local_dataframe(
        spark,
        zip(*columns),
        ", ".join([*(f"{name} double" for name in NUMERIC_COLUMNS), "label string"]),
    )


@pytest.mark.parametrize("bins", [7, 10])
def test_measures_from_sorted_runs_match_full_sort(spark, bins):
    samples = Samples(
        create_sample_df(spark, 0, 5_000), create_sample_df(spark, 1, 3_500)
    )
    expected = records(
        compute_measures(samples, NUMERIC_COLUMNS, ["label"], Wanted(bins=bins))
    )
    with settings(spark, {ROWS_PER_SLICE: 2_000}):
        assert_rows(
            compute_measures(samples, NUMERIC_COLUMNS, ["label"], Wanted(bins=bins)),
            [row.values() for row in expected],
        )


def test_similar_samples_leave_few_values_to_sort(spark):
    sample_dfs = [
        spark.range(100_000).selectExpr(
            f"id % 2 * 1000 + xxhash64(id, {i}) / 1e19 AS x"
        )
        for i in range(2)
    ]
    with settings(spark, {ROWS_PER_SLICE: 50_000}):
        result = count_all_groups(Samples(*sample_dfs).pool(["x"]))
    assert result.distinct.first().n_distinct == 200_000
    assert result.counts.count() < 20_000
