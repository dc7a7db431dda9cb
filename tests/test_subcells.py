"""Tests that drift measures on similar samples avoid sorting most values. All rows are synthetic."""

import numpy as np
import pytest

from driftwell.operators.drift.counting import count_all_groups
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.shared_baseline import compute_group_measures
from driftwell.operators.drift.values import Pool, Samples, Wanted
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe, materialize
from tests.helpers import INF, NAN, assert_rows, records, settings

SMALL_SLICES_CONF = {ROWS_PER_SLICE: 4_000}
EDGE_CASE_VALUES = [None, NAN, INF, -INF, 0.0, -0.0, 1e7]


def generate_clustered_values(seed, size):
    """Generate values in ten narrow clusters, each covering only a few grid cells."""
    rng = np.random.default_rng(seed)
    return (1_000 * rng.integers(0, 10, size) + rng.normal(0, 5, size)).tolist()


def readings(spark, values_by_group):
    rows = [
        (g, x, ["a", "b", "", None][i % 4])
        for g, values in values_by_group.items()
        for i, x in enumerate(values)
    ]
    return materialize(
        create_local_dataframe(spark, rows, "g int, x double, tag string").coalesce(1)
    )


@pytest.mark.parametrize("shared_baseline", [False, True])
def test_similar_samples_leave_few_values_to_sort(spark, shared_baseline):
    baseline_df = readings(
        spark, {None if shared_baseline else 1: generate_clustered_values(1, 20_000)}
    )
    pool = Pool.of(
        baseline_df,
        readings(spark, {1: generate_clustered_values(2, 20_000)}),
        ["g"],
        ["x"],
        ["tag"],
    )
    with settings(spark, SMALL_SLICES_CONF):
        assert (
            count_all_groups(pool, Wanted.for_vote(0.1), shared_baseline).counts.count()
            < 10_000
        )


@pytest.mark.parametrize(
    "wanted", [Wanted(), Wanted(distinct=False, bins=7), Wanted.for_vote(0.01)]
)
def test_subcells_preserve_measures_on_edge_case_rows(spark, wanted):
    def generate_edge_case_sample(seed, size):
        values = generate_clustered_values(seed, size)
        return [*values, *values[:500], *[3_000.0] * (size // 4), *EDGE_CASE_VALUES]

    baseline_df = readings(spark, {None: generate_edge_case_sample(1, 8_000)})
    scaled_values = [x and x * 1.001 for x in generate_edge_case_sample(3, 3_000)]
    current_df = readings(
        spark,
        {
            1: generate_edge_case_sample(2, 5_000),
            2: scaled_values,
            3: [None, NAN],
            4: [3_000.0],
            None: [1.0, 2.0],
        },
    )
    expected_groups_df = create_local_dataframe(
        spark, [(g,) for g in range(6)], "g int"
    ).coalesce(1)
    replicated_baseline_df = baseline_df.selectExpr(
        "explode(array(0, 1, 2)) AS g", "x", "tag"
    )

    def compute_with_both_plans():
        yield compute_group_measures(
            baseline_df, current_df, ["g"], ["x"], ["tag"], wanted
        )
        yield compute_measures(
            Samples(replicated_baseline_df, current_df, ["g"], expected_groups_df),
            ["x"],
            ["tag"],
            wanted,
        )

    reference_results = [
        records(measures_df) for measures_df in compute_with_both_plans()
    ]
    with settings(spark, SMALL_SLICES_CONF):
        for measures_df, expected in zip(compute_with_both_plans(), reference_results):
            assert_rows(measures_df, [row.values() for row in expected])
