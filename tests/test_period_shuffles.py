"""Tests that period-over-period comparisons keep shuffle volume low. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from driftwell.operators.drift.counting import count_all_groups
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.values import ConsecutivePeriods, _count_batch_values
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe, materialize
from tests.helpers import INF, NAN, assert_rows, records, settings

SMALL_SLICES_CONF = {ROWS_PER_SLICE: 20_000}
FEATURES, FLAGS = ["price", "quantity"], ["flag"]


@pytest.fixture(scope="module")
def years(spark):
    """Build two similarly distributed years with duplicates and a frequent price, plus years of only edge cases."""
    rng = np.random.default_rng(4)
    prices = (
        (1_000 * rng.integers(0, 10, 40_000) + rng.normal(0, 5, 40_000))
        .round(4)
        .tolist()
    )
    rows = [
        (2000 + i % 2, price, i % 7, ["A", "", None][i % 3])
        for i, price in enumerate(prices + [3_000.0] * 8_000)
    ]
    edge_cases = [
        (year, price, None, None)
        for year in (None, 2001, 2002, 2005)
        for price in (None, NAN, INF, -INF)
    ]
    signed_zeros = [(2000, 0.0, 0, "B"), (2001, -0.0, 0, "C")]
    df = create_local_dataframe(
        spark,
        rows + rows[:500] + edge_cases + signed_zeros,
        "year int, price double, quantity int, flag string",
    )
    return ConsecutivePeriods(materialize(df.coalesce(1)), "year")


def test_similar_periods_leave_few_values_to_sort(spark, years):
    with settings(spark, SMALL_SLICES_CONF):
        counts = count_all_groups(years.pool(FEATURES, FLAGS)).counts
    assert counts.filter("group_0 = 2001").count() < 25_000


def test_compaction_preserves_measures_for_periods_with_edge_cases(spark, years):
    expected = records(compute_measures(years, FEATURES, FLAGS))
    with settings(spark, SMALL_SLICES_CONF):
        assert_rows(
            compute_measures(years, FEATURES, FLAGS), [row.values() for row in expected]
        )


def test_value_counts_are_sorted_before_shuffle():
    batch = pa.record_batch(
        {"period": [2, 1, 2, 1, 1, 2], "x": [5.0, None, 4.0, 9.0, 3.0, 5.0]}
    )
    value_counts = pa.Table.from_batches(
        _count_batch_values(1, 100, iter([batch]))
    ).to_pylist()
    actual = [(row["period"], row["number"], row["count"]) for row in value_counts]
    assert actual == [(1, 3.0, 1), (1, 9.0, 1), (1, None, 1), (2, 4.0, 1), (2, 5.0, 2)]
