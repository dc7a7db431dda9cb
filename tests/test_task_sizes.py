"""Tests that rows per task in drift computations stay bounded as the table grows. All rows are synthetic."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.shared_baseline import compute_group_measures
from driftwell.operators.drift.values import ConsecutivePeriods
from driftwell.session import ROWS_PER_SLICE
from tests.helpers import assert_rows, get_executed_plan, settings


def get_fixed_partition_count(df, key):
    """Return the largest partition count among shuffles on `key` that AQE cannot coalesce, or 0 if there are none."""
    partition_counts = re.findall(
        rf"hashpartitioning\([^)]* {key}#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(df),
    )
    return max(map(int, partition_counts), default=0)


def test_periods_are_counted_and_sorted_in_bounded_partitions(spark):
    df = spark.range(0, 4_000, 1, 2).selectExpr(
        "int(id % 2) AS year", "double(id div 2) AS x", "'same' AS flag"
    )
    periods = ConsecutivePeriods(df, "year")
    with settings(spark, {ROWS_PER_SLICE: 400}):
        values_df = periods.pool(["x"], ["flag"]).weighted_values
        assert "Aggregate" not in get_executed_plan(values_df)
        assert (
            values_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 2_000
        )
        assert values_df.filter("category = 'same'").count() <= 40
        measures_df = (
            compute_measures(periods, ["x"])
            .filter("year = 1")
            .select("n_baseline", "n_distinct", "ks_statistic")
        )
        assert get_fixed_partition_count(measures_df, "_slice") >= 2_000 / 400
        assert_rows(measures_df, [(2_000, 2_000, 0.0)])


def test_shared_baseline_groups_are_sorted_in_bounded_partitions(spark):
    baseline_df = spark.range(2_000).selectExpr("double(id) AS x")
    with settings(spark, {ROWS_PER_SLICE: 400}):
        measures_df = compute_group_measures(
            baseline_df,
            baseline_df.selectExpr("x", "explode(array(1, 2)) AS g"),
            ["g"],
            ["x"],
        )
        measures_df = measures_df.select("g", "ks_statistic", F.round("wasserstein", 6))
        assert (
            min(
                get_fixed_partition_count(measures_df, key)
                for key in ("_slice", "share_slice")
            )
            >= 6_000 / 400
        )
        assert_rows(measures_df, [(1, 0.0, 0.0), (2, 0.0, 0.0)])
