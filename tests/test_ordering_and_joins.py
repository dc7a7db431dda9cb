"""Tests for the skew-handling operators that distribute large groups and hot keys across tasks."""

import random
from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from driftwell.operators.joins import add_salt, find_hot_keys, join_lookup, salted_join
from driftwell.operators.ordering import (
    SLICE,
    add_window_aggregates,
    find_slice_boundaries,
    order_statistic,
    with_slices,
)
from driftwell.operators.prepare import ensure_key, repeat_rows
from driftwell.operators.sampling import sample_exact
from driftwell.session import BROADCAST_ROWS, ROWS_PER_SLICE, create_local_dataframe
from tests.helpers import NAN, assert_rows, get_executed_plan, settings


def test_window_aggregates_are_independent_of_slice_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (group, float(x), rng.randrange(5))
        for group in "ab"
        for x in rng.sample(range(100), 30)
    ]
    expected = []
    for group, x, weight in rows:
        partition = [row for row in rows if row[0] == group]
        preceding = [row for row in partition if row[1] < x]
        prev_x = max((row[1] for row in preceding), default=None)
        expected.append(
            (
                group,
                x,
                weight,
                sum(row[2] for row in preceding),
                prev_x,
                min(row[1] for row in partition),
            )
        )
    df = create_local_dataframe(spark, rows, "g string, x double, w int")
    for bounds in ([], [50.0], [-5.0, 3.0, 3.5, 3.7, 40.0, 99.0, 500.0]):
        running_aggs = {"below": ("sum", "w"), "previous": ("max", "x")}
        result = add_window_aggregates(
            with_slices(df, "x", bounds),
            ["g"],
            ["x"],
            running_aggs,
            {"lowest": ("min", "x")},
        )
        assert_rows(
            result.select("g", "x", "w", "below", "previous", "lowest"), expected
        )


def test_slices_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).selectExpr(
        "IF(id < 10000, 1e9 + id / 1e6, exp(id / 100)) AS x"
    )
    with settings(spark, {ROWS_PER_SLICE: 1_000}):
        sizes = [
            row[1]
            for row in with_slices(df, "x", find_slice_boundaries(df, "x", 20_000))
            .groupBy(SLICE)
            .count()
            .collect()
        ]
    assert len(sizes) >= 20 and max(sizes) < 2_000


def create_skewed_join_inputs(spark):
    key_expr = (
        "CASE WHEN id < 3000 THEN 0 WHEN id < 6000 THEN NULL ELSE id div 10 END AS key"
    )
    return spark.range(9_000).selectExpr("id", key_expr), spark.range(800).selectExpr(
        "id AS key", "id * 2 AS twice"
    )


def test_salted_join_distributes_hot_keys_and_matches_plain_join(spark):
    df, lookup = create_skewed_join_inputs(spark)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, {ROWS_PER_SLICE: 100, **shuffle_join_conf}):
        hot_keys = find_hot_keys(df, ["key"])
        assert {row.key for row in hot_keys.collect()} == {0, None}
        for how in ("inner", "left"):
            assert_rows(
                salted_join(df, lookup, ["key"], hot_keys, how),
                df.join(lookup, "key", how).collect(),
            )
        joined = salted_join(df, lookup, ["key"], hot_keys, "left").select(
            spark_partition_id(), "twice"
        )
        assert max(Counter(row[0] for row in joined.collect()).values()) < 2_000


def test_salted_join_handles_many_hot_keys(spark):
    df = spark.range(12_000).selectExpr("id", "id % 1200 AS key")
    lookup = spark.range(1_200).toDF("key")
    with settings(spark, {ROWS_PER_SLICE: 5, BROADCAST_ROWS: 10}):
        hot_keys = find_hot_keys(df, ["key"])
        assert_rows(hot_keys, [(key, 2) for key in range(1_200)])
        assert_rows(
            salted_join(df, lookup, ["key"], hot_keys).select("id"),
            [(i,) for i in range(12_000)],
        )


def test_order_statistic_is_exact_for_ties_and_extreme_ranks(spark, scaled_out):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0D, double(hash(id))) AS x")
    sorted_values = sorted(row.x for row in df.collect())
    for rank in (1, 15_000, 29_970, 30_000):
        assert order_statistic(df, "x", rank, 30_000) == sorted_values[rank - 1]


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df, lookup = create_skewed_join_inputs(spark)
    for limit, expect_broadcast in ((800, True), (799, False)):
        with settings(
            spark, {BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            joined = join_lookup(df, lookup, ["key"])
            assert ("Broadcast" in get_executed_plan(joined)) == expect_broadcast
            assert joined.count() == 5_000


def test_repeat_rows_numbers_copies_consecutively(spark, scaled_out):
    df = create_local_dataframe(
        spark,
        [("none", 0), ("one", 1), ("block", 40), ("many", 121)],
        "name string, n long",
    )
    expected = [(name, n, i + 1) for name, n in df.collect() for i in range(n)]
    assert_rows(repeat_rows(df, "n", "no"), expected)


def test_surrogate_keys_are_unique_and_independent_of_row_order(spark, scaled_out):
    rows = [(None, 1.0), (1.0, None), (None, None), (NAN, 1.0)] + [(0.0, 0.0)] * 100
    keyed_dfs = [
        ensure_key(create_local_dataframe(spark, data, "a double, b double"), "key")
        for data in (rows, rows[::-1])
    ]
    assert_rows(keyed_dfs[0], keyed_dfs[1].collect())
    assert_rows(keyed_dfs[0].drop("key"), rows)
    assert keyed_dfs[0].select("key").distinct().count() == len(rows)


def test_surrogate_keys_distinguish_microsecond_timestamps(spark):
    keyed_df = ensure_key(
        spark.range(100).selectExpr("timestamp_micros(id) AS moment"), "key"
    )
    assert sample_exact(keyed_df, ["key"], 0.1).filter("selected").count() == 10


def test_add_salt_distributes_duplicate_rows_of_hot_key(spark, scaled_out):
    df = spark.range(0, 320, 1, 32).select(lit(7).alias("key"))
    salted_df, _, join_keys = add_salt(
        df, df.limit(1), ["key"], find_hot_keys(df, ["key"])
    )
    sizes = [row["count"] for row in salted_df.groupBy(join_keys).count().collect()]
    assert sum(sizes) == 320 and max(sizes) <= 120
