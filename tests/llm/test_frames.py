from pyspark.sql.functions import col, when

from driftwell.llm import frames
from driftwell.llm.frames import (
    prepare_join_side,
    salted_lookup,
    checkpoint_and_release,
)
from tests.helpers import assert_rows, get_executed_plan, settings
from tests.llm.corpus import NO_AQE_CONF, create_df, largest_task_share


def test_salted_lookup_joins_duplicate_hot_key_rows_without_skew(spark):
    key = when(col("id") < 3_000, 0).otherwise(col("id")).alias("key")
    with settings(spark, NO_AQE_CONF):
        skewed_df = checkpoint_and_release(spark.range(0, 3_002, 1, 30).select(key))
        lookup_df = create_df(
            spark, [(0, "hot"), (3_000, "cold")], "key long, answer string"
        )
        result = salted_lookup(skewed_df, lookup_df, "key", col("key"))
        assert_rows(result, [(0, "hot")] * 3_000 + [(3_000, "cold"), (3_001, None)])
        assert largest_task_share(result) < 0.5


def test_salts_match_on_both_join_sides_after_coalesce(spark):
    df = checkpoint_and_release(spark.range(0, 200, 1, 10).toDF("key"))
    result = salted_lookup(
        df, spark.range(200).selectExpr("id AS key", "-id AS answer"), "key", col("key")
    )
    assert_rows(
        result.union(result).coalesce(3), [(key, -key) for key in range(200)] * 2
    )


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, scaled_out, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    small_plan, large_plan = (
        get_executed_plan(spark.range(50).join(prepare_join_side(spark.range(n)), "id"))
        for n in (5, 50)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan
