"""One-vs-rest comparison of groups, for detecting anomalous sensors when there is no baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, when

from driftwell.functions.divergence import abs_proportion_diff
from driftwell.operators.drift.values import column_name, stack_values, drop_null_keys
from driftwell.operators.ordering import (
    SLICE,
    add_window_aggregates,
    find_slice_boundaries,
    split_off_large_groups,
    with_slices,
)
from driftwell.schema import FEATURES


def compare_one_vs_rest(
    df: DataFrame, group_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``n_group``, ``n_others``, the exact ``ks_statistic`` and ``n_beyond`` for each group and feature.

    ``n_beyond`` counts the group's values outside the range of the other groups. It and ``ks_statistic`` are null if
    there are no other groups.

    The distribution of the rest is that of the whole table minus the group's, and the largest CDF gap lies at or just
    below one of the group's values. The table is therefore ranked once, without joining a group to the others' rows.
    """
    valid_df = drop_null_keys(df, [group_col]).select(group_col, *features)
    values = _values(valid_df, group_col, features)
    n_rows = valid_df.count()
    boundaries = find_slice_boundaries(
        values, "value", n_rows * len(features), largest_group=n_rows
    )

    group_sizes = valid_df.groupBy(group_col).count()
    small_df, large_df = (
        split_off_large_groups(valid_df, group_sizes, len(features))
        if boundaries
        else (valid_df.repartition(group_col), None)
    )
    group_ranks = _rank_in_group(_values(small_df, group_col, features), group_col, [])
    if large_df is not None:
        group_ranks = group_ranks.unionByName(
            _rank_in_group(
                _values(large_df, group_col, features), group_col, boundaries
            )
        )
    global_ranks = _rank_in_table(group_ranks, values, group_col, boundaries)

    rest_counts = global_ranks.selectExpr(
        "*",
        "total - m AS n",
        "below - c_below AS b_below",
        "below - c_below + tied - c AS b_through",
    )
    gap = greatest(
        abs_proportion_diff("b_below", "c_below"),
        abs_proportion_diff("b_through", "c_below + c"),
    )
    return (
        rest_counts.groupBy(group_col, "column_no")
        .agg(
            expr("max(m) AS n_group"),
            expr("max(n) AS n_others"),
            F.max(gap).alias("ks_statistic"),
            expr(
                "sum(IF(n = 0, NULL, IF(b_through = 0 OR b_below = n, c, 0))) AS n_beyond"
            ),
        )
        .select(
            group_col,
            column_name(features).alias("feature"),
            "n_group",
            "n_others",
            "ks_statistic",
            "n_beyond",
        )
    )


def _values(df: DataFrame, group_col: str, features: Sequence[str]) -> DataFrame:
    return stack_values(df, [group_col], features).filter("value IS NOT NULL")


def _rank_in_group(
    values: DataFrame, group_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Return each group's distinct values with their count ``c``, preceding count ``c_below`` and group total ``m``."""
    counts = with_slices(
        values.groupBy(group_col, "column_no", "value").agg(count("*").alias("c")),
        "value",
        boundaries,
    )
    group_ranks = add_window_aggregates(
        counts,
        [group_col, "column_no"],
        ["value"],
        {"c_below": ("sum", "c")},
        {"m": ("sum", "c")},
    )
    return group_ranks.drop(SLICE)


def _rank_in_table(
    group_ranks: DataFrame,
    values: DataFrame,
    group_col: str,
    boundaries: Sequence[float],
) -> DataFrame:
    """Add table-wide counts of smaller values (``below``), equal values (``tied``) and all values (``total``).

    A hot value shared by many groups gets its own slice. Ranking its rows requires only the slice size and no sort, so
    they stay partitioned by group to avoid skew.
    """
    group_ranks, values = (
        with_slices(df, "value", boundaries or [0.0]) for df in (group_ranks, values)
    )
    slice_stats = values.groupBy("column_no", col(SLICE).alias("slice_no")).agg(
        expr("count(*) AS size"), expr("min(value) = max(value) AS one_value")
    )
    slice_stats = add_window_aggregates(
        slice_stats,
        ["column_no"],
        ["slice_no"],
        {"earlier": ("sum", "size")},
        {"total": ("sum", "size")},
    )
    # Small enough to broadcast: at most one row per feature and slice.
    enriched_df = group_ranks.join(
        broadcast(slice_stats.withColumnRenamed("slice_no", SLICE)),
        ["column_no", SLICE],
    )
    slice_window = Window.partitionBy("column_no", SLICE, "apart").orderBy("value")
    return (
        enriched_df.withColumn("apart", when(col("one_value"), col(group_col)))
        .withColumns(
            {
                "through": F.sum("c").over(slice_window),
                "equal": F.sum("c").over(slice_window.rangeBetween(0, 0)),
            }
        )
        .selectExpr(
            "*",
            "earlier + through - equal AS below",
            "IF(one_value, size, equal) AS tied",
        )
    )
