"""Exact drift measures for many groups, such as days, against one baseline without replicating it per group.

The baseline and all groups are sorted together once, which gives the cumulative baseline count at every group
value. All measures can be derived from those counts, so the cost scales with the row count rather than with the
baseline size times the number of groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    when,
)

from driftwell.functions import divergence
from driftwell.operators.drift.counting import count_all_groups
from driftwell.operators.drift.exact import finalize_measures
from driftwell.operators.drift.values import ALL_METRICS, Pool, Wanted, drop_null_keys
from driftwell.operators.ordering import add_window_aggregates, slice_keys, with_slices
from driftwell.operators.prepare import union_all
from driftwell.schema import FEATURES


def compute_group_measures(
    baseline: DataFrame,
    compared: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    categoricals: Sequence[str] = (),
    metrics: Wanted = ALL_METRICS,
) -> DataFrame:
    """Compute drift measures for each group of ``compared``.

    The output matches :func:`~driftwell.operators.drift.exact.compute_measures`, without the bin counts.
    """
    ungrouped_baseline = baseline.withColumns(
        {name: lit(None).cast(compared.schema[name].dataType) for name in by}
    )
    pool = Pool.of(
        ungrouped_baseline, drop_null_keys(compared, by), by, features, categoricals
    )
    value_counts = count_all_groups(pool, metrics, shared_baseline=True)

    edges = _bin_edges(value_counts.counts, pool.by, metrics.bins)
    rows = union_all(
        [value_counts.counts, with_slices(edges, "value", value_counts.cuts)]
    )
    if not value_counts.cuts:
        rows = rows.repartitionById(len(pool.columns), "column_no")
    # Spark prunes the integral's sort when no distance is requested, but would keep an explicit repartition.
    integral_partitions = (
        value_counts.tasks
        if metrics.distance or metrics.distance_limit is not None
        else None
    )
    cumulative = _with_quantile_integral(
        _place(rows, pool.by, value_counts.tasks),
        len(value_counts.cuts) + 1,
        integral_partitions,
    )

    # The baseline is aggregated as an extra group with null keys, and its statistics are copied to the other groups.
    # Repartition first to move these few rows out of the sort tasks, which still hold their sort memory.
    totals = (
        cumulative.groupBy(*pool.by, "column_no")
        .agg(*_group_aggregates(metrics.bins))
        .repartition("column_no")
    )
    column_window = Window.partitionBy("column_no")
    with_baseline_stats = totals.withColumns(
        {
            name: F.max(name).over(column_window)
            for name in ("baseline_rows", "baseline_sd")
        }
    )
    return finalize_measures(
        with_baseline_stats.filter("compared_rows > 0"),
        value_counts.distinct,
        pool,
        metrics,
    )


def _bin_edges(counts: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Return each group's inner bin edges as zero-weight rows, which get cumulative counts when sorted with the data."""
    ranges = counts.groupBy(*by, "column_no").agg(
        expr("min(value) AS lo"),
        expr("max(value) AS hi"),
        expr("sum(b) AS n"),
        expr("sum(c) AS m"),
    )
    pooled_bounds = {
        "lo": expr("least(lo, min(IF(n > 0, lo, NULL)) OVER (PARTITION BY column_no))"),
        "hi": expr(
            "greatest(hi, max(IF(n > 0, hi, NULL)) OVER (PARTITION BY column_no))"
        ),
    }
    return (
        ranges.withColumns(pooled_bounds)
        .filter("m > 0")
        .withColumn("edge_no", expr(f"explode(sequence(1, {bins - 1}))"))
        .select(
            *by,
            "column_no",
            "edge_no",
            divergence.bin_edge("edge_no", bins=bins).alias("value"),
        )
        .selectExpr("*", "0 AS b", "0 AS c", "0 AS b_rows", "0 AS c_rows")
    )


def _place(df: DataFrame, by: Sequence[str], n_partitions: int | None) -> DataFrame:
    """Add each row's cumulative counts, first within the baseline and then within its own group.

    Ties are ordered as bin edges, then baseline rows, then group rows. ``b_before`` therefore counts baseline
    values strictly below an edge, but at or below a group's value.
    """
    order_by = ["value", "category", asc_nulls_last("edge_no"), "c"]
    weighted_sum = ("sum", expr("b * value"))
    with_baseline_counts = add_window_aggregates(
        df,
        ["column_no"],
        order_by,
        before={"b_before": ("sum", "b"), "mass_before": weighted_sum},
        total={
            "n": ("sum", "b"),
            "mass": weighted_sum,
            "b_distinct": ("sum", expr("int(b > 0)")),
        },
        tasks=n_partitions,
    )
    tie_window = Window.partitionBy(*slice_keys(df, ["column_no"]), "value", "category")
    return add_window_aggregates(
        with_baseline_counts.withColumn("b_tied", F.max("b").over(tie_window)),
        ["column_no", *by],
        order_by,
        before={
            "c_before": ("sum", "c"),
            "b_before_previous": ("max", expr("IF(c > 0, b_before, NULL)")),
        },
        total={"m": ("sum", "c")},
    )


def _with_quantile_integral(
    cumulative: DataFrame, n_slices: int, n_partitions: int | None
) -> DataFrame:
    """Add ``integral``, the integral of the baseline's quantile function from 0 to ``c_before / m``.

    The integral is piecewise linear, with one segment per baseline value. Rows are re-sorted by cumulative
    proportion, and each uses the last segment that starts at or before it. A segment is replicated to every
    slice that it spans.
    """
    rows = cumulative.selectExpr(
        "*", "IF(b > 0, b_before / n, try_divide(c_before, m)) AS start"
    )
    partition_cols = ["column_no"]
    if n_slices == 1:
        rows = rows.selectExpr("*", "0 AS copy_no")
    else:
        first_slice = f"coalesce(floor(start * {n_slices}), 0)"
        last_slice = f"IF(b > 0, least(floor((b_before + b) / n * {n_slices}), {n_slices - 1}), {first_slice})"
        rows = rows.selectExpr(
            "*",
            f"posexplode(sequence({first_slice}, {last_slice})) AS (copy_no, share_slice)",
        )
        partition_cols.append("share_slice")
    if n_partitions is not None:
        rows = rows.repartition(n_partitions, *partition_cols)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("start", "c")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slope = last(expr("IF(b > 0, value, NULL)"), ignorenulls=True).over(running_window)
    intercept = last(
        expr("IF(b > 0, (mass_before - b_before * value) / n, NULL)"), True
    ).over(running_window)
    return rows.withColumn("integral", intercept + slope * col("start"))


def _area_term() -> str:
    """Build the SQL for one group value's contribution to the Wasserstein distance, along the quantile axis.

    The value covers cumulative proportions ``low`` to ``high`` of its group, and the baseline's quantile function
    crosses it at ``p``. Integrating their difference on either side of ``p`` requires the quantile integral at
    ``p``, which is known, and at both endpoints. Each row accounts for the endpoint it shares with the previous
    row. The last row also accounts for proportion 1, where the integral equals the baseline mean.
    """
    low = "(c_before / m)"
    high = "((c_before + c) / m)"
    p = "(b_before / n)"
    return f"""
        value * (2 * least(greatest({p}, {low}), {high}) - {low} - {high})
        - IF({low} < {p} AND {p} < {high}, 2 * mass_before / n, 0)
        + IF(c_before > 0, (IF({p} > {low}, 1, -1) + IF(b_before_previous / n < {low}, 1, -1)) * integral, 0)
        + IF(c_before + c = m, IF(b_before < n, 1, -1) * mass / n, 0)
    """


def _bin_counts_from_cumulative(cumulative_col: str, total_col: str, bins: int) -> str:
    edge_counts = [
        "0",
        *(f"max(IF(edge_no = {i}, {cumulative_col}, 0))" for i in range(1, bins)),
        f"max({total_col})",
    ]
    return f"array({', '.join(f'{upper} - {lower}' for lower, upper in zip(edge_counts, edge_counts[1:]))})"


def _group_aggregates(bins: int) -> list[Column]:
    """Build the aggregates per group and column. Baseline-only values contribute through their total proportion."""
    is_group_value = expr("c > 0 AND n > 0")
    baseline_only_share = expr("1 - try_divide(sum(IF(c > 0, b_tied, 0)), max(n))")
    squared_deviations = "(b_spread + b * pow(value - mass / n, 2))"
    gap_at = divergence.abs_proportion_diff("b_before", "c_before + c")
    gap_below = divergence.abs_proportion_diff("b_before - b_tied", "c_before")
    group_js = F.sum(when(is_group_value, divergence.jensen_shannon_term("b_tied")))
    group_chi_square = coalesce(
        F.sum(when(is_group_value, divergence.chi_square_term("b_tied"))), lit(0.0)
    )
    return [
        expr("sum(IF(copy_no = 0, b_rows, 0)) AS baseline_rows"),
        expr("sum(c_rows) AS compared_rows"),
        expr("max(n) AS n_baseline"),
        expr("sum(c) AS n_compared"),
        expr("max(b_distinct) + count_if(c > 0 AND b_tied = 0) AS n_points"),
        expr("count_if(c > 0 AND b_tied = 0) AS n_unseen"),
        expr("max(try_divide(mass, n)) AS baseline_mean"),
        expr(
            f"sqrt(sum(IF(b > 0 AND copy_no = 0, {squared_deviations} / n, NULL))) AS baseline_sd"
        ),
        expr("try_divide(sum(c * value), sum(c)) AS compared_mean"),
        F.max(when(is_group_value, greatest(gap_at, gap_below))).alias("ks_statistic"),
        expr(
            f"greatest(sum(IF(c > 0 AND n > 0, {_area_term()}, NULL)), 0D) AS wasserstein"
        ),
        expr(f"{_bin_counts_from_cumulative('b_before', 'n', bins)} AS b_bins"),
        expr(f"{_bin_counts_from_cumulative('c_before', 'm', bins)} AS c_bins"),
        (group_js + baseline_only_share * (math.log(2) / 2)).alias("js_divergence"),
        (group_chi_square + baseline_only_share * F.sum("c")).alias("chi_square"),
        F.max(when(is_group_value, F.abs(divergence.proportion_z("b_tied")))).alias(
            "z"
        ),
    ]
