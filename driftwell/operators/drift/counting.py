"""Compute the value counts behind the exact drift metrics while minimising shuffle.

In a large table, the exact rank of most values does not affect any metric. The table is therefore first aggregated
into a few thousand *cells* (narrow value ranges), which costs one scan and very little shuffle. The counts bound the
gap between the two cumulative distributions (CDFs) within each cell. A cell is *opened*, meaning that its individual
values are fetched and sorted, only if

* the gap within it could exceed the largest gap at any cell boundary (Kolmogorov-Smirnov statistic),
* the gap could change sign within it (Wasserstein distance), or
* it contains a bin edge or the column's minimum or maximum (population stability index).

Every other cell stays *closed* and is condensed to one point per sample, at that sample's mean. All of these metrics
remain exact.

Cells follow a fixed logarithmic grid, so choosing them needs no extra scan: one scan counts the cells, and a second
fetches the values of the open ones. When the samples are very similar, the gap is smaller than a cell's share of the
values and most cells are open. These are then split into *subcells*, which are counted and selected by the same rules.

Ungrouped samples that need distinct counts have to shuffle all values anyway, so their cells are derived during that
shuffle (:mod:`~driftwell.operators.drift.sorted_runs`).
"""

import statistics
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from driftwell.functions import divergence
from driftwell.operators.drift.sorted_runs import compress_sorted_runs
from driftwell.operators.drift.values import ALL_METRICS, Pool, Wanted, count_values
from driftwell.operators.joins import broadcast_if_small
from driftwell.operators.ordering import (
    add_window_aggregates,
    find_slice_boundaries,
    split_off_large_groups,
    count_fine_slice_tasks,
    with_slices,
)
from driftwell.operators.prepare import union_all
from driftwell.session import materialize, rows_per_slice

# A numeric column with at most this many distinct values keeps them all and can be tested as categorical.
MAX_NUMERIC_CATEGORIES = 20

# Condensing requires a few large groups: many groups would produce more cells than a task can pre-aggregate.
MAX_CONDENSED_GROUPS = 1_000
MIN_GROUP_SHARE_OF_SLICE = 0.1

# Grid cells per factor of e in the distance from a typical value, and the rows sampled to estimate that value.
CELLS_PER_LOG_UNIT = 128
TYPICAL_VALUE_SAMPLE_ROWS = 101

# Sampling noise gives CDF gaps of about 1 / sqrt(n) for samples of size n. A subcell's share is smaller by this factor.
SUBCELLS_PER_CHANCE_GAP = 8

# Each task shuffles its own partial aggregate per subcell, which is only worthwhile if it covers several rows.
MIN_SUBCELL_ROWS_PER_TASK = 16

# A task processing an unsliced column holds up to this many sorted copies of it at once.
SORTS_OF_UNSLICED_COLUMN = 3

# Each open cell is broadcast as one 8-byte key.
MAX_BROADCAST_CELLS = 1_000_000

_CELL_KEYS = ["column_no", "cell"]
_SUBCELL_KEYS = [*_CELL_KEYS, "subcell"]
_OPEN_PREFIX_SUMS = {"b_open": ("sum", "b"), "c_open": ("sum", "c")}

# Statistics about the rest of the column that subcells inherit from their parent cell.
_CELL_CONTEXT_COLUMNS = [
    "b_closed",
    "c_closed",
    "n",
    "m",
    "lo",
    "hi",
    "n_cells",
    "peak",
    "sign_matters",
]


@dataclass(frozen=True)
class ValueCounts:
    """The result of :func:`~driftwell.operators.drift.values.count_values`, sliced at ``cuts`` if it is large.

    If cells were condensed, ``b_spread`` is the baseline's sum of squared deviations from the point representing a
    cell, and ``distinct`` holds the exact ``n_distinct`` per group and column, if requested.
    """

    counts: DataFrame
    cuts: Sequence[float] = ()
    distinct: DataFrame | None = None

    @property
    def tasks(self) -> int | None:
        """The number of tasks used to sort the counts, or None if they are not sliced."""
        return count_fine_slice_tasks(self.cuts) if self.cuts else None


def count_by_group_size(pool: Pool, wanted: Wanted = ALL_METRICS) -> list[ValueCounts]:
    """Count the values of independent groups, processing small and large groups separately.

    Small groups are shuffled only once, as whole rows. Computing the group sizes reads only the group columns.
    """
    if _fits_in_one_slice(pool):
        return [_count_unsliced(pool)]
    group_sizes = (
        None if pool.few_groups else materialize(pool.rows.groupBy(pool.by).count())
    )
    if group_sizes is None or _has_few_large_groups(group_sizes):
        return [_count_condensed(pool, wanted)]
    small_df, large_df = split_off_large_groups(
        pool.rows, group_sizes, len(pool.columns)
    )
    parts = [
        ValueCounts(_count_uncondensed(replace(pool, rows=small_df).values, pool.by))
    ]
    return (
        parts
        if large_df is None
        else [
            *parts,
            count_all_groups(replace(pool, rows=materialize(large_df)), wanted),
        ]
    )


def count_all_groups(
    pool: Pool, wanted: Wanted = ALL_METRICS, shared_baseline: bool = False
) -> ValueCounts:
    """Count values with the cheapest strategy for the input size, using the same slice boundaries for all groups.

    With ``shared_baseline``, baseline rows have null group columns and belong to every group.
    """
    return (
        _count_unsliced(pool)
        if _fits_in_one_slice(pool)
        else _count_condensed(pool, wanted, shared_baseline)
    )


def _fits_in_one_slice(pool: Pool) -> bool:
    """Return whether the rows fit in one slice, stopping the scan as soon as they exceed it."""
    return (
        not pool.rows.select("b").offset(rows_per_slice(pool.rows.sparkSession)).take(1)
    )


def _has_few_large_groups(group_sizes: DataFrame) -> bool:
    n_groups, mean_rows = group_sizes.agg(count("*"), avg("count")).first()
    min_mean_rows = rows_per_slice(group_sizes.sparkSession) * MIN_GROUP_SHARE_OF_SLICE
    return n_groups <= MAX_CONDENSED_GROUPS and mean_rows >= min_mean_rows


def _count_unsliced(pool: Pool) -> ValueCounts:
    """Count values with one partition per column. Each fits in a task, so counting and sorting share one shuffle."""
    return ValueCounts(
        _count_uncondensed(
            pool.values.repartitionById(len(pool.columns), "column_no"), pool.by
        )
    )


def _count_condensed(
    pool: Pool, wanted: Wanted, shared_baseline: bool = False
) -> ValueCounts:
    if wanted.distinct and not pool.by and not shared_baseline:
        counts = materialize(
            compress_sorted_runs(pool, wanted.bins, MAX_NUMERIC_CATEGORIES + 1)
        )
        return _slice_counts(
            counts.drop("n_values"),
            counts.groupBy("column_no").agg(F.sum("n_values").alias("n_distinct")),
        )
    values, distinct_counts = pool.values, None
    if wanted.distinct:
        # All values have to be counted anyway, so derive the cells from those counts and scan the input only once.
        values = materialize(_count_uncondensed(pool.weighted_values, pool.by))
        distinct_counts = _count_distinct(values, pool.by, shared_baseline)
        # Restore the weights of missing values so that they are counted in their cell.
        values = pool.gather(values).withColumns(
            {"b": col("b_rows"), "c": col("c_rows")}
        )
    counts, has_subcells = _condense(
        _assign_grid_cells(values, pool), pool.by, wanted, shared_baseline
    )
    return _slice_counts(materialize(counts), distinct_counts, has_subcells)


def _slice_counts(
    counts: DataFrame, distinct_counts: DataFrame | None, has_subcells: bool = False
) -> ValueCounts:
    column_sizes = [size for _, size in counts.groupBy("column_no").count().collect()]
    # A column condensed with subcells must not use more memory unsliced than it would when sliced.
    memory_factor = SORTS_OF_UNSLICED_COLUMN if has_subcells else 1
    boundaries = find_slice_boundaries(
        counts,
        "value",
        sum(column_sizes),
        largest_group=memory_factor * max(column_sizes),
        thin=True,
    )
    return ValueCounts(
        with_slices(counts, "value", boundaries), boundaries, distinct_counts
    )


def _count_uncondensed(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return count_values(values, by).withColumn("b_spread", lit(0.0))


def _assign_grid_cells(values: DataFrame, pool: Pool) -> DataFrame:
    """Add each value's ``offset`` from its column's sample median, and its ``cell`` (non-decreasing in the value).

    The medians affect only how many cells have to be opened.
    """
    sample_rows = pool.values.select("column_no", "value").take(
        TYPICAL_VALUE_SAMPLE_ROWS * len(pool.columns)
    )
    medians = [
        statistics.median_low(
            [
                row.value
                for row in sample_rows
                if row.column_no == i and row.value is not None
            ]
            or [0.0]
        )
        for i in range(len(pool.columns))
    ]
    # The logarithm of the smallest double is above -745.
    cell_sql = f"IF(offset = 0, 0D, signum(offset) * rint((ln(abs(offset)) + 746) * {CELLS_PER_LOG_UNIT}))"
    offset = col("value") - lit(medians)[col("column_no")]
    return values.withColumn("offset", offset).withColumn("cell", expr(cell_sql))


def _condense(
    bucketed_df: DataFrame, by: Sequence[str], wanted: Wanted, shared_baseline: bool
) -> tuple[DataFrame, bool]:
    """Return exact counts for open cells plus up to two points per closed cell, and whether subcells were used."""
    # Each category forms its own cell that is never opened, as do the missing values.
    is_numeric = expr("cell IS NOT NULL AND category IS NULL")
    cells = _count_cells(bucketed_df, [*by, *_CELL_KEYS, "category"])
    numeric_cells = cells.filter(is_numeric)
    if shared_baseline:
        numeric_cells = _add_baseline_totals(
            numeric_cells,
            numeric_cells.filter("c > 0").select(*by, "column_no").distinct(),
            by,
            _CELL_KEYS,
        )
    open_cells = materialize(_cells_to_open(numeric_cells, by, wanted))
    exact_df, closed_cells = _open(
        bucketed_df, cells, open_cells, by, _CELL_KEYS, shared_baseline
    )

    subcell_plan = _plan_subcells(open_cells, bucketed_df.rdd.getNumPartitions())
    if subcell_plan is not None:
        # The values are read twice. If distinct counts were requested, they are already materialized.
        values = _assign_subcells(
            exact_df if wanted.distinct else materialize(exact_df.drop("offset")),
            subcell_plan,
        )
        subcells = _count_cells(values, [*by, *_SUBCELL_KEYS, "category"])
        subcell_totals = (
            _add_baseline_totals(
                subcells, open_cells.select(*by, *_CELL_KEYS), by, _SUBCELL_KEYS
            )
            if shared_baseline
            else subcells
        )
        open_subcells = _subcells_to_open(subcell_totals, open_cells, by, wanted)
        exact_df, closed_subcells = _open(
            values, subcells, open_subcells, by, _SUBCELL_KEYS, shared_baseline
        )
        closed_cells = union_all([closed_cells, closed_subcells])
    exact_df = (
        exact_df.drop("offset", "cell", "subcell")
        if wanted.distinct
        else _count_uncondensed(exact_df, by)
    )
    return (
        union_all([exact_df, _cells_to_points(closed_cells, by)]),
        subcell_plan is not None,
    )


def _count_cells(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        bucketed_df.groupBy(*keys).agg(
            expr("count(*) AS n_rows"),
            expr("sum(b) AS b"),
            expr("sum(c) AS c"),
            expr("sum(b * value) AS b_mass"),
            expr("sum(c * value) AS c_mass"),
            expr(
                "greatest(sum(b * offset * offset) - try_divide(pow(sum(b * offset), 2), sum(b)), 0) AS b_spread"
            ),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )


def _open(
    bucketed_df: DataFrame,
    cells: DataFrame,
    open_cells: DataFrame,
    by: Sequence[str],
    cell_keys: Sequence[str],
    shared_baseline: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the values in ``open_cells`` (cells or subcells) and the totals of all the others."""
    # Open each cell for the group that needs it and for any shared baseline, whose null group columns the hash ignores.
    join_key = xxhash64(*by, *cell_keys)
    key_array = (
        array(join_key, xxhash64(*cell_keys)) if shared_baseline else array(join_key)
    )
    open_keys = materialize(
        open_cells.select(explode(key_array).alias("opened")).distinct()
    )
    if open_keys.count() <= MAX_BROADCAST_CELLS:
        open_keys = broadcast(open_keys)
    return bucketed_df.join(open_keys, join_key == col("opened"), "semi"), cells.join(
        open_keys, join_key == col("opened"), "anti"
    )


def _plan_subcells(open_cells: DataFrame, n_tasks: int) -> DataFrame | None:
    """Return each open cell's range and subcell count, shared by all groups, or None if too few rows would benefit."""
    target_subcells = expr(f"{SUBCELLS_PER_CHANCE_GAP} * (b + c) / sqrt(n + m)")
    max_subcells = col("n_rows") / (MIN_SUBCELL_ROWS_PER_TASK * n_tasks)
    subcell_plan = materialize(
        open_cells.groupBy(xxhash64(*_CELL_KEYS).alias("divided")).agg(
            expr("min(lowest) AS origin"),
            expr("max(highest) - min(lowest) AS width"),
            F.max(ceil(least(target_subcells, max_subcells))).alias("n_subcells"),
            expr("sum(n_rows) AS n_rows"),
        )
    )
    n_cells, n_rows = subcell_plan.selectExpr(
        "count(*)", "coalesce(sum(IF(n_subcells > 1, n_rows, 0)), 0)"
    ).first()
    if (
        n_rows <= rows_per_slice(open_cells.sparkSession)
        or n_cells * len(subcell_plan.columns) > MAX_BROADCAST_CELLS
    ):
        return None
    return broadcast(subcell_plan.drop("n_rows"))


def _assign_subcells(bucketed_df: DataFrame, subcell_plan: DataFrame) -> DataFrame:
    """Add each value's ``offset`` from the start of its cell, and its ``subcell`` (non-decreasing in the value)."""
    return (
        bucketed_df.join(subcell_plan, xxhash64(*_CELL_KEYS) == col("divided"), "left")
        .withColumn("offset", expr("value - coalesce(origin, 0)"))
        .withColumn(
            "subcell", expr("least(floor(offset / width * n_subcells), n_subcells - 1)")
        )
        .drop(*subcell_plan.columns)
    )


def _cells_to_points(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each cell with one weighted point at each sample's mean, or a single point if the means are equal."""
    means = [
        f"least(greatest(try_divide({side}_mass, {side}), lowest), highest) AS {side}_mean"
        for side in "bc"
    ]
    baseline_sql = "b_mean, b, IF(tied, c, 0), b_spread, b > 0 OR tied"
    compared_sql = "c_mean, 0L, c, 0D, c > 0 AND NOT tied"
    points_sql = f"stack(2, {baseline_sql}, {compared_sql}) AS (value, b_rows, c_rows, b_spread, present)"
    return (
        cells.selectExpr("*", *means)
        .selectExpr("*", "b_mean <=> c_mean AS tied")
        .selectExpr(*by, "column_no", "category", points_sql)
        .filter("present")
        .selectExpr(
            "*",
            "IF(value IS NULL, 0, b_rows) AS b",
            "IF(value IS NULL, 0, c_rows) AS c",
        )
        .drop("present")
    )


def _add_baseline_totals(
    cells: DataFrame, targets: DataFrame, by: Sequence[str], cell_keys: Sequence[str]
) -> DataFrame:
    """Add the shared baseline's totals to each group's, for the columns or cells that ``targets`` lists for it."""
    replicated_baseline = (
        cells.filter("b > 0")
        .drop(*by)
        .join(broadcast_if_small(targets), targets.drop(*by).columns)
    )
    sums = [
        F.sum(name).alias(name) for name in ("n_rows", "b", "c", "b_mass", "b_spread")
    ]
    grouped = union_all([cells.filter("c > 0"), replicated_baseline]).groupBy(
        *by, *cell_keys
    )
    return grouped.agg(
        *sums, expr("min(lowest) AS lowest"), expr("max(highest) AS highest")
    )


def _cells_to_open(cells: DataFrame, by: Sequence[str], wanted: Wanted) -> DataFrame:
    """Select the cells to open per group, with the weights ``b_closed`` and ``c_closed`` of preceding closed cells.

    Each window partition has at most one row per grid cell.
    """
    partition_keys = [*by, "column_no"]
    prefix_aggs = {
        "b_below": ("sum", "b"),
        "c_below": ("sum", "c"),
        "previous": ("max", "highest"),
    }
    total_aggs = {
        "n": ("sum", "b"),
        "m": ("sum", "c"),
        "mass": ("sum", "b_mass"),
        "n_cells": ("sum", lit(1)),
    }
    cumulative_df = add_window_aggregates(
        cells,
        partition_keys,
        ["cell"],
        prefix_aggs,
        {**total_aggs, "lo": ("min", "lowest"), "hi": ("max", "highest")},
    )
    column_window = Window.partitionBy(partition_keys)
    sign_matters = lit(wanted.distance)
    if not wanted.distance and wanted.distance_limit is not None:
        sign_matters = _bounds_straddle_threshold(column_window, wanted.distance_limit)
    bounds_df = _with_gap_bounds(cumulative_df).withColumns(
        {
            "peak": F.max(F.abs("start")).over(column_window),
            "sign_matters": sign_matters,
        }
    )
    open_cells = add_window_aggregates(
        bounds_df.filter(_needs_exact_order(wanted.bins)),
        partition_keys,
        ["cell"],
        _OPEN_PREFIX_SUMS,
    )
    closed_weights = {
        "b_closed": expr("b_below - b_open"),
        "c_closed": expr("c_below - c_open"),
    }
    return open_cells.withColumns(closed_weights).select(
        *by,
        *_CELL_KEYS,
        "n_rows",
        "b",
        "c",
        "lowest",
        "highest",
        *_CELL_CONTEXT_COLUMNS,
    )


def _subcells_to_open(
    subcells: DataFrame, open_cells: DataFrame, by: Sequence[str], wanted: Wanted
) -> DataFrame:
    """Select the subcells to open per group. Their number scales with the rows per task, not the table size."""
    partition_keys = [*by, "column_no"]
    join_keys = [*by, *_CELL_KEYS]
    enriched_df = subcells.join(
        broadcast_if_small(open_cells.select(*join_keys, *_CELL_CONTEXT_COLUMNS)),
        join_keys,
    )
    cumulative_df = add_window_aggregates(
        enriched_df, partition_keys, ["cell", "subcell"], _OPEN_PREFIX_SUMS
    )
    prefix_sums = {
        "b_below": expr("b_closed + b_open"),
        "c_below": expr("c_closed + c_open"),
    }
    max_gap = greatest(
        "peak", F.max(F.abs("start")).over(Window.partitionBy(partition_keys))
    )
    bounds_df = _with_gap_bounds(cumulative_df.withColumns(prefix_sums)).withColumn(
        "peak", max_gap
    )
    return bounds_df.filter(_needs_exact_order(wanted.bins)).select(*by, *_SUBCELL_KEYS)


def _with_gap_bounds(cells: DataFrame) -> DataFrame:
    """Add the signed CDF gap at each cell's start, and its bounds if either sample's values all sort first."""
    return cells.selectExpr(
        "*",
        "try_divide(b_below, n) - try_divide(c_below, m) AS start",
        "try_divide(b_below + b, n) - try_divide(c_below, m) AS high",
        "try_divide(b_below, n) - try_divide(c_below + c, m) AS low",
    )


def _needs_exact_order(bins: int) -> Column:
    """Return whether the order of the values within a cell or subcell can affect a metric."""
    may_exceed_max_gap = expr("greatest(high, -low) > peak")
    may_change_sign = expr("sign_matters AND low < 0 AND high > 0")
    first_bin, last_bin = (
        divergence.bin_no(bound, bins=bins) for bound in ("lowest", "highest")
    )
    contains_edge = (first_bin != last_bin) | expr("lowest = lo OR highest = hi")
    return (
        may_exceed_max_gap
        | may_change_sign
        | contains_edge
        | (col("n_cells") <= MAX_NUMERIC_CATEGORIES)
    ) & expr("lowest < highest")


def _bounds_straddle_threshold(column: WindowSpec, threshold: float) -> Column:
    """Return whether the threshold lies between the cell-level bounds on the normalised Wasserstein distance."""
    area_between_cells = "abs(start) * (lowest - coalesce(previous, lowest))"
    lower_bound = F.sum(
        expr(f"{area_between_cells} + greatest(low, -high, 0) * (highest - lowest)")
    ).over(column)
    upper_bound = F.sum(
        expr(f"{area_between_cells} + greatest(high, -low) * (highest - lowest)")
    ).over(column)
    variance = F.sum(
        expr("IF(b > 0, (b_spread + b * pow(b_mass / b - mass / n, 2)) / n, 0)")
    ).over(column)
    return (greatest(sqrt(variance), lit(divergence.MIN_STDDEV)) * threshold).between(
        lower_bound, upper_bound
    )


def _count_distinct(
    counts: DataFrame, by: Sequence[str], shared_baseline: bool
) -> DataFrame:
    if not shared_baseline:
        return counts.groupBy(*by, "column_no").agg(count("value").alias("n_distinct"))
    keyed_counts = counts.withColumn("key", struct("value", "category"))
    baseline_keys = keyed_counts.filter("b > 0").select(
        "column_no", "key", lit(True).alias("known")
    )
    return (
        keyed_counts.filter("c_rows > 0")
        .join(baseline_keys, ["column_no", "key"], "left")
        .join(
            broadcast(baseline_keys.groupBy("column_no").count()), "column_no", "left"
        )
        .groupBy(*by, "column_no")
        .agg(
            expr(
                "coalesce(max(count), 0) + count_if(c > 0 AND known IS NULL) AS n_distinct"
            )
        )
    )
