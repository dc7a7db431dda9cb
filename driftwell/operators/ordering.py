"""Running aggregates and ranks over groups of any size.

A window function processes each group in a single task. To avoid that, a large input is first split into *slices*:
sort key ranges with roughly equal row counts. The window runs within each slice, and the results are merged with
a small table of per-slice aggregates. Slice boundaries affect load balancing across tasks, never the result.
"""

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from driftwell.operators.joins import collect_if_small, broadcast_if_small
from driftwell.schema import SEED
from driftwell.session import (
    materialize,
    rows_per_slice,
    get_slice_count,
    get_parallel_slice_count,
)

SLICE = "_slice"
SAMPLES_PER_SLICE = 20
SKETCH_ACCURACY = 10_000

# Hash partitioning distributes slices unevenly, so use several fine-grained slices per task to limit skew.
FINE_SLICES_PER_SLICE = 8
FINE_SLICES_PER_TASK = 4

# A mergeable aggregate: the function name ("sum", "min" or "max") and its input column.
Aggregate = tuple[str, Column | str]

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: coalesce(a + b, a, b),
    "min": least,
    "max": greatest,
}


def estimate_quantile_boundaries(
    df: DataFrame, key: Column | str, n_rows: int, n_buckets: int
) -> list[float]:
    """Estimate boundaries for about ``n_buckets`` equal-frequency buckets of a numeric key.

    Samples a few rows per bucket. A value frequent enough to span more than one bucket gets its own bucket.
    """
    fraction = min(1.0, n_buckets * SAMPLES_PER_SLICE / n_rows)
    sample = (
        df.select(key)
        .sample(fraction, SEED)
        .dropna()
        .toArrow()
        .column(0)
        .to_numpy()
        .astype(float)
    )
    step = max(1, len(sample) // n_buckets)
    boundaries, counts = np.unique(np.sort(sample)[step::step], return_counts=True)
    return np.union1d(
        boundaries, np.nextafter(boundaries[counts > 1], sys.float_info.max)
    ).tolist()


def find_slice_boundaries(
    df: DataFrame,
    key: Column | str,
    n_rows: int,
    largest_group: int | None = None,
    thin: bool = False,
) -> list[float]:
    """Return slice boundaries for the numeric sort key of a table with ``n_rows`` rows.

    Returns an empty list if the largest group fits in one slice. ``largest_group`` defaults to ``n_rows``.
    Set ``thin`` to get fine-grained slices for use with :func:`count_fine_slice_tasks`.
    """
    spark = df.sparkSession
    if get_slice_count(spark, n_rows if largest_group is None else largest_group) == 1:
        return []
    return estimate_quantile_boundaries(
        df,
        key,
        n_rows,
        get_parallel_slice_count(
            spark, n_rows * (FINE_SLICES_PER_SLICE if thin else 1)
        ),
    )


def count_fine_slice_tasks(boundaries: Sequence[float]) -> int:
    """Return the task count that keeps the rows per task bounded as the table grows."""
    return math.ceil((len(boundaries) + 1) / FINE_SLICES_PER_TASK)


def with_slices(
    df: DataFrame, key: Column | str, boundaries: Sequence[float]
) -> DataFrame:
    """Assign each row a slice ID by bucketing its key. Null keys sort first, as they do in Spark."""
    if not boundaries:
        return df
    keyed = df.withColumn("_key", coalesce(key, lit(-math.inf)))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_key", outputCol="_bucket"
    )
    # A nullable slice ID would add a filter to one side of the join in add_window_aggregates, causing a second shuffle.
    return bucketizer.transform(keyed).select(
        *df.columns, expr(f"coalesce(int(_bucket), 0) AS {SLICE}")
    )


def split_off_large_groups(
    df: DataFrame, group_sizes: DataFrame, row_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and groups that need slicing (None if there are none).

    ``group_sizes`` holds each group's keys and ``count``, and each row counts as ``row_weight`` rows. The first
    DataFrame is partitioned by the keys, so later per-group operations need no shuffle.
    """
    keys = group_sizes.columns[:-1]
    large_groups = broadcast_if_small(
        group_sizes.filter(
            F.col("count") * row_weight > rows_per_slice(df.sparkSession)
        )
    )
    if large_groups.isEmpty():
        return df.repartition(*keys), None
    return df.join(large_groups, keys, "anti").repartition(*keys), df.join(
        large_groups, keys, "semi"
    )


def with_range_slices(
    df: DataFrame, columns: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition about ``n_rows`` rows into slices by columns of any type: group keys, then sort columns.

    Spark recomputes the range boundaries on every execution, so the result is materialized to keep them stable.
    """
    if get_slice_count(df.sparkSession, n_rows) == 1:
        return df
    partitioned = df.repartitionByRange(
        get_parallel_slice_count(df.sparkSession, n_rows), *columns
    )
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def slice_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the window partition columns: the keys, plus the slice column if present."""
    return [*keys, SLICE] if SLICE in df.columns else list(keys)


def add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, Aggregate] | None = None,
    total: Mapping[str, Aggregate] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group (``before``) and over the whole group (``total``).

    If ``df`` has slices, they must be consistent with ``order_by``. Keys must not be null. A sum over no rows is 0.
    ``tasks`` sets the number of partitions used to sort the slices. By default Spark coalesces them by compressed
    size, which can be far less than the memory needed to sort them.
    """
    before, total = before or {}, total or {}
    partition_cols = slice_keys(df, keys)
    if SLICE not in partition_cols:
        result = df.select("*", *_build_window_columns(keys, order_by, before, total))
    else:
        aggregates = {**before, **total}
        per_slice = df.groupBy(partition_cols).agg(
            *(
                _AGGREGATE_FUNCTIONS[func](col).alias(name)
                for name, (func, col) in aggregates.items()
            )
        )
        preceding_aggs = {
            f"_carried_{name}": (func, name) for name, (func, _) in before.items()
        }
        total_aggs = {name: (func, name) for name, (func, _) in total.items()}
        cross_slice = per_slice.select(
            *partition_cols,
            *_build_window_columns(keys, [SLICE], preceding_aggs, total_aggs),
        )
        partitioned = df if tasks is None else df.repartition(tasks, *partition_cols)
        result = (
            partitioned.select(
                "*", *_build_window_columns(partition_cols, order_by, before, {})
            )
            .join(cross_slice, partition_cols, "left")
            .withColumns(
                {
                    n: _MERGE_FUNCTIONS[func](F.col(f"_carried_{n}"), F.col(n))
                    for n, (func, _) in before.items()
                }
            )
            .drop(*preceding_aggs)
        )
    sum_cols = [
        name for name, (func, _) in {**before, **total}.items() if func == "sum"
    ]
    return result.withColumns({name: coalesce(name, lit(0)) for name in sum_cols})


def add_class_window_aggregates(
    classes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, Aggregate] | None = None,
    total: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Apply :func:`add_window_aggregates` to a table with one row per class, allowing null keys.

    Such a table is usually tiny, but can be as large as its source if the labels are free text, so its size is checked
    and it is sliced if needed.
    """
    local_df = collect_if_small(classes)
    if local_df is not None:
        return add_window_aggregates(
            local_df.coalesce(1), keys, order_by, before, total
        )
    # Wrap the keys in a struct for null-safe equality.
    materialized = materialize(classes.withColumn("_group", struct(lit(0), *keys)))
    sliced = with_range_slices(
        materialized, ["_group", *order_by], materialized.count()
    )
    return add_window_aggregates(sliced, ["_group"], order_by, before, total).drop(
        "_group", SLICE
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, Aggregate],
    total: Mapping[str, Aggregate],
) -> list[Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return [
        _AGGREGATE_FUNCTIONS[func](col).over(frame).alias(name)
        for frame, aggregates in ((preceding_frame, before), (full_frame, total))
        for name, (func, col) in aggregates.items()
    ]


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order_by`` must have no ties."""
    counted = add_window_aggregates(
        df, keys, order_by, before={output_col: ("sum", lit(1))}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1).drop(SLICE)


def order_statistic(df: DataFrame, column: str, rank: int, n_rows: int) -> float:
    """Return the exact value at a 1-based ascending ``rank`` among the ``n_rows`` values of a column.

    A quantile sketch bounds the result, so only values within the bounds are sorted. Smaller values are clamped
    to the lower bound.
    """
    quantiles = np.clip(
        [
            (rank - 1) / n_rows - 2 / SKETCH_ACCURACY,
            rank / n_rows + 2 / SKETCH_ACCURACY,
        ],
        0,
        1,
    )
    low, high = df.agg(
        percentile_approx(column, quantiles.tolist(), SKETCH_ACCURACY)
    ).first()[0]
    candidates = materialize(
        df.filter(F.col(column) <= high)
        .groupBy(greatest(column, lit(low)).alias("value"))
        .count()
    )
    sliced = with_slices(
        candidates,
        "value",
        find_slice_boundaries(candidates, "value", candidates.count()),
    )
    ranked = add_window_aggregates(
        sliced, [], ["value"], before={"below": ("sum", "count")}
    )
    return ranked.filter(F.col("below") < rank).agg(F.max("value")).first()[0]
