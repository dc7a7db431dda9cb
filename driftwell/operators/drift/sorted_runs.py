"""Count the distinct values of two large samples without creating a row per value.

1. A single scan sorts each feature into slice-sized *runs*, and counts categories and missing values.
2. The runs are split by value range, and each segment is shuffled as one binary value.
3. Each range is cogrouped with both samples' cumulative counts below it, so its task can compute the gap between the
   two CDFs at each value. The task counts the values and bisects the range until no cell needs further splitting,
   following the rules in :mod:`~driftwell.operators.drift.counting`. Each cell is compressed to one point per sample.

Unlike the cells of a fixed grid, these cells can be compressed even where the two samples are very similar.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from driftwell.functions import divergence
from driftwell.functions.batches import rebatch
from driftwell.operators.drift.values import Pool, text_value
from driftwell.operators.ordering import (
    add_window_aggregates,
    estimate_quantile_boundaries,
    count_fine_slice_tasks,
)
from driftwell.operators.prepare import union_all
from driftwell.session import (
    materialize,
    rows_per_slice,
    register_module_by_value,
    get_parallel_slice_count,
)

register_module_by_value(__name__)

# Number of values sampled from each run (assuming no ties) to choose the range boundaries.
SPLIT_POINTS_PER_RUN = 200

# The sum of squares of a wider cell could overflow.
MAX_CELL_WIDTH = 1e100

_ENTRY_DTYPE = [("value", "<f8"), ("b", "<u4"), ("c", "<u4")]
_RANGE_KEYS = ["column_no", "range_no"]
_RUN_SCHEMA = "column_no int, category string, b_rows long, c_rows long, marks array<double>, entries binary"
_SEGMENT_SCHEMA = "column_no int, range_no long, b long, c long, lowest double, highest double, entries binary"
_POINT_SCHEMA = (
    "column_no int, value double, b long, c long, b_spread double, n_values long"
)


def compress_sorted_runs(pool: Pool, bins: int, n_uncompressed: int) -> DataFrame:
    """Return compressed value counts for an ungrouped pool. Each column's ``n_values`` sum to its distinct count.

    Measures remain exact for the given ``bins``, and each feature's lowest ``n_uncompressed`` values are kept as is.
    """
    spark = pool.rows.sparkSession
    n_features = len(pool.features)
    run_rows = rows_per_slice(spark)
    stride = max(1, run_rows // SPLIT_POINTS_PER_RUN)
    build_runs = partial(_build_sorted_runs, n_features, run_rows, stride)
    runs = materialize(
        pool.rows.select("b", "c", *pool.typed_cells).mapInArrow(
            build_runs, _RUN_SCHEMA
        )
    )

    split_points = runs.select(explode("marks").alias("mark"))
    n_split_points = max(split_points.count(), 1)
    cuts = estimate_quantile_boundaries(
        split_points,
        "mark",
        n_split_points,
        get_parallel_slice_count(spark, n_split_points * stride),
    )
    segments = (
        runs.select("column_no", "entries")
        .dropna()
        .mapInArrow(partial(_split_runs_by_range, cuts), _SEGMENT_SCHEMA)
    )
    tables = (segments, materialize(_compute_range_context(segments, bins)))
    grouped_segments, grouped_context = (
        df.repartition(count_fine_slice_tasks(cuts), *_RANGE_KEYS).groupBy(_RANGE_KEYS)
        for df in tables
    )
    points = grouped_segments.cogroup(grouped_context).applyInArrow(
        lambda left, right: _compress_range(left, right, n_uncompressed), _POINT_SCHEMA
    )

    category_and_null_counts = (
        runs.groupBy("column_no", "category")
        .agg(expr("sum(b_rows) AS b_rows"), expr("sum(c_rows) AS c_rows"))
        .selectExpr(
            "*",
            f"{text_value('category')} AS value",
            "bigint(category IS NOT NULL) AS n_values",
        )
        .selectExpr(
            "*", "b_rows * n_values AS b", "c_rows * n_values AS c", "0D AS b_spread"
        )
    )
    return union_all(
        [category_and_null_counts, points.selectExpr("*", "b AS b_rows", "c AS c_rows")]
    )


def _sum_weights_by_value(values: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values, followed by the per-value sums of each weight array."""
    distinct, inverse = np.unique(values, return_inverse=True)
    return [distinct, *(np.bincount(inverse, weight) for weight in weights)]


def _build_column_table(
    column_no: int, **columns: pa.Array | np.ndarray | list
) -> pa.Table:
    table = pa.table(columns)
    return table.add_column(
        0, "column_no", pa.repeat(pa.scalar(column_no, pa.int32()), table.num_rows)
    )


def _build_sorted_runs(
    n_features: int, run_rows: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each run, yield one row per category, and one per feature with its sorted entries and missing counts."""
    for run in rebatch(batches, run_rows):
        b, c = run["b"].to_numpy(), run["c"].to_numpy()
        for column_no, name in enumerate(run.column_names[2:]):
            if column_no < n_features:
                values = run[name].to_numpy()
                is_finite = np.isfinite(values)
                # Adding 0 normalises -0.0 to 0.0.
                value_counts = np.rec.fromarrays(
                    _sum_weights_by_value(
                        values[is_finite] + 0.0, b[is_finite], c[is_finite]
                    ),
                    dtype=_ENTRY_DTYPE,
                )
                category = pa.nulls(1)
                b_rows = [int(b[~is_finite].sum())]
                c_rows = [int(c[~is_finite].sum())]
                # Use a hashed offset: sampling the same ranks in every run would cluster around a few quantiles.
                split_points = [
                    value_counts.value[
                        zlib.crc32(value_counts[:stride].tobytes()) % stride :: stride
                    ].tolist()
                ]
                entries = [value_counts.tobytes() or None]
            else:
                value_counts = run.group_by(name, use_threads=False).aggregate(
                    [("b", "sum"), ("c", "sum")]
                )
                category = value_counts[name]
                b_rows = value_counts["b_sum"]
                c_rows = value_counts["c_sum"]
                split_points = entries = [None] * value_counts.num_rows
            count_cols = {
                "category": category.cast(pa.string()),
                "b_rows": b_rows,
                "c_rows": c_rows,
            }
            value_cols = {
                "marks": pa.array(split_points, pa.list_(pa.float64())),
                "entries": pa.array(entries, pa.binary()),
            }
            yield from _build_column_table(
                column_no, **count_cols, **value_cols
            ).to_batches()


def _split_runs_by_range(
    cuts: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each run into one segment per non-empty value range."""
    cuts = np.array(cuts)
    for run in (run for batch in batches for run in batch.to_pylist()):
        entries = np.frombuffer(run["entries"], _ENTRY_DTYPE)
        boundaries = np.concatenate(
            [[0], entries["value"].searchsorted(cuts), [len(entries)]]
        )
        range_no = np.flatnonzero(np.diff(boundaries))
        boundaries = np.unique(boundaries)
        offsets = pa.py_buffer((boundaries * entries.itemsize).astype(np.int32))
        yield from _build_column_table(
            run["column_no"],
            range_no=range_no,
            b=np.add.reduceat(entries["b"], boundaries[:-1], dtype=np.int64),
            c=np.add.reduceat(entries["c"], boundaries[:-1], dtype=np.int64),
            lowest=entries["value"][boundaries[:-1]],
            highest=entries["value"][boundaries[1:] - 1],
            entries=pa.Array.from_buffers(
                pa.binary(),
                len(range_no),
                [None, offsets, pa.py_buffer(run["entries"])],
            ),
        ).to_batches()


def _compute_range_context(segments: DataFrame, bins: int) -> DataFrame:
    """Return, per range, the preceding and total counts, the maximum CDF gap at any range start, and the bin edges."""
    ranges = segments.groupBy(_RANGE_KEYS).agg(
        expr("sum(b) AS b"),
        expr("sum(c) AS c"),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
    )
    preceding_aggs = {"b_below": ("sum", "b"), "c_below": ("sum", "c")}
    total_aggs = {
        "n": ("sum", "b"),
        "m": ("sum", "c"),
        "lo": ("min", "lowest"),
        "hi": ("max", "highest"),
    }
    cumulative = add_window_aggregates(
        ranges, ["column_no"], ["range_no"], preceding_aggs, total_aggs
    )
    max_gap = "max(abs(b_below / greatest(n, 1) - c_below / greatest(m, 1))) OVER (PARTITION BY column_no) AS peak"
    edges = array(
        *(divergence.bin_edge(str(edge_no), bins=bins) for edge_no in range(bins))
    )
    return cumulative.select(
        *_RANGE_KEYS, *preceding_aggs, "n", "m", expr(max_gap), edges.alias("edges")
    )


def _find_cell_starts(
    values: np.ndarray, b: np.ndarray, c: np.ndarray, context: dict, n_uncompressed: int
) -> np.ndarray:
    """Return the start index of each cell in a range. A cell holds one value, or values whose order affects no measure."""
    b_cdf = (context["b_below"] + np.append(0, b.cumsum())) / max(context["n"], 1)
    c_cdf = (context["c_below"] + np.append(0, c.cumsum())) / max(context["m"], 1)
    max_gap = max(context["peak"], np.abs(b_cdf - c_cdf).max())
    singleton_indices = np.unique(
        [
            *range(n_uncompressed),
            *values.searchsorted(context["edges"]),
            len(values) - 1,
        ]
    )
    starts = np.array([0])
    size = 1 << (len(values) - 1).bit_length()
    final_starts = []
    while len(starts):
        ends = np.minimum(starts + size, len(values))
        # Bounds on the signed CDF gap, reached if all of one sample's values sort first within the cell.
        high = b_cdf[ends] - c_cdf[starts]
        low = b_cdf[starts] - c_cdf[ends]
        may_exceed_max = np.maximum(high, -low) > max_gap
        may_cross = (low < 0) & (high > 0)
        too_wide = values[ends - 1] > values[starts] + MAX_CELL_WIDTH
        needs_split = (
            may_exceed_max
            | may_cross
            | too_wide
            | (
                singleton_indices.searchsorted(ends)
                > singleton_indices.searchsorted(starts)
            )
        )
        split_mask = needs_split & (ends - starts > 1)
        size = size // 2
        final_starts.append(starts[~split_mask])
        starts = np.concatenate(
            [starts[split_mask], starts[split_mask & (starts + size < ends)] + size]
        )
    return np.sort(np.concatenate(final_starts))


def _compress_range(
    segments: pa.Table, context_table: pa.Table, n_uncompressed: int
) -> pa.Table:
    """Compress a range to one point per cell and sample, located at that sample's mean within the cell."""
    (context,) = context_table.to_pylist()
    entries = np.frombuffer(b"".join(segments["entries"].to_pylist()), _ENTRY_DTYPE)
    values, b, c = _sum_weights_by_value(entries["value"], entries["b"], entries["c"])
    starts = _find_cell_starts(values, b, c, context, n_uncompressed)
    sizes = np.diff(starts, append=len(values))
    cell_min = values[starts]
    cell_max = values[starts + sizes - 1]

    side_counts = np.stack([b, c])
    offsets = values - cell_min.repeat(sizes)
    weights = np.add.reduceat(side_counts, starts, axis=1)
    means = np.add.reduceat(side_counts * offsets, starts, axis=1) / np.maximum(
        weights, 1
    )
    squared_deviations = np.add.reduceat(
        b * (offsets - means[0].repeat(sizes)) ** 2, starts
    )
    side, cell = np.nonzero(weights)
    centroids = np.minimum(cell_min + means, cell_max)[side, cell]
    weight = weights[side, cell]
    value, b, c, b_spread = _sum_weights_by_value(
        centroids,
        weight * (1 - side),
        weight * side,
        squared_deviations[cell] * (1 - side),
    )
    n_values = np.pad([len(values)], (0, len(value) - 1))
    counts = {"b": b.astype(np.int64), "c": c.astype(np.int64)}
    return _build_column_table(
        context["column_no"],
        value=value,
        **counts,
        b_spread=b_spread,
        n_values=n_values,
    )
