"""Helpers for applying NumPy and Arrow kernels to a column in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwell.llm.frames import unique_column_name

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_LENGTH = 1 << 19

T = TypeVar("T")
Kernel = Callable[[pa.Array], Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 << 20)


def sanitize_text(column: str) -> Column:
    """Prepare text for kernels by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_slices(
    values: pa.Array, chunk_length: int = CHUNK_LENGTH
) -> Iterator[slice]:
    """Return row slices covering about ``chunk_length`` bytes or list elements each. Values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy() + 1)[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(starts // chunk_length, prepend=-1)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the given offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def arrow_schema(fields: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(fields) if isinstance(fields, str) else fields
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def once_per_worker(
    spark: SparkSession, data: T, build_kernel: Callable[[T], Kernel]
) -> Callable[[], Kernel]:
    """Broadcast ``data`` and return a factory that builds one kernel per Python worker, reusing it and its caches.

    The kernel is stored in the worker's copy of the broadcast, which Spark evicts when the worker runs unrelated tasks.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_kernel() -> Kernel:
        if "kernel" not in broadcast.value:
            broadcast.value["kernel"] = build_kernel(broadcast.value["data"])
        return broadcast.value["kernel"]

    return get_kernel


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    fields: str,
    make_kernel: Callable[[], Kernel],
    chunk_length: int = CHUNK_LENGTH,
) -> DataFrame:
    """Add the columns in ``fields``, computed from ``source``, overwriting existing columns with the same names.

    Each task calls ``make_kernel`` once. The kernel maps a chunk of values to one sequence per field. No shuffle is
    required, and only ``source`` is transferred from the JVM to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(fields)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for values in batches:
            for row_slice in iter_chunk_slices(values, chunk_length):
                yield to_record_batch(
                    kernel(values[row_slice]), schema
                ).to_struct_array()

    # Kernels are deterministic, but marking the UDF nondeterministic stops Catalyst from re-evaluating it in a filter.
    udf = arrow_udf(compute, StructType.fromDDL(fields)).asNondeterministic()
    tmp_col = unique_column_name(df, "result")
    return (
        df.withColumn(tmp_col, udf(source))
        .withColumns({f: col(tmp_col)[f] for f in schema.names})
        .drop(tmp_col)
    )
