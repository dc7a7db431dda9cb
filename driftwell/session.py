"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import atexit
import math
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_SLICE = "spark.driftwell.rowsPerSlice"
BROADCAST_ROWS = "spark.driftwell.broadcastRows"
CSV_LINE_BREAKS = "spark.driftwell.csvLineBreaks"
OUTPUT_DIR = "spark.driftwell.outputDir"

# Caps the slice boundaries held in memory and sent to tasks. Operators that load a slice into memory split it further.
MAX_SLICES = 65_536
SLICES_PER_CORE = 4
MAX_CONCURRENT_JOBS = 4

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming monitors accept arbitrarily late data, so their state must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults and overrides. The deployment sets master and resources."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    spark = SparkSession.builder.appName("driftwell").config(map=options).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to the number of cores in local mode."""
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def fitting_shuffle_width(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`get_shuffle_partitions` while a stream starts, since Spark cannot coalesce its state later."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE, "250000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "10000"))


def get_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of slices needed for a group of ``n_rows`` rows, capped at ``MAX_SLICES``."""
    return min(max(1, math.ceil(n_rows / rows_per_slice(spark))), MAX_SLICES)


def get_parallel_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return the slice count for ``n_rows``, with at least a few per core to offset uneven hash partitioning."""
    return max(
        get_slice_count(spark, n_rows),
        min(SLICES_PER_CORE * spark.sparkContext.defaultParallelism, MAX_SLICES),
    )


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="driftwell-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, since on a cluster a machine's own disk is lost with it. It then
    gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return a query's output directory under ``spark.driftwell.outputDir``, or a new scratch path if that is unset."""
    output_root = spark.conf.get(OUTPUT_DIR, None)
    return f"{output_root}/{name}" if output_root else new_scratch_path(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Give a batch DataFrame at least one partition per core. Use before work that costs far more than a shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow lets Spark read them without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool so that one can use the executors while another is being planned."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
