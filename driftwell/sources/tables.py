"""Read and write Parquet tables on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from driftwell.schema import TABLE_SCHEMAS
from driftwell.session import create_local_dataframe, get_shuffle_partitions

BATCH_BYTES_PER_TASK = 128 << 20


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each file or directory that matches a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob pattern."""
    return len(_glob_status(spark, path)) > 0


def _hidden_sibling_path(spark: SparkSession, path: str, tag: str) -> str:
    """Return a unique sibling of ``path``, dot-prefixed so that Spark readers ignore it."""
    _, hadoop_path = _resolve_path(spark, path)
    suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return (
        f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.{tag}-{suffix}"
    )


@contextmanager
def _staging_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging path for output to ``path``, and delete anything left there on exit."""
    staging_path = _hidden_sibling_path(spark, path, "draft")
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _resolve_path(spark, staging_path)
        fs.delete(hadoop_path, True)


def _commit_staged_output(spark: SparkSession, staging_path: str, path: str) -> None:
    fs, target = _resolve_path(spark, path)
    backup = (
        _resolve_path(spark, _hidden_sibling_path(spark, path, "previous"))[1]
        if fs.exists(target)
        else None
    )
    if backup is not None and not fs.rename(target, backup):
        raise OSError(f"Could not set the earlier output at {path} aside")
    if not fs.rename(_resolve_path(spark, staging_path)[1], target):
        if backup is not None:
            fs.rename(backup, target)
        raise OSError(f"Could not move the new output to {path}")


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], own: str = "part-*"
) -> None:
    """Call ``write_fn`` with a staging directory, and move that directory to ``path`` only if the write succeeds.

    A failed write changes nothing, and a table can be rewritten from itself. Existing output is always backed up to
    a sibling ``.NAME.previous-TIME``. Fails if ``path`` contains non-metadata entries not matching the ``own`` glob.
    """
    statuses = _glob_status(spark, path)
    if len(statuses) > 0:
        n_output_entries = len(_glob_status(spark, f"{path}/{{{own},_*,.*.crc}}"))
        if (
            not statuses[0].isDirectory()
            or len(_glob_status(spark, f"{path}/*")) > n_output_entries
        ):
            raise FileExistsError(
                f"{path} holds something other than earlier output, and will not be replaced"
            )
    with _staging_dir(spark, path) as staging_path:
        write_fn(staging_path)
        _commit_staged_output(spark, staging_path, path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` with the given description if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {description}: {path}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Standard tables use an explicit schema to avoid a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def create_stream_reader(
    spark: SparkSession, schema: str | StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in bounded micro-batches to limit work lost on failure."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_shuffle_partitions(spark) * BATCH_BYTES_PER_TASK
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a growing Parquet directory, or a single file, as a stream with a fixed schema."""
    # The file source treats a plain path as a directory; a single-alternative glob also matches a file.
    return create_stream_reader(spark, schema, files_per_batch).parquet(
        re.sub(r"\.parquet$", ".{parquet}", path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    replace_folder(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    Intended for summaries and check results, which are written as one small file per partition.
    """
    spark = df.sparkSession
    with _staging_dir(spark, path) as staging_path:
        df.repartition(spark.sparkContext.defaultParallelism, column).write.partitionBy(
            column
        ).parquet(staging_path)
        if exists(spark, path):
            for partition in _glob_status(spark, f"{staging_path}/{column}=*"):
                name = partition.getPath().getName()
                _commit_staged_output(spark, f"{staging_path}/{name}", f"{path}/{name}")
        else:
            _commit_staged_output(spark, staging_path, path)
    return read_or_empty(spark, path, df.schema).select(df.columns)
