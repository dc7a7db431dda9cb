"""Resumable streaming jobs that store their checkpoint and output in a single directory.

After a failure, Spark replays the last micro-batch with the same batch ID. Every job here writes each micro-batch
to a location derived from that ID, so replays are idempotent.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from driftwell.operators.prepare import union_all
from driftwell.session import fitting_shuffle_width, create_local_dataframe
from driftwell.sources.tables import exists, read_or_empty, replace_folder

EPOCH = "epoch"

# Number of micro-batches merged into one directory at each compaction level. Each value divides the next.
MERGED_SPANS = (32, 1_024, 32_768, 1_048_576)


@dataclass(frozen=True)
class EpochTable:
    """A Parquet table partitioned by micro-batch ID (starting at 0) and compacted to keep reads cheap as it grows.

    Once a range of a size in ``MERGED_SPANS`` is complete, ``compact`` merges it into a directory under ``_merged``.
    :meth:`read` loads the largest compacted ranges and the remaining partitions without listing anything else.
    A directory becomes visible only once fully written. Compaction does not delete its source directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write a micro-batch, overwriting any previous attempt, and compact the ranges it completes."""
        replace_folder(self.spark, self._folder(epoch, 1), rows.write.parquet)
        for child_span, span in zip((1, *MERGED_SPANS), MERGED_SPANS):
            if (epoch + 1) % span == 0:
                first = epoch + 1 - span
                merged_df = self.compact(
                    self._load(
                        {i: child_span for i in range(first, epoch + 1, child_span)}
                    )
                )
                replace_folder(
                    self.spark, self._folder(first, span), merged_df.write.parquet
                )

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read micro-batches ``first`` through ``last`` (inclusive), with their ``epoch`` column."""
        spans = {}
        while span := self._longest_span(first, last):
            spans[first] = span
            first += span
        return self._load(spans)

    def _longest_span(self, first: int, last: float) -> int | None:
        candidates = (
            span
            for span in (*reversed(MERGED_SPANS), 1)
            if first % span == 0 and first + span - 1 <= last
        )
        return next(
            (
                span
                for span in candidates
                if exists(self.spark, self._folder(first, span))
            ),
            None,
        )

    def _folder(self, first: int, span: int) -> str:
        return (
            f"{self.path}/{EPOCH}={first}"
            if span == 1
            else f"{self.path}/_merged/{first}-{first + span - 1}"
        )

    def _load(self, spans: Mapping[int, int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(EPOCH, LongType())])
        partition_paths = [
            self._folder(first, span) for first, span in spans.items() if span == 1
        ]
        merged_paths = [
            self._folder(first, span) for first, span in spans.items() if span > 1
        ]
        sources = [(partition_paths, {"basePath": self.path}), (merged_paths, {})]
        dfs = [
            self.spark.read.schema(schema).options(**opts).parquet(*paths)
            for paths, opts in sources
            if paths
        ]
        return union_all(dfs or [create_local_dataframe(self.spark, [], schema)])


class StreamJob(ABC):
    """Base class for streaming jobs. A job recreated with the same ``folder`` resumes from its checkpoint."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.result_path = f"{folder}/result"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the sink and output mode."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query. Any keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        with fitting_shuffle_width(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


class AppendJob(StreamJob):
    """Appends a stream to a table with exactly-once semantics, using Spark's file sink."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", self.result_path
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.result_path, self.stream.schema)


class PerBatchJob(StreamJob):
    """Processes each micro-batch with ``foreachBatch`` and stores the output in ``table``."""

    def __init__(self, stream: DataFrame, folder: str, schema: StructType):
        super().__init__(stream, folder)
        self.table = EpochTable(self.spark, self.result_path, schema, self.compact)

    def compact(self, rows: DataFrame) -> DataFrame:
        """Compact the rows of multiple micro-batches. By default, return them unchanged."""
        return rows

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch: int) -> None:
        """Process one micro-batch. Must be idempotent, since the batch may be replayed."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.process)

    def result(self) -> DataFrame:
        return self.table.read().drop(EPOCH)


class UpsertJob(PerBatchJob):
    """Upserts a streaming aggregation into a table, writing only the keys updated in each micro-batch.

    Compaction keeps only the latest row per key, so superseded updates are not read again.
    """

    def __init__(self, aggregated_df: DataFrame, keys: Sequence[str], folder: str):
        super().__init__(aggregated_df, folder, aggregated_df.schema)
        self.keys = keys

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        self.table.write(batch_df, epoch)

    def compact(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(EPOCH))
        )
        return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("update")

    def result(self) -> DataFrame:
        return self.compact(self.table.read()).drop(EPOCH)
