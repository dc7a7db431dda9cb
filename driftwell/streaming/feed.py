"""Streaming jobs that write deduplicated or scored readings from the live feed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, log, rint
from pyspark.sql.types import NumericType, StructType

from driftwell.operators.classifier import Classifier
from driftwell.schema import CAPTURED_AT, FEATURES, LABEL, READING_KEY, TABLE_SCHEMAS
from driftwell.streaming.jobs import PerBatchJob

FEED_SCHEMA = TABLE_SCHEMAS["stream_readings"]

# Records that match on all of these columns are duplicates.
DEDUPLICATION_KEYS = (READING_KEY, "device_id", CAPTURED_AT, *FEATURES, LABEL)


def _build_key_range_filter(batch: DataFrame) -> Column:
    """Build a data-skipping predicate from a few ranges that cover the values of the batch's first column.

    Numeric keys are bucketed by log4 of their distance from the maximum, so a very old key does not widen other ranges.
    """
    key, bucket = col(batch.columns[0]), lit(None)
    if isinstance(batch.schema[0].dataType, NumericType):
        max_key = batch.agg(F.max(key).cast("double")).first()[0]
        bucket = rint(log(4.0, lit(max_key) - key.cast("double") + 1))
    ranges = batch.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(
        operator.or_, (key.between(low, high) for _, low, high in ranges), key.isNull()
    )


class DeduplicationJob(PerBatchJob):
    """Stores each reading once, no matter how late a duplicate arrives.

    Each micro-batch is anti-joined against the output table. ``dropDuplicates`` would keep every reading in the state
    store indefinitely and send all its duplicates to one task. Here duplicates are aggregated before the shuffle,
    compacted data is sorted by the first column, and only data near the micro-batch's key ranges is read back.
    """

    def __init__(
        self, feed: DataFrame, folder: str, columns: Sequence[str] = DEDUPLICATION_KEYS
    ):
        readings = feed.select(*columns)
        super().__init__(readings, folder, readings.schema)

    def compact(self, df: DataFrame) -> DataFrame:
        return df.orderBy(df.columns[0])

    def process(self, batch: DataFrame, epoch: int) -> None:
        # Grouping normalizes -0.0 to 0.0, so take floating-point values from one of the original rows.
        float_cols = [
            name for name, dtype in batch.dtypes if dtype in ("double", "float")
        ]
        first_values = [first(name).alias(f"_{name}") for name in float_cols]
        grouped_df = batch.groupBy(batch.columns).agg(count("*"), *first_values)
        new_df = grouped_df.withColumns(
            {name: col(f"_{name}") for name in float_cols}
        ).select(batch.columns)
        if epoch > 0:
            existing_df = self.table.read(last=epoch - 1).filter(
                _build_key_range_filter(batch)
            )
            join_condition = reduce(
                operator.and_,
                (new_df[name].eqNullSafe(existing_df[name]) for name in batch.columns),
            )
            new_df = new_df.join(existing_df, join_condition, "anti")
        self.table.write(new_df, epoch)


class ScoringJob(PerBatchJob):
    """Scores each incoming record once with a saved model, which is loaded before the stream starts."""

    def __init__(
        self,
        feed: DataFrame,
        model_path: str,
        folder: str,
        keep: Sequence[str] = (READING_KEY, "batch_id"),
    ):
        self.model = Classifier.load(feed.sparkSession, model_path)
        input_df = feed.select(*dict.fromkeys([*keep, *self.model.features]))
        prediction_schema = StructType.fromDDL("scored boolean, prediction string")
        super().__init__(
            input_df,
            folder,
            StructType([*feed.select(*keep).schema, *prediction_schema]),
        )

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.table.write(self.model.score(batch).select(self.table.schema.names), epoch)
