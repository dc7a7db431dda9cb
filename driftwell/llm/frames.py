"""Shared DataFrame helpers: document keys, skew-resistant joins and checkpointing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from driftwell.session import materialize, get_shuffle_partitions

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_BYTES = 16 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Left or inner join checkpointed ``rows`` to a lookup table, salting the join key to handle skew.

    There is one salt value per shuffle partition. Distinct (key, salt) pairs are joined to the lookup table, and the
    result is joined back on key and salt, so neither join sends all of a hot key's rows to one task. The salt is
    derived from ``salt_by`` and the row's checkpointed partition id, so exact duplicates are distributed too.
    """
    salt_col = unique_column_name(rows, "salt")
    salt_hash = xxhash64(salt_by, spark_partition_id())
    salted = rows.withColumn(
        salt_col, pmod(salt_hash, lit(get_shuffle_partitions(rows.sparkSession)))
    )
    matches = salted.select(key, salt_col).distinct().join(lookup_table, key)
    return salted.join(matches, [key, salt_col], how).drop(salt_col)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads this setting when a DataFrame is created, hence the extra select.
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def fits_broadcast(checkpointed_df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, measuring its size on the executors."""
    size_bytes = checkpointed_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def prepare_join_side(keys: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of join keys and broadcast it if small enough, to avoid shuffling document text."""
    keys = checkpoint_and_release(keys)
    return broadcast(keys) if fits_broadcast(keys) else keys
