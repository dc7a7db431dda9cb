"""Many-to-one joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from driftwell.schema import SEED
from driftwell.session import get_broadcast_row_limit, materialize, rows_per_slice

MAX_BROADCAST_BYTES = 32 << 20
SAMPLES_PER_SALT = 100

SALT = "_salt"
_SALT_COUNT = "_salts"


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a local DataFrame, or return None if it exceeds the broadcast limits."""
    spark = df.sparkSession
    row_limit = get_broadcast_row_limit(spark)
    head = df.limit(row_limit + 1).toArrow()
    if head.num_rows > row_limit or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return spark.createDataFrame(head, df.schema)


def collect_or_materialize(df: DataFrame) -> DataFrame:
    """Collect a DataFrame that is likely small, such as class counts, for reuse. Materialize it if it is too large."""
    local_df = collect_if_small(df)
    return materialize(df) if local_df is None else local_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input, adding a broadcast hint only if it is within the broadcast limits."""
    materialized_df = materialize(df)
    local_df = collect_if_small(materialized_df)
    return materialized_df if local_df is None else broadcast(local_df)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table that has one row per key.

    A lookup within the broadcast limits is broadcast to avoid shuffling ``df``; otherwise the join is salted.
    With no join keys, the lookup must have at most one row, whose values are added as literal columns.
    """
    if not keys:
        values = lookup.first() or [None] * len(lookup.columns)
        return df.withColumns(
            {f.name: lit(v).cast(f.dataType) for f, v in zip(lookup.schema, values)}
        )
    local_lookup = collect_if_small(lookup)
    if local_lookup is None:
        return salted_join(df, lookup, keys, find_hot_keys(df, keys), how)
    return df.join(broadcast(local_lookup), list(keys), how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None, fanout: int = 1
) -> DataFrame | None:
    """Return the keys with too many rows for one task and the number of salts each needs, or None if there are none.

    Counts are estimated from a sample, which is skipped if ``n_rows`` fits in one task. ``fanout`` is the number of
    output rows per input row. The result is passed through :func:`broadcast_if_small`.
    """
    rows_per_task = rows_per_slice(df.sparkSession) / fanout
    if n_rows is not None and n_rows <= rows_per_task:
        return None
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_task)
    salt_count = ceil(count("*") / (fraction * rows_per_task)).alias(_SALT_COUNT)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, SEED)
        .groupBy(*keys)
        .agg(salt_count)
        .filter(col(_SALT_COUNT) > 1)
    )
    hot_keys = broadcast_if_small(hot_keys)
    return None if hot_keys.isEmpty() else hot_keys


def add_salt(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the rows of each hot key, and replicate that key's lookup rows for every salt value.

    Returns both DataFrames and their join keys. The salt is a hash of the whole row and its partition id, so that
    duplicate rows are spread out too and a retried task assigns every row the same salt as before.
    """
    if hot_keys is None:
        return df, lookup, list(keys)
    # Struct fields are compared null-safely, so a hot null key is salted like any other.
    salt_counts = hot_keys.select(struct(*keys).alias("_hot"), _SALT_COUNT)

    def add_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(salt_counts, struct(*keys) == col("_hot"), "left").fillna(
            1, _SALT_COUNT
        )

    hashed_df = df.withColumn(SALT, xxhash64(*df.columns, spark_partition_id()))
    salted_df = add_salt_count(hashed_df).select(
        *df.columns, pmod(SALT, _SALT_COUNT).alias(SALT)
    )
    salted_lookup = add_salt_count(lookup).select(
        *lookup.columns, expr(f"explode(sequence(0L, {_SALT_COUNT} - 1)) AS {SALT}")
    )
    return salted_df, salted_lookup, [*keys, SALT]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join that spreads each key from :func:`find_hot_keys` over multiple tasks."""
    salted_df, salted_lookup, salted_keys = add_salt(df, lookup, keys, hot_keys)
    return salted_df.join(salted_lookup, salted_keys, how).drop(SALT)
