"""Preprocessing for labelled tables: projection, cleaning, key generation, label encoding and class weighting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from driftwell.functions.cleaning import (
    all_finite,
    finite_or_null,
    floor_at_zero,
    normalize_label,
)
from driftwell.functions.utc import utc_date, utc_week
from driftwell.operators.joins import join_lookup, collect_or_materialize
from driftwell.operators.ordering import add_class_window_aggregates
from driftwell.schema import CAPTURE_DATE, CAPTURED_AT, FEATURES, LABEL
from driftwell.session import rows_per_slice, get_shuffle_partitions

# By default, JSON timestamps have only millisecond precision and use the session time zone.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def project_readings(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by the features and the label."""
    return df.select(*keep, *features, label)


def filter_by_labels(
    df: DataFrame, labels: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the rows whose label is in ``labels``."""
    return df.filter(col(label).isin(*labels))


def normalize_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Lowercase and trim labels, replacing empty ones with null."""
    return df.withColumn(label, normalize_label(label))


def with_capture_date(df: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp and add the UTC capture date."""
    return df.filter(col(CAPTURED_AT).isNotNull()).withColumn(
        CAPTURE_DATE, utc_date(CAPTURED_AT)
    )


def with_capture_week(df: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp and add ``week_start``, the Monday of the UTC capture week."""
    return df.filter(col(CAPTURED_AT).isNotNull()).withColumn(
        "week_start", utc_week(CAPTURED_AT)
    )


def nullify_non_finite(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace NaN and infinite feature values with null."""
    return df.withColumns({name: finite_or_null(name) for name in features})


def clip_negatives(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Clip negative feature values to 0."""
    return df.withColumns({name: floor_at_zero(name) for name in features})


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows that match the condition, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def is_usable(features: Sequence[str] = FEATURES, label: str = LABEL) -> Column:
    """Return a predicate for valid training rows: the label is not null and all features are finite."""
    return col(label).isNotNull() & all_finite(features)


def filter_usable_rows(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the rows that are valid for training."""
    return df.filter(is_usable(features, label))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    sources: Mapping[object, DataFrame], column: str = "dataset"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in sources.items()
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, adding a 1-based copy index in ``index_col``.

    Each row is first exploded into chunks that are repartitioned across all tasks, so it can yield billions of copies.
    """
    spark = df.sparkSession
    chunk_size = rows_per_slice(spark)
    chunks = df.filter(col(count_col) > 0).withColumn(
        "_first", expr(f"explode(sequence(1L, {count_col}, {chunk_size}))")
    )
    indices = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_col})))"
    )
    return (
        chunks.repartition(get_shuffle_partitions(spark), *chunks.columns)
        .withColumn(index_col, indices)
        .drop("_first")
    )


def ensure_key(df: DataFrame, key: str) -> DataFrame:
    """If the key column is missing, add a surrogate key based on row content and independent of row order.

    Duplicate rows are counted and numbered; the key is a 128-bit hash of the row and its copy number.
    """
    if key in df.columns:
        return df
    copies = repeat_rows(
        df.groupBy(df.columns).agg(count("*").alias("_copies")), "_copies", "_copy_no"
    )
    return copies.select(
        md5(to_json(struct(*df.columns, "_copy_no"), LOSSLESS_JSON_OPTIONS)).alias(key),
        *df.columns,
    )


def class_sizes(df: DataFrame, label: str = LABEL, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each non-null label as ``class_rows``."""
    return (
        df.filter(col(label).isNotNull())
        .groupBy(*by, label)
        .agg(count("*").alias("class_rows"))
    )


def build_label_codes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Assign each distinct label a 0-based ``label_code``, in code point order."""
    labels = df.select(label).dropna().distinct()
    numbered = add_class_window_aggregates(
        labels, [], [label], before={"label_code": ("sum", lit(1))}
    )
    return numbered.withColumn("label_code", col("label_code").cast("int"))


def encode_labels(
    df: DataFrame, codes: DataFrame, label: str = LABEL, strict: bool = False
) -> DataFrame:
    """Add ``label_code`` and ``label_status`` (known, missing or unseen).

    With ``strict``, an unseen label fails the Spark job at execution time.
    """
    code = col("label_code")
    is_unseen = col(label).isNotNull() & code.isNull()
    status = when(is_unseen, "unseen").when(code.isNull(), "missing").otherwise("known")
    encoded = join_lookup(df, codes, [label], "left")
    if strict:
        encoded = encoded.filter(
            assert_true(~is_unseen, concat(lit("Unseen label: "), label)).isNull()
        )
    return encoded.select(*df.columns, code, status.alias("label_status"))


def decode_labels(df: DataFrame, codes: DataFrame, label: str = LABEL) -> DataFrame:
    """Look up the label for each ``label_code`` and add it as ``decoded_label``."""
    lookup = codes.withColumnRenamed(label, "decoded_label")
    return join_lookup(df, lookup, ["label_code"], "left").select(
        *df.columns, "decoded_label"
    )


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute each label's ``class_rows`` and the per-row ``weight`` that gives every class the same total weight."""
    sizes = collect_or_materialize(class_sizes(df, label))
    n_rows, n_classes = sizes.agg(F.sum("class_rows"), count("*")).first()
    return sizes.withColumn(
        "weight", float(n_rows or 0) / (col("class_rows") * n_classes)
    )


def with_balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the labelled rows with ``class_rows`` and a ``weight`` that balances the classes."""
    return join_lookup(df, class_weights(df, label), [label])
