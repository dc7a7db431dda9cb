"""Read and write CSV with a header row, the format of the raw export and of datasets passed between stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl, nullif, regexp_count
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from driftwell.functions.cleaning import null_as_false
from driftwell.operators.prepare import is_usable, normalize_labels, nullify_non_finite
from driftwell.schema import FEATURES, LABEL, RAW_KEY, READING_KEY
from driftwell.session import CSV_LINE_BREAKS
from driftwell.sources.tables import replace_folder, require_path

# Quotes are doubled as in RFC 4180, so a backslash is an ordinary character. An empty field is null; using a Unicode
# noncharacter as the null marker keeps Spark from reading a quoted empty string as null too.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\uffff",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 250_000


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has unbalanced quotes. The scan skips CSV parsing and can split large files."""
    if override := spark.conf.get(CSV_LINE_BREAKS, None):
        return override.lower() == "true"
    quoted_lines = spark.read.text(path).filter(col("value").contains('"'))
    return not quoted_lines.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read CSV files with a header row, inferring the type of any column not in ``column_types``.

    Schema inference costs a pass over the data and is skipped if no column needs it. A file whose header differs
    from the first file's raises an error instead of silently misaligning columns.

    Large files are split across tasks unless a quoted field contains a line break. Set
    ``spark.driftwell.csvLineBreaks`` to true or false to skip the scan that detects multiline fields.
    """
    require_path(spark, path, "CSV input")
    column_types = column_types or {}
    options = {**READ_OPTIONS, "multiLine": _has_quoted_line_breaks(spark, path)}
    file_schema = spark.read.csv(path, **options).schema
    if not set(file_schema.names) <= set(column_types):
        file_schema = spark.read.csv(path, inferSchema=True, **options).schema
    schema = StructType(
        [
            StructField(field.name, column_types.get(field.name, field.dataType))
            for field in file_schema
        ]
    )
    return spark.read.csv(path, schema=schema, enforceSchema=False, **options)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row, replacing existing output and preserving precision and whitespace."""
    replace_folder(
        df.sparkSession,
        path,
        df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv,
    )


def write_readings(
    df: DataFrame, path: str, features: Sequence[str] = FEATURES, label: str = LABEL
) -> None:
    """Write the intermediate CSV layout: features, then label, with null, NaN and empty strings as empty fields."""
    feature_cols = [nanvl(name, lit(None)).alias(name) for name in features]
    write_csv(
        df.select(
            *feature_cols, nullif(col(label).cast("string"), lit("")).alias(label)
        ),
        path,
    )


def read_readings(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Load readings in the intermediate CSV layout, including any extra columns."""
    column_types = {
        READING_KEY: LongType(),
        label: StringType(),
        **dict.fromkeys(features, DoubleType()),
    }
    return _require_columns(
        read_csv(spark, path, column_types), [*features, label], path
    )


def read_raw_export(
    spark: SparkSession,
    path: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Read the raw export, normalize labels, nullify invalid and empty values, and flag complete rows as ``usable``.

    Types are inferred, except that image names and labels stay strings even when they look numeric.
    """
    column_types = {
        RAW_KEY: LongType(),
        "image_name": StringType(),
        label: StringType(),
    }
    raw_df = _require_columns(
        read_csv(spark, path, column_types), [*features, label], path
    )
    typed_df = raw_df.withColumns(
        {name: col(name).try_cast("double") for name in features}
    )
    cleaned_df = normalize_labels(
        nullify_non_finite(typed_df, features), label
    ).replace("", None)
    return cleaned_df.withColumn("usable", null_as_false(is_usable(features, label)))


def _require_columns(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df
