"""Parse and validate sensor CSV files, from a watched directory or archived as ``file_id, csv_text`` rows."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    forall,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from driftwell.functions.cleaning import null_as_false, normalize_label
from driftwell.functions.csv_text import decimal_number, split_fields, split_lines
from driftwell.operators.prepare import nullify_non_finite
from driftwell.schema import FEATURES, KNOWN_LABELS, LABEL, READING_COLUMNS
from driftwell.session import materialize, get_shuffle_partitions
from driftwell.sources.tables import replace_table, create_stream_reader

# Reasons for rejecting a line, in the order they are checked.
REJECTION_CAUSES = ("bad_header", "bad_width", "bad_value", "bad_label")

LINES_PER_BLOCK = 1_000
BYTE_ORDER_MARK = "\ufeff"


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings from CSV files with a header row as they arrive in a directory. ``file_id`` is the file path.

    Each file is read whole, so it must fit in a task's memory. Its lines are then parsed in parallel.
    """
    files = create_stream_reader(spark, "csv_text string", files_per_batch).text(
        path, wholetext=True
    )
    return parse_archived_readings(
        files.withColumn("file_id", col("_metadata.file_path"))
    )


def parse_archived_readings(files: DataFrame) -> DataFrame:
    """Parse readings from a table or stream of files by field position. A malformed field does not affect others."""
    lines = files.select(
        "file_id", posexplode(split_lines("csv_text")).alias("line_no", "line")
    )
    fields_df = _repartition_lines(lines.filter("line_no > 0")).select(
        "file_id", split_fields("line").alias("fields")
    )
    feature_cols = [
        decimal_number(get("fields", i)).alias(name) for i, name in enumerate(FEATURES)
    ]
    return nullify_non_finite(
        fields_df.select(
            "file_id",
            *feature_cols,
            normalize_label(get("fields", len(FEATURES))).alias(LABEL),
        )
    )


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines in blocks to avoid skew from large files. Parsing costs far more than the shuffle."""
    return lines.repartition(
        get_shuffle_partitions(lines.sparkSession),
        "file_id",
        expr(f"line_no div {LINES_PER_BLOCK}"),
    )


def validate_lines(
    files: DataFrame, allowed_labels: Sequence[str] = KNOWN_LABELS
) -> DataFrame:
    """Return every line of the archived files with its rejection ``cause``, which is null for valid lines.

    The header is line 0 and has no cause; an empty file also gets that row. Each row includes its file's
    ``header_ok`` and ``n_rows``, the number of lines after the header.
    """
    header = split_fields(regexp_replace(get("lines", 0), f"^{BYTE_ORDER_MARK}", ""))
    file_level_cols = {
        "header_ok": null_as_false(header == lit(list(READING_COLUMNS))),
        "n_rows": expr("greatest(size(lines) - 1, 0L)"),
    }
    lines = (
        files.select("file_id", split_lines("csv_text").alias("lines"))
        .withColumns(file_level_cols)
        .select(
            "file_id",
            *file_level_cols,
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .fillna(0, "line_no")
    )
    feature_values = transform(F.slice("fields", 1, len(FEATURES)), decimal_number)
    label = normalize_label(get("fields", len(FEATURES)))
    cause = (
        when(col("line_no") == 0, None)
        .when(~col("header_ok"), "bad_header")
        .when(size("fields") != len(READING_COLUMNS), "bad_width")
        .when(
            ~forall(
                feature_values,
                lambda x: null_as_false(x.between(0, sys.float_info.max)),
            ),
            "bad_value",
        )
        .when(~null_as_false(label.isin(*allowed_labels)), "bad_label")
    )
    return (
        _repartition_lines(lines)
        .withColumn("fields", split_fields("line"))
        .select(*lines.columns, cause.alias("cause"))
    )


def validate_files(
    files: DataFrame, quarantine_path: str, allowed_labels: Sequence[str] = KNOWN_LABELS
) -> DataFrame:
    """Write invalid lines from archived files to a quarantine table and return per-file line counts by cause."""
    # Keep only headers and invalid lines. A plain filter would be pushed down and parse every line again.
    explode_filter = expr(
        "explode(array_repeat(0, int(line_no = 0 OR cause IS NOT NULL))) AS _kept"
    )
    lines = materialize(
        validate_lines(files, allowed_labels).select("*", explode_filter).drop("_kept")
    )
    replace_table(
        lines.filter("line_no > 0").select("file_id", "line", "cause"), quarantine_path
    )
    return lines.groupBy("file_id", "header_ok", "n_rows").agg(
        *(
            count_if(col("cause") == cause).alias(f"n_{cause}")
            for cause in REJECTION_CAUSES
        ),
        (col("n_rows") - count("cause")).alias("n_valid"),
    )
