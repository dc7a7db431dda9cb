"""Tests for CSV I/O, sensor file ingestion and label encoding. All file contents are synthetic."""

import random
from functools import partial

import pytest
from pyspark.errors import PySparkException

from driftwell.operators.prepare import encode_labels, build_label_codes
from driftwell.schema import FEATURES
from driftwell.session import create_local_dataframe
from driftwell.sources.csv_tables import (
    read_csv,
    read_raw_export,
    read_readings,
    write_csv,
    write_readings,
)
from driftwell.sources.sensor_files import (
    parse_archived_readings,
    validate_files,
    watch_folder,
)
from driftwell.sources.tables import load_table, replace_partitions, replace_table
from driftwell.streaming.jobs import AppendJob
from tests import brute_force
from tests.helpers import INF, NAN, READINGS_SCHEMA, assert_rows, settings, table
from tests.odd_tables import EDGE_CASE_NAMES, HEADER, SENSOR_FILES


def test_readings_round_trip_preserves_precision_and_special_characters(
    spark, tmp_path
):
    rows = [
        (0, 0.1 + 0.2, 5e-324, -INF, 1.7976931348623157e308, name)
        for name in EDGE_CASE_NAMES
    ]
    rows += [
        (0, NAN, None, NAN, None, None),
        (0, INF, 2e23, -1.0, 1 / 3, "#"),
        (0, INF, 2e23, -1.0, 1 / 3, "#"),
    ]
    for _ in range(2):
        write_readings(
            create_local_dataframe(spark, rows, READINGS_SCHEMA), str(tmp_path)
        )
    expected = [
        [None if value is NAN or value == "" else value for value in row[1:]]
        for row in rows
    ]
    assert sorted(
        map(repr, map(list, read_readings(spark, str(tmp_path)).collect()))
    ) == sorted(map(repr, expected))
    assert {path.read_text().splitlines()[0] for path in tmp_path.glob("*.csv")} == {
        HEADER
    }


def test_csv_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_NAMES))
    write_csv(create_local_dataframe(spark, rows, "id int, name string"), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_raw_export_is_cleaned_on_read(spark, odd_dir, tmp_path):
    write_csv(
        load_table(spark, odd_dir, "image_features").repartition(3), str(tmp_path)
    )
    expected = []
    for row in brute_force.normalize_labels(table(odd_dir, "image_features")):
        features = [
            row[name] if brute_force.is_present(row[name]) else None
            for name in FEATURES
        ]
        is_usable = None not in (*features, row["label"])
        expected.append(
            (
                row["image_id"],
                row["image_name"] or None,
                row["label"],
                *features,
                is_usable,
            )
        )
    assert_rows(read_raw_export(spark, str(tmp_path)), expected)


def test_schema_is_inferred_but_raw_export_names_and_labels_remain_strings(
    spark, tmp_path
):
    path = tmp_path / "raw export.csv"
    path.write_bytes(
        f"image_name,{HEADER}\r\n007,1,2.5,1e-05,inf,01\r\n008,2,ERR,0,,02\r\n".encode()
    )
    inferred_df = read_csv(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "int",
        "string",
        "double",
        "double",
        "int",
    ]
    assert_rows(
        read_raw_export(spark, str(path)),
        [
            ("007", 1.0, 2.5, 1e-5, None, "01", False),
            ("008", 2.0, None, 0.0, None, "02", False),
        ],
    )


def test_errors_report_missing_path_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Missing CSV input: .*nowhere"):
        read_csv(spark, f"{tmp_path}/nowhere")
    (tmp_path / "narrow.csv").write_text("contrast,label\n1,clear\n")
    with pytest.raises(
        ValueError, match="lacks the columns mean_intensity, sharpness, noise_level"
    ):
        read_readings(spark, str(tmp_path))


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="other than earlier output"):
            write_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize(
    "write, read",
    [
        (replace_table, "parquet"),
        (partial(replace_partitions, column="part"), "parquet"),
        (write_csv, "csv"),
    ],
)
def test_failed_write_preserves_existing_output(spark, tmp_path, write, read):
    write(
        spark.range(3).selectExpr("string(id) AS x", "1 AS part"), f"{tmp_path}/table"
    )
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, 'new', raise_error('broken on purpose')) AS x", "1 AS part"
    )
    with pytest.raises(Exception, match="broken on purpose"):
        write(failing_df, f"{tmp_path}/table")
    assert_rows(
        spark.read.load(f"{tmp_path}/table", read, header=True).select("x"),
        ["0", "1", "2"],
    )


def test_replace_table_can_overwrite_its_source_and_keeps_a_backup(spark, tmp_path):
    stored_df = replace_table(spark.range(3), f"{tmp_path}/my table")
    assert_rows(
        replace_table(stored_df.selectExpr("id + 1 AS id"), f"{tmp_path}/my table"),
        [(1,), (2,), (3,)],
    )
    (backup_dir,) = tmp_path.glob(".my table.previous-*")
    assert_rows(
        spark.read.parquet(*map(str, backup_dir.glob("part-*"))), [(0,), (1,), (2,)]
    )


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("x\n" + '"1"\n' * 2_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        df = read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 1 and df.count() == 2_000


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_watch_folder_matches_archived_readings(spark, odd_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_id, text in enumerate(SENSOR_FILES, start=1):
        (tmp_path / "inbox" / f"{file_id}.csv").write_bytes(text.encode())
    streamed_df = AppendJob(
        watch_folder(spark, f"{tmp_path}/inbox", 4), f"{tmp_path}/out"
    ).catch_up()
    actual_df = streamed_df.selectExpr(
        "bigint(regexp_extract(file_id, '([0-9]+).csv')) AS file_id",
        "* EXCEPT (file_id)",
    )
    assert_rows(
        actual_df,
        parse_archived_readings(load_table(spark, odd_dir, "stream_files")).collect(),
    )


def test_watch_folder_handles_bare_carriage_returns_and_unclosed_quotes(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = ["1", "2.5", ",", ",", '"', "\r", "\n", "\r\n", " ", "dark"]
    texts = [
        f'{HEADER}\n1,2,3,4,a\rb\n1,"2,3,4,clear\n',
        *("".join(rng.choices(tokens, k=200)) for _ in range(20)),
    ]
    (tmp_path / "inbox").mkdir()
    for file_id, text in enumerate(texts):
        (tmp_path / "inbox" / f"file-{file_id}.csv").write_bytes(text.encode())
    streamed_df = AppendJob(
        watch_folder(spark, f"{tmp_path}/inbox"), f"{tmp_path}/out"
    ).catch_up()
    expected = [(1.0, 2.0, 3.0, 4.0, "a\rb"), (1.0, None, 3.0, 4.0, "clear")]
    assert_rows(
        streamed_df.filter("file_id LIKE '%file-0.csv'").drop("file_id"), expected
    )
    archive_df = create_local_dataframe(
        spark, enumerate(texts), "file_id long, csv_text string"
    )
    assert_rows(
        streamed_df.drop("file_id"),
        parse_archived_readings(archive_df).drop("file_id").collect(),
    )


def test_invalid_lines_are_quarantined_with_first_failure_reason(spark, tmp_path):
    reason_by_line = {
        "1,2,3": "bad_width",
        "-1,2,3,4,glare": "bad_value",
        "1,2,3,4,glare": "bad_label",
        "1,2,3,4, Dark": None,
    }
    files = [
        (1, "\n".join([HEADER, *reason_by_line])),
        (2, f"{HEADER.upper()}\n1,2,3,4,dark"),
        (3, ""),
    ]
    summary_df = validate_files(
        create_local_dataframe(spark, files, "file_id long, csv_text string"),
        str(tmp_path),
    )
    assert_rows(
        summary_df,
        [
            (1, True, 4, 0, 1, 1, 1, 1),
            (2, False, 1, 1, 0, 0, 0, 0),
            (3, False, 0, 0, 0, 0, 0, 0),
        ],
    )
    expected_quarantine = [
        (1, line, reason) for line, reason in reason_by_line.items() if reason
    ] + [(2, "1,2,3,4,dark", "bad_header")]
    assert_rows(spark.read.parquet(str(tmp_path)), expected_quarantine)


def test_strict_encoding_fails_only_on_unseen_labels(spark):
    def make_labels_df(*labels):
        return create_local_dataframe(
            spark, [(label,) for label in labels], "label string"
        )

    codes_df = build_label_codes(
        make_labels_df("b", "B", "\U0001f600", "\uff21", "b", None)
    )
    assert_rows(codes_df, [("B", 0), ("b", 1), ("\uff21", 2), ("\U0001f600", 3)])
    assert_rows(
        encode_labels(make_labels_df("b", None), codes_df, strict=True),
        [("b", 1, "known"), (None, None, "missing")],
    )
    with pytest.raises(PySparkException, match="Unseen label: glare"):
        encode_labels(make_labels_df("b", "glare"), codes_df, strict=True).count()
