"""Hand-computed test cases for queries that are otherwise only checked against SQL. All rows are synthetic."""

from datetime import timedelta
from math import log, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftwell.queries import drift, preparation, profiling, records, streams
from tests.helpers import NAN, assert_rows, run_queries_concurrently
from tests.odd_tables import SCHEMAS, START

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
NEXT_DAY = START + DAY
MONDAY, TUESDAY = START.date(), NEXT_DAY.date()

READING_COLUMNS = ("reading_id", "device_id", "captured_at", "contrast", "label")
BASELINE_ROWS = [
    (1, 1, None, 1.0, "a"),
    (2, 1, None, 1.0, "a"),
    (3, 1, None, 3.0, "a"),
    (4, 1, None, 3.0, "b"),
]
CURRENT_ROWS = [
    (1, 1, START, 3.0, "a"),
    (2, 2, START, 1.0, "b"),
    (3, 2, NEXT_DAY, 3.0, "b"),
    (4, 2, NEXT_DAY, 7.0, "c"),
]

# Table name -> (populated columns, rows).
TABLES = {
    "baseline_readings": (
        (*READING_COLUMNS, "mean_intensity", "sharpness", "noise_level"),
        [(*r, 0, 0, 0) for r in BASELINE_ROWS],
    ),
    "clean_readings": (
        READING_COLUMNS,
        [(1, 1, None, 2.0, "a"), (2, 1, None, NAN, "a"), (3, 1, None, None, None)],
    ),
    "current_readings": (READING_COLUMNS, CURRENT_ROWS),
    "stream_readings": (
        (*READING_COLUMNS, "batch_id", "received_at"),
        [(*row, 0, START) for row in CURRENT_ROWS[:2] * 2],
    ),
    "model_versions": (
        ("model_name", "model_version", "created_at"),
        [("m", 1, START), ("m", 2, START)],
    ),
    "prediction_log": (
        (
            "prediction_id",
            "model_name",
            "model_version",
            "scored_at",
            "served_label",
            "label",
        ),
        [
            (1, "m", 1, START, "a", "a"),
            (2, "m", 1, START + 8 * DAY, "b", "a"),
            *[(3, "m", 2, START, "a", "a")] * 2,
        ],
    ),
    "tracking_runs": (
        ("run_id", "experiment", "run_name", "run_status", "started_at", "ended_at"),
        [
            ("t", "e", "baseline_training", "FINISHED", START, START + HOUR),
            *(
                (
                    f"d{i}",
                    "e",
                    "drift_detection",
                    "FINISHED",
                    START + i * DAY,
                    START + i * DAY,
                )
                for i in range(4)
            ),
        ],
    ),
    "run_params": (
        ("run_id", "param_name", "param_value"),
        [("t", "training_samples", "12")],
    ),
    "run_metrics": (
        ("run_id", "metric_name", "feature", "metric_value", "logged_at"),
        [
            ("t", "baseline_accuracy", None, 0.9, START),
            ("t", "baseline_accuracy", None, 0.75, START + HOUR),
            *(
                (f"d{i}", "psi", "contrast", psi, START)
                for i, psi in enumerate([0.3, 0.9, 0.2, 0.4])
            ),
        ],
    ),
}

CONTRAST_FILTER = "feature = 'contrast'"
JENSEN_SHANNON_DISTANCE = sqrt(
    (0.75 * log(6 / 5) + 0.25 * log(2 / 3) + 0.5 * log(4 / 5) + 0.5 * log(4 / 3)) / 2
)

# Query -> (filter applied to its result, expected rows).
EXAMPLES = {
    drift.device_against_fleet: (
        CONTRAST_FILTER,
        [(1, "contrast", 1, 3, 1 / 3, 0), (2, "contrast", 3, 1, 1 / 3, 2)],
    ),
    drift.trailing_week_drift: (
        CONTRAST_FILTER,
        [
            (MONDAY, "contrast", 0, 2, None, None, None),
            (TUESDAY, "contrast", 2, 2, 0.5, log(1_000_001), "critical"),
        ],
    ),
    drift.drift_onset: (CONTRAST_FILTER, [("contrast", TUESDAY, 2, 2, 0.5, 0.5)]),
    drift.label_share_shift: (
        "label != 'b'",
        [
            (MONDAY, "a", 3, 1, 0.75, 0.25, "both"),
            (MONDAY, "c", 0, 1, 0.0, 0.25, "new"),
        ],
    ),
    records.run_overview: (
        "run_id = 't'",
        [("t", "e", "baseline_training", "FINISHED", 3600.0, 1, 12, 0.75, None)],
    ),
    records.feature_drift_history: (
        CONTRAST_FILTER,
        [("e", "contrast", 4, 3, 0.9, 0.4, 2, 1)],
    ),
    records.accuracy_delta: (
        "true",
        [("m", 1, 0.5, None, None, None), ("m", 2, 1.0, 1, 0.5, 0.5)],
    ),
    records.accuracy_by_model_age: ("true", [("m", 0, 2, 2, 1.0), ("m", 1, 1, 1, 0.0)]),
    records.confusion_matrix: (
        "true",
        [
            ("m", 1, "a", "a", 1, 0.5),
            ("m", 1, "a", "b", 1, 0.5),
            ("m", 2, "a", "a", 1, 1.0),
        ],
    ),
    profiling.feature_stats: (
        CONTRAST_FILTER,
        [
            ("baseline", "contrast", 4, 0, 2.0, 1.0, 3.0, 1.0, sqrt(4 / 3)),
            ("clean", "contrast", 1, 2, 2.0, 2.0, 2.0, 0.0, None),
            ("current", "contrast", 4, 0, 3.5, 1.0, 7.0, sqrt(19 / 4), sqrt(19 / 3)),
        ],
    ),
    profiling.mean_shift: (CONTRAST_FILTER, [("contrast", 2.0, 3.5, 75.0)]),
    profiling.table_describe: (
        "table_name = 'clean_readings' AND column_name = 'contrast'",
        [("clean_readings", "contrast", 5, "double", 8, 3, 1, 1)],
    ),
    profiling.class_distribution: (
        "dataset = 'current'",
        [
            ("current", "b", 2, 0.5, 1),
            ("current", "a", 1, 0.25, 2),
            ("current", "c", 1, 0.25, 3),
        ],
    ),
    preparation.balanced_weights: (
        "reading_id > 2",
        [(3, "a", 3, 2 / 3), (4, "b", 1, 2.0)],
    ),
    streams.stream_daily_psi: (CONTRAST_FILTER, [(MONDAY, "contrast", 4, 0.0, "none")]),
    streams.stream_label_drift: (
        "true",
        [(MONDAY, 4, 0, JENSEN_SHANNON_DISTANCE, True)],
    ),
    streams.stream_sliding_fleet_monitor: (
        "true",
        [(START - hours * HOUR, 4, None, 2.0, None, None, False) for hours in range(6)],
    ),
    streams.stream_device_profile_upsert: (
        "device_id = 1",
        [(1, "contrast", 2, 3.0, 3.0, 3.0, 0.0, START)],
    ),
    streams.stream_deduplicate_readings: (
        "true",
        [
            (1, 1, START, None, 3.0, None, None, "a"),
            (2, 2, START, None, 1.0, None, None, "b"),
        ],
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, columns in SCHEMAS.items():
        populated_columns, rows = TABLES.get(name, ((), []))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(populated_columns, row, strict=True)) for row in rows],
            pa.schema(columns),
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return run_queries_concurrently(spark, EXAMPLES, str(data_dir), {})


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_computed_rows(result_of, query):
    condition, expected = EXAMPLES[query]
    assert_rows(result_of(query).filter(condition), expected)
