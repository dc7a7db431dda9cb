"""Small synthetic versions of all input tables, with a high proportion of edge-case rows."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from driftwell.schema import FEATURES
from tests.helpers import INF, NAN

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
HEADER = "mean_intensity,contrast,sharpness,noise_level,label"

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
_FEATURES = dict.fromkeys(FEATURES, DOUBLE)
_READING = {"device_id": LONG, "captured_at": TIME, **_FEATURES, "label": TEXT}
_VERSION = {"model_name": TEXT, "model_version": LONG}
SCHEMAS = {
    "image_features": {
        "image_id": LONG,
        "image_name": TEXT,
        "label": TEXT,
        **_FEATURES,
    },
    "baseline_readings": {"reading_id": LONG, **_READING},
    "clean_readings": {"reading_id": LONG, **_READING},
    "current_readings": {"reading_id": LONG, **_READING},
    "stream_readings": {
        "reading_id": LONG,
        "batch_id": LONG,
        "received_at": TIME,
        **_READING,
    },
    "stream_files": {"file_id": LONG, "arrived_at": TIME, "csv_text": TEXT},
    "tracking_runs": {
        **dict.fromkeys(["run_id", "experiment", "run_name", "run_status"], TEXT),
        **{"started_at": TIME, "ended_at": TIME, "artifact_path": TEXT},
    },
    "run_params": dict.fromkeys(["run_id", "param_name", "param_value"], TEXT),
    "run_metrics": {
        "run_id": TEXT,
        "metric_name": TEXT,
        "feature": TEXT,
        "metric_value": DOUBLE,
        "logged_at": TIME,
    },
    "model_versions": {
        **_VERSION,
        "run_id": TEXT,
        "created_at": TIME,
        "model_path": TEXT,
    },
    "prediction_log": {
        "prediction_id": LONG,
        **_VERSION,
        "scored_at": TIME,
        "served_label": TEXT,
        "label": TEXT,
    },
    "lineitem": {
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], DOUBLE
        ),
        **{
            "l_returnflag": TEXT,
            "l_linestatus": TEXT,
            "l_shipdate": pa.timestamp("us"),
        },
    },
}

CLASS_CENTROIDS = {
    "clear": (130, 55, 900),
    "blur": (120, 40, 10),
    "dark": (25, 15, 40),
    "noisy": (110, 60, 15_000),
}

# Deliberately malformed sensor CSV files.
SENSOR_FILES = [
    "",
    "\r\n\n",
    HEADER,
    f"{HEADER}\n190,2,3,3000,clear\n240,2,3,5000,blur",
    f"\ufeff{HEADER}\r\n1,2,3,4000.01,\u3000DARK\r\n\r\n",
    f"\n{HEADER}\n1,2,3,NaN,clear\n  \n1,2,3,10,clear\xa0\n{HEADER}\n",
    f'{HEADER}\n"1","2e1",".5","6.","noisy"\n1,2,3,4,"blur, ""dark"""\n"1,5",2,3,4,clear\n1,2,3,4,""\n',
    f"{HEADER}\n1,2\n1,2,3,4\n1,2,3,4,\n1,2,3,4,clear,retry\n,,,,\n-1,2,3,4,clear\n-0,+2,3,4,clear\n",
    f"{HEADER}\ninf,-inf,1e999,Infinity,clear\n1d,0x10,1_0,n/a,glare\n1,2,3,,clear\n1,2,3,4,glare\n",
    "label,mean_intensity,contrast,sharpness,noise_level\nclear,1,2,9000,4\n",
    '"mean_intensity","contrast","sharpness","noise_level","label"\n1,2,3,4,clear\n1,2,3,4,clear\n',
]

EDGE_CASE_NAMES = [
    "007",
    "a,b.png",
    'say "x".jpg',
    " padded ",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "k\xfchl",
    "",
    None,
]


def _generate_frame_features(rng, gain=1.0):
    """Return four features and a label. About 25% of frames are black; the rest may have null or invalid values."""
    label = rng.choices(list(CLASS_CENTROIDS), [5, 3, 2, 2])[0]
    if rng.random() < 0.25:
        return [0.0, rng.choice([0.0, -0.0]), 0.0, 0.0, "dark"]
    values = [
        abs(rng.gauss(centre, centre / 5)) * gain for centre in CLASS_CENTROIDS[label]
    ]
    values.append(values[1] ** 2)
    values = [float(round(value)) for value in values] if rng.random() < 0.3 else values
    edge_values = [None, NAN, INF, -INF, -1.0, 1e-200]
    corrupted = [
        rng.choice(edge_values) if rng.random() < 0.04 else value for value in values
    ]
    return [*corrupted, None if rng.random() < 0.04 else label]


def _add_label_noise(rng, label):
    return label and rng.choice(
        [
            label,
            label,
            label.upper(),
            f" {label}\t",
            f"\u3000{label}\xa0",
            label,
            "",
            " ",
        ]
    )


def _readings(rng, count, first_day, devices, wear=0.0):
    """Generate skewed readings with date gaps. Device 1 has about a third of the rows; device 2 is a stuck sensor."""
    rows = []
    for _ in range(count):
        day = rng.choice([0, 1, 2, 5, 6, 7, 16, 17])
        captured_at = START + timedelta(
            days=first_day + day, minutes=rng.choice([0, 10, 20, 21, 600, 1439])
        )
        device = 1 if rng.random() < 0.33 else rng.choice([*devices, None])
        frame = _generate_frame_features(rng, 1 + wear * (day > 4))
        if device == 2:
            frame[:3] = [
                7.0,
                float(rng.randrange(2)),
                float(rng.randrange(3 + bool(wear))),
            ]
        if device == 3:
            frame[3] = None
        if wear and rng.random() < 0.02:
            frame[4] = "glare"
        rows.append([device, None if rng.random() < 0.03 else captured_at, *frame])
    return rows + rows[:5]


def _add_row_ids(rows):
    return [[row_id, *row] for row_id, row in enumerate(rows, start=1)]


def _generate_tracking_tables(rng):
    runs, params, metrics, versions = [], [], [], []
    for cycle in range(60):
        site = "main" if cycle % 3 else f"site_{cycle % 4}"
        start = START + timedelta(hours=cycle // 2)
        baseline, detection, retraining = (
            f"{rng.getrandbits(32):08x}" for _ in range(3)
        )
        run_names = {
            baseline: "baseline_training",
            detection: "drift_detection",
            retraining: "retrained_model",
        }
        for run_id, run_name in run_names.items():
            status = rng.choices(
                ["FINISHED", "FAILED", "RUNNING", "deleted"], [16, 1, 1, 1]
            )[0]
            end = None if status == "RUNNING" else start + timedelta(seconds=90.5)
            if status != "deleted":
                runs.append(
                    [
                        run_id,
                        site,
                        run_name,
                        status,
                        start,
                        end,
                        rng.choice([None, *[f"runs/{run_id}"] * 9]),
                    ]
                )
        params += [
            [
                baseline,
                "training_samples",
                rng.choice(["628", "007", "", "12\n", "-3", "1e3", "9" * 19, "\u0663"]),
            ],
            [detection, "drift_reason", f"reason {cycle}"],
            [retraining, "parent_baseline_run_id", baseline],
            [
                retraining,
                "parent_drift_run_id",
                rng.choice([detection, detection, runs[1][0]]),
            ],
        ][: rng.choice([2, 4, 4, 4])]
        metric_keys = [
            (baseline, "baseline_accuracy", None),
            (baseline, "baseline_f1_weighted", "contrast"),
        ]
        metric_keys += [
            (retraining, f"{role}_f1_weighted", None)
            for role in ("baseline", "retrained")
        ]
        metric_keys += [
            (detection, name, f)
            for name in ("ks_drift", "psi_drift", "psi")
            for f in (*FEATURES, None)
        ]
        metric_keys += [
            (detection, "report_drift_detected", rng.choice([None, None, "contrast"]))
        ]
        for metric_key in metric_keys:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                value = rng.choice([0.0, 1.0, 1.0, 1.0, 0.2, 0.5, NAN])
                metrics.append(
                    [*metric_key, value, start + timedelta(seconds=rng.randrange(2))]
                )
        if site != "site_1" and rng.random() < 0.7:
            versions.append(
                [
                    site,
                    cycle + 1,
                    rng.choice([retraining, None]),
                    start + timedelta(minutes=5),
                    "stored",
                ]
            )
    return {
        "tracking_runs": runs,
        "run_params": params,
        "run_metrics": metrics,
        "model_versions": versions,
    }


def _generate_predictions(rng, versions):
    rows = []
    for name, version, _, created_at, _ in rng.choices(
        versions[:12] + versions[:1] * 6, k=400
    ):
        label = rng.choice([*CLASS_CENTROIDS, "glare", None])
        prediction = rng.choice([label, label, "clear", "Clear", None])
        model_age = timedelta(
            weeks=rng.randrange(3), microseconds=rng.choice([-1, 0, 1])
        )
        rows.append(
            [
                name,
                version,
                created_at + model_age,
                None if prediction == "glare" else prediction,
                label,
            ]
        )
    rows += [
        ["unregistered", 1, START, "clear", "clear"],
        ["unreviewed", 1, START, "clear", None],
    ]
    rows_with_ids = _add_row_ids(rows)
    return rows_with_ids + rows_with_ids[:20] + rows_with_ids[:1] * 150


def build_tables():
    rng = random.Random(7)
    images = [
        [rng.choice(EDGE_CASE_NAMES), _add_label_noise(rng, f[4]), *f[:4]]
        for f in (_generate_frame_features(rng) for _ in range(300))
    ]
    stream_rows = [
        [
            row_id,
            row_id // 9,
            START + timedelta(minutes=row_id),
            *row[:-1],
            _add_label_noise(rng, row[-1]),
        ]
        for row_id, row in enumerate(_readings(rng, 400, 0, range(2, 7), wear=0.6))
    ]
    stream_rows += [
        [row[0], 99, START + timedelta(days=40), *row[3:]]
        for row in stream_rows[::10] + stream_rows[:1] * 100
    ]
    stream_rows += [[*stream_rows[1][:-1], "same id, other label"]]
    line_items = [
        [
            float(rng.randrange(4)),
            rng.random() * year,
            rng.choice([0.0, 0.1, None]),
            0.5 if year > 1995 else NAN,
        ]
        + [
            rng.choice(["A", "N", "R", None]),
            rng.choice("FO"),
            datetime(year, 12, 31, 23),
        ]
        for year in rng.choices([1995, 1996, 1997, 1999, 2000], k=200)
    ]
    tables = {
        "image_features": _add_row_ids(
            [*images, ["alone.png", "Glare", 1.0, 2.0, 3.0, 4.0]]
        ),
        "baseline_readings": _add_row_ids(_readings(rng, 400, -21, range(2, 8))),
        "clean_readings": _add_row_ids(_readings(rng, 200, -21, range(2, 8))),
        "current_readings": _add_row_ids(
            _readings(rng, 400, 0, [2, 3, 4, 5, 6, 8], wear=0.8)
        ),
        "stream_readings": stream_rows,
        "stream_files": _add_row_ids([START, text] for text in SENSOR_FILES),
        "lineitem": [*line_items, [1.0, 1.0, 1.0, 1.0, "A", "F", None]],
        **_generate_tracking_tables(rng),
    }
    tables["prediction_log"] = _generate_predictions(rng, tables["model_versions"])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def as_arrow(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(SCHEMAS[name]),
    )


def write(output_dir, emptied=()):
    for name, rows in build_tables().items():
        pq.write_table(
            as_arrow(name, [] if name in emptied else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
