"""Column names and schemas of the standard tables. Operators accept other columns through their arguments."""

FEATURES = ("mean_intensity", "contrast", "sharpness", "noise_level")
LABEL = "label"
RAW_KEY = "image_id"
READING_KEY = "reading_id"
CAPTURED_AT = "captured_at"
CAPTURE_DATE = "capture_date"

# Column order of sensor CSV files and of the intermediate CSV files passed between stages.
READING_COLUMNS = (*FEATURES, LABEL)

# The frame classes that a sensor may report.
KNOWN_LABELS = ("clear", "blur", "dark", "noisy")

SEED = 42

_FEATURE_DDL = ", ".join(f"{name} double" for name in FEATURES)
_READING_DDL = f"device_id long, captured_at timestamp, {_FEATURE_DDL}, label string"

# DDL schemas of the standard tables, keyed by table name.
TABLE_SCHEMAS = {
    "image_features": f"image_id long, image_name string, label string, {_FEATURE_DDL}",
    "baseline_readings": f"reading_id long, {_READING_DDL}",
    "clean_readings": f"reading_id long, {_READING_DDL}",
    "current_readings": f"reading_id long, {_READING_DDL}",
    "stream_readings": f"reading_id long, batch_id long, received_at timestamp, {_READING_DDL}",
    "stream_files": "file_id long, arrived_at timestamp, csv_text string",
    "tracking_runs": (
        "run_id string, experiment string, run_name string, run_status string, "
        "started_at timestamp, ended_at timestamp, artifact_path string"
    ),
    "run_params": "run_id string, param_name string, param_value string",
    "run_metrics": "run_id string, metric_name string, feature string, metric_value double, logged_at timestamp",
    "model_versions": "model_name string, model_version long, run_id string, created_at timestamp, model_path string",
    "prediction_log": (
        "prediction_id long, model_name string, model_version long, scored_at timestamp, "
        "served_label string, label string"
    ),
}
