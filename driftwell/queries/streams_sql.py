"""DuckDB batch queries that define the expected results of the streaming jobs. Timestamps are naive UTC."""

from driftwell.queries.inputs_sql import (
    BIN_NO,
    CAPTURE_DATE,
    FEATURE_LIST,
    FEATURES,
    FILE_LINES,
    JENSEN_SHANNON,
    parse_decimal_sql,
    unpivot_features_sql,
    finite_or_null_sql,
    normalize_label_sql,
    severity,
    to_utc_sql,
)

PROFILE_COLUMNS = f"""
    count(*) AS n_rows, {", ".join(f"avg({finite_or_null_sql(f)}) AS avg_{f}" for f in FEATURES)},
    coalesce(avg_noise_level > 4000, false) AS alert"""

_LOCATED = f"""(
    SELECT device_id, {to_utc_sql("captured_at")} AS moment, noise_level FROM stream_readings
    WHERE device_id IS NOT NULL AND captured_at IS NOT NULL AND isfinite(noise_level)
)"""

STREAM_CSV_INGEST = f"""
SELECT file_id, {", ".join(f"{parse_decimal_sql(f'fields[{i}]')} AS {f}" for i, f in enumerate(FEATURES, start=1))},
       {normalize_label_sql("fields[5]")} AS label
FROM {FILE_LINES} WHERE line_no > 1
"""

STREAM_NOISE_MONITOR = (
    f"SELECT file_id, {PROFILE_COLUMNS} FROM ({STREAM_CSV_INGEST}) GROUP BY file_id"
)

STREAM_THRESHOLD_ALERT = f"""
SELECT file_id, n_rows, avg_mean_intensity FROM ({STREAM_NOISE_MONITOR}) WHERE avg_mean_intensity > 200
"""

STREAM_DEDUPLICATE_READINGS = f"""
SELECT DISTINCT reading_id, device_id, {to_utc_sql("captured_at")} AS captured_at, {FEATURE_LIST}, label FROM stream_readings
"""

STREAM_DEVICE_HOURLY_ALERTS = f"""
SELECT device_id, date_trunc('hour', moment) AS hour_start, count(*) AS n_rows,
       avg(noise_level) AS avg_noise_level, max(noise_level) AS max_noise_level
FROM {_LOCATED} GROUP BY 1, 2 HAVING avg(noise_level) > 4000
"""

STREAM_SLIDING_FLEET_MONITOR = f"""
SELECT date_trunc('hour', {to_utc_sql("captured_at")}) - to_hours(back) AS window_start, {PROFILE_COLUMNS}
FROM (SELECT *, unnest(range(6)) AS back FROM stream_readings) WHERE captured_at IS NOT NULL GROUP BY 1
"""

STREAM_NOISE_EPISODES = f"""
WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY device_id ORDER BY moment) + INTERVAL 10 MINUTE AS opens
    FROM {_LOCATED} WHERE noise_level > 4000
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY moment) AS episode FROM marked)
SELECT device_id, min(moment) AS first_captured_at, max(moment) AS last_captured_at, count(*) AS n_rows,
       max(noise_level) AS peak_noise_level
FROM numbered GROUP BY device_id, episode
"""

STREAM_DEVICE_PROFILE_UPSERT = f"""
SELECT device_id, feature, count(*) AS n_values, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
       stddev_pop(x) AS sd_population, max({to_utc_sql("received_at")}) AS last_received_at
FROM {unpivot_features_sql("stream_readings")} WHERE device_id IS NOT NULL GROUP BY device_id, feature
"""

STREAM_DAILY_PSI = f"""
WITH baseline AS {unpivot_features_sql("baseline_readings")},
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi, count(*) AS n FROM baseline GROUP BY feature),
live AS (
    SELECT {CAPTURE_DATE} AS capture_date, feature, x FROM {unpivot_features_sql("stream_readings")}
    WHERE captured_at IS NOT NULL
),
days AS (SELECT capture_date, feature, count(*) AS n_values FROM live GROUP BY ALL),
expected AS (SELECT feature, {BIN_NO} AS bin_no, count(*) AS b FROM baseline JOIN ranges USING (feature) GROUP BY ALL),
observed AS (
    SELECT capture_date, feature, {BIN_NO} AS bin_no, count(*) AS c FROM live JOIN ranges USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(b, 0) + 1e-6) / n AS p, (coalesce(c, 0) + 1e-6) / n_values AS q
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM days) LEFT JOIN ranges USING (feature)
    LEFT JOIN expected USING (feature, bin_no) LEFT JOIN observed USING (capture_date, feature, bin_no)
)
SELECT capture_date, feature, n_values, sum((q - p) * ln(q / p)) AS psi, {severity("psi")} AS severity
FROM shares GROUP BY capture_date, feature, n_values
"""

STREAM_LABEL_DRIFT = f"""
WITH live AS (
    SELECT {CAPTURE_DATE} AS capture_date, {normalize_label_sql("label")} AS class FROM stream_readings
    WHERE captured_at IS NOT NULL AND class IS NOT NULL
),
counts AS (
    SELECT capture_date, class, count(*) FILTER (is_baseline) AS b, count(*) FILTER (NOT is_baseline) AS c
    FROM (SELECT *, false AS is_baseline FROM live
          UNION ALL
          SELECT capture_date, {normalize_label_sql("label")}, true
          FROM (SELECT DISTINCT capture_date FROM live), baseline_readings)
    WHERE class IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, b / nullif(sum(b) OVER whole, 0) AS p, c / sum(c) OVER whole AS q
    FROM counts WINDOW whole AS (PARTITION BY capture_date)
)
SELECT capture_date, sum(c)::BIGINT AS n_labelled, coalesce(sum(c) FILTER (b = 0), 0)::BIGINT AS n_unseen,
       CASE WHEN count(p) > 0 THEN {JENSEN_SHANNON} END AS distance, coalesce(distance >= 0.1, false) AS drift_detected
FROM shares GROUP BY capture_date
"""
