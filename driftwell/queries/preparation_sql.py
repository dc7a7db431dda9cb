"""DuckDB SQL for the data preparation queries."""

from driftwell.queries.inputs_sql import (
    ALL_FINITE,
    FEATURE_LIST,
    FEATURES,
    FILE_LINES,
    READING_SETS,
    parse_decimal_sql,
    normalize_label_sql,
)

FEATURE_PROJECTION = f"SELECT {FEATURE_LIST}, label FROM image_features"

LABEL_FILTER = f"SELECT reading_id, {FEATURE_LIST}, label FROM current_readings WHERE label IN ('blur', 'dark')"

CONDITIONAL_UPDATE = """
SELECT reading_id, mean_intensity, contrast,
       CASE WHEN label IN ('blur', 'clear') THEN sharpness / 2 ELSE sharpness END AS sharpness, noise_level, label
FROM clean_readings
"""

LABEL_NORMALIZE = f"SELECT image_id, label AS raw_label, {normalize_label_sql('label')} AS label FROM image_features"

CLIP_LOWER = f"""
SELECT reading_id, {", ".join(f"CASE WHEN isfinite({f}) THEN greatest({f}, 0) END AS {f}" for f in FEATURES)}, label
FROM current_readings
"""

UNION_ALL = f"SELECT dataset, reading_id, {FEATURE_LIST}, label FROM {READING_SETS}"

LABEL_ENCODE = """
WITH codes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_code
    FROM baseline_readings WHERE label IS NOT NULL GROUP BY label
)
SELECT reading_id, r.label, label_code, codes.label AS decoded_label,
       CASE WHEN r.label IS NULL THEN 'missing' WHEN label_code IS NULL THEN 'unseen' ELSE 'known' END AS label_status
FROM current_readings r LEFT JOIN codes ON r.label = codes.label
"""

BALANCED_WEIGHTS = f"""
SELECT reading_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM baseline_readings WHERE label IS NOT NULL AND {ALL_FINITE}
"""

EXPORT_READINGS_CSV = f"""
SELECT {", ".join(f"CASE WHEN NOT isnan({f}) THEN {f} END AS {f}" for f in FEATURES)}, nullif(label, '') AS label
FROM current_readings
"""

VALIDATE_FEED_FILES = f"""
WITH lines AS {FILE_LINES},
headers AS (SELECT file_id, fields = {[*FEATURES, "label"]} AS header_ok FROM lines WHERE line_no = 1),
checked AS (
    SELECT file_id, CASE
        WHEN NOT header_ok THEN 'header'
        WHEN len(fields) <> 5 THEN 'width'
        WHEN len(list_filter(fields[1:4], lambda f: {parse_decimal_sql("f")} >= 0)) < 4 THEN 'value'
        WHEN {normalize_label_sql("fields[5]")} IN ('clear', 'blur', 'dark', 'noisy') THEN 'valid'
        ELSE 'label' END AS cause
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1
)
SELECT file_id, coalesce(header_ok, false) AS header_ok, count(cause) AS n_rows,
       count(*) FILTER (cause = 'header') AS n_bad_header, count(*) FILTER (cause = 'width') AS n_bad_width,
       count(*) FILTER (cause = 'value') AS n_bad_value, count(*) FILTER (cause = 'label') AS n_bad_label,
       count(*) FILTER (cause = 'valid') AS n_valid
FROM stream_files LEFT JOIN headers USING (file_id) LEFT JOIN checked USING (file_id)
GROUP BY 1, 2
"""
