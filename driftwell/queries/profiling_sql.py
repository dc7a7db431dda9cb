"""DuckDB SQL for the data profiling queries."""

from driftwell.queries.inputs_sql import (
    BIN_NO,
    FEATURE_NAMES,
    FEATURES,
    ELIGIBLE_IMAGES,
    RAW_IMAGES,
    READING_SETS,
    unpivot_features_sql,
)

_FEATURE_TYPES = dict.fromkeys(FEATURES, "double")
_READING_TYPES = {
    "reading_id": "bigint",
    "device_id": "bigint",
    "captured_at": "timestamp",
    **_FEATURE_TYPES,
}
_TABLE_TYPES = {
    "image_features": {
        "image_id": "bigint",
        "image_name": "string",
        "label": "string",
        **_FEATURE_TYPES,
    },
    **{
        f"{name}_readings": {**_READING_TYPES, "label": "string"}
        for name in ("baseline", "clean", "current")
    },
}

TABLE_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
               {len(schema)} AS n_columns, count(*) AS n_rows, count(*) - count({column}) AS n_null,
               count(*) FILTER ({f"NOT isfinite({column})" if data_type == "double" else "false"}) AS n_not_finite
        FROM {table}"""
    for table, schema in _TABLE_TYPES.items()
    for column_no, (column, data_type) in enumerate(schema.items(), start=1)
)

TABLE_PREVIEW = "SELECT * FROM image_features ORDER BY image_id LIMIT 5"

CLASS_DISTRIBUTION = f"""
SELECT dataset, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
       (row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, label))::INT AS frequency_rank
FROM (SELECT 'raw' AS dataset, label FROM {RAW_IMAGES} UNION ALL SELECT dataset, label FROM {READING_SETS})
WHERE label IS NOT NULL GROUP BY dataset, label
"""

CLASS_QUOTA = f"""
WITH classes AS (SELECT label, count(*) AS n_rows FROM {ELIGIBLE_IMAGES} GROUP BY label),
overall AS (
    SELECT count(*)::INT AS n_classes, greatest(900 // nullif(count(*), 0), max(n_rows)) AS quota,
           least(3, min(n_rows) - 1)::INT AS k_neighbours
    FROM classes
)
SELECT label, n_rows, n_classes, quota, quota - n_rows AS n_new, k_neighbours FROM classes, overall
"""

FEATURE_STATS = f"""
WITH sizes AS (
    SELECT dataset, count(reading_id) AS n_rows
    FROM (SELECT unnest(['baseline', 'clean', 'current']) AS dataset) LEFT JOIN {READING_SETS} USING (dataset)
    GROUP BY dataset
)
SELECT dataset, feature, count(x) AS n_values, n_rows - count(x) AS n_missing, avg(x) AS mean_value,
       min(x) AS min_value, max(x) AS max_value, stddev_pop(x) AS sd_population, stddev_samp(x) AS sd_sample
FROM (SELECT * FROM sizes, {FEATURE_NAMES}) LEFT JOIN {unpivot_features_sql(READING_SETS)} USING (dataset, feature)
GROUP BY dataset, feature, n_rows
"""

MEAN_SHIFT = f"""
SELECT feature, avg(x) FILTER (dataset = 'clean') AS clean_mean, avg(x) FILTER (dataset = 'current') AS current_mean,
       100 * (current_mean - clean_mean) / nullif(clean_mean + 1e-9, 0) AS change_percent
FROM {FEATURE_NAMES} LEFT JOIN {unpivot_features_sql(READING_SETS)} USING (feature) GROUP BY feature
"""

SHARED_HISTOGRAM = f"""
WITH cells AS (SELECT * FROM {unpivot_features_sql(READING_SETS)} WHERE dataset <> 'clean'),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM cells GROUP BY feature),
binned AS (SELECT dataset, feature, {BIN_NO} AS bin_no FROM cells JOIN ranges USING (feature))
SELECT feature, bin_no::INT AS bin_no, bin_no * ((hi - lo) / 10) + lo AS lower_edge,
       CASE WHEN bin_no = 9 THEN hi ELSE (bin_no + 1) * ((hi - lo) / 10) + lo END AS upper_edge,
       count(*) FILTER (dataset = 'baseline') AS n_baseline, count(*) FILTER (dataset = 'current') AS n_current
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges) LEFT JOIN binned USING (feature, bin_no)
GROUP BY feature, bin_no, lo, hi
"""
