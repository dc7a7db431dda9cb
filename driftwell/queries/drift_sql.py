"""DuckDB SQL for the drift queries that do not require a p-value.

Each comparison uses its own copy of both samples, which keeps the SQL readable and is fine for small tables.
"""

from driftwell.queries.inputs_sql import (
    BIN_NO,
    CAPTURE_DATE,
    FEATURE_NAMES,
    JENSEN_SHANNON,
    READING_SETS,
    unpivot_features_sql,
    severity,
)


def _drift_metrics_sql(samples_sql: str, group_col: str) -> str:
    """Build SQL for drift metrics per group and feature from rows with ``feature``, ``x`` and ``is_baseline``."""
    keys = f"{group_col}, feature"
    return f"""(
    WITH sides AS MATERIALIZED ({samples_sql}),
    totals AS (
        SELECT {keys}, count(*) FILTER (is_baseline) AS n, count(*) FILTER (NOT is_baseline) AS m,
               min(x) AS lo, max(x) AS hi, stddev_pop(x) FILTER (is_baseline) AS deviation,
               avg(x) FILTER (is_baseline) AS baseline_mean, avg(x) FILTER (NOT is_baseline) AS compared_mean
        FROM sides GROUP BY ALL
    ),
    filled AS (SELECT * FROM totals WHERE n > 0 AND m > 0),
    gaps AS (
        SELECT {keys}, lead(x) OVER up - x AS step,
               abs(sum(is_baseline::INT) OVER up / n - sum((NOT is_baseline)::INT) OVER up / m) AS gap
        FROM sides JOIN filled USING ({keys}) WINDOW up AS (PARTITION BY {keys} ORDER BY x)
    ),
    distances AS (SELECT {keys}, max(gap) AS ks, coalesce(sum(gap * step), 0) AS area FROM gaps GROUP BY ALL),
    binned AS (SELECT {keys}, is_baseline, {BIN_NO} AS bin_no FROM sides JOIN filled USING ({keys})),
    shares AS (
        SELECT {keys}, (count(*) FILTER (is_baseline) + 1e-6) / n AS p,
               (count(*) FILTER (NOT is_baseline) + 1e-6) / m AS q
        FROM (SELECT *, unnest(range(10)) AS bin_no FROM filled) LEFT JOIN binned USING ({keys}, bin_no)
        GROUP BY {keys}, bin_no, n, m
    ),
    indexes AS (SELECT {keys}, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL)
    SELECT *, area / greatest(deviation, 0.001) AS normalised, {severity("psi")} AS severity
    FROM totals LEFT JOIN distances USING ({keys}) LEFT JOIN indexes USING ({keys})
)"""


def _current_drift_metrics_sql(group_col: str) -> str:
    """Build SQL for drift metrics between the baseline and current production, for every group and feature."""
    samples_sql = f"(SELECT *, dataset = 'baseline' AS is_baseline FROM {READING_SETS} WHERE dataset <> 'clean')"
    return f"""
    (SELECT DISTINCT {group_col}, feature FROM {samples_sql}, {FEATURE_NAMES} WHERE {group_col} IS NOT NULL)
    LEFT JOIN {_drift_metrics_sql(f"SELECT * FROM {unpivot_features_sql(samples_sql)}", group_col)} USING ({group_col}, feature)"""


_DATASETS = "(SELECT unnest(['clean', 'current']) AS dataset)"
_PRODUCTION_SIDES = f"""(
    SELECT d.dataset, r.dataset = 'baseline' AS is_baseline, r.* EXCLUDE (dataset)
    FROM {_DATASETS} d JOIN {READING_SETS} r ON r.dataset IN ('baseline', d.dataset)
)"""
_PRODUCTION_MEASURES = f"""
    (SELECT * FROM {_DATASETS}, {FEATURE_NAMES})
    LEFT JOIN {_drift_metrics_sql(f"SELECT * FROM {unpivot_features_sql(_PRODUCTION_SIDES)}", "dataset")} USING (dataset, feature)"""
_HISTORY = f"""(
    SELECT {CAPTURE_DATE} AS day, feature, x FROM {unpivot_features_sql(READING_SETS)}
    WHERE dataset <> 'clean' AND captured_at IS NOT NULL
)"""
_SPLIT_AT_EACH_DAY = f"""
    SELECT split, feature, x, day < split AS is_baseline
    FROM (SELECT DISTINCT day AS split, feature FROM {_HISTORY}) JOIN {_HISTORY} USING (feature)"""

KS_STATISTIC = (
    f"SELECT dataset, feature, ks AS ks_statistic FROM {_PRODUCTION_MEASURES}"
)

STABILITY_INDEX = f"SELECT dataset, feature, psi FROM {_PRODUCTION_MEASURES}"

PSI_TEST = f"""
SELECT dataset, feature, round(psi, 4) AS psi, severity, coalesce(severity = 'critical', false) AS drift_detected
FROM {_PRODUCTION_MEASURES}
"""

WASSERSTEIN_DRIFT = f"""
SELECT dataset, feature, area AS distance, normalised AS normalised_distance,
       coalesce(normalised >= 0.1, false) AS drift_detected
FROM {_PRODUCTION_MEASURES}
"""

JENSEN_SHANNON_DRIFT = f"""
WITH counts AS (
    SELECT dataset, label, count(*) FILTER (is_baseline) AS b, count(*) FILTER (NOT is_baseline) AS c
    FROM {_PRODUCTION_SIDES} WHERE label IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT dataset, label, b / nullif(sum(b) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q
    FROM counts WINDOW whole AS (PARTITION BY dataset)
)
SELECT dataset, count(label)::INT AS n_labels, CASE WHEN count(p + q) > 0 THEN {JENSEN_SHANNON} END AS distance,
       coalesce(distance >= 0.1, false) AS drift_detected
FROM {_DATASETS} LEFT JOIN shares USING (dataset) GROUP BY dataset
"""

LABEL_SHARE_SHIFT = f"""
WITH weekly AS (
    SELECT date_trunc('week', {CAPTURE_DATE})::DATE AS week_start, label FROM current_readings
    WHERE captured_at IS NOT NULL AND label IS NOT NULL
),
counts AS (
    SELECT week_start, label, count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_week
    FROM (SELECT *, false AS is_baseline FROM weekly
          UNION ALL SELECT week_start, label, true FROM (SELECT DISTINCT week_start FROM weekly), baseline_readings)
    WHERE label IS NOT NULL GROUP BY ALL
)
SELECT *, n_baseline / nullif(sum(n_baseline) OVER whole, 0) AS baseline_share,
       n_week / sum(n_week) OVER whole AS week_share,
       CASE WHEN n_baseline = 0 THEN 'new' WHEN n_week = 0 THEN 'vanished' ELSE 'both' END AS presence
FROM counts WINDOW whole AS (PARTITION BY week_start)
"""

DRIFT_BY_CLASS = f"""
SELECT label, feature, coalesce(n, 0) AS n_baseline, coalesce(m, 0) AS n_current, baseline_mean,
       compared_mean AS current_mean, ks AS ks_statistic, psi, severity
FROM {_current_drift_metrics_sql("label")}
"""

DEVICE_FEATURE_DRIFT = f"""
SELECT device_id, feature, coalesce(n, 0) AS n_baseline, coalesce(m, 0) AS n_current, ks AS ks_statistic, psi,
       severity, normalised AS normalised_distance
FROM {_current_drift_metrics_sql("device_id")}
"""

DEVICE_AGAINST_FLEET = f"""
WITH cells AS (SELECT device_id, feature, x FROM {unpivot_features_sql("current_readings")} WHERE device_id IS NOT NULL),
paired AS (
    SELECT d.device_id, feature, x, cells.device_id <> d.device_id AS is_baseline
    FROM (SELECT DISTINCT device_id, feature FROM cells) d JOIN cells USING (feature)
),
ranges AS (SELECT device_id, feature, min(x) AS low, max(x) AS high FROM paired WHERE is_baseline GROUP BY ALL),
beyond AS (
    SELECT device_id, feature, count(*) FILTER (x < low OR x > high) AS n_beyond
    FROM cells JOIN ranges USING (device_id, feature) GROUP BY ALL
)
SELECT device_id, feature, m AS n_device, n AS n_others, ks AS ks_statistic, n_beyond
FROM {_drift_metrics_sql("SELECT * FROM paired", "device_id")} LEFT JOIN beyond USING (device_id, feature)
"""

TRAILING_WEEK_DRIFT = f"""
SELECT split AS capture_date, feature, n AS n_trailing, m AS n_day, ks AS ks_statistic, psi, severity
FROM {_drift_metrics_sql(_SPLIT_AT_EACH_DAY + " WHERE day BETWEEN split - 7 AND split", "split")}
"""

DRIFT_ONSET = f"""
SELECT feature, split AS onset_date, n AS n_before, m AS n_after, ks AS ks_statistic,
       ks * sqrt(n * m / (n + m)) AS strength
FROM {_drift_metrics_sql(_SPLIT_AT_EACH_DAY, "split")} WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY strength DESC, split) = 1
"""
