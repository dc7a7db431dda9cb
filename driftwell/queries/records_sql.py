"""DuckDB SQL for the queries over run history, model versions and the prediction log."""

_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
_JUDGED = f"(SELECT * FROM {_PREDICTIONS} WHERE label IS NOT NULL AND served_label IS NOT NULL)"

# Accuracy rounded half to even at four decimal places, using integer arithmetic.
_ACCURACIES = f"""(
    SELECT model_name, model_version, n AS n_judged,
           (scaled // n + (2 * (scaled % n) + (scaled // n) % 2 > n)::INT) / 10000 AS accuracy
    FROM (SELECT model_name, model_version, count(*) AS n, 10000 * count(*) FILTER (label = served_label) AS scaled
          FROM {_JUDGED} GROUP BY ALL)
)"""

_CLASS_SCORES = f"""(
    SELECT model_name, model_version, class AS label, support,
           coalesce(hits / nullif(served, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score, 2 * hits / (support + served) AS f1_score
    FROM (
        SELECT model_name, model_version, class, count(*) FILTER (label = class) AS support,
               count(*) FILTER (served_label = class) AS served, count(*) FILTER (label = served_label) AS hits
        FROM (SELECT *, unnest(list_distinct([label, served_label])) AS class FROM {_JUDGED}) GROUP BY ALL
    )
)"""

# Check for NaN as a string: DuckDB optimises isnan() away when Parquet statistics, which omit NaN, show a finite range.
_METRIC_VALUES = """(
    SELECT * FROM run_metrics WHERE metric_value::VARCHAR NOT LIKE '%nan'
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name, feature ORDER BY logged_at DESC, metric_value DESC) = 1
)"""

_DETECTIONS = "(SELECT * FROM tracking_runs WHERE run_name = 'drift_detection' AND run_status = 'FINISHED')"
_RETRAININGS = "(SELECT * FROM tracking_runs WHERE run_name = 'retrained_model' AND run_status = 'FINISHED')"


def _param_sql(run_id: str, name: str) -> str:
    return f"(SELECT param_value FROM run_params p WHERE p.run_id = {run_id} AND param_name = '{name}')"


def _run_metric_sql(name: str) -> str:
    return f"(SELECT metric_value FROM latest WHERE run_id = r.run_id AND metric_name = '{name}' AND feature IS NULL)"


def _flagged_feature_count_sql(name: str) -> str:
    predicate = f"metric_name = '{name}' AND metric_value = 1"
    return (
        f"(SELECT count(feature) FROM latest WHERE run_id = r.run_id AND {predicate})"
    )


EVALUATE_CLASSIFIER = f"""
SELECT model_name, model_version, n_predictions, coalesce(n_judged, 0) AS n_judged, accuracy, f1_weighted
FROM (SELECT model_name, model_version, count(*) AS n_predictions FROM {_PREDICTIONS} GROUP BY ALL)
LEFT JOIN {_ACCURACIES} USING (model_name, model_version)
LEFT JOIN (
    SELECT model_name, model_version, round_even(sum(f1_score * support) / sum(support), 4) AS f1_weighted
    FROM {_CLASS_SCORES} GROUP BY model_name, model_version
) USING (model_name, model_version)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS {_CLASS_SCORES}
SELECT model_name, model_version, 'class' AS row_type, label, precision_score, recall_score, f1_score, support
FROM classes
UNION ALL
SELECT model_name, model_version, 'macro', NULL, avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM classes GROUP BY model_name, model_version
UNION ALL
SELECT model_name, model_version, 'weighted', NULL, sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name, model_version
"""

CONFUSION_MATRIX = f"""
SELECT model_name, model_version, label, served_label, count(*) AS n_predictions,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, model_version, label) AS share_of_label
FROM {_JUDGED} GROUP BY model_name, model_version, label, served_label
"""

ACCURACY_DELTA = f"""
SELECT model_name, model_version, accuracy, lag(model_version) OVER up AS previous_version,
       lag(accuracy) OVER up AS previous_accuracy, round(accuracy - lag(accuracy) OVER up, 4) AS accuracy_delta
FROM {_ACCURACIES} WINDOW up AS (PARTITION BY model_name ORDER BY model_version)
"""

ACCURACY_BY_MODEL_AGE = f"""
SELECT model_name, ((epoch_us(scored_at) - epoch_us(created_at)) // 604800000000)::INT AS age_weeks,
       count(DISTINCT model_version) AS n_versions, count(*) AS n_judged,
       count(*) FILTER (label = served_label) / count(*) AS accuracy
FROM {_JUDGED} JOIN model_versions USING (model_name, model_version)
WHERE scored_at >= created_at GROUP BY 1, 2
"""

RUN_OVERVIEW = f"""
WITH latest AS {_METRIC_VALUES}
SELECT run_id, experiment, run_name, run_status, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       (SELECT count(DISTINCT (metric_name, feature)) FROM run_metrics WHERE run_id = r.run_id) AS n_metrics,
       TRY_CAST(regexp_extract({_param_sql("r.run_id", "training_samples")}, '^[0-9]{{1,18}}$') AS BIGINT)
           AS training_samples,
       coalesce({_run_metric_sql("retrained_accuracy")}, {_run_metric_sql("baseline_accuracy")}) AS accuracy,
       coalesce({_run_metric_sql("retrained_f1_weighted")}, {_run_metric_sql("baseline_f1_weighted")}) AS f1_weighted
FROM tracking_runs r
"""

REGISTER_PENDING_MODELS = f"""
SELECT model_name, model_version, run_id, model_path, false AS is_new FROM model_versions
UNION ALL
SELECT experiment,
       (SELECT coalesce(max(model_version), 0) FROM model_versions WHERE model_name = experiment)
           + row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id),
       run_id, artifact_path || '/model', true
FROM {_RETRAININGS} ANTI JOIN model_versions USING (run_id) WHERE artifact_path IS NOT NULL
"""

MODEL_LINEAGE = f"""
WITH linked AS (
    SELECT *, {_param_sql("v.run_id", "parent_baseline_run_id")} AS baseline_run_id,
           {_param_sql("v.run_id", "parent_drift_run_id")} AS drift_run_id
    FROM model_versions v
),
finished AS (SELECT run_id FROM tracking_runs WHERE run_status = 'FINISHED')
SELECT model_name, model_version, v.run_id,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest,
       baseline_run_id, drift_run_id, {_param_sql("drift_run_id", "drift_reason")} AS drift_reason,
       (epoch_us(created_at) - epoch_us(d.started_at)) / 1e6 AS seconds_to_register,
       coalesce(v.run_id IN (FROM finished) AND baseline_run_id IN (FROM finished) AND drift_run_id IN (FROM finished),
                false) AS lineage_complete
FROM linked v LEFT JOIN tracking_runs d ON d.run_id = drift_run_id
"""

RETRAIN_DECISION_AUDIT = f"""
WITH latest AS {_METRIC_VALUES},
counted AS (
    SELECT run_id, experiment,
           ({_flagged_feature_count_sql("ks_drift")} >= 2)::INT + ({_flagged_feature_count_sql("psi_drift")} >= 2)::INT
               + coalesce({_run_metric_sql("report_drift_detected")} = 1, false)::INT AS votes,
           (SELECT count(*) FROM {_RETRAININGS} JOIN run_params USING (run_id)
            WHERE param_name = 'parent_drift_run_id' AND param_value = r.run_id) AS n_retrains
    FROM {_DETECTIONS} r
)
SELECT *, CASE WHEN votes >= 2 AND n_retrains > 0 THEN 'retrained' WHEN votes >= 2 THEN 'missed'
               WHEN n_retrains > 0 THEN 'unwarranted' ELSE 'quiet' END AS outcome
FROM counted
"""

FEATURE_DRIFT_HISTORY = f"""
WITH history AS (
    SELECT experiment, feature, metric_value AS psi,
           row_number() OVER (PARTITION BY experiment, feature ORDER BY started_at, run_id) AS place
    FROM {_DETECTIONS} JOIN {_METRIC_VALUES} USING (run_id) WHERE metric_name = 'psi' AND feature IS NOT NULL
),
streaks AS (
    SELECT *, place - max(CASE WHEN psi > 0.2 THEN 0 ELSE place END)
                  OVER (PARTITION BY experiment, feature ORDER BY place) AS streak
    FROM history
)
SELECT experiment, feature, count(*) AS n_runs, count(*) FILTER (psi > 0.2) AS n_critical, max(psi) AS max_psi,
       arg_max(psi, place) AS latest_psi, max(streak) AS longest_streak, arg_max(streak, place) AS current_streak
FROM streaks GROUP BY experiment, feature
"""
