"""The three drift detectors and their ensemble vote, computed from a metrics table. ``by`` lists its group columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    expr,
    format_string,
    isnull,
    raise_error,
    size,
    try_divide,
    when,
)

from driftwell.functions.cleaning import null_as_false
from driftwell.functions.pvalues import chi_square_p_value, ks_p_value
from driftwell.functions.rounding import round_metric
from driftwell.operators.drift.counting import MAX_NUMERIC_CATEGORIES
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Maps each column report test to a metric that is null when the test does not apply to a column.
REPORT_TESTS = {
    "wasserstein": "ks_statistic",
    "jensen_shannon": "n_categories",
    "ks": "ks_statistic",
    "chi_square": "n_categories",
    "z": "z",
}
VOTE_COLUMNS = ("ks_drifted", "psi_drifted", "report_drifted", "votes", "retrain")

# Templates for a verdict's reason: one per detector that votes for drift, and a fallback for when none does.
KS_REASON = "KS: %d/%d features drifted"
PSI_REASON = "PSI: %d/%d features critical"
REPORT_REASON = "Report: dataset drift detected (%d%% features)"
NO_DRIFT_REASON = "No significant drift detected"


def _select_test(limits: Thresholds, tests: Mapping[str, str]) -> Column:
    """Select each column's test from its baseline size and cardinality, unless ``tests`` overrides it."""
    unknown_tests = set(tests.values()) - set(REPORT_TESTS)
    if unknown_tests:
        raise ValueError(
            f"Unknown tests {sorted(unknown_tests)}; choose from {list(REPORT_TESTS)}"
        )
    if limits.few_values > MAX_NUMERIC_CATEGORIES:
        raise ValueError(
            f"few_values can be at most {MAX_NUMERIC_CATEGORIES}; name the column as categorical instead"
        )
    is_continuous = f"is_numeric AND coalesce(n_categories > {limits.few_values}, true)"
    selected_test = when(expr("n_baseline = 0 OR n_compared = 0"), None)
    for column, test in tests.items():
        unsupported_error = raise_error(
            f"The {test} test does not suit the kind or the number of the values of {column}"
        )
        validated_test = when(isnull(REPORT_TESTS[test]), unsupported_error).otherwise(
            test
        )
        selected_test = selected_test.when(col("column_name") == column, validated_test)
    return selected_test.otherwise(
        expr(
            f"""CASE WHEN n_baseline > {limits.large_baseline} THEN IF({is_continuous}, 'wasserstein', 'jensen_shannon')
                     WHEN {is_continuous} THEN 'ks'
                     WHEN n_categories > 2 THEN 'chi_square'
                     ELSE 'z' END"""
        )
    )


def _distance_threshold_condition(metrics: DataFrame, limits: Thresholds) -> str | None:
    """Return the SQL predicate for the Wasserstein threshold, or None if the required metrics are missing."""
    if "normalised_distance" in metrics.columns:
        return f"normalised_distance >= {limits.distance}D"
    if "distance_reached" not in metrics.columns:
        return None
    if metrics.schema["distance_reached"].metadata.get("limit") != limits.distance:
        raise ValueError(
            f"The distances were not measured against the limit {limits.distance}"
        )
    return "distance_reached"


def apply_detectors(
    metrics: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    tests: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the ``ks_drift``, ``psi_drift`` and ``report_drift`` flags and their supporting statistics.

    The report's ``score`` is included only if the distance was computed, and ``report_drift`` only if the distance was
    at least compared with its threshold. A column with an empty sample has no test and is never flagged. ``tests``
    overrides the report's test selection per column; a test that does not apply to its column fails the query.
    """
    has_distance = "normalised_distance" in metrics.columns
    distance_condition = _distance_threshold_condition(metrics, limits)
    chi_square = expr(
        "CASE test_name WHEN 'chi_square' THEN chi_square WHEN 'z' THEN z * z END"
    )
    score = f"""CASE test_name WHEN 'wasserstein' THEN {"normalised_distance" if has_distance else "NULL"}
                               WHEN 'jensen_shannon' THEN jensen_shannon
                               WHEN 'ks' THEN ks_p_value
                               WHEN 'chi_square' THEN IF(n_unseen > 0, 0D, _tail)
                               WHEN 'z' THEN _tail END"""
    report_drift = f"""CASE test_name WHEN 'wasserstein' THEN {distance_condition or "NULL"}
                                      WHEN 'jensen_shannon' THEN score >= {limits.distance}D
                                      WHEN 'ks' THEN score <= {limits.significance}D
                                      ELSE score < {limits.significance}D END"""
    return (
        metrics.withColumn("test_name", _select_test(limits, tests or {}))
        .select(
            "*",
            ks_p_value("ks_statistic", "n_baseline", "n_compared").alias("ks_p_value"),
            chi_square_p_value(
                chi_square, expr("IF(test_name = 'z', 1, n_categories - 1)")
            ).alias("_tail"),
        )
        .selectExpr("*", f"{score} AS score")
        .selectExpr(
            "*",
            f"coalesce(ks_p_value < {limits.significance}D, false) AS ks_drift",
            f"coalesce(psi > {limits.psi_critical}D, false) AS psi_drift",
            f"coalesce({report_drift}, false) AS report_drift",
        )
        .drop(
            "_tail",
            *["score"] * (not has_distance),
            *["report_drift"] * (not distance_condition),
        )
    )


def ks_test(detector_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the Kolmogorov-Smirnov test result for each feature, from the output of :func:`apply_detectors`."""
    return detector_results.filter("is_numeric").select(
        *by,
        col("column_name").alias("feature"),
        "n_baseline",
        "n_compared",
        round_metric("ks_statistic").alias("ks_statistic"),
        round_metric("ks_p_value").alias("p_value"),
        col("ks_drift").alias("drift_detected"),
    )


def wasserstein_test(
    metrics: DataFrame, by: Sequence[str] = (), limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each feature's Wasserstein distance, in its own units and in baseline standard deviations."""
    return metrics.filter("is_numeric").select(
        *by,
        col("column_name").alias("feature"),
        col("wasserstein").alias("distance"),
        "normalised_distance",
        null_as_false(col("normalised_distance") >= limits.distance).alias(
            "drift_detected"
        ),
    )


def column_report(detector_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's selected test, score (a distance or a p-value) and drift flag."""
    return detector_results.select(
        *by,
        "column_name",
        "n_baseline",
        "n_distinct",
        "test_name",
        round_metric("score").alias("score"),
        col("report_drift").alias("drift_detected"),
    )


def dataset_drift(
    detector_results: DataFrame,
    by: Sequence[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate the column report into a dataset-level drift result."""
    drift_share = expr("count_if(report_drift) / count(*)")
    return detector_results.groupBy(*by).agg(
        expr("int(count(*)) AS n_columns"),
        expr("int(count_if(report_drift)) AS n_drifted"),
        drift_share.alias("drift_share"),
        (drift_share >= limits.drifted_share).alias("drift_detected"),
    )


def vote(
    detector_results: DataFrame,
    by: Sequence[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one verdict per group: each detector's flagged column count, ``votes``, ``retrain`` and ``reason``.

    No detector is reliable enough on its own, so a single vote appears in the reason but does not trigger retraining.
    """
    drift_counts = detector_results.groupBy(*by).agg(
        expr("max(baseline_rows) AS baseline_rows"),
        expr("max(compared_rows) AS compared_rows"),
        expr("count_if(is_numeric) AS n_features"),
        expr("int(count_if(ks_drift)) AS ks_drifted"),
        expr("int(count_if(psi_drift)) AS psi_drifted"),
        expr("int(count_if(report_drift)) AS report_drifted"),
        expr("count_if(report_drift) / count(*) AS report_share"),
    )
    report_votes = col("report_share") >= limits.drifted_share
    reasons = [
        when(
            try_divide(count_col, "n_features") >= limits.drifted_share,
            format_string(template, count_col, "n_features"),
        )
        for count_col, template in (
            ("ks_drifted", KS_REASON),
            ("psi_drifted", PSI_REASON),
        )
    ]
    reasons.append(
        when(
            report_votes,
            format_string(REPORT_REASON, expr("int(rint(100 * report_share))")),
        )
    )
    votes = size("_phrases")
    return drift_counts.withColumn("_phrases", array_compact(array(*reasons))).select(
        *drift_counts.columns,
        report_votes.alias("report_votes"),
        votes.alias("votes"),
        (votes >= limits.votes_needed).alias("retrain"),
        when(votes > 0, array_join("_phrases", "; "))
        .otherwise(NO_DRIFT_REASON)
        .alias("reason"),
    )
