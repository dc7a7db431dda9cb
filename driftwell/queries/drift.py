"""Queries that detect drift between baseline and production data, and identify its location and onset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from driftwell.operators.drift import (
    categorical,
    detectors,
    sequential,
    sketches,
    stability,
    timeline,
)
from driftwell.operators.drift.correlation import correlation_drift
from driftwell.operators.drift.detectors import VOTE_COLUMNS
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.peers import compare_one_vs_rest
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS
from driftwell.operators.drift.values import ConsecutivePeriods, Samples, Wanted
from driftwell.operators.prepare import (
    class_sizes,
    union_all,
    with_capture_date,
    with_capture_week,
)
from driftwell.operators.screening import write_screened_rows, screen_outliers
from driftwell.plans.backfill import SummaryStore, backfill_drift_votes
from driftwell.plans.experiments import sensitivity_sweep
from driftwell.queries.inputs import (
    PRODUCTION_SETS,
    load_current_samples,
    load_production_samples,
    load_reading_sets,
    readings,
)
from driftwell.schema import CAPTURE_DATE, FEATURES, LABEL, READING_KEY
from driftwell.session import get_output_dir
from driftwell.sources.tables import load_table, replace_table

DATASET = ("dataset",)
WITH_DISTANCE = Wanted(distinct=False)
WITHOUT_DISTANCE = Wanted(distinct=False, distance=False)

SHIPMENT_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
SHIPMENT_FLAGS = ("l_returnflag", "l_linestatus")


def _compute_drift_flags(samples: Samples) -> DataFrame:
    return detectors.apply_detectors(
        compute_measures(
            samples, FEATURES, [LABEL], Wanted.for_vote(DEFAULT_THRESHOLDS.distance)
        )
    )


def _label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorical.category_counts(load_production_samples(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_capture_date(
        union_all(load_reading_sets(spark, data_dir, "baseline", "current").values())
    )


def _with_severity(measures_df: DataFrame) -> DataFrame:
    column_renames = {
        "column_name": "feature",
        "n_compared": "n_current",
        "compared_mean": "current_mean",
    }
    return measures_df.withColumnsRenamed(column_renames).select(
        "*", DEFAULT_THRESHOLDS.severity("psi")
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's unrounded Kolmogorov-Smirnov statistic for clean and current production data."""
    measures_df = compute_measures(
        load_production_samples(spark, data_dir), wanted=WITHOUT_DISTANCE
    )
    return measures_df.selectExpr(*DATASET, "column_name AS feature", "ks_statistic")


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each feature for clean and current production data."""
    measures_df = compute_measures(
        load_production_samples(spark, data_dir), wanted=WITHOUT_DISTANCE
    )
    return detectors.ks_test(detectors.apply_detectors(measures_df), DATASET)


def stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's unrounded population stability index (PSI) for clean and current production data."""
    return stability.stability_index(load_production_samples(spark, data_dir))


def psi_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI and severity level for clean and current production data."""
    return stability.psi_test(load_production_samples(spark, data_dir))


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Wasserstein distance, in baseline standard deviations."""
    return detectors.wasserstein_test(
        compute_measures(
            load_production_samples(spark, data_dir), wanted=WITH_DISTANCE
        ),
        DATASET,
    )


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test of production class counts against the baseline proportions."""
    return categorical.chi_square_test(_label_counts(spark, data_dir), DATASET)


def jensen_shannon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class distribution drift with the Jensen-Shannon distance, which does not grow with sample size."""
    results_df = categorical.jensen_shannon_test(
        _label_counts(spark, data_dir), DATASET
    )
    return results_df.select(*DATASET, "n_labels", "distance", "drift_detected")


def proportion_z_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test for a change in each class's proportion."""
    return categorical.proportion_z_test(_label_counts(spark, data_dir), DATASET)


def column_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appropriate drift test for each feature and the label, and write the report as a table."""
    drift_df = detectors.apply_detectors(
        compute_measures(load_production_samples(spark, data_dir), FEATURES, [LABEL])
    )
    return replace_table(
        detectors.column_report(drift_df, DATASET),
        get_output_dir(spark, "column-report"),
    )


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dataset-level drift in each production dataset based on its share of drifted columns."""
    return detectors.dataset_drift(
        _compute_drift_flags(load_production_samples(spark, data_dir)), DATASET
    )


def drift_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision and reason for each production dataset, using a two-of-three detector vote."""
    votes_df = detectors.vote(
        _compute_drift_flags(load_production_samples(spark, data_dir)), DATASET
    )
    return votes_df.select(*DATASET, *VOTE_COLUMNS, "reason")


def any_table_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the column report for a table with a different schema, comparing ``lineitem`` shipments year over year."""
    lineitem_df = load_table(spark, data_dir, "lineitem").withColumn(
        "ship_year", year("l_shipdate")
    )
    samples = ConsecutivePeriods(lineitem_df, "ship_year")
    measures_df = compute_measures(samples, SHIPMENT_FEATURES, SHIPMENT_FLAGS).filter(
        "baseline_rows > 0 AND compared_rows > 0"
    )
    return detectors.column_report(
        detectors.apply_detectors(measures_df), ["ship_year"]
    )


def label_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each production week's class proportion changes from the baseline, including new and missing classes."""
    weekly_counts_df = class_sizes(
        with_capture_week(readings(spark, data_dir, "current")), by=["week_start"]
    )
    counts_df = categorical.period_counts(
        class_sizes(readings(spark, data_dir, "baseline")),
        weekly_counts_df,
        "week_start",
    )
    shifts_df = categorical.share_shift(counts_df, ["week_start"])
    return shifts_df.withColumnsRenamed(
        {"n_compared": "n_week", "compared_share": "week_share"}
    )


def drift_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift within each class to distinguish sensor drift from label shift."""
    return _with_severity(
        compute_measures(
            load_current_samples(spark, data_dir, LABEL), wanted=WITHOUT_DISTANCE
        )
    ).select(
        LABEL,
        "feature",
        "n_baseline",
        "n_current",
        "baseline_mean",
        "current_mean",
        "ks_statistic",
        "psi",
        "severity",
    )


def device_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift for each device against its own baseline."""
    return _with_severity(
        compute_measures(
            load_current_samples(spark, data_dir, "device_id"), wanted=WITH_DISTANCE
        )
    ).select(
        "device_id",
        "feature",
        "n_baseline",
        "n_current",
        "ks_statistic",
        "psi",
        "severity",
        "normalised_distance",
    )


def device_drift_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift vote for each device with current readings, against its own baseline."""
    votes_df = detectors.vote(
        _compute_drift_flags(load_current_samples(spark, data_dir, "device_id")),
        ["device_id"],
    )
    count_exprs = ("baseline_rows AS n_baseline", "compared_rows AS n_current")
    return votes_df.filter("compared_rows > 0").selectExpr(
        "device_id", *count_exprs, *VOTE_COLUMNS
    )


def device_against_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device with the rest of the fleet to detect compromised devices without a baseline."""
    comparison_df = compare_one_vs_rest(
        readings(spark, data_dir, "current"), "device_id"
    )
    return comparison_df.withColumnRenamed("n_group", "n_device")


def daily_drift_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production day's drift vote against the baseline and write a table partitioned by day."""
    baseline, current = load_reading_sets(
        spark, data_dir, "baseline", "current"
    ).values()
    return backfill_drift_votes(baseline, current, get_output_dir(spark, "daily-votes"))


def trailing_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the preceding seven days to distinguish sudden drift from gradual drift."""
    return timeline.trailing_drift(_history(spark, data_dir), CAPTURE_DATE)


def drift_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each feature began to drift."""
    return timeline.detect_drift_onset(_history(spark, data_dir), CAPTURE_DATE)


def detector_sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a range of gain errors to the clean readings and report which detectors trigger at each gain."""
    baseline, clean = load_reading_sets(spark, data_dir, "baseline", "clean").values()
    return sensitivity_sweep(baseline, clean).select("gain_percent", *VOTE_COLUMNS)


def psi_alarm_shift_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gain error at which each feature's PSI becomes critical; smaller errors raise no alarm."""
    return sequential.find_alarm_gain(
        readings(spark, data_dir, "baseline"), readings(spark, data_dir, "clean")
    )


def rolling_rebaseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check production days in order, resetting the baseline to any day on which the PSI detector triggers."""
    baseline, current = load_reading_sets(
        spark, data_dir, "baseline", "current"
    ).values()
    return sequential.rolling_rebaseline(
        baseline, with_capture_date(current), CAPTURE_DATE
    )


def ks_statistic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov statistic to within 0.003, in a single scan without sorting."""
    return sketches.estimate_ks(
        readings(spark, data_dir, "baseline"),
        load_reading_sets(spark, data_dir, *PRODUCTION_SETS),
    )


def wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's normalised Wasserstein distance to within 0.003 plus 0.1 percent, without sorting."""
    return sketches.estimate_wasserstein(load_production_samples(spark, data_dir))


def weekly_drift_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily summaries and estimate drift over each seven-day window from the summaries alone."""
    store = SummaryStore(spark, get_output_dir(spark, "summaries"))
    store.set_baseline(readings(spark, data_dir, "baseline"))
    store.add_days(readings(spark, data_dir, "current"))
    return store.window_drift().selectExpr(
        "feature", "end_date", "n_compared AS n_values", "ks_estimate"
    )


def feature_correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in pairwise feature correlations, which univariate tests cannot reveal."""
    production_sets = load_reading_sets(spark, data_dir, *PRODUCTION_SETS)
    return correlation_drift(
        readings(spark, data_dir, "baseline"), production_sets, READING_KEY
    )


def quarantine_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in current readings by distance from the baseline, and write trusted and suspect rows separately."""
    screened_df = screen_outliers(
        readings(spark, data_dir, "baseline"), readings(spark, data_dir, "current")
    )
    write_screened_rows(
        screened_df,
        get_output_dir(spark, "trusted-readings"),
        get_output_dir(spark, "suspect-readings"),
    )
    return screened_df.select(
        READING_KEY, "device_id", "distance", "distance_limit", "verdict"
    )
