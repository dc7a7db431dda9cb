"""Approximate drift measures with guaranteed error bounds, using sketches whose size is independent of the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    sequence,
    sinh,
)

from driftwell.functions.cleaning import null_as_false
from driftwell.functions.divergence import MIN_STDDEV
from driftwell.operators.drift.exact import cdf_gap_aggregates, with_cdf_gaps
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import Samples, column_name, count_values
from driftwell.operators.joins import join_lookup
from driftwell.operators.prepare import union_with_source
from driftwell.operators.profile import aggregate_per_feature
from driftwell.schema import FEATURES

# A summary's CDF is within 1 / (2 * points) + 1 / accuracy of the true CDF. That is 0.0015 with these
# settings, or 0.003 for a statistic comparing two summaries.
SUMMARY_POINTS = 500
SUMMARY_ACCURACY = 2_000

# This step size bounds the error of a normalised Wasserstein distance at 0.003 plus 0.1 percent.
GRID_STEP = 0.002


def summarize_quantiles(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise each group and feature as a value count (``n_values``) and evenly spaced quantiles (``points``).

    The quantiles come from a Greenwald-Khanna sketch, whose error bound holds for any data in any order.
    """
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / SUMMARY_POINTS}D' for i in range(SUMMARY_POINTS))})"
    )

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_values": count(value),
            "points": percentile_approx(value, probabilities, SUMMARY_ACCURACY),
        }

    return aggregate_per_feature(df, build_aggregates, features, by)


def ks_from_summaries(
    baseline: DataFrame, compared: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_baseline``, ``n_compared`` and ``ks_estimate``, merging summaries of the same group and side."""
    keys = [*by, "feature"]
    summaries = union_with_source({True: baseline, False: compared}, "is_baseline")
    # Weight each point by its summary's total count so that the weights stay integers.
    points = summaries.select(
        *keys, "is_baseline", "n_values", explode_outer("points").alias("value")
    )
    weights = points.groupBy(*keys, "value").agg(
        expr("sum(IF(is_baseline, n_values, 0)) AS b"),
        expr("sum(IF(is_baseline, 0, n_values)) AS c"),
    )
    return (
        with_cdf_gaps(weights, keys)
        .groupBy(keys)
        .agg(
            expr(f"sum(b) div {SUMMARY_POINTS} AS n_baseline"),
            expr(f"sum(c) div {SUMMARY_POINTS} AS n_compared"),
            expr("max(gap) AS ks_estimate"),
        )
    )


def estimate_ks(
    baseline: DataFrame,
    datasets: Mapping[str, DataFrame],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Estimate the KS statistic between a baseline and each named ``dataset``, scanning every table once."""
    baseline_per_dataset = summarize_quantiles(baseline, features).withColumn(
        "dataset", explode(lit(list(datasets)))
    )
    compared = union_with_source(
        {name: summarize_quantiles(df, features) for name, df in datasets.items()}
    )
    return ks_from_summaries(baseline_per_dataset, compared, ["dataset"])


def compare_windows_to_baseline(
    baseline: DataFrame, daily_summaries: DataFrame, date_col: str, days: int = 7
) -> DataFrame:
    """Compare the baseline with the rolling window ending on each date that has values, using only summaries."""
    daily_summaries = daily_summaries.filter("n_values > 0")
    end_dates = daily_summaries.select("feature", col(date_col).alias("end_date"))
    candidate_windows = daily_summaries.withColumn(
        "end_date", explode(sequence(date_col, date_add(date_col, days - 1)))
    )
    windows = candidate_windows.join(end_dates, ["feature", "end_date"], "semi")
    # The baseline has one summary per feature, so it is small enough to broadcast.
    return ks_from_summaries(
        end_dates.join(broadcast(baseline), "feature"), windows, ["end_date"]
    )


def estimate_wasserstein(
    samples: Samples,
    features: Sequence[str] = FEATURES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate the normalised Wasserstein distance by rounding every value to the nearest grid point.

    The grid is uniform in ``asinh`` of the baseline z-score: fine near the mean and proportionally coarser in the
    tails. Only a few thousand grid points are used even with extreme values, and the error in the distance is
    bounded by the mean rounding error.
    """
    pool = samples.pool(features)
    keys = [*pool.by, "column_no"]
    values = pool.values
    baseline_stats = (
        values.filter("b = 1")
        .groupBy(keys)
        .agg(expr("avg(value) AS centre"), expr("stddev_pop(value) AS deviation"))
    )
    z_score = f"(value - coalesce(centre, 0)) / greatest(deviation, {MIN_STDDEV}D)"
    quantized = join_lookup(values, baseline_stats, keys, "left").withColumn(
        "value", expr(f"rint(signum({z_score}) * asinh(abs({z_score})) / {GRID_STEP}D)")
    )
    grid = count_values(quantized, pool.by).withColumn(
        "value", sinh(col("value") * GRID_STEP)
    )
    return (
        with_cdf_gaps(grid, keys)
        .groupBy(keys)
        .agg(
            expr("sum(b) AS n_baseline"),
            expr("sum(c) AS n_compared"),
            *cdf_gap_aggregates(),
        )
        .select(
            *pool.named_groups,
            column_name(features).alias("feature"),
            "n_baseline",
            "n_compared",
            col("wasserstein").alias("distance_estimate"),
            null_as_false(col("wasserstein") >= thresholds.distance).alias(
                "drift_detected"
            ),
        )
    )
