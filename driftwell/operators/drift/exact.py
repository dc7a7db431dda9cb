"""Compute all two-sample metrics exactly, in one sorted pass over the distinct values of both samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driftwell.functions import divergence
from driftwell.operators.drift.counting import (
    MAX_NUMERIC_CATEGORIES,
    ValueCounts,
    count_by_group_size,
)
from driftwell.operators.drift.values import (
    ALL_METRICS,
    ConsecutivePeriods,
    Pool,
    Samples,
    Wanted,
    column_name,
)
from driftwell.operators.ordering import Aggregate, add_window_aggregates
from driftwell.operators.prepare import union_all
from driftwell.schema import FEATURES

COUNTS = (
    "baseline_rows",
    "compared_rows",
    "n_baseline",
    "n_compared",
    "n_distinct",
    "n_categories",
)
MOMENTS = ("baseline_mean", "compared_mean", "baseline_sd")
NUMERIC_MEASURES = ("ks_statistic", "wasserstein", "psi")
HISTOGRAM = ("lo", "hi", "b_bins", "c_bins")


def compute_measures(
    samples: Samples | ConsecutivePeriods,
    features: Sequence[str] = FEATURES,
    categoricals: Sequence[str] = (),
    wanted: Wanted = ALL_METRICS,
) -> DataFrame:
    """Compute the unrounded metrics table, with one row per group and ``column_name``.

    Null, NaN and infinite values are ignored per column and count only towards ``baseline_rows`` and ``compared_rows``.
    A metric is null if either sample is empty. Numeric metrics are null for categorical columns; ``n_categories`` and
    the categorical metrics are null for high-cardinality features. Metrics the caller does not select are not computed.
    ``b_bins`` and ``c_bins`` hold a feature's counts in equal-width bins from ``lo`` to ``hi``.
    """
    pool = samples.pool(features, categoricals)
    return union_all(
        _measure_counts(part, pool, wanted)
        for part in count_by_group_size(pool, wanted)
    )


def _measure_counts(value_counts: ValueCounts, pool: Pool, wanted: Wanted) -> DataFrame:
    keys = [*pool.by, "column_no"]
    extra_aggs = {
        "lo": ("min", "value"),
        "hi": ("max", "value"),
        "b_mass": ("sum", expr("b * value")),
    }
    gaps_df = with_cdf_gaps(value_counts.counts, keys, extra_aggs, value_counts.tasks)
    binned_df = gaps_df.withColumn("bin_no", divergence.bin_no(bins=wanted.bins))
    totals = binned_df.groupBy(keys).agg(
        *cdf_gap_aggregates(),
        expr("sum(b_rows) AS baseline_rows"),
        expr("sum(c_rows) AS compared_rows"),
        expr("sum(b) AS n_baseline"),
        expr("sum(c) AS n_compared"),
        expr("count(value) AS n_points"),
        expr("count_if(b = 0 AND c > 0) AS n_unseen"),
        expr("try_divide(sum(b * value), sum(b)) AS baseline_mean"),
        expr("try_divide(sum(c * value), sum(c)) AS compared_mean"),
        expr(
            "sqrt(try_divide(sum(b_spread + b * pow(value - try_divide(b_mass, n), 2)), sum(b))) AS baseline_sd"
        ),
        expr("min(value) AS lo"),
        expr("max(value) AS hi"),
        divergence.bin_counts("b", bins=wanted.bins).alias("b_bins"),
        divergence.bin_counts("c", bins=wanted.bins).alias("c_bins"),
        F.sum(divergence.jensen_shannon_term()).alias("js_divergence"),
        F.sum(divergence.chi_square_term()).alias("chi_square"),
        F.max(F.abs(divergence.proportion_z())).alias("z"),
    )
    return finalize_measures(totals, value_counts.distinct, pool, wanted, HISTOGRAM)


def with_cdf_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Aggregate] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the gap between the two empirical CDFs over distinct values weighted by ``b`` and ``c``.

    Adds the samples' total weights ``n`` and ``m``, the ``previous`` value, and the absolute ``gap`` between the
    CDFs on the interval from the previous value to the current one.
    """
    prefix_aggs = {
        "b_below": ("sum", "b"),
        "c_below": ("sum", "c"),
        "previous": ("max", "value"),
    }
    total_aggs = {"n": ("sum", "b"), "m": ("sum", "c"), **(extra_aggs or {})}
    cumulative_df = add_window_aggregates(
        counts, keys, ["value"], prefix_aggs, total_aggs, n_tasks
    )
    return cumulative_df.withColumn(
        "gap", divergence.abs_proportion_diff("b_below", "c_below")
    )


def cdf_gap_aggregates() -> list[Column]:
    """Return aggregates over :func:`with_cdf_gaps`: the largest gap (KS) and the area between CDFs (Wasserstein)."""
    return [
        expr("max(gap) AS ks_statistic"),
        expr("sum(gap * (value - coalesce(previous, value))) AS wasserstein"),
    ]


def finalize_measures(
    totals: DataFrame,
    distinct_counts: DataFrame | None,
    pool: Pool,
    wanted: Wanted,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the metrics table from per-column totals, omitting metrics that were not computed exactly."""
    is_numeric = f"column_no < {len(pool.features)}"
    both_nonempty = "n_baseline > 0 AND n_compared > 0"
    is_categorical = f"(NOT {is_numeric} OR n_points <= {MAX_NUMERIC_CATEGORIES})"
    if distinct_counts is None:
        totals = totals.withColumn("n_distinct", col("n_points"))
    else:
        totals = totals.join(distinct_counts, [*pool.by, "column_no"], "left")
    enriched_df = totals.withColumns(
        {
            "n_categories": expr(f"IF({is_categorical}, n_points, NULL)"),
            "psi": divergence.population_stability_index(
                "b_bins", "c_bins", "n_baseline", "n_compared"
            ),
            "jensen_shannon": divergence.jensen_shannon_distance(col("js_divergence")),
            "column_name": column_name(pool.columns),
        }
    )
    metrics = enriched_df.selectExpr(
        *pool.by,
        "column_name",
        f"{is_numeric} AS is_numeric",
        *COUNTS,
        f"IF({is_categorical}, n_unseen, NULL) AS n_unseen",
        *(
            f"IF({is_numeric}, {name}, NULL) AS {name}"
            for name in (*MOMENTS, *extra_cols)
        ),
        *(
            f"IF({is_numeric} AND {both_nonempty}, {name}, NULL) AS {name}"
            for name in NUMERIC_MEASURES
        ),
        *(
            f"IF({is_categorical} AND {both_nonempty}, {name}, NULL) AS {name}"
            for name in ("jensen_shannon", "chi_square")
        ),
        f"IF(n_points <= 2 AND {both_nonempty}, z, NULL) AS z",
    ).withColumn(
        "normalised_distance",
        divergence.normalize_by_stddev("wasserstein", "baseline_sd"),
    )
    if wanted.distance_limit is not None:
        meets_threshold = col("normalised_distance") >= wanted.distance_limit
        metrics = metrics.select(
            "*",
            meets_threshold.alias(
                "distance_reached", metadata={"limit": wanted.distance_limit}
            ),
        )
    excluded_cols = ["n_distinct"] * (not wanted.distinct) + [
        "wasserstein",
        "normalised_distance",
    ] * (not wanted.distance)
    return metrics.select(
        *pool.named_groups,
        *(name for name in metrics.columns if name not in pool.by + excluded_cols),
    )
