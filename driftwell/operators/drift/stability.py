"""Standalone shared-bin histograms and population stability index (PSI), computed in two scans without a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, posexplode

from driftwell.functions import divergence
from driftwell.functions.cleaning import null_as_false
from driftwell.functions.divergence import BINS
from driftwell.functions.rounding import round_metric
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import Samples, column_name, count_values
from driftwell.operators.joins import collect_if_small, join_lookup
from driftwell.schema import FEATURES


def compute_bin_counts(
    samples: Samples, features: Sequence[str] = FEATURES, bins: int = BINS
) -> DataFrame:
    """Count each sample's values per group and feature, in equal-width bins over the pooled range ``lo`` to ``hi``."""
    pool = samples.pool(features)
    keys = [*pool.by, "column_no"]
    values = pool.values
    ranges = values.groupBy(keys).agg(
        expr("min(value) AS lo"), expr("max(value) AS hi")
    )
    if (local_ranges := collect_if_small(ranges)) is None:
        # Aggregate duplicate values before the shuffle, since identical rows would all get the same salt.
        with_ranges = join_lookup(count_values(values, pool.by), ranges, keys)
    else:
        with_ranges = values.join(broadcast(local_ranges), keys)
    return (
        with_ranges.withColumn("bin_no", divergence.bin_no(bins=bins))
        .groupBy(keys)
        .agg(
            expr("min(lo) AS lo"),
            expr("max(hi) AS hi"),
            expr("sum(IF(value IS NULL, 0, b)) AS n_baseline"),
            expr("sum(IF(value IS NULL, 0, c)) AS n_compared"),
            divergence.bin_counts("b", bins=bins).alias("b_bins"),
            divergence.bin_counts("c", bins=bins).alias("c_bins"),
        )
        .withColumn("feature", column_name(features))
        .drop("column_no")
        .withColumnsRenamed(dict(zip(pool.by, pool.groups)))
    )


def shared_histogram(
    samples: Samples, features: Sequence[str] = FEATURES, bins: int = BINS
) -> DataFrame:
    """Return one row per feature and bin, including empty bins, with the bin edges and each sample's count."""
    return explode_bins(
        compute_bin_counts(samples, features, bins), [*samples.by, "feature"], bins
    )


def explode_bins(
    histograms: DataFrame, keep_cols: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Explode rows of ``lo``, ``hi``, ``b_bins`` and ``c_bins`` into one row per bin."""
    counts = histograms.filter("lo IS NOT NULL")
    return counts.select("*", posexplode("b_bins").alias("bin_no", "_b")).select(
        *keep_cols,
        "bin_no",
        divergence.bin_edge("bin_no", bins=bins).alias("lower_edge"),
        divergence.bin_edge("bin_no + 1", bins=bins).alias("upper_edge"),
        col("_b").alias("n_baseline"),
        expr("c_bins[bin_no] AS n_compared"),
    )


def stability_index(
    samples: Samples, features: Sequence[str] = FEATURES, bins: int = BINS
) -> DataFrame:
    """Compute the unrounded ``psi`` per group and feature; null if either sample is empty."""
    psi = divergence.population_stability_index(
        "b_bins", "c_bins", "n_baseline", "n_compared"
    )
    return compute_bin_counts(samples, features, bins).select(
        *samples.by, "feature", psi.alias("psi")
    )


def psi_test(
    samples: Samples,
    features: Sequence[str] = FEATURES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    bins: int = BINS,
) -> DataFrame:
    """Return each feature's PSI and severity. Only a critical PSI counts as drift."""
    return stability_index(samples, features, bins).select(
        *samples.by,
        "feature",
        round_metric("psi").alias("psi"),
        thresholds.severity("psi"),
        null_as_false(col("psi") > thresholds.psi_critical).alias("drift_detected"),
    )
