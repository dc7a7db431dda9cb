"""Row-level outlier detection using the Mahalanobis distance from the baseline."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    isnull,
    lit,
    sqrt,
    when,
)

from driftwell.functions.cleaning import all_finite
from driftwell.operators.ordering import order_statistic
from driftwell.schema import FEATURES
from driftwell.sources.tables import replace_table

TRUSTED_PER_MILLE = 999

# A correlation matrix with an eigenvalue this small is singular up to rounding error.
SINGULAR_EIGENVALUE = 1e-12


def _mahalanobis(
    features: Sequence[str], means: Sequence[float], covariance: np.ndarray
) -> Column | None:
    """Build the Mahalanobis distance expression, or return None if the covariance is singular. Scale-invariant."""
    if not (np.isfinite(covariance).all() and (covariance.diagonal() > 0).all()):
        return None
    stddevs = np.sqrt(covariance.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / stddevs / stddevs[:, None])
    if eigenvalues[0] <= SINGULAR_EIGENVALUE:
        return None
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centered = [col(name) - mean for name, mean in zip(features, means)]
    whitened = [
        sum(column * weight for column, weight in zip(centered, weights))
        for weights in whitening.tolist()
    ]
    return when(all_finite(features), sqrt(sum(value * value for value in whitened)))


def screen_outliers(
    baseline: DataFrame,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    per_mille: int = TRUSTED_PER_MILLE,
) -> DataFrame:
    """Add ``distance``, ``distance_limit`` and ``verdict`` to a batch or streaming DataFrame without shuffling it.

    The threshold is the exact ``per_mille / 1000`` quantile of the distances of baseline rows whose features are all
    finite. A row is "suspect" above the threshold and "trusted" otherwise. It is "unverified" if any feature is null
    or non-finite, or if the covariance is singular.
    """
    valid_rows = baseline.filter(all_finite(features))
    moments = [
        array(*map(avg, features)),
        array(*(covar_pop(a, b) for a in features for b in features)),
    ]
    n_rows, means, covariance = valid_rows.agg(count("*"), *moments).first()
    distance = _mahalanobis(
        features, means, np.array(covariance, float).reshape(len(features), -1)
    )
    if distance is None:
        distance = threshold = lit(None).cast("double")
    else:
        rank = -(-per_mille * n_rows // 1000)
        threshold = lit(
            order_statistic(
                valid_rows.select(distance.alias("distance")), "distance", rank, n_rows
            )
        )
    scored = df.withColumns({"distance": distance, "distance_limit": threshold})
    verdict = (
        when(isnull("distance"), "unverified")
        .when(col("distance") > threshold, "suspect")
        .otherwise("trusted")
    )
    return scored.withColumn("verdict", verdict)


def write_screened_rows(
    screened: DataFrame, trusted_path: str, quarantine_path: str
) -> None:
    """Write trusted rows with their original columns, and quarantine the rest with their distance and verdict."""
    df = screened.drop("distance_limit")
    is_trusted = col("verdict") == "trusted"
    replace_table(df.filter(is_trusted).drop("distance", "verdict"), trusted_path)
    replace_table(df.filter(~is_trusted), quarantine_path)
