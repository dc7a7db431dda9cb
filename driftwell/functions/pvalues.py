"""Tail probabilities not available in Spark SQL, vectorised over batches of aggregated test statistics."""

import math
from collections.abc import Callable
from functools import wraps

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf

from driftwell.session import register_module_by_value

register_module_by_value(__name__)

# Maximum sample size for computing an exact Kolmogorov-Smirnov (KS) p-value.
KS_EXACT_LIMIT = 10_000

# Above this scaled statistic the exact p-value is below 1e-12, the precision limit of counting paths in doubles.
KS_NEGLIGIBLE_THRESHOLD = 3.8

# Tests are processed in batches sized so that their lattice rows fit in the CPU cache.
POINTS_PER_STEP = 1 << 16


def _elementwise(tail: Callable[..., np.ndarray]) -> Callable:
    """Wrap a function of equal-length arrays to broadcast scalars and return NaN wherever an argument is missing."""

    @wraps(tail)
    def wrapper(*args):
        columns = np.array(np.broadcast_arrays(*args), dtype=float)
        flat = columns.reshape(len(args), -1)
        is_valid = ~np.isnan(flat).any(axis=0)
        result = np.full(len(is_valid), np.nan)
        result[is_valid] = tail(*flat[:, is_valid])
        return result.reshape(columns.shape[1:])[()]

    return wrapper


def _path_fraction_outside_band(
    band: np.ndarray, n: np.ndarray, m: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of lattice paths that leave ``|i*m - j*n| < band``. Tests must be sorted by descending ``n``.

    Each row of ``paths`` holds one test's path counts for the points in the band's current lattice row. Powers of two
    are tracked separately in ``exponent`` to avoid overflowing doubles.
    """
    offsets = np.arange(width)
    paths = np.zeros((len(n), 2 * width))
    paths[:, :width] = offsets <= np.minimum((band - 1) // n, m)[:, None]
    windows = np.lib.stride_tricks.sliding_window_view(paths, width, axis=1)
    test_idx = np.arange(len(n))
    row_start = np.zeros_like(n)
    exponent = np.zeros_like(n)
    total_paths = np.ones(len(n))
    for i, n_active in enumerate(np.searchsorted(-n, -np.arange(n[0])), start=1):
        active = slice(n_active)
        low = np.maximum((i * m[active] - band[active]) // n[active] + 1, 0)
        size = (
            np.minimum((i * m[active] + band[active] - 1) // n[active], m[active])
            - low
            + 1
        )
        row = windows[
            test_idx[active], np.minimum(low - row_start[active], width)
        ].cumsum(axis=1)
        needs_rescale = row[:, -1] > 2.0**960
        row[needs_rescale] *= 2.0**-64
        np.multiply(row, offsets < size[:, None], out=paths[active, :width])
        total_paths[active], exponent_shift = np.frexp(
            total_paths[active] * (m[active] + i) / i
        )
        row_start[active], exponent[active] = (
            low,
            exponent[active] + 64 * needs_rescale - exponent_shift,
        )
    return (
        np.maximum(total_paths - np.ldexp(paths[test_idx, m - row_start], exponent), 0)
        / total_paths
    )


@_elementwise
def exact_ks_tail(statistic: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Compute the exact KS tail probability P(D >= statistic) for sample sizes ``n`` and ``m``, assuming no ties.

    Each ordering of the samples is a lattice path from (0, 0) to (n, m). Paths strictly inside the band
    ``|i*m - j*n| < statistic*n*m`` are counted row by row (Hodges, 1958). Duplicate tests are computed only once.
    """
    cases = np.array(
        [-np.minimum(n, m), np.maximum(n, m), np.rint(statistic * n * m)],
        dtype=np.int64,
    )
    (n, m, band), inverse_idx = np.unique(cases, axis=1, return_inverse=True)
    n, tail = -n, (band == 0).astype(float)
    needs_count = (band > 0) & (
        band <= KS_NEGLIGIBLE_THRESHOLD * np.sqrt(n * m * (n + m))
    )
    widths = np.minimum(2 * band // n, m) + 1
    width_buckets = np.ceil(2 * np.log2(widths))
    for bucket in np.unique(width_buckets[needs_count]):
        test_idx = np.flatnonzero(needs_count & (width_buckets == bucket))
        width = widths[test_idx].max()
        for batch in np.array_split(
            test_idx, math.ceil(len(test_idx) * width / POINTS_PER_STEP)
        ):
            tail[batch] = _path_fraction_outside_band(
                band[batch], n[batch], m[batch], width
            )
    return tail[inverse_idx.ravel()]


@_elementwise
def asymptotic_ks_tail(
    statistic: np.ndarray, n: np.ndarray, m: np.ndarray
) -> np.ndarray:
    """Approximate the KS tail using the Kolmogorov distribution with the sample size correction of Stephens (1970)."""
    sqrt_n_eff = np.sqrt(n * m / (n + m))
    scaled = (sqrt_n_eff + 0.12 + 0.11 / sqrt_n_eff) * statistic
    j = np.arange(1, 31)
    series = np.exp(-2 * np.outer(scaled, j) ** 2) @ (-1.0) ** (j - 1)
    return np.where(scaled < 0.2, 1.0, np.clip(2 * series, 0, 1))


@_elementwise
def ks_tail(statistic: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Compute the two-sided, two-sample KS p-value: exact for small samples, asymptotic otherwise."""
    tail = asymptotic_ks_tail(statistic, n, m)
    use_exact = np.maximum(n, m) <= KS_EXACT_LIMIT
    tail[use_exact] = exact_ks_tail(statistic[use_exact], n[use_exact], m[use_exact])
    return tail


@_elementwise
def chi_square_tail(statistic: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Compute the chi-squared survival function, which is a finite sum for integer degrees of freedom."""
    is_degenerate = (statistic <= 0) | (freedom < 1)
    half_stat = np.where(is_degenerate, 1.0, statistic / 2)
    n_terms, odd = np.divmod(np.maximum(freedom, 0).astype(np.int64), 2)
    test_idx = np.repeat(np.arange(len(half_stat)), n_terms)
    twice_power = (
        2 * (np.arange(len(test_idx)) - (np.cumsum(n_terms) - n_terms)[test_idx])
        + odd[test_idx]
    )
    log_gamma = np.frompyfunc(math.lgamma, 1, 1)(
        np.arange(twice_power.max(initial=0) + 1) / 2 + 1
    ).astype(float)
    terms = np.exp(
        twice_power / 2 * np.log(half_stat[test_idx])
        - half_stat[test_idx]
        - log_gamma[twice_power]
    )
    tail = odd * np.frompyfunc(math.erfc, 1, 1)(np.sqrt(half_stat)).astype(
        float
    ) + np.bincount(test_idx, terms, len(half_stat))
    return np.where(is_degenerate, 1.0, np.minimum(tail, 1))


def _apply_tail_function(tail: Callable, *args: Column | str) -> Column:
    """Apply a tail function as a pandas UDF to every row with no missing arguments."""

    @pandas_udf("double")
    def p_value(*columns: pd.Series) -> pd.Series:
        return pd.Series(tail(*columns))

    return p_value(*args)


def ks_p_value(statistic: Column | str, n: Column | str, m: Column | str) -> Column:
    """Return the two-sample Kolmogorov-Smirnov p-value, or null if the statistic is null."""
    return _apply_tail_function(ks_tail, statistic, n, m)


def chi_square_p_value(statistic: Column | str, freedom: Column | str) -> Column:
    """Return the chi-squared p-value, or null if the statistic is null."""
    return _apply_tail_function(chi_square_tail, statistic, freedom)


def normal_p_value(z: Column) -> Column:
    """Return the two-sided standard normal p-value, or null if the statistic is null."""
    return chi_square_p_value(z * z, lit(1))
