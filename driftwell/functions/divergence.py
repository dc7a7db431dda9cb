"""Drift metric formulas over pre-aggregated counts.

Arguments are column names. ``b`` and ``c`` are a value's counts in the baseline and current samples,
and ``n`` and ``m`` are the respective sample sizes. Metrics are null if either sample is empty.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, sqrt, try_divide, when

BINS = 10

# Added to every bin count to avoid log(0) for empty bins.
PSI_SMOOTHING = 1e-6

# Lower bound on the standard deviation used to normalise distances; avoids dividing by zero for a constant baseline.
MIN_STDDEV = 0.001


def bin_edge(
    edge_index: str, lo: str = "lo", hi: str = "hi", bins: int = BINS
) -> Column:
    """Return the edge at ``edge_index`` for equal-width bins over [lo, hi]. The last edge is exactly ``hi``."""
    return expr(
        f"IF({edge_index} = {bins}, {hi}, ({edge_index}) * (({hi} - {lo}) / {bins}) + {lo})"
    )


def bin_no(
    value: str = "value", lo: str = "lo", hi: str = "hi", bins: int = BINS
) -> Column:
    """Return the zero-based index of the value's left-closed bin, clamping out-of-range values to the end bins.

    Dividing by the bin width, as ``width_bucket`` does, misassigns values that fall exactly on an edge.
    """
    cases = " ".join(
        f"WHEN {value} < {i + 1} * (({hi} - {lo}) / {bins}) + {lo} THEN {i}"
        for i in range(bins - 1)
    )
    return expr(f"CASE {cases} WHEN {value} IS NOT NULL THEN {bins - 1} END")


def bin_counts(
    weight: str = "1", bin_column: str = "bin_no", bins: int = BINS
) -> Column:
    """Aggregate the total weight per bin into an array, including empty bins."""
    sum_exprs = ", ".join(
        f"sum(IF({bin_column} = {i}, {weight}, 0))" for i in range(bins)
    )
    return expr(f"array({sum_exprs})")


def population_stability_index(
    baseline_bins: str, current_bins: str, n: str, m: str
) -> Column:
    """Compute the population stability index (PSI) from two arrays of bin counts."""
    p = f"((b + {PSI_SMOOTHING}D) / nullif({n}, 0))"
    q = f"((c + {PSI_SMOOTHING}D) / nullif({m}, 0))"
    terms = f"zip_with({baseline_bins}, {current_bins}, (b, c) -> ({q} - {p}) * ln({q} / {p}))"
    return expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")


def abs_proportion_diff(b: str, c: str, n: str = "n", m: str = "m") -> Column:
    """Return the absolute difference between ``b / n`` and ``c / m``."""
    return expr(f"abs(try_divide({b}, {n}) - try_divide({c}, {m}))")


def normalize_by_stddev(distance: Column | str, stddev: str) -> Column:
    """Normalise a distance by the baseline standard deviation."""
    return try_divide(distance, greatest(stddev, lit(MIN_STDDEV)))


def jensen_shannon_term(
    b: str = "b", c: str = "c", n: str = "n", m: str = "m"
) -> Column:
    """Compute one category's contribution to the Jensen-Shannon divergence (Lin, 1991)."""
    p = f"try_divide({b}, {n})"
    q = f"try_divide({c}, {m})"
    kl_terms = (
        f"IF({prob} = 0, 0D, {prob} * ln({prob} / (({p} + {q}) / 2)))"
        for prob in (p, q)
    )
    return expr(f"({' + '.join(kl_terms)}) / 2")


def jensen_shannon_distance(divergence: Column) -> Column:
    """Return the square root of the divergence, clamping negative values caused by rounding error to 0."""
    return sqrt(when(divergence < 0, 0.0).otherwise(divergence))


def chi_square_term(b: str = "b", c: str = "c", n: str = "n", m: str = "m") -> Column:
    """Compute one category's chi-squared goodness-of-fit term; null if the category is missing from the baseline."""
    expected = f"try_divide(double({b}) * {m}, {n})"
    return expr(f"try_divide(({c} - {expected}) * ({c} - {expected}), {expected})")


def proportion_z(b: str = "b", c: str = "c", n: str = "n", m: str = "m") -> Column:
    """Compute the pooled two-proportion z statistic for a category; 0 if it is the only category."""
    pooled = f"(({b} + {c}) / ({n} + {m}))"
    std_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / {n} + 1 / {m}))"
    return expr(
        f"IF({n} > 0 AND {m} > 0, coalesce(try_divide({b} / {n} - {c} / {m}, {std_error}), 0D), NULL)"
    )
