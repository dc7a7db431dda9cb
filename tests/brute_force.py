"""Unoptimized Python reference implementations of the statistics, written directly from their definitions."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np

from driftwell.schema import FEATURES


def is_present(value):
    return value is not None and (isinstance(value, str) or math.isfinite(value))


def values(rows, column):
    return [row[column] for row in rows if is_present(row[column])]


def usable(rows):
    return [
        row
        for row in rows
        if all(is_present(row[name]) for name in (*FEATURES, "label"))
    ]


def normalize_labels(rows):
    return [
        {**row, "label": (row["label"] or "").strip().lower() or None} for row in rows
    ]


def filter_eligible_rows(raw_rows):
    rows = usable(normalize_labels(raw_rows))
    class_counts = Counter(row["label"] for row in rows)
    return [row for row in rows if class_counts[row["label"]] > 1]


def feature_matrix(rows):
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def _ecdf_differences(a, b):
    points = np.unique([*a, *b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (a, b)
    ]
    return points, np.abs(ecdfs[0] - ecdfs[1])


def ks_statistic(a, b):
    return float(_ecdf_differences(a, b)[1].max()) if a and b else None


def wasserstein(a, b):
    if not (a and b):
        return None
    points, differences = _ecdf_differences(a, b)
    return float(np.sum(differences[:-1] * np.diff(points)))


def normalised_wasserstein(a, b):
    return wasserstein(a, b) / max(float(np.std(a)), 0.001) if a and b else None


def psi(a, b):
    if not (a and b):
        return None
    bin_edges = np.linspace(min([*a, *b]), max([*a, *b]), 11)
    p, q = (
        (np.histogram(sample, bin_edges)[0] + 1e-6) / len(sample) for sample in (a, b)
    )
    return float(np.sum((q - p) * np.log(q / p)))


@cache
def exact_ks_p(statistic, n, m):
    """Compute the exact KS p-value by counting lattice paths over the full grid with integer arithmetic."""
    limit = round(statistic * n * m)
    path_counts = [1] + [0] * m
    steps = range(0, (m + 1) * n, n)
    for i in range(n + 1):
        start = bisect_right(steps, i * m - limit)
        end = bisect_left(steps, i * m + limit)
        if start >= end:
            return 1.0
        path_counts = (
            [0] * start + list(accumulate(path_counts[start:end])) + [0] * (m + 1 - end)
        )
    return float(1 - Fraction(path_counts[m], math.comb(n + m, n)))


def ks_p_value(a, b):
    if not (a and b):
        return None
    n, m = len(a), len(b)
    if max(n, m) <= 10_000:
        return exact_ks_p(ks_statistic(a, b), n, m)
    sqrt_effective_n = math.sqrt(n * m / (n + m))
    t = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * ks_statistic(a, b)
    return (
        1.0
        if t < 0.2
        else 2
        * sum((-1) ** (j - 1) * math.exp(-2 * j * j * t * t) for j in range(1, 200))
    )


def chi_square(a, b):
    expected = {
        category: count * len(b) / len(a) for category, count in Counter(a).items()
    }
    observed = Counter(b)
    return sum(
        (observed[category] - count) ** 2 / count
        for category, count in expected.items()
    )


def chi_square_tail(statistic, dof):
    """Compute the upper-tail probability by numerically integrating the density of the statistic's square root."""
    roots = np.linspace(
        math.sqrt(statistic) + 1e-300,
        math.sqrt(statistic) + math.sqrt(dof) + 12,
        400_001,
    )
    log_density = (dof - 1) * np.log(roots) - roots**2 / 2 - (dof / 2 - 1) * math.log(2)
    return float(np.trapezoid(np.exp(log_density - math.lgamma(dof / 2)), roots))


def chi_square_p_value(a, b):
    if set(b) - set(a):
        return 0.0
    return (
        chi_square_tail(chi_square(a, b), len(set(a)) - 1) if len(set(a)) > 1 else 1.0
    )


def z_statistic(a, b, category):
    pooled = (a.count(category) + b.count(category)) / (len(a) + len(b))
    std_error = math.sqrt(pooled * (1 - pooled) * (1 / len(a) + 1 / len(b)))
    return (
        (a.count(category) / len(a) - b.count(category) / len(b)) / std_error
        if std_error
        else 0.0
    )


def z_p_value(a, b, category):
    return math.erfc(abs(z_statistic(a, b, category)) / math.sqrt(2))


def jensen_shannon(a, b):
    counts_a, counts_b = Counter(a), Counter(b)
    pairs = [
        (counts_a[category] / len(a), counts_b[category] / len(b))
        for category in {*a, *b}
    ]
    return math.sqrt(
        max(
            0,
            sum(p * math.log(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2,
        )
    )


def report(a, b):
    """Return the baseline size, distinct value count, test name, rounded score and drift flag."""
    n_distinct = len({*a, *b})
    if not (a and b):
        return len(a), n_distinct, None, None, False
    is_continuous = not isinstance(a[0], str) and n_distinct > 5
    if len(a) > 1_000:
        name = "wasserstein" if is_continuous else "jensen_shannon"
        score = normalised_wasserstein(a, b) if is_continuous else jensen_shannon(a, b)
        drifted = score >= 0.1
    elif is_continuous:
        name, score = "ks", ks_p_value(a, b)
        drifted = score <= 0.05
    else:
        name, score = (
            ("chi_square", chi_square_p_value(a, b))
            if n_distinct > 2
            else ("z", z_p_value(a, b, a[0]))
        )
        drifted = score < 0.05
    return len(a), n_distinct, name, round(score, 4), drifted


def vote(baseline, current):
    """Return the KS, PSI and report drift counts, the vote count, the retraining decision and its reason."""
    sample_pairs = [
        (values(baseline, name), values(current, name)) for name in (*FEATURES, "label")
    ]
    ks_count = sum(ks_p_value(a, b) < 0.05 for a, b in sample_pairs[:4] if a and b)
    psi_count = sum(psi(a, b) > 0.2 for a, b in sample_pairs[:4] if a and b)
    report_count = sum(report(a, b)[-1] for a, b in sample_pairs)
    reasons = (
        [f"KS: {ks_count}/4 features drifted"] * (ks_count >= 2)
        + [f"PSI: {psi_count}/4 features critical"] * (psi_count >= 2)
        + [f"Report: dataset drift detected ({20 * report_count}% features)"]
        * (report_count >= 3)
    )
    reason = "; ".join(reasons) or "No significant drift detected"
    return ks_count, psi_count, report_count, len(reasons), len(reasons) >= 2, reason


def neighbours(rows, key_col, k):
    """Map each row's key to its ``k`` nearest neighbours in the same class, as (distance, key) pairs."""
    neighbours_by_key = {}
    for label in {row["label"] for row in rows}:
        class_rows = [row for row in rows if row["label"] == label]
        points, keys = feature_matrix(class_rows), [row[key_col] for row in class_rows]
        for point, key in zip(points, keys):
            sq_diffs = (points - point) ** 2
            sq_distances = (
                sq_diffs[:, 0] + sq_diffs[:, 1] + sq_diffs[:, 2] + sq_diffs[:, 3]
            )
            ranked = sorted(
                pair for pair in zip(sq_distances.tolist(), keys) if pair[1] != key
            )
            neighbours_by_key[key] = [
                (math.sqrt(sq_distance), other_key)
                for sq_distance, other_key in ranked[:k]
            ]
    return neighbours_by_key


def nearest_mean_accuracy(training, evaluation):
    """Return the accuracy of a nearest-centroid classifier, a benchmark that any useful model should match."""
    training, evaluation = usable(training), usable(evaluation)
    labels = sorted({row["label"] for row in training})
    centroids = np.array(
        [
            feature_matrix([row for row in training if row["label"] == label]).mean(
                axis=0
            )
            for label in labels
        ]
    )
    scaled_diffs = (feature_matrix(evaluation)[:, None] - centroids) / feature_matrix(
        training
    ).std(axis=0)
    predicted_indices = (scaled_diffs**2).sum(axis=2).argmin(axis=1)
    return float(
        np.mean(
            [
                labels[index] == row["label"]
                for index, row in zip(predicted_indices, evaluation)
            ]
        )
    )
