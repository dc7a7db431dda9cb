"""Drift over time within one dataset: trailing-window comparisons and drift onset detection.

Each value is used in many comparisons but is shuffled only once. For every comparison, each slice of a feature's
sorted values emits its bin counts and its cumulative counts at the maximum and minimum of the signed CDF gap.
Offsetting those by the counts of the preceding slices gives the exact Kolmogorov-Smirnov statistic.
A slice that is too large for memory is split into chunks, each of which is processed like a slice.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    desc,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    unix_date,
)

from driftwell.functions.divergence import (
    BINS,
    abs_proportion_diff,
    population_stability_index,
)
from driftwell.operators.drift.categorical import MAX_PERIODS
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import column_name, stack_values, drop_null_keys
from driftwell.operators.ordering import (
    SLICE,
    add_window_aggregates,
    find_slice_boundaries,
    with_slices,
)
from driftwell.schema import FEATURES
from driftwell.session import rows_per_slice, register_module_by_value

register_module_by_value(__name__)

# Exceeds the number of days between any two dates, so it acts as an unbounded window.
ALL_DAYS = 4_000_000

# Per-slice statistics for each side: total count, cumulative counts at the maximum and minimum gap, and bin counts.
_STAT_COLUMNS = [
    f"{side}_{stat}" for side in "bc" for stat in ("all", "high", "low", *range(BINS))
]


def _compute_slice_stats(counts: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("value")
    days, values, weights = (
        counts[name].to_numpy() for name in ("day", "value", "count")
    )
    stats = np.zeros((len(windows), len(_STAT_COLUMNS)), dtype=np.int64)
    for row, window in zip(stats, windows.itertuples()):
        in_window = (days >= window.first_day) & (days <= window.last_day)
        if not in_window.any():
            continue
        indexer = slice(None) if in_window.all() else np.flatnonzero(in_window)
        day = days[indexer]
        value = values[indexer]
        weight = weights[indexer]
        b = np.cumsum(np.append(0, weight * (day < window.day)))
        c = np.cumsum(np.append(0, weight)) - b
        gap = b / max(window.n, 1) - c / window.m
        gap[1:-1] *= value[1:] != value[:-1]
        edges = np.arange(1, BINS) * ((window.hi - window.lo) / BINS) + window.lo
        edge_indices = [0, *np.searchsorted(value, edges), len(value)]
        stat_indices = [-1, gap.argmax(), gap.argmin()]
        row[:] = np.concatenate(
            [
                b[stat_indices],
                np.diff(b[edge_indices]),
                c[stat_indices],
                np.diff(c[edge_indices]),
            ]
        )
    comparisons = windows[["column_no", "day", "n", "m"]].assign(start=values[0])
    return comparisons.join(pd.DataFrame(stats, windows.index, _STAT_COLUMNS))[
        stats.any(axis=1)
    ]


def compare_adjacent_windows(
    df: DataFrame,
    date_col: str,
    days_before: int,
    days_from: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare the ``days_before`` calendar days before each date with the ``days_from`` days starting on it.

    Returns one row per feature and date that has a value, with the date, ``feature``, ``n_before``, ``n_after``,
    ``ks_statistic`` and ``psi``. The last two are null if the preceding window is empty.
    """
    rows = drop_null_keys(df, [date_col]).select(
        unix_date(date_col).alias("day"), *features
    )
    values = stack_values(rows, ["day"], features).where("value IS NOT NULL")
    n_rows = rows.count()
    cuts = find_slice_boundaries(
        values, "value", n_rows * len(features), largest_group=n_rows
    )
    counts = values.groupBy("column_no", "day", "value").count()
    counts = (
        with_slices(counts, "value", cuts) if cuts else counts.withColumn(SLICE, lit(0))
    )
    rank = F.rank().over(Window.partitionBy("column_no", SLICE).orderBy("value"))
    chunks = counts.withColumn("part", floor(rank / rows_per_slice(df.sparkSession)))

    max_windows = MAX_PERIODS * len(features)
    windows = (
        _build_comparison_windows(values, days_before, days_from)
        .limit(max_windows + 1)
        .toArrow()
        .to_pandas()
    )
    if len(windows) > max_windows:
        raise ValueError(
            f"{date_col} has over {MAX_PERIODS} values, so it is not a calendar"
        )
    broadcast_windows = df.sparkSession.sparkContext.broadcast(
        dict(list(windows.groupby("column_no")))
    )

    def compute_chunk_stats(chunk: pd.DataFrame) -> pd.DataFrame:
        return _compute_slice_stats(
            chunk, broadcast_windows.value[chunk["column_no"].iloc[0]]
        )

    schema = ", ".join(
        [
            "column_no int, day int, n long, m long, start double",
            *(f"{f} long" for f in _STAT_COLUMNS),
        ]
    )
    chunk_stats = chunks.groupBy("column_no", SLICE, "part").applyInPandas(
        compute_chunk_stats, schema
    )
    preceding_aggs = {"b_below": ("sum", "b_all"), "c_below": ("sum", "c_all")}
    gaps = [
        abs_proportion_diff(f"b_below + b_{extremum}", f"c_below + c_{extremum}")
        for extremum in ("high", "low")
    ]
    bin_aggs = [
        expr(
            f"array({', '.join(f'sum({side}_{i})' for i in range(BINS))}) AS {side}_bins"
        )
        for side in "bc"
    ]
    return (
        add_window_aggregates(
            chunk_stats, ["column_no", "day"], ["start"], preceding_aggs
        )
        .groupBy("column_no", "day", "n", "m")
        .agg(F.max(greatest(*gaps)).alias("ks_statistic"), *bin_aggs)
        .select(
            date_from_unix_date("day").alias(date_col),
            column_name(features).alias("feature"),
            col("n").alias("n_before"),
            col("m").alias("n_after"),
            "ks_statistic",
            population_stability_index("b_bins", "c_bins", "n", "m").alias("psi"),
        )
    )


def _build_comparison_windows(
    values: DataFrame, days_before: int, days_from: int
) -> DataFrame:
    """Return one row per comparison with its day range, both sample sizes, and the pooled value range."""
    daily_stats = values.groupBy("column_no", "day").agg(
        expr("count(*) AS size"), expr("min(value) AS lo"), expr("max(value) AS hi")
    )
    day_window = Window.partitionBy("column_no").orderBy("day")
    comparison_window = day_window.rangeBetween(-days_before, days_from - 1)
    return daily_stats.select(
        "column_no",
        "day",
        expr(f"day - {days_before} AS first_day"),
        expr(f"day + {days_from - 1} AS last_day"),
        coalesce(
            F.sum("size").over(day_window.rangeBetween(-days_before, -1)), lit(0)
        ).alias("n"),
        F.sum("size").over(day_window.rangeBetween(0, days_from - 1)).alias("m"),
        F.min("lo").over(comparison_window).alias("lo"),
        F.max("hi").over(comparison_window).alias("hi"),
    )


def trailing_drift(
    df: DataFrame,
    date_col: str,
    days: int = 7,
    features: Sequence[str] = FEATURES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each day with a trailing window of calendar days. This detects sudden changes but not gradual drift."""
    comparisons = compare_adjacent_windows(df, date_col, days, 1, features).select(
        "*", thresholds.severity("psi")
    )
    return comparisons.withColumnsRenamed(
        {"n_before": "n_trailing", "n_after": "n_day"}
    )


def detect_drift_onset(
    df: DataFrame, date_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Find each feature's change point: the date that best splits its history in two. Ties go to the earliest date.

    ``strength`` scales the KS statistic by the two sample sizes, so that a short, noisy period at either end of
    the history is not selected.
    """
    splits = compare_adjacent_windows(df, date_col, ALL_DAYS, ALL_DAYS, features).where(
        "n_before > 0"
    )
    strength = expr(
        "ks_statistic * sqrt(double(n_before) * n_after / (n_before + n_after))"
    )
    rank = row_number().over(
        Window.partitionBy("feature").orderBy(desc("strength"), date_col)
    )
    return (
        splits.withColumn("strength", strength)
        .withColumn("_place", rank)
        .where("_place = 1")
        .select(
            "feature",
            col(date_col).alias("onset_date"),
            "n_before",
            "n_after",
            "ks_statistic",
            "strength",
        )
    )
