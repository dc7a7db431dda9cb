"""Sequential procedures in which each population stability index (PSI) determines the next comparison.

A naive implementation would scan the data once per step. Instead, a single scan precomputes every comparison that
the next several steps could need, and the steps then run against that small result set.
"""

import datetime
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    unix_date,
)

from driftwell.functions import divergence
from driftwell.functions.divergence import BINS
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import drop_null_keys
from driftwell.operators.prepare import nullify_non_finite, union_all, union_with_source
from driftwell.operators.profile import aggregate_per_feature
from driftwell.schema import FEATURES
from driftwell.session import create_local_dataframe

# Lookahead per scan. Each setting yields a few hundred comparisons per feature, regardless of the data.
DAYS_PER_SCAN = 31
BISECTIONS_PER_SCAN = 6

_PARTITION_COL = "_part"
_ORIGINAL_BASELINE = -(2**31)
_EPOCH = datetime.date(1970, 1, 1)


class PsiTrial(NamedTuple):
    """A PSI comparison: a feature, two partitions, and a gain (scale factor) applied to the compared partition."""

    feature: str
    baseline: int
    compared: int
    gain: float = 1.0


class PartitionedTable:
    """A table split into a few numbered logical partitions, such as days, that can be compared pairwise."""

    def __init__(self, rows: DataFrame, features: Sequence[str]):
        self.rows = rows.select(
            _PARTITION_COL, *(col(name).cast("double") for name in features)
        )
        self.features = list(features)
        partition_stats = aggregate_per_feature(
            rows,
            lambda value: {"rows": count("*"), "lo": F.min(value), "hi": F.max(value)},
            features,
            [_PARTITION_COL],
        ).collect()
        self.sizes = {row[_PARTITION_COL]: row.rows for row in partition_stats}
        self.ranges = {
            (row.feature, row[_PARTITION_COL]): (row.lo, row.hi)
            for row in partition_stats
            if row.lo is not None
        }

    def indexes(self, trials: Sequence[PsiTrial]) -> dict[PsiTrial, float]:
        """Compute the PSI of every trial that has values on both sides, in a single scan.

        Values are bucketed by the union of all trials' bin edges. Each bucket falls entirely within one bin of
        any given trial, so it can be represented by its minimum value.
        """
        trials = [
            t
            for t in trials
            if {(t.feature, t.baseline), (t.feature, t.compared)} <= self.ranges.keys()
        ]
        if not trials:
            return {}
        trial_rows = []
        edges_by_feature = defaultdict(set)
        for trial_no, (feature, baseline, compared, gain) in enumerate(trials):
            bounds = [
                *self.ranges[feature, baseline],
                *(bound * gain for bound in self.ranges[feature, compared]),
            ]
            lo, hi = min(bounds), max(bounds)
            edges = np.arange(1, BINS) * ((hi - lo) / BINS) + lo
            edges_by_feature[feature].update(
                edges.tolist(), _unscale_edges(edges, gain).tolist()
            )
            trial_rows.append((trial_no, feature, baseline, True, 1.0, lo, hi))
            trial_rows.append((trial_no, feature, compared, False, gain, lo, hi))
        schema = f"trial_no int, feature string, {_PARTITION_COL} int, is_baseline boolean, gain double, lo double, hi double"
        trials_df = broadcast(
            create_local_dataframe(self.rows.sparkSession, trial_rows, schema)
        )
        partition_ids = {
            partition_id
            for trial in trials
            for partition_id in (trial.baseline, trial.compared)
        }
        results = (
            self._cells(partition_ids, edges_by_feature)
            .join(trials_df, ["feature", _PARTITION_COL])
            .withColumn("bin_no", divergence.bin_no("value * gain"))
            .selectExpr(
                "trial_no",
                "bin_no",
                "IF(is_baseline, n, 0) AS b",
                "IF(is_baseline, 0, n) AS c",
            )
            .groupBy("trial_no")
            .agg(
                divergence.bin_counts("b").alias("b_bins"),
                divergence.bin_counts("c").alias("c_bins"),
                expr("sum(b) AS n"),
                expr("sum(c) AS m"),
            )
            .select(
                "trial_no",
                divergence.population_stability_index("b_bins", "c_bins", "n", "m"),
            )
        )
        return {trials[trial_no]: psi for trial_no, psi in results.collect()}

    def _cells(
        self, partition_ids: set[int], edges_by_feature: dict[str, set[float]]
    ) -> DataFrame:
        bucket_cols = [f"_cell_{i}" for i in range(len(self.features))]
        splits = [
            [
                -math.inf,
                *sorted({0.0, *filter(math.isfinite, edges_by_feature[f])}),
                math.inf,
            ]
            for f in self.features
        ]
        rows = nullify_non_finite(
            self.rows.filter(col(_PARTITION_COL).isin(*partition_ids)), self.features
        )
        # Adding 0 normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
        rows = rows.withColumns({name: col(name) + 0.0 for name in self.features})
        bucketed = Bucketizer(
            splitsArray=splits, inputCols=self.features, outputCols=bucket_cols
        ).transform(rows)
        bucket_structs = [
            struct(
                lit(name).alias("feature"),
                col(bucket_col).alias("cell"),
                col(name).alias("value"),
            )
            for name, bucket_col in zip(self.features, bucket_cols)
        ]
        return (
            bucketed.select(_PARTITION_COL, inline(array(*bucket_structs)))
            .filter("value IS NOT NULL")
            .groupBy(_PARTITION_COL, "feature", "cell")
            .agg(expr("min(value) AS value"), expr("count(*) AS n"))
        )


def _unscale_edges(edges: np.ndarray, gain: float) -> np.ndarray:
    """For each edge, return the smallest double whose rounded product with a positive gain is >= that edge."""
    unscaled = edges / gain
    for _ in range(2):
        unscaled = np.nextafter(unscaled, -math.inf)
    for _ in range(4):
        unscaled = np.where(
            unscaled * gain >= edges, unscaled, np.nextafter(unscaled, math.inf)
        )
    return unscaled


def rolling_rebaseline(
    baseline: DataFrame,
    current: DataFrame,
    date_col: str,
    features: Sequence[str] = FEATURES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    days_per_scan: int = DAYS_PER_SCAN,
) -> DataFrame:
    """Replay ``current`` by date, making a day the new baseline whenever enough features have a critical PSI.

    Persistent drift therefore alerts only once. ``baseline_date`` is null while the original baseline is active.
    """
    original_baseline = baseline.select(
        lit(_ORIGINAL_BASELINE).alias(_PARTITION_COL), *features
    )
    current_by_day = drop_null_keys(current, [date_col]).select(
        unix_date(date_col).alias(_PARTITION_COL), *features
    )
    table = PartitionedTable(union_all([original_baseline, current_by_day]), features)
    days = sorted(table.sizes.keys() - {_ORIGINAL_BASELINE})
    dates = {day: _EPOCH + datetime.timedelta(day) for day in days}

    active_baseline, results = _ORIGINAL_BASELINE, []
    for offset in range(0, len(days), days_per_scan):
        batch_days = days[offset : offset + days_per_scan]
        candidates = [active_baseline, *batch_days]
        psi = table.indexes(
            [
                PsiTrial(f, candidate, day)
                for f in features
                for candidate in candidates
                for day in batch_days
                if candidate < day
            ]
        )
        for day in batch_days:
            scores = [
                psi[trial]
                for name in features
                if (trial := PsiTrial(name, active_baseline, day)) in psi
            ]
            n_critical = sum(score > thresholds.psi_critical for score in scores)
            rebaselined = n_critical / len(features) >= thresholds.drifted_share
            results.append(
                (
                    dates[day],
                    table.sizes[day],
                    dates.get(active_baseline),
                    n_critical,
                    max(scores, default=None),
                    rebaselined,
                )
            )
            active_baseline = day if rebaselined else active_baseline
    schema = f"{date_col} date, n_rows long, baseline_date date, psi_drifted int, max_psi double, rebaselined boolean"
    return create_local_dataframe(baseline.sparkSession, results, schema)


def find_alarm_gain(
    baseline: DataFrame,
    compared: DataFrame,
    features: Sequence[str] = FEATURES,
    gain_range: tuple[float, float] = (1.0, 9.0),
    n_bisections: int = 12,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Use bisection to find, per feature, the gain on ``compared`` at which the PSI becomes critical.

    PSI is not necessarily monotonic in the gain, so ``bracketed`` indicates whether the final bounds enclose a
    threshold crossing.
    """
    if not 0 < gain_range[0] < gain_range[1]:
        raise ValueError(f"Gains must be positive and ascending, not {gain_range}")
    table = PartitionedTable(
        union_with_source(
            {0: baseline.select(*features), 1: compared.select(*features)},
            _PARTITION_COL,
        ),
        features,
    )
    bounds = {
        name: tuple(map(float, gain_range))
        for name in features
        if {(name, 0), (name, 1)} <= table.ranges.keys()
    }
    psi = {}
    for completed_steps in range(0, max(n_bisections, 1), BISECTIONS_PER_SCAN):
        steps = min(BISECTIONS_PER_SCAN, n_bisections - completed_steps)
        trials = [
            PsiTrial(name, 0, 1, gain)
            for name, interval in bounds.items()
            for gain in _bisection_points(interval, steps)
        ]
        psi = {
            (trial.feature, trial.gain): score
            for trial, score in table.indexes(trials).items()
        }
        for name, (low, high) in bounds.items():
            for _ in range(steps):
                middle = (low + high) / 2
                low, high = (
                    (low, middle)
                    if psi[name, middle] > thresholds.psi_critical
                    else (middle, high)
                )
            bounds[name] = (low, high)

    def build_result_row(name: str) -> tuple:
        if name not in bounds:
            return name, None, None, None, None, False
        psi_low, psi_high = (psi[name, gain] for gain in bounds[name])
        return (
            name,
            *bounds[name],
            psi_low,
            psi_high,
            psi_low <= thresholds.psi_critical < psi_high,
        )

    schema = "feature string, gain_low double, gain_high double, psi_low double, psi_high double, bracketed boolean"
    return create_local_dataframe(
        baseline.sparkSession, map(build_result_row, features), schema
    )


def _bisection_points(interval: Sequence[float], n_bisections: int) -> list[float]:
    """Return both endpoints and every midpoint reachable within ``n_bisections`` steps."""
    points = list(interval)
    for _ in range(n_bisections):
        points = sorted(
            [*points, *((low + high) / 2 for low, high in zip(points, points[1:]))]
        )
    return points
