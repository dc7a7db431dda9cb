"""Drift in pairwise feature correlations, measured with Spearman's correlation on exact ranks."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr

from driftwell.functions.cleaning import all_finite
from driftwell.operators.drift.values import stack_values
from driftwell.operators.joins import find_hot_keys, salted_join
from driftwell.operators.ordering import (
    add_window_aggregates,
    find_slice_boundaries,
    with_slices,
)
from driftwell.operators.prepare import union_with_source
from driftwell.schema import FEATURES
from driftwell.session import create_local_dataframe


def _centred_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``_side`` and ``_row``, with each feature's rank within that side, scaled to zero mean.

    Ties are aggregated before the sort and get their average rank. Hot keys are salted when joining the ranks back.
    """
    join_keys = ["_side", "column_no", "value"]
    n_rows = df.count()
    values_df = stack_values(df, ["_side", "_row"], features)
    boundaries = find_slice_boundaries(
        values_df, "value", n_rows * len(features), largest_group=n_rows
    )
    counts = with_slices(values_df.groupBy(join_keys).count(), "value", boundaries)
    count_agg = ("sum", "count")
    ranks = add_window_aggregates(
        counts, join_keys[:2], ["value"], {"below": count_agg}, {"n": count_agg}
    )
    ranks = ranks.selectExpr(*join_keys, "(2 * below + count - n) / n AS rank")
    pivot_exprs = [
        expr(f"max(IF(column_no = {i}, rank, NULL)) AS rank_{i}")
        for i in range(len(features))
    ]
    ranked_df = salted_join(
        values_df, ranks, join_keys, find_hot_keys(values_df, join_keys, n_rows)
    )
    return ranked_df.groupBy("_side", "_row").agg(*pivot_exprs)


def correlation_drift(
    baseline: DataFrame,
    tables: Mapping[str, DataFrame],
    key: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare the rank correlation of each feature pair in each named table with the baseline.

    Only rows whose features are all finite are used, and ``key`` must identify them uniquely. A correlation is null
    if either feature is constant. The baseline is ranked once, regardless of the number of tables.
    """
    datasets = {
        i: df.select(col(key).alias("_row"), *features)
        for i, df in enumerate([baseline, *tables.values()])
    }
    ranks = _centred_ranks(
        union_with_source(datasets, "_side").filter(all_finite(features)), features
    )
    pairs = list(combinations(range(len(features)), 2))
    corr_exprs = [
        expr(
            f"try_divide(sum(rank_{a} * rank_{b}), sqrt(sum(rank_{a} * rank_{a}) * sum(rank_{b} * rank_{b})))"
        )
        for a, b in pairs
    ]
    results = dict.fromkeys(datasets, (0, [None] * len(pairs)))
    results |= {
        side: stats
        for side, *stats in ranks.groupBy("_side")
        .agg(count("*"), array(*corr_exprs))
        .collect()
    }
    (n_baseline, baseline_corrs), *compared_results = results.values()
    rows = [
        (
            name,
            features[a],
            features[b],
            n_baseline,
            n_compared,
            baseline_corr,
            compared_corr,
        )
        for name, (n_compared, compared_corrs) in zip(tables, compared_results)
        for (a, b), baseline_corr, compared_corr in zip(
            pairs, baseline_corrs, compared_corrs
        )
    ]
    return create_local_dataframe(
        baseline.sparkSession,
        rows,
        "dataset string, feature_a string, feature_b string, n_baseline long, n_compared long, "
        "baseline_correlation double, compared_correlation double",
    ).withColumn(
        "correlation_change", col("compared_correlation") - col("baseline_correlation")
    )
