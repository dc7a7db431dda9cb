"""Drift tests for a single categorical column, computed from per-category counts aggregated in one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, try_divide

from driftwell.functions import divergence
from driftwell.functions.cleaning import null_as_false
from driftwell.functions.pvalues import chi_square_p_value, normal_p_value
from driftwell.functions.rounding import round_metric
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import Samples
from driftwell.operators.ordering import add_class_window_aggregates
from driftwell.operators.prepare import union_all
from driftwell.schema import LABEL

# Sanity limit, far above the number of days or weeks in any realistic history.
MAX_PERIODS = 100_000


def category_counts(samples: Samples, column: str = LABEL) -> DataFrame:
    """Build the test input: baseline and compared counts ``b`` and ``c`` per category, with totals ``n`` and ``m``.

    Nulls produce a row with zero counts, so that groups containing only nulls are still reported.
    """
    count_exprs = [
        expr(f"IF(cell_0 IS NULL, 0, sum({side})) AS {side}") for side in ("b", "c")
    ]
    pool = samples.pool([], [column])
    counts = pool.rows.groupBy(*pool.by, "cell_0").agg(*count_exprs)
    return _with_totals(
        counts.select(*pool.named_groups, col("cell_0").alias(column), "b", "c"),
        samples.by,
        column,
    )


def period_counts(
    baseline_sizes: DataFrame, period_sizes: DataFrame, period: str, column: str = LABEL
) -> DataFrame:
    """Build category counts for each day or week against one baseline, from the ``class_rows`` of both inputs.

    Only the baseline's aggregated counts are replicated per period, not its rows.
    """
    periods = [
        row[0]
        for row in period_sizes.select(period)
        .distinct()
        .limit(MAX_PERIODS + 1)
        .collect()
    ]
    if len(periods) > MAX_PERIODS:
        raise ValueError(
            f"{period} has over {MAX_PERIODS} values, so it is not a calendar period"
        )
    exploded_periods = explode(
        lit(periods).cast(f"array<{dict(period_sizes.dtypes)[period]}>")
    ).alias(period)
    count_dfs = [
        baseline_sizes.select(
            exploded_periods, column, col("class_rows").alias("b"), lit(0).alias("c")
        ),
        period_sizes.select(
            period, column, lit(0).alias("b"), col("class_rows").alias("c")
        ),
    ]
    counts = (
        union_all(count_dfs)
        .groupBy(period, column)
        .agg(expr("sum(b) AS b"), expr("sum(c) AS c"))
    )
    return _with_totals(counts, [period], column)


def _with_totals(counts: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    return add_class_window_aggregates(
        counts, by, [column], total={"n": ("sum", "b"), "m": ("sum", "c")}
    )


def chi_square_test(
    counts: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run a chi-square goodness-of-fit test against the baseline. An unseen category forces the p-value to 0."""
    stats_df = counts.groupBy(*by).agg(
        expr("int(count_if(b + c > 0)) AS n_labels"),
        expr("int(count_if(b = 0 AND c > 0)) AS n_unseen"),
        F.sum(divergence.chi_square_term()).alias("statistic"),
    )
    p_value = chi_square_p_value("statistic", col("n_labels") - 1)
    return _with_drift_flag(
        stats_df.withColumn("p_value", p_value * expr("int(n_unseen = 0)")), thresholds
    )


def proportion_z_test(
    counts: DataFrame,
    by: Sequence[str] = (),
    column: str = LABEL,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run a two-proportion z-test for each category."""
    stats_df = counts.filter("b + c > 0").select(
        *by,
        column,
        try_divide("b", "n").alias("baseline_share"),
        try_divide("c", "m").alias("compared_share"),
        divergence.proportion_z().alias("z"),
    )
    return _with_drift_flag(
        stats_df.withColumn("p_value", normal_p_value(col("z"))), thresholds
    )


def _with_drift_flag(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    is_significant = null_as_false(col("p_value") < thresholds.significance)
    return df.withColumns(
        {"p_value": round_metric("p_value"), "drift_detected": is_significant}
    )


def jensen_shannon_test(
    counts: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flag drift by Jensen-Shannon distance, and count the compared rows overall and in unseen categories."""
    distance = divergence.jensen_shannon_distance(
        F.sum(divergence.jensen_shannon_term())
    )
    return counts.groupBy(*by).agg(
        expr("int(count_if(b + c > 0)) AS n_labels"),
        expr("sum(c) AS n_compared"),
        expr("sum(IF(b = 0, c, 0)) AS unseen_rows"),
        distance.alias("distance"),
        null_as_false(distance >= thresholds.distance).alias("drift_detected"),
    )


def share_shift(
    counts: DataFrame, by: Sequence[str] = (), column: str = LABEL
) -> DataFrame:
    """Return each category's count and proportion in both samples, and its ``presence``: new, vanished or both."""
    return counts.filter("b + c > 0").select(
        *by,
        column,
        col("b").alias("n_baseline"),
        col("c").alias("n_compared"),
        try_divide("b", "n").alias("baseline_share"),
        try_divide("c", "m").alias("compared_share"),
        expr(
            "CASE WHEN b = 0 THEN 'new' WHEN c = 0 THEN 'vanished' ELSE 'both' END AS presence"
        ),
    )
