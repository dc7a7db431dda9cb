"""Classification metrics. Predictions are aggregated once into confusion counts, from which the metrics are derived."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from driftwell.functions.rounding import round_metric, round_ratio
from driftwell.operators.ordering import (
    add_window_aggregates,
    find_slice_boundaries,
    with_slices,
)
from driftwell.schema import LABEL

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(
    df: DataFrame,
    label: str = LABEL,
    prediction: str = "prediction",
    by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """Count rows (``n``) per ``truth`` and ``answer`` pair. Pairs with a null are kept but never scored.

    Each row counts once, unless ``times`` names a column of frequency weights.
    """
    pair_cols = [col(label).alias("truth"), col(prediction).alias("answer")]
    return df.groupBy(*by, *pair_cols).agg(
        (F.sum(times) if times else count("*")).alias("n")
    )


def _compute_class_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``support``, ``served`` (predicted count), ``correct`` (true positives) and ``f1_score`` per ``label``.

    Rows with a null label or prediction are counted in ``unjudged``, under a null label.
    """
    stack_expr = """stack(3,
        IF(judged, truth, NULL), IF(judged, n, 0), 0L, IF(truth = answer, n, 0), 0L,
        IF(judged, answer, NULL), 0L, IF(judged, n, 0), 0L, 0L,
        NULL, 0L, 0L, 0L, IF(judged, 0, n)
    ) AS (label, support, served, correct, unjudged)"""
    flagged_counts = counts.withColumn(
        "judged", expr("truth IS NOT NULL AND answer IS NOT NULL")
    )
    sums = [
        F.sum(name).alias(name) for name in ("support", "served", "correct", "unjudged")
    ]
    class_counts = (
        flagged_counts.select(*by, expr(stack_expr)).groupBy(*by, "label").agg(*sums)
    )
    return class_counts.withColumn(
        "f1_score", _divide_or_zero("2 * correct", "support + served")
    )


def _divide_or_zero(numerator: str, denominator: str) -> Column:
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def overall_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_predictions``, ``n_judged``, and the rounded ``accuracy`` and ``f1_weighted`` for each group."""
    return (
        _compute_class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(support + unjudged), 0) AS n_predictions"),
            expr("coalesce(sum(support), 0) AS n_judged"),
            round_ratio(F.sum("correct"), F.sum("support")).alias("accuracy"),
            round_metric(
                expr("try_divide(sum(f1_score * support), sum(support))")
            ).alias("f1_weighted"),
        )
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages for each group."""
    return classification_report_with_counts(counts, by).select(
        *by, "row_type", "label", *CLASS_SCORES, "support"
    )


def classification_report_with_counts(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`classification_report` with their underlying counts."""
    class_metrics = _compute_class_metrics(counts, by).filter("label IS NOT NULL")
    class_scores = class_metrics.withColumns(
        {
            "precision_score": _divide_or_zero("correct", "served"),
            "recall_score": _divide_or_zero("correct", "support"),
        }
    )
    # Each row type is a weighted mean of per-class rows, so a single aggregation produces all three.
    stack_expr = "stack(3, 'class', label, 1L, 'macro', NULL, 1L, 'weighted', NULL, support) AS (row_type, shown, weight)"
    means = [
        _divide_or_zero(f"sum({name} * weight)", "sum(weight)").alias(name)
        for name in CLASS_SCORES
    ]
    count_aliases = {
        "support": "support",
        "served": "n_predicted",
        "correct": "n_right",
    }
    return (
        class_scores.selectExpr("*", stack_expr)
        .groupBy(*by, "row_type", col("shown").alias("label"))
        .agg(
            *(
                F.sum(count_col).alias(name)
                for count_col, name in count_aliases.items()
            ),
            *means,
        )
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-null label and prediction pairs, each with its share of the rows that have that true label."""
    label_window = Window.partitionBy(*by, "truth")
    valid_counts = counts.filter("truth IS NOT NULL AND answer IS NOT NULL")
    return valid_counts.withColumn(
        "share_of_label", col("n") / F.sum("n").over(label_window)
    )


def area_under_roc(
    df: DataFrame, score: str, positive: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and exact ``auc``: the probability that a positive outranks a negative (ties count half)."""
    counts = df.groupBy(*by, score).agg(
        count_if(positive).alias("positives"),
        count_if(~col(positive)).alias("negatives"),
    )
    sliced = with_slices(counts, score, find_slice_boundaries(df, score, df.count()))
    ranked = add_window_aggregates(
        sliced, by, [score], before={"outscored": ("sum", "negatives")}
    )
    u_statistic = "sum(positives * (outscored + negatives / 2))"
    return ranked.groupBy(*by).agg(
        expr("sum(positives + negatives) AS n_rows"),
        expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )
