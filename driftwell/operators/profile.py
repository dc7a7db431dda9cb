"""Descriptive statistics, each computed in a single scan with partial aggregation before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from driftwell.functions.cleaning import finite_or_null, is_finite
from driftwell.operators.ordering import add_class_window_aggregates
from driftwell.operators.prepare import class_sizes, union_with_source
from driftwell.schema import FEATURES, LABEL

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Added to the denominator so that the percent change is defined when the original mean is 0.
MEAN_SHIFT_EPSILON = 1e-9


def aggregate_per_feature(
    df: DataFrame,
    build_aggregates: Callable[[Column], Mapping[str, Column]],
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each feature's finite values, returning one row per group and ``feature``.

    Features are aggregated in wide format, and only the result is unpivoted.
    """
    cleaned = df.withColumns(
        {name: finite_or_null(name).cast("double") for name in features}
    )
    structs = [
        struct(
            lit(name).alias("feature"),
            *(v.alias(k) for k, v in build_aggregates(col(name)).items()),
        )
        for name in features
    ]
    return (
        cleaned.groupBy(*by)
        .agg(array(*structs).alias("_results"))
        .select(*by, inline("_results"))
    )


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by ``order_by``."""
    return df.orderBy(*order_by).limit(n_rows)


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null and non-finite counts, and the table's shape."""

    def describe_column(position: int, field: StructField) -> Column:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(len(df.columns)).alias("n_columns"),
            count("*").alias("n_rows"),
            count_if(isnull(field.name)).alias("n_null"),
            count_if(~is_finite(field.name) if is_float else lit(False)).alias(
                "n_not_finite"
            ),
        )

    column_stats = [
        describe_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("_columns")).select(inline("_columns"))


def class_distribution(
    df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each label's row count, share of the labelled rows and frequency rank."""
    counts = class_sizes(df, label, by).withColumnRenamed("class_rows", "n_rows")
    before = {"_ahead": ("sum", lit(1))}
    total = {"_total": ("sum", "n_rows")}
    ranked = add_class_window_aggregates(
        counts, by, [desc("n_rows"), label], before, total
    )
    return ranked.selectExpr(
        "*", "n_rows / _total AS share", "int(_ahead + 1) AS frequency_rank"
    ).drop(*before, *total)


def moments(column: Column) -> dict[str, Column]:
    """Build aggregate expressions for a column's count, mean, min, max and population standard deviation."""
    return {
        "n_values": count(column),
        "mean_value": avg(column),
        "min_value": F.min(column),
        "max_value": F.max(column),
        "sd_population": stddev_pop(column),
    }


def feature_stats(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, min, max, and population and sample standard deviations of each feature's finite values."""

    def build_aggregates(column: Column) -> dict[str, Column]:
        counts = {"n_values": count(column), "n_missing": count_if(column.isNull())}
        return {**counts, **moments(column), "sd_sample": stddev_samp(column)}

    return aggregate_per_feature(df, build_aggregates, features, by)


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate percentiles, without interpolation, for each feature that has finite values."""

    def build_aggregates(column: Column) -> dict[str, Column]:
        estimates = percentile_approx(
            column, list(percentiles.values()), round(1 / rank_error)
        )
        return {
            "n_values": count(column),
            **{name: estimates[i] for i, name in enumerate(percentiles)},
        }

    return aggregate_per_feature(df, build_aggregates, features, by).filter(
        "n_values > 0"
    )


def mean_shift(
    before: DataFrame, after: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``mean_before``, ``mean_after`` and ``change_percent`` for each feature."""

    def build_aggregates(column: Column) -> dict[str, Column]:
        return {
            f"mean_{side}": avg(when(col("_side") == side, column))
            for side in ("before", "after")
        }

    combined = union_with_source(
        {"before": before.select(*features), "after": after.select(*features)}, "_side"
    )
    change_percent = expr(
        f"try_divide(100 * (mean_after - mean_before), mean_before + {MEAN_SHIFT_EPSILON}D)"
    )
    return aggregate_per_feature(combined, build_aggregates, features).withColumn(
        "change_percent", change_percent
    )
