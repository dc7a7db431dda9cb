"""Data profiling queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators import profile
from driftwell.operators.drift import stability
from driftwell.operators.prepare import union_with_source
from driftwell.queries.inputs import (
    READING_SETS,
    load_current_samples,
    build_raw_balance_plan,
    load_raw_images,
    load_reading_sets,
    readings,
)
from driftwell.schema import LABEL, RAW_KEY
from driftwell.sources.tables import load_table, table_path

BATCH_INPUTS = (
    "image_features",
    "baseline_readings",
    "clean_readings",
    "current_readings",
)


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the schema, size and missing values of each batch input."""
    summaries = {
        name: profile.describe_table(spark.read.parquet(table_path(data_dir, name)))
        for name in BATCH_INPUTS
    }
    return union_with_source(summaries, "table_name")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw export."""
    return profile.preview(load_table(spark, data_dir, "image_features"), [RAW_KEY])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class, ranked by frequency, in the raw export and in each reading set."""
    datasets = {
        "raw": load_raw_images(spark, data_dir),
        **load_reading_sets(spark, data_dir, *READING_SETS),
    }
    labels_df = union_with_source(
        {name: df.select(LABEL) for name, df in datasets.items()}
    )
    return profile.class_distribution(labels_df, by=["dataset"])


def class_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target size and number of synthetic rows needed per class to balance the raw export."""
    return build_raw_balance_plan(spark, data_dir).per_class()


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, range and standard deviations of each feature in each readings dataset."""
    datasets = load_reading_sets(spark, data_dir, *READING_SETS)
    return union_with_source(
        {name: profile.feature_stats(df) for name, df in datasets.items()}
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per class and feature to reveal drift that spoofed outliers mask in the means."""
    combined_df = union_with_source(
        load_reading_sets(spark, data_dir, "baseline", "current")
    )
    return profile.feature_quantiles(
        combined_df.filter(f"{LABEL} IS NOT NULL"), by=["dataset", LABEL]
    )


def mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each feature's mean from clean to current production."""
    shift_df = profile.mean_shift(
        readings(spark, data_dir, "clean"), readings(spark, data_dir, "current")
    )
    return shift_df.withColumnsRenamed(
        {"mean_before": "clean_mean", "mean_after": "current_mean"}
    )


def shared_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and current histograms using ten shared bins per feature."""
    return stability.shared_histogram(
        load_current_samples(spark, data_dir)
    ).withColumnRenamed("n_compared", "n_current")
