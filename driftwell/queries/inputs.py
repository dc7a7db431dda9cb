"""Loaders for the standard query input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.augment import BalancePlan, plan_balance
from driftwell.operators.drift.values import Samples
from driftwell.operators.prepare import normalize_labels
from driftwell.sources.tables import load_table

PRODUCTION_SETS = ("clean", "current")
READING_SETS = ("baseline", *PRODUCTION_SETS)


def readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a readings dataset by name: baseline, clean or current."""
    return load_table(spark, data_dir, f"{name}_readings")


def load_reading_sets(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Load the given readings datasets, keyed by name."""
    return {name: readings(spark, data_dir, name) for name in names}


def load_production_samples(spark: SparkSession, data_dir: str) -> Samples:
    """Load samples comparing the baseline with clean and current production, grouped by ``dataset``."""
    return Samples.for_each(
        readings(spark, data_dir, "baseline"),
        load_reading_sets(spark, data_dir, *PRODUCTION_SETS),
    )


def load_current_samples(spark: SparkSession, data_dir: str, *by: str) -> Samples:
    """Load samples comparing the baseline with current production, grouped by the given columns."""
    return Samples(
        readings(spark, data_dir, "baseline"), readings(spark, data_dir, "current"), by
    )


def load_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and normalise its labels."""
    return normalize_labels(load_table(spark, data_dir, "image_features"))


def build_raw_balance_plan(spark: SparkSession, data_dir: str) -> BalancePlan:
    """Build the class balancing plan for the raw export."""
    return plan_balance(load_raw_images(spark, data_dir).drop("image_name"))
