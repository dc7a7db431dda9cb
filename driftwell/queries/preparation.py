"""Queries that clean, validate and export the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftwell.functions.cleaning import normalize_label
from driftwell.operators import prepare
from driftwell.operators.perturb import DEGRADED_LABELS
from driftwell.queries.inputs import READING_SETS, load_reading_sets, readings
from driftwell.schema import LABEL, RAW_KEY, READING_KEY
from driftwell.session import get_output_dir
from driftwell.sources.csv_tables import read_readings, write_readings
from driftwell.sources.sensor_files import validate_files
from driftwell.sources.tables import load_table


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature and label columns from the raw export."""
    return prepare.project_readings(load_table(spark, data_dir, "image_features"))


def label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the current readings to degraded frames."""
    degraded_df = prepare.filter_by_labels(
        readings(spark, data_dir, "current"), DEGRADED_LABELS
    )
    return prepare.project_readings(degraded_df, keep=[READING_KEY])


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a dirty lens on clean production by halving sharpness for blur and clear frames only."""
    clean_df = prepare.project_readings(
        readings(spark, data_dir, "clean"), keep=[READING_KEY]
    )
    return prepare.update_where(
        clean_df,
        col(LABEL).isin("blur", "clear"),
        {"sharpness": col("sharpness") * 0.5},
    )


def label_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and normalised label for each row of the raw export."""
    raw_df = load_table(spark, data_dir, "image_features")
    return raw_df.select(
        RAW_KEY, col(LABEL).alias("raw_label"), normalize_label(LABEL).alias(LABEL)
    )


def clip_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative feature values in the current readings, such as the fault code -1, to 0."""
    clipped_df = prepare.clip_negatives(
        prepare.nullify_non_finite(readings(spark, data_dir, "current"))
    )
    return prepare.project_readings(clipped_df, keep=[READING_KEY])


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three readings datasets, tagging each row with its source ``dataset``."""
    combined_df = prepare.union_with_source(
        load_reading_sets(spark, data_dir, *READING_SETS)
    )
    return prepare.project_readings(combined_df, keep=["dataset", READING_KEY])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the current labels with the training label codes, flagging unseen labels."""
    label_codes = prepare.build_label_codes(readings(spark, data_dir, "baseline"))
    encoded_df = prepare.encode_labels(
        readings(spark, data_dir, "current").select(READING_KEY, LABEL), label_codes
    )
    decoded_df = prepare.decode_labels(encoded_df, label_codes)
    return decoded_df.select(
        READING_KEY, LABEL, "label_code", "decoded_label", "label_status"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight for each usable training row so that all classes have equal total weight."""
    usable_df = prepare.filter_usable_rows(
        readings(spark, data_dir, "baseline")
    ).select(READING_KEY, LABEL)
    return prepare.with_balanced_weights(usable_df).select(
        READING_KEY, LABEL, "class_rows", "weight"
    )


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current readings in the CSV interchange format and read the output back."""
    export_dir = get_output_dir(spark, "export")
    write_readings(readings(spark, data_dir, "current"), export_dir)
    return read_readings(spark, export_dir)


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor file's lines by validation result and quarantine the invalid lines."""
    return validate_files(
        load_table(spark, data_dir, "stream_files"), get_output_dir(spark, "quarantine")
    )
