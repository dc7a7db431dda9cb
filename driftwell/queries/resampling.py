"""Sampling, augmentation and perturbation queries. All use the default seed, so results are deterministic."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.functions.draws import HashRandom
from driftwell.operators import perturb, sampling
from driftwell.operators.augment import AUGMENT_JITTER, augment, oversample
from driftwell.operators.neighbours import (
    APPROXIMATE,
    EXACT,
    Tolerance,
    class_neighbours,
)
from driftwell.operators.prepare import project_readings, filter_by_labels
from driftwell.plans.augmentation import check_fidelity
from driftwell.queries.inputs import build_raw_balance_plan, load_raw_images, readings
from driftwell.schema import FEATURES, LABEL, RAW_KEY, READING_KEY
from driftwell.session import new_scratch_path


def _load_keyed_readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return project_readings(readings(spark, data_dir, name), keep=[READING_KEY])


def _find_raw_neighbours(
    spark: SparkSession, data_dir: str, tolerance: Tolerance
) -> DataFrame:
    plan = build_raw_balance_plan(spark, data_dir)
    return class_neighbours(
        plan.rows, RAW_KEY, plan.k_neighbours, tolerance=tolerance, n_rows=plan.n_rows
    )


def random_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a uniform and a standard normal random value for each current reading."""
    rng = HashRandom([READING_KEY])
    return readings(spark, data_dir, "current").select(
        READING_KEY,
        rng.unit("uniform").alias("uniform_draw"),
        rng.normal("normal").alias("normal_draw"),
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current reading a position in a random permutation of the table."""
    return sampling.shuffle_positions(
        readings(spark, data_dir, "current").select(READING_KEY, LABEL), [READING_KEY]
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw export, assigning exactly 70% of each class to the baseline."""
    return sampling.stratified_split(
        load_raw_images(spark, data_dir).select(RAW_KEY, LABEL), [RAW_KEY]
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random sample of exactly 10% of the current readings as selected."""
    current_df = readings(spark, data_dir, "current").select(
        READING_KEY, "device_id", LABEL
    )
    return sampling.sample_exact(current_df, [READING_KEY], 0.1)


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 20% sample with replacement from the degraded frames in clean production."""
    degraded_df = filter_by_labels(
        _load_keyed_readings(spark, data_dir, "clean"), perturb.DEGRADED_LABELS
    )
    return sampling.sample_with_replacement(
        degraded_df, [READING_KEY], perturb.COPY_FRACTION
    )


def adaptation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retraining set (the baseline plus 30% of current production) and the holdout set."""
    baseline_df, current_df = (
        _load_keyed_readings(spark, data_dir, name) for name in ("baseline", "current")
    )
    return sampling.build_adaptation_set(baseline_df, current_df, [READING_KEY])


def class_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each raw row's exact nearest neighbours within its class."""
    return _find_raw_neighbours(spark, data_dir, EXACT)


def class_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours in each class; at least 90% are within 10% of the exact distance."""
    return _find_raw_neighbours(spark, data_dir, APPROXIMATE)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the raw classes with SMOTE, recording the two source rows each synthetic row is interpolated from."""
    oversampled_df = oversample(build_raw_balance_plan(spark, data_dir), RAW_KEY)
    return oversampled_df.select(
        LABEL, "is_synthetic", RAW_KEY, "parent_id", "neighbour_id", "gap", *FEATURES
    )


def gaussian_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a small amount of Gaussian noise to each baseline feature, scaled by its standard deviation."""
    return perturb.gaussian_jitter(
        _load_keyed_readings(spark, data_dir, "baseline"), [READING_KEY], AUGMENT_JITTER
    )


def augment_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export after class balancing and jitter, before splitting."""
    return augment(build_raw_balance_plan(spark, data_dir), RAW_KEY).select(
        LABEL, "is_synthetic", RAW_KEY, *FEATURES
    )


def augmentation_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much balancing and jitter distort each feature's distribution per class."""
    return check_fidelity(
        build_raw_balance_plan(spark, data_dir),
        RAW_KEY,
        new_scratch_path(spark, "augmented"),
    )


def shift_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply covariate shift to clean production to simulate sensor wear."""
    return perturb.shift_covariates(
        _load_keyed_readings(spark, data_dir, "clean"), [READING_KEY]
    )


def shift_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the class distribution of clean production by appending jittered copies of degraded frames."""
    shifted_df = perturb.shift_class_mix(
        _load_keyed_readings(spark, data_dir, "clean"), READING_KEY
    )
    return project_readings(shifted_df, keep=[READING_KEY, "is_copy", "source_id"])


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject outliers into exactly 10% of clean production rows to simulate spoofed readings."""
    perturbed_df = perturb.inject_outliers(
        _load_keyed_readings(spark, data_dir, "clean"), [READING_KEY]
    )
    return project_readings(perturbed_df, keep=[READING_KEY, "is_outlier"])


def perturb_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three perturbations to clean production in sequence."""
    perturbed_df = perturb.perturb_table(
        _load_keyed_readings(spark, data_dir, "clean"), READING_KEY
    )
    return project_readings(
        perturbed_df, keep=[READING_KEY, "is_copy", "source_id", "is_outlier"]
    )
