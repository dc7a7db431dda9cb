"""Controlled perturbations of real data for stress testing models and monitors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stddev_pop, stddev_samp

from driftwell.functions.draws import HashRandom
from driftwell.operators.prepare import (
    clip_negatives,
    nullify_non_finite,
    union_all,
    update_where,
    filter_by_labels,
)
from driftwell.operators.sampling import sample_exact, sample_with_replacement
from driftwell.schema import FEATURES, LABEL, SEED
from driftwell.session import materialize


@dataclass(frozen=True)
class Shift:
    """Rule that scales a feature by ``gain`` and adds Gaussian noise, for the given labels (default: all rows)."""

    feature: str
    gain: float = 1.0
    noise_mean: float = 0.0
    noise_deviation: float = 0.0
    labels: Sequence[str] = ()


@dataclass(frozen=True)
class Spoof:
    """Rule that scales a feature by, or replaces it with, a uniform random value between ``low`` and ``high``."""

    feature: str
    low: float
    high: float
    replace: bool = False


# Simulated camera wear: interference, a dirty lens, low light and an overdriven amplifier.
SENSOR_WEAR = (
    Shift("noise_level", gain=1.6, noise_deviation=200),
    Shift("sharpness", gain=0.5, labels=("blur", "clear")),
    Shift("mean_intensity", gain=0.8, labels=("dark",)),
    Shift("contrast", noise_mean=15, noise_deviation=5, labels=("noisy",)),
)

# Simulated environmental degradation: the classes to oversample, the sampling fraction, and the jitter of the copies.
DEGRADED_LABELS = ("blur", "dark")
COPY_FRACTION = 0.2
COPY_JITTER = 0.05

# Simulated compromised sensor: the fraction of rows affected and the spoofing rules applied to them.
OUTLIER_FRACTION = 0.1
SPOOFED_EXTREMES = (
    Spoof("sharpness", 8, 15),
    Spoof("noise_level", 3, 6),
    Spoof("mean_intensity", 200, 255, replace=True),
)


@dataclass(frozen=True)
class Stress:
    """Stress test configuration: perturbation rules and sampling fractions."""

    shifts: Sequence[Shift] = SENSOR_WEAR
    degraded_labels: Sequence[str] = DEGRADED_LABELS
    copy_fraction: float = COPY_FRACTION
    spoofs: Sequence[Spoof] = SPOOFED_EXTREMES
    outlier_fraction: float = OUTLIER_FRACTION

    def for_columns(self, columns: Mapping[str, str]) -> "Stress":
        """Return a copy with each rule's feature remapped through ``columns``, dropping rules for unmapped features."""
        shifts, spoofs = (
            tuple(
                replace(rule, feature=columns[rule.feature])
                for rule in rules
                if rule.feature in columns
            )
            for rules in (self.shifts, self.spoofs)
        )
        return replace(self, shifts=shifts, spoofs=spoofs)


STANDARD_STRESS = Stress()


def gaussian_jitter(
    df: DataFrame,
    keys: Sequence[str],
    scale: float,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    sample_deviation: bool = False,
) -> DataFrame:
    """Add Gaussian noise of ``scale`` standard deviations to each feature, then clip negative values to 0.

    Uses the whole column's population standard deviation, or its sample standard deviation with ``sample_deviation``.
    """
    cleaned = nullify_non_finite(df, features)
    stddevs = cleaned.agg(
        *map(stddev_samp if sample_deviation else stddev_pop, features)
    ).first()
    rng = HashRandom(keys, seed)
    # Round for determinism: the last digits of a floating-point sum depend on row order.
    jittered_cols = {
        name: col(name)
        + rng.normal(f"jitter:{name}", deviation=float(f"{scale * stddev:.7g}"))
        for name, stddev in zip(features, stddevs)
        if stddev
    }
    return clip_negatives(cleaned.withColumns(jittered_cols), features)


def shift_covariates(
    df: DataFrame,
    keys: Sequence[str],
    shifts: Sequence[Shift] = SENSOR_WEAR,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Apply the shifts in order, then clip negative features to 0. This is a projection and needs no shuffle."""
    rng = HashRandom(keys, seed)
    shifted = nullify_non_finite(df, features)
    for step, shift in enumerate(shifts):
        value = col(shift.feature) * float(shift.gain)
        if shift.noise_mean or shift.noise_deviation:
            value += rng.normal(
                f"shift:{step}", shift.noise_mean, shift.noise_deviation
            )
        is_affected = col(label).isin(*shift.labels) if shift.labels else lit(True)
        shifted = update_where(shifted, is_affected, {shift.feature: value})
    return clip_negatives(shifted, features)


def shift_class_mix(
    df: DataFrame,
    key: str,
    labels: Sequence[str] = DEGRADED_LABELS,
    fraction: float = COPY_FRACTION,
    jitter: float = COPY_JITTER,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the given classes by appending jittered copies, sampled with replacement from their pooled rows.

    Each copy has ``is_copy`` set, a null key, the source row's key in ``source_id``, and a unique ``draw_no``.
    """
    cleaned = nullify_non_finite(df, features)
    sampled = materialize(
        sample_with_replacement(
            filter_by_labels(cleaned, labels, label), [key], fraction, seed
        )
    )
    copies = gaussian_jitter(
        sampled, ["draw_no"], jitter, features, seed, sample_deviation=True
    )
    return union_all(
        [
            cleaned.withColumn("is_copy", lit(False)),
            copies.withColumnRenamed(key, "source_id").withColumn("is_copy", lit(True)),
        ]
    )


def inject_outliers(
    df: DataFrame,
    keys: Sequence[str],
    spoofs: Sequence[Spoof] = SPOOFED_EXTREMES,
    fraction: float = OUTLIER_FRACTION,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Apply the spoofing rules to an exact fraction of the rows and flag them with ``is_outlier``."""
    rng = HashRandom(keys, seed)
    outlier_cols = {}
    for spoof in spoofs:
        random_value = rng.uniform(f"spoof:{spoof.feature}", spoof.low, spoof.high)
        outlier_cols[spoof.feature] = (
            random_value if spoof.replace else col(spoof.feature) * random_value
        )
    sampled = sample_exact(
        nullify_non_finite(df, features), keys, fraction, seed=seed, purpose="outliers"
    )
    flagged = sampled.select(*df.columns, col("selected").alias("is_outlier"))
    return update_where(flagged, col("is_outlier"), outlier_cols)


def perturb_table(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    stress: Stress = STANDARD_STRESS,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Perturb a table of readings: apply covariate shift, then class distribution shift, then outlier injection."""
    shifted = shift_covariates(df, [key], stress.shifts, features, label, seed)
    oversampled = shift_class_mix(
        shifted,
        key,
        stress.degraded_labels,
        stress.copy_fraction,
        COPY_JITTER,
        features,
        label,
        seed,
    )
    keys = ["is_copy", key, "draw_no"]
    return inject_outliers(
        oversampled, keys, stress.spoofs, stress.outlier_fraction, features, seed
    ).drop("draw_no")
