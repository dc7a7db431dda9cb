"""User-configurable settings for the three stages of the monitoring pipeline."""

from dataclasses import dataclass

from driftwell.functions.divergence import BINS
from driftwell.operators.augment import TARGET_TOTAL
from driftwell.operators.classifier import DEFAULT_FOREST, Forest
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.perturb import STANDARD_STRESS, Stress
from driftwell.operators.sampling import ADAPTATION_FRACTION, BASELINE_RATIO
from driftwell.schema import FEATURES, LABEL, READING_KEY, SEED


@dataclass(frozen=True)
class Settings:
    """Configuration for monitored columns, dataset generation, model training and drift detection."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    # Unique key column of the readings. If it is missing, a stage derives a surrogate key from the row contents.
    key: str = READING_KEY
    forest: Forest = DEFAULT_FOREST
    limits: Thresholds = DEFAULT_THRESHOLDS
    adaptation_fraction: float = ADAPTATION_FRACTION
    seed: int = SEED
    target_total: int = TARGET_TOTAL
    baseline_ratio: float = BASELINE_RATIO
    stress: Stress = STANDARD_STRESS
    bins: int = BINS

    def __post_init__(self):
        if self.bins < 2:
            raise ValueError(
                f"The stability index needs at least two bins, not {self.bins}"
            )


DEFAULT_SETTINGS = Settings()
