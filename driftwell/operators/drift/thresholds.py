"""Drift detection thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from driftwell.functions.cleaning import as_column


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for drift decisions, always applied to unrounded values."""

    # A p-value below this indicates drift.
    significance: float = 0.05
    # A population stability index (PSI) above these indicates a warning and drift, respectively.
    psi_warning: float = 0.1
    psi_critical: float = 0.2
    # A normalised Wasserstein distance or a Jensen-Shannon distance at or above this indicates drift.
    distance: float = 0.1
    # The column report uses distances for baselines larger than this, where p-values flag negligible differences.
    large_baseline: int = 1_000
    # The column report treats a numeric column with at most this many distinct values as categorical.
    few_values: int = 5
    # A detector votes for retraining when it flags at least this fraction of its columns; this many votes trigger it.
    drifted_share: float = 0.5
    votes_needed: int = 2

    def severity(self, psi: Column | str) -> Column:
        """Classify a PSI as none, warning or critical. Returns null for null input."""
        psi = as_column(psi)
        level = when(psi > self.psi_critical, "critical").when(
            psi > self.psi_warning, "warning"
        )
        return level.when(psi.isNotNull(), "none").alias("severity")


DEFAULT_THRESHOLDS = Thresholds()
