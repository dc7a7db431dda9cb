"""Directory layout for the outputs shared between pipeline stages."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Workspace:
    """Directory holding the three CSV datasets and the run records. It must be accessible to every executor."""

    folder: str

    @property
    def baseline_csv(self) -> str:
        """Path to the baseline training dataset."""
        return f"{self.folder}/baseline"

    @property
    def clean_csv(self) -> str:
        """Path to the clean production dataset."""
        return f"{self.folder}/clean"

    @property
    def drifted_csv(self) -> str:
        """Path to the stress-test dataset generated from clean production data."""
        return f"{self.folder}/drifted"

    @property
    def reports(self) -> str:
        """Path to the report tables from the augmentation and perturbation stages."""
        return f"{self.folder}/reports"

    @property
    def records(self) -> str:
        """Path to the run records, run reports, models and model registry."""
        return f"{self.folder}/records"
