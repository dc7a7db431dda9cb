"""Daily drift of the live feed from a fixed baseline. State is a few counts per day, so late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from driftwell.functions import divergence
from driftwell.operators.drift.categorical import jensen_shannon_test, period_counts
from driftwell.operators.drift.stability import compute_bin_counts
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS, Thresholds
from driftwell.operators.drift.values import Samples, column_name, stack_values
from driftwell.operators.joins import collect_or_materialize
from driftwell.operators.prepare import class_sizes, normalize_labels, with_capture_date
from driftwell.schema import CAPTURE_DATE, FEATURES, LABEL
from driftwell.streaming.jobs import UpsertJob


def daily_stability(
    feed: DataFrame,
    baseline: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> UpsertJob:
    """Build a job that upserts the PSI per day and feature. It must be resumed with its original baseline.

    Counts in the state store cannot be rebinned, so the bins cover only the baseline's range, and
    out-of-range values are clamped to the first or last bin.
    """
    # One row per feature.
    baseline_bins = collect_or_materialize(
        compute_bin_counts(Samples(baseline, baseline.limit(0)), features)
    )
    values = stack_values(with_capture_date(feed), [CAPTURE_DATE], features).filter(
        "value IS NOT NULL"
    )
    daily_counts = (
        values.withColumn("feature", column_name(features))
        .join(broadcast(baseline_bins.select("feature", "lo", "hi")), "feature")
        .withColumn("bin_no", divergence.bin_no())
        .groupBy(CAPTURE_DATE, "column_no")
        .agg(count("*").alias("n_values"), divergence.bin_counts().alias("c_bins"))
    )
    psi = divergence.population_stability_index(
        "b_bins", "c_bins", "n_baseline", "n_values"
    ).alias("psi")
    psi_df = (
        daily_counts.withColumn("feature", column_name(features))
        .join(
            broadcast(baseline_bins.select("feature", "b_bins", "n_baseline")),
            "feature",
        )
        .select(CAPTURE_DATE, "feature", "n_values", psi)
        .select("*", limits.severity("psi"))
    )
    return UpsertJob(psi_df, [CAPTURE_DATE, "feature"], folder)


class DailyLabelDrift(UpsertJob):
    """Upserts daily label counts and reports their Jensen-Shannon distance from the baseline distribution.

    ``n_unseen`` counts the day's rows whose label is not in the baseline. Labels are normalized in both inputs.
    """

    def __init__(
        self,
        feed: DataFrame,
        baseline: DataFrame,
        folder: str,
        label: str = LABEL,
        limits: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.label, self.limits = label, limits
        self.baseline_sizes = collect_or_materialize(
            class_sizes(normalize_labels(baseline, label), label)
        )
        daily_sizes = class_sizes(
            normalize_labels(with_capture_date(feed), label), label, [CAPTURE_DATE]
        )
        super().__init__(daily_sizes, [CAPTURE_DATE, label], folder)

    def result(self) -> DataFrame:
        counts = period_counts(
            self.baseline_sizes, super().result(), CAPTURE_DATE, self.label
        )
        return jensen_shannon_test(counts, [CAPTURE_DATE], self.limits).selectExpr(
            CAPTURE_DATE,
            "n_compared AS n_labelled",
            "unseen_rows AS n_unseen",
            "distance",
            "drift_detected",
        )
