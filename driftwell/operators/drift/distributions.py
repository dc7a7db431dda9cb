"""Baseline and compared distributions of every tested column, for inspecting a verdict without the raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, try_divide

from driftwell.functions.divergence import BINS
from driftwell.operators.drift.categorical import category_counts
from driftwell.operators.drift.detectors import column_report
from driftwell.operators.drift.stability import explode_bins
from driftwell.operators.drift.values import Samples
from driftwell.operators.prepare import union_all


def compute_distributions(
    detector_results: DataFrame, samples: Samples, label_col: str, bins: int = BINS
) -> DataFrame:
    """Return one row per feature bin and label class, with its counts, proportions and its column's test result.

    ``detector_results`` must come from the ungrouped ``samples``; it already contains the features' bin counts.
    """
    class_counts = category_counts(samples, label_col).filter("b + c > 0")
    label_bins = class_counts.select(
        lit(label_col).alias("column_name"),
        (row_number().over(Window.orderBy(label_col)) - 1).alias("bin_no"),
        col(label_col).cast("string").alias("category"),
        col("b").alias("n_baseline"),
        col("c").alias("n_compared"),
    )
    all_bins = union_all(
        [explode_bins(detector_results, ["column_name"], bins), label_bins]
    )
    column_window = Window.partitionBy("column_name")
    # The report has one row per column, so it is small enough to broadcast.
    return all_bins.join(
        broadcast(column_report(detector_results).drop("n_baseline")), "column_name"
    ).select(
        *(
            "column_name",
            "bin_no",
            "category",
            "lower_edge",
            "upper_edge",
            "n_baseline",
            "n_compared",
        ),
        try_divide("n_baseline", F.sum("n_baseline").over(column_window)).alias(
            "baseline_share"
        ),
        try_divide("n_compared", F.sum("n_compared").over(column_window)).alias(
            "compared_share"
        ),
        *("test_name", "score", "drift_detected"),
    )
