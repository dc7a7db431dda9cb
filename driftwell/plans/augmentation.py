"""Stage one: transform the raw export into a balanced baseline and a clean production dataset."""

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftwell.operators.augment import (
    BalancePlan,
    augment,
    augmented_keys,
    plan_balance,
)
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.values import Samples
from driftwell.operators.prepare import ensure_key
from driftwell.operators.sampling import stratified_split
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.plans.workspace import Workspace
from driftwell.reporting import log_input, report_table
from driftwell.schema import RAW_KEY, SEED
from driftwell.session import materialize, run_concurrently
from driftwell.sources.csv_tables import read_raw_export, write_readings
from driftwell.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Splits:
    """Output of stage one. ``rows`` includes each row's ``split`` and, for non-synthetic rows, the raw key."""

    rows: DataFrame
    raw_rows: int
    kept_rows: int
    baseline_rows: int
    clean_rows: int

    def readings(self, split: str) -> DataFrame:
        """Return the baseline or clean split, with only the columns that were written."""
        return self.rows.filter(col("split") == split).drop("split", RAW_KEY)


def ingest(
    spark: SparkSession, raw_csv: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read and materialize the raw export, adding a key if missing, and log its schema, size and first rows."""
    raw = materialize(
        ensure_key(
            read_raw_export(spark, raw_csv, settings.features, settings.label), RAW_KEY
        )
    )
    log_input(raw, [RAW_KEY])
    return raw


def augment_and_split(
    spark: SparkSession,
    raw_csv: str,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
) -> Splits:
    """Balance and jitter the raw classes, apply a stratified split, and overwrite both datasets in the workspace."""
    features = settings.features
    label = settings.label
    seed = settings.seed
    ratio = settings.baseline_ratio
    raw = ingest(spark, raw_csv, settings)
    raw_rows = raw.count()
    plan = plan_balance(
        raw.select(RAW_KEY, label, *features), features, label, settings.target_total
    )
    log.info(
        "Left out %d of %d rows as incomplete or alone in their class",
        raw_rows - plan.n_rows,
        raw_rows,
    )
    class_counts = plan.per_class().select(
        label, col("n_rows").alias("before"), col("quota").alias("after")
    )
    report_table(
        "Rows per class", class_counts, f"{workspace.reports}/balanced_classes"
    )

    augmented = augment(plan, RAW_KEY, seed=seed)
    split_df = stratified_split(
        augmented,
        augmented_keys(RAW_KEY, label),
        ratio,
        label,
        seed,
        plan.balanced_rows,
    )
    baseline_rows = plan.n_classes * math.floor(plan.quota * ratio)
    clean_rows = plan.balanced_rows - baseline_rows
    # The splits are scanned many times, and recomputing the jitter costs far more than reading it back.
    materialized = materialize(split_df.select("split", label, RAW_KEY, *features))
    splits = Splits(materialized, raw_rows, plan.n_rows, baseline_rows, clean_rows)
    paths = {"baseline": workspace.baseline_csv, "clean": workspace.clean_csv}
    writes = [
        partial(write_readings, splits.readings(name), path, features, label)
        for name, path in paths.items()
    ]
    run_concurrently(spark, writes)
    log.info(
        "Wrote %d baseline rows and %d clean production rows", baseline_rows, clean_rows
    )
    return splits


def check_fidelity(
    plan: BalancePlan, key: str, table_path: str, seed: int = SEED
) -> DataFrame:
    """Write the augmented table and measure its drift from the original data, per class and feature."""
    augmented = replace_table(
        augment(plan, key, seed=seed).select(plan.label, key, *plan.features),
        table_path,
    )
    return compute_measures(
        Samples(plan.rows, augmented, [plan.label]), plan.features
    ).select(
        plan.label,
        col("column_name").alias("feature"),
        col("n_baseline").alias("n_original"),
        col("baseline_mean").alias("original_mean"),
        col("n_compared").alias("n_augmented"),
        col("compared_mean").alias("augmented_mean"),
        "ks_statistic",
        "psi",
    )
