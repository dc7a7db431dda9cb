"""Stage 2: generate a drifted dataset from clean production data to stress-test models and monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftwell.operators.perturb import perturb_table
from driftwell.operators.prepare import ensure_key, project_readings
from driftwell.operators.profile import mean_shift
from driftwell.plans.settings import DEFAULT_SETTINGS, Settings
from driftwell.plans.workspace import Workspace
from driftwell.reporting import report_table
from driftwell.session import materialize, run_concurrently
from driftwell.sources.csv_tables import read_readings, write_readings


def read_clean_set(
    spark: SparkSession, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read and materialize the workspace's clean dataset, adding a key column if it is missing."""
    clean = read_readings(spark, workspace.clean_csv, settings.features, settings.label)
    return materialize(ensure_key(clean, settings.key))


def build_stress_set(
    spark: SparkSession,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Perturb the workspace's clean dataset and overwrite its drifted dataset with the result.

    Returns the written rows with their lineage columns and a flag marking injected outliers.
    Pass the result of :func:`read_clean_set` as ``clean`` if it is already loaded.
    """
    features = settings.features
    label = settings.label
    key = settings.key
    if clean is None:
        clean = read_clean_set(spark, workspace, settings)
    perturbed_df = perturb_table(
        clean, key, settings.seed, settings.stress, features, label
    )
    # Materialize to avoid recomputing the perturbations on every scan and for every column reference in a filter.
    drifted = materialize(
        project_readings(
            perturbed_df, features, label, [key, "is_copy", "source_id", "is_outlier"]
        )
    )

    class_counts_df = drifted.groupBy(label).agg(
        expr("count_if(NOT is_copy) AS before"), expr("count(*) AS after")
    )
    write_tasks = [
        lambda: write_readings(drifted, workspace.drifted_csv, features, label),
        lambda: report_table(
            "Rows per class", class_counts_df, f"{workspace.reports}/drifted_classes"
        ),
        lambda: report_table(
            "Feature means",
            mean_shift(clean, drifted, features),
            f"{workspace.reports}/mean_shift",
        ),
    ]
    run_concurrently(spark, write_tasks)
    return drifted
