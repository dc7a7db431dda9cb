"""Model registry backfill and version lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, current_timestamp, expr, lit, when

from driftwell.functions.cleaning import null_as_false
from driftwell.functions.utc import seconds_between
from driftwell.operators.joins import find_hot_keys, join_lookup, salted_join
from driftwell.operators.ordering import add_row_numbers, with_range_slices
from driftwell.operators.prepare import union_all
from driftwell.session import materialize
from driftwell.tracking.runs import RETRAINING_RUN, filter_finished_runs

# Subdirectory of a run's artifact path that contains its model.
MODEL_FOLDER = "model"

LINEAGE_PARAMS = ("parent_baseline_run_id", "parent_drift_run_id", "drift_reason")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("model_name").agg(F.max("model_version").alias("highest"))


def pending_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Build registry rows for finished retraining runs with an unregistered model, versioned by start time."""
    candidates = filter_finished_runs(runs, RETRAINING_RUN).filter(
        "artifact_path IS NOT NULL"
    )
    registered_runs = versions.select("run_id").distinct()
    pending_runs = candidates.join(registered_runs, "run_id", "anti").withColumnRenamed(
        "experiment", "model_name"
    )
    sliced_df = with_range_slices(
        pending_runs, ["model_name", "started_at", "run_id"], candidates.count()
    )
    ranked_df = add_row_numbers(
        sliced_df, ["model_name"], ["started_at", "run_id"], "place"
    )
    return join_lookup(
        ranked_df, _get_latest_versions(versions), ["model_name"], "left"
    ).select(
        "model_name",
        expr("coalesce(highest, 0) + place AS model_version"),
        "run_id",
        current_timestamp().alias("created_at"),
        concat("artifact_path", lit(f"/{MODEL_FOLDER}")).alias("model_path"),
    )


def merge_pending_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the registry with pending versions appended and flagged ``is_new``. Merging again adds no rows."""
    new_versions = pending_versions(runs, versions).withColumn("is_new", lit(True))
    return union_all([versions.withColumn("is_new", lit(False)), new_versions])


def model_lineage(versions: DataFrame, runs: DataFrame, params: DataFrame) -> DataFrame:
    """Return each version's run, its two parent runs, the retraining reason, and whether all three runs finished.

    A run's parameters are still used if the run itself has been deleted from ``runs``.
    """
    lineage_params = params.filter(col("param_name").isin(*LINEAGE_PARAMS)).select(
        "run_id",
        *(
            when(col("param_name") == name, col("param_value")).alias(name)
            for name in LINEAGE_PARAMS
        ),
    )
    run_statuses = runs.selectExpr(
        "run_id", "started_at", "run_status = 'FINISHED' AS finished"
    )
    aggregates = [
        F.max(name).alias(name) for name in ("started_at", "finished", *LINEAGE_PARAMS)
    ]
    run_metadata = materialize(
        union_all([run_statuses, lineage_params]).groupBy("run_id").agg(*aggregates)
    )

    columns_by_join_key = {
        "run_id": (
            "finished",
            "parent_baseline_run_id AS baseline_run_id",
            "parent_drift_run_id AS drift_run_id",
        ),
        "baseline_run_id": ("finished AS baseline_finished",),
        "drift_run_id": (
            "finished AS drift_finished",
            "started_at AS detected_at",
            "drift_reason",
        ),
    }
    n_versions = versions.count()
    lineage = join_lookup(versions, _get_latest_versions(versions), ["model_name"])
    # Salt the joins to handle skew: many versions may share a parent run or have a null run ID.
    for join_key, columns in columns_by_join_key.items():
        lookup_df = run_metadata.selectExpr(f"run_id AS {join_key}", *columns)
        lineage = salted_join(
            lineage,
            lookup_df,
            [join_key],
            find_hot_keys(lineage, [join_key], n_versions),
            "left",
        )
    return lineage.select(
        "model_name",
        "model_version",
        "run_id",
        expr("model_version = highest AS is_latest"),
        "baseline_run_id",
        "drift_run_id",
        "drift_reason",
        seconds_between("detected_at", "created_at").alias("seconds_to_register"),
        null_as_false(expr("finished AND baseline_finished AND drift_finished")).alias(
            "lineage_complete"
        ),
    )
