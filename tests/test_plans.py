"""Tests for physical plan and session properties that are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from driftwell.queries import drift, inputs, preparation, records, resampling
from driftwell.session import ROWS_PER_SLICE, new_scratch_path, get_shared_dir
from driftwell.sources.tables import load_table
from tests.helpers import get_executed_plan, settings, table


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_vote,
        drift.device_against_fleet,
        drift.detector_sensitivity_sweep,
        drift.drift_onset,
        drift.label_share_shift,
        resampling.smote_oversample,
        resampling.perturb_table,
        records.model_lineage,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_python_udf(
    spark, odd_dir, scaled_out, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_executed_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query, scans",
    [
        (drift.any_table_drift_report, 1),
        (drift.column_drift_report, 1),
        (drift.drift_vote, 2),
        (drift.daily_drift_vote, 2),
        (drift.device_drift_vote, 3),
    ],
)
def test_large_table_plans_stay_within_scan_limit(
    spark, sample_dir, monkeypatch, query, scans
):
    """Count scans of the last input table, since the two preliminary partial reads stop within the first table."""
    tracked_table = (
        "lineitem" if query is drift.any_table_drift_report else "current_readings"
    )
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        n_rows = 0
        for batch in batches:
            n_rows += len(batch)
            yield batch
        scanned_rows.add(n_rows)

    def load_with_scan_counter(session, data_dir, name):
        df = load_table(session, data_dir, name)
        return (
            df.mapInArrow(count_scanned_rows, df.schema)
            if name == tracked_table
            else df
        )

    for module in (drift, inputs):
        monkeypatch.setattr(module, "load_table", load_with_scan_counter)
    with settings(spark, {ROWS_PER_SLICE: 2_000}):
        query(spark, sample_dir).collect()
    assert 0 < scanned_rows.value <= scans * len(table(sample_dir, tracked_table))


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(preparation.label_filter(spark, sample_dir))
    assert "PushedFilters: [In(label" in plan and "device_id" not in plan
    assert not re.search(
        "label|reading_id|captured_at",
        get_executed_plan(drift.ks_test(spark, sample_dir)),
    )


def test_unselected_measures_are_not_computed(spark, sample_dir):
    assert not re.search(
        r"ln\(|EvalPython", get_executed_plan(drift.ks_statistic(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        resampling.shift_covariates,
        resampling.gaussian_jitter,
        resampling.inject_outliers,
    ],
)
def test_perturbation_does_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, sample_dir))


def test_psi_plan_has_no_sort_or_window(spark, sample_dir):
    assert not re.search(
        "Sort|Window", get_executed_plan(drift.psi_test(spark, sample_dir))
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "any")
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
