"""Tests for the three monitor stages, run tracking and the CLI."""

import csv
import logging
import random
from dataclasses import replace

import pytest

from driftwell.cli import main
from driftwell.operators.classifier import Classifier
from driftwell.plans import detection
from driftwell.plans.augmentation import augment_and_split
from driftwell.plans.monitor import StageFailed, run_monitor
from driftwell.plans.workspace import Workspace
from driftwell.queries import models
from driftwell.queries.inputs import readings
from driftwell.schema import FEATURES
from driftwell.session import OUTPUT_DIR
from driftwell.sources.csv_tables import read_readings
from driftwell.sources.tables import load_table, replace_table
from driftwell.tracking.history import audit_retraining
from driftwell.tracking.registry import merge_pending_versions, model_lineage
from driftwell.tracking.store import RunStore
from tests import brute_force
from tests.helpers import FAST_SETTINGS, assert_rows, records, settings, table
from tests.odd_tables import CLASS_CENTROIDS, HEADER

FAST_CLI_OPTIONS = ["--trees", "5", "--max-depth", "4"]


def read_csv_data_lines(csv_dir):
    return sorted(
        line
        for path in csv_dir.glob("*.csv")
        for line in path.read_text().splitlines()[1:]
    )


@pytest.fixture(scope="module")
def raw_csv(tmp_path_factory):
    """Write a synthetic CSV export of 78 images with no ID column and CRLF line endings."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("raw") / "images.csv"
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["image_name", "label", *FEATURES])
        for label, size in {"clear": 16, "blur": 24, "dark": 18, "noisy": 17}.items():
            for i in range(size):
                features = [
                    rng.gauss(mean, mean / 10) for mean in CLASS_CENTROIDS[label]
                ]
                writer.writerow(
                    [f"{label} ({i}).jpg", label.title(), *features, features[1] ** 2]
                )
        writer.writerows([["black.jpg", "dark ", 0, 0, 0, 0]] * 3)
    return str(path)


@pytest.fixture(scope="module")
def finished(spark, raw_csv, tmp_path_factory):
    workspace_dir = tmp_path_factory.mktemp("workspace")
    return workspace_dir, run_monitor(
        spark, Workspace(str(workspace_dir)), raw_csv, settings=FAST_SETTINGS
    )


def test_monitor_end_to_end_on_small_export(spark, finished):
    workspace_dir, run = finished
    summary = run.summary().first()
    assert summary[:5] == (78, 78, 628, 272, 299) and summary.retraining_rows == 718
    datasets = [
        records(read_readings(spark, f"{workspace_dir}/{name}"))
        for name in ("baseline", "clean", "drifted")
    ]
    assert list(map(len, datasets)) == [628, 272, 299]
    assert summary[5:8] == brute_force.vote(datasets[0], datasets[2])[3:]
    assert summary.accuracy_delta == pytest.approx(
        summary.retrained_accuracy - summary.baseline_accuracy
    )
    assert min(summary.baseline_accuracy, summary.retrained_accuracy) > 0.85


def test_monitor_records_lineage_and_saves_loadable_models(spark, finished):
    workspace_dir, run = finished
    store = RunStore(spark, Workspace(str(workspace_dir)).records)
    baseline_run = run.outcome.baseline
    detection_run = run.outcome.detection
    retrained_run = run.outcome.retrained
    lineage = model_lineage(store.versions(), store.runs(), store.params()).drop(
        "seconds_to_register"
    )
    lineage_fields = (baseline_run.run_id, detection_run.run_id, detection_run.reason)
    assert_rows(
        lineage,
        [("frame_quality", 1, retrained_run.run_id, True, *lineage_fields, True)],
    )
    audit = audit_retraining(store.runs(), store.params(), store.metrics())
    assert_rows(
        audit,
        [(detection_run.run_id, "frame_quality", detection_run.votes, 1, "retrained")],
    )
    assert store.metrics().count() == 2 + 22 + 3
    assert spark.read.parquet(detection_run.report_path).count() == 5
    for path, name, scores in (
        (baseline_run.model_path, "clean", baseline_run.scores),
        (store.model_path(), "drifted", retrained_run.scores),
    ):
        assert (
            Classifier.load(spark, path).evaluate(
                read_readings(spark, f"{workspace_dir}/{name}")
            )
            == scores
        )


def test_monitor_resumes_after_running_stages_individually(
    spark, raw_csv, finished, tmp_path, caplog
):
    workspace_args = ["--workspace", str(tmp_path)]
    with caplog.at_level(logging.INFO, "driftwell"):
        assert main(["augment", "--raw", raw_csv, *workspace_args]) == 0
        assert main(["perturb", "--seed", "1", *workspace_args]) == 0
        assert main(["detect", *workspace_args, *FAST_CLI_OPTIONS]) == 0
        assert main(["runs", *workspace_args]) == 0
    for message in (
        "Read 78 rows",
        "First rows",
        "Left out 0 of 78",
        "Rows per class",
        "change_percent",
    ):
        assert message in caplog.text
    mtimes = {
        path: path.stat().st_mtime_ns
        for name in ("baseline", "clean")
        for path in (tmp_path / name).iterdir()
    }

    workspace = Workspace(str(tmp_path))
    stages = run_monitor(
        spark, workspace, skip_augmentation=True, settings=FAST_SETTINGS
    ).stages()
    assert [row[:6] for row in stages.collect()] == [
        (1, "augment", "skipped", None, None, None),
        (2, "perturb", "done", 272, 299, None),
        (3, "detect", "done", 628 + 272 + 299, None, True),
    ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert all(
        read_csv_data_lines(tmp_path / name) == read_csv_data_lines(finished[0] / name)
        for name in ("baseline", "clean", "drifted")
    )
    store = RunStore(spark, workspace.records)
    assert store.runs().count() == 6
    assert sorted(row.model_version for row in store.versions().collect()) == [1, 2]


def test_rerunning_augmentation_overwrites_both_splits(spark, raw_csv, tmp_path):
    for target_total in (400, 200):
        augment_and_split(
            spark,
            raw_csv,
            Workspace(str(tmp_path)),
            replace(FAST_SETTINGS, target_total=target_total),
        )
    assert [
        len(read_csv_data_lines(tmp_path / name)) for name in ("baseline", "clean")
    ] == [140, 60]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["run", "--raw", "/nowhere/images.csv"], "Missing raw export"),
        (["run", "--skip-augmentation"], "Missing baseline split"),
        (["detect"], "Missing CSV input"),
    ],
)
def test_missing_input_fails_fast(spark, tmp_path, caplog, arguments, message):
    with caplog.at_level(logging.INFO, "driftwell"):
        assert main([*arguments, "--workspace", str(tmp_path)]) == 1
    assert message in caplog.text
    assert not list(tmp_path.iterdir())


def test_cli_writes_standard_query_output(spark, odd_dir, tmp_path):
    assert (
        main(["query", "class_quota", "--tables", odd_dir, "--output", str(tmp_path)])
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path)).select("quota").distinct(), [(225,)])


def test_queries_in_same_workspace_preserve_run_history(spark, odd_dir, tmp_path):
    with settings(spark, {OUTPUT_DIR: ""}):
        for _ in range(2):
            assert (
                main(
                    [
                        "query",
                        "drift_detection_run",
                        "--tables",
                        odd_dir,
                        "--workspace",
                        str(tmp_path),
                    ]
                )
                == 0
            )
    assert_rows(
        RunStore(spark, f"{tmp_path}/records").runs().select("run_status"),
        [("FINISHED",)] * 2,
    )


def test_cli_accepts_custom_columns_and_sizes_and_reports_all_classes(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        f"{rng.gauss(10 * label + 10, 1)},{rng.random()},k{label}"
        for label in range(60)
        for _ in range(4)
    ]
    (tmp_path / "raw.csv").write_text("\n".join(["edges,tilt,kind", *lines]))
    column_args = [
        "--features",
        "edges=sharpness",
        "tilt",
        "--label",
        "kind",
        "--degraded-labels",
        "k0",
        "k1",
    ]
    size_args = "--target-total 1200 --baseline-ratio 0.5 --copy-fraction 0.5 --outlier-fraction 1 --bins 4".split()
    path_args = ["--raw", f"{tmp_path}/raw.csv", "--workspace", str(tmp_path)]
    assert main(["run", *path_args, *column_args, *size_args, *FAST_CLI_OPTIONS]) == 0
    assert [
        len(read_csv_data_lines(tmp_path / name))
        for name in ("baseline", "clean", "drifted")
    ] == [600, 600, 610]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports/balanced_classes"),
        [(f"k{i}", 4, 20) for i in range(60)],
    )
    assert spark.read.parquet(f"{tmp_path}/reports/drifted_classes").count() == 60
    change = dict(
        spark.read.parquet(f"{tmp_path}/reports/mean_shift")
        .select("feature", "change_percent")
        .collect()
    )
    assert change["edges"] > 600 and abs(change["tilt"]) < 5
    bin_counts = (
        spark.read.parquet(f"{tmp_path}/records/artifacts/*/*/distributions")
        .groupBy("column_name")
        .count()
    )
    assert_rows(bin_counts, [("edges", 4), ("tilt", 4), ("kind", 60)])


def test_stage_failure_stops_monitor_and_is_recorded(spark, tmp_path):
    for name in ("baseline", "clean"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "rows.csv").write_text(f"{HEADER}\n1,2,3,4,\n")
    workspace = Workspace(str(tmp_path))
    with pytest.raises(
        StageFailed, match="Stage 'detect' failed: No usable training rows"
    ):
        run_monitor(spark, workspace, skip_augmentation=True, settings=FAST_SETTINGS)
    store = RunStore(spark, workspace.records)
    assert_rows(
        store.runs().select("run_name", "run_status"), [("baseline_training", "FAILED")]
    )
    assert (
        "No usable training rows"
        in store.params().filter("param_name = 'error_note'").first().param_value
    )
    assert store.versions().isEmpty()


def test_no_drift_skips_retraining_and_registration(spark, sample_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    baseline = readings(spark, sample_dir, "baseline")
    clean = readings(spark, sample_dir, "clean")
    assert (
        detection.retrain(
            store, baseline, clean, detection.detect_drift(store, baseline, clean)
        )
        is None
    )
    assert_rows(
        store.runs().select("run_name", "run_status"), [("drift_detection", "FINISHED")]
    )
    assert not list(tmp_path.rglob("model*"))
    with pytest.raises(LookupError, match="no registered version"):
        store.model_path()


def test_detection_run_logs_all_22_metrics(spark, data_dir):
    baseline = table(data_dir, "baseline_readings")
    current = table(data_dir, "current_readings")
    *_, n_drifted, _, should_retrain, reason = brute_force.vote(baseline, current)
    expected = [
        ("report_drift_detected", None, n_drifted >= 3),
        ("report_drift_share", None, n_drifted / 5),
    ]
    for name in FEATURES:
        a = brute_force.values(baseline, name)
        b = brute_force.values(current, name)
        p_value, psi = brute_force.ks_p_value(a, b), brute_force.psi(a, b)
        metrics = {
            "ks_stat": brute_force.ks_statistic(a, b),
            "ks_pval": p_value,
            "ks_drift": p_value < 0.05,
        }
        expected += [
            (key, name, value)
            for key, value in {**metrics, "psi": psi, "psi_drift": psi > 0.2}.items()
        ]
    expected_rows = [
        (key, name, round(float(value), 4), should_retrain, reason)
        for key, name, value in expected
    ]
    assert_rows(models.drift_detection_run(spark, data_dir), expected_rows)


def test_registration_continues_imported_versions_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    imported_versions = table(odd_dir, "model_versions")
    max_version = max(
        row["model_version"] for row in imported_versions if row["model_name"] == "main"
    )
    store = RunStore(spark, str(tmp_path), "main")
    store.import_versions(load_table(spark, odd_dir, "model_versions"))
    with store.run("retrained_model") as registered:
        assert [row.run_status for row in store.runs().collect()] == ["RUNNING"]
    with store.run("retrained_model") as pending:
        pass
    assert store.register(registered) == store.register(registered) == max_version + 1
    store.register_pending()
    store.register_pending()
    assert store.versions().count() == len(imported_versions) + 2
    assert (store.model_path(max_version + 1), store.model_path()) == (
        registered.model_path,
        pending.model_path,
    )


def test_merge_pending_versions_is_idempotent(spark, odd_dir, tmp_path):
    runs = load_table(spark, odd_dir, "tracking_runs")
    merged = replace_table(
        merge_pending_versions(runs, load_table(spark, odd_dir, "model_versions")),
        str(tmp_path),
    )
    assert merged.filter("is_new").count() > 0
    versions = merged.drop("is_new").collect()
    for _ in range(2):
        merged = replace_table(merge_pending_versions(runs, merged), str(tmp_path))
        assert merged.filter("is_new").isEmpty()
        assert sorted(merged.drop("is_new").collect(), key=repr) == sorted(
            versions, key=repr
        )
