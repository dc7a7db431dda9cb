"""Check drift queries that have no SQL equivalent against Python reference implementations."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from driftwell.operators.drift.sequential import rolling_rebaseline
from driftwell.operators.prepare import with_capture_date
from driftwell.operators.screening import write_screened_rows, screen_outliers
from driftwell.plans.backfill import SummaryStore, backfill_drift_votes
from driftwell.queries import drift, models, profiling
from driftwell.queries.inputs import readings
from driftwell.schema import FEATURES
from tests import brute_force
from tests.brute_force import values
from tests.helpers import (
    assert_rows,
    group_rows,
    records,
    run_queries_concurrently,
    table,
)

QUERIES = (
    drift.ks_test,
    drift.chi_square_drift,
    drift.proportion_z_drift,
    drift.column_drift_report,
    drift.dataset_drift,
    drift.drift_vote,
    drift.any_table_drift_report,
    drift.device_drift_vote,
    drift.daily_drift_vote,
    drift.detector_sensitivity_sweep,
    drift.psi_alarm_shift_search,
    drift.rolling_rebaseline,
    drift.ks_statistic_approx,
    drift.wasserstein_approx,
    drift.weekly_drift_from_summaries,
    drift.feature_correlation_drift,
    drift.quarantine_suspect_readings,
    models.drift_report_distributions,
    profiling.feature_quantiles_approx,
)


@pytest.fixture(scope="module")
def result_of(spark, every_folder):
    return run_queries_concurrently(spark, QUERIES, *every_folder)


@pytest.fixture(scope="module")
def sets(every_folder):
    data_dir, _ = every_folder
    return {
        name: table(data_dir, f"{name}_readings")
        for name in ("baseline", "clean", "current")
    }


def iter_comparison_samples(datasets, columns=FEATURES):
    for dataset in ("clean", "current"):
        for column in columns:
            yield dataset, column, values(datasets["baseline"], column), values(
                datasets[dataset], column
            )


def group_by_day(rows):
    return dict(
        sorted(
            group_rows(
                rows, lambda row: row["captured_at"] and row["captured_at"].date()
            ).items()
        )
    )


def evaluate_significance(p_value):
    return round(p_value, 4), p_value < 0.05


def test_ks_test(result_of, sets):
    def compute_ks_result(a, b):
        return (
            (
                round(brute_force.ks_statistic(a, b), 4),
                *evaluate_significance(brute_force.ks_p_value(a, b)),
            )
            if a and b
            else (None, None, False)
        )

    expected = [
        (dataset, name, len(a), len(b), *compute_ks_result(a, b))
        for dataset, name, a, b in iter_comparison_samples(sets)
    ]
    assert_rows(result_of(drift.ks_test), expected)


def test_chi_square_drift(result_of, sets):
    expected = []
    for dataset, _, a, b in iter_comparison_samples(sets, ["label"]):
        outcome = (
            (
                brute_force.chi_square(a, b),
                *evaluate_significance(brute_force.chi_square_p_value(a, b)),
            )
            if a
            else (None, None, False)
        )
        expected.append((dataset, len({*a, *b}), len(set(b) - set(a)), *outcome))
    assert_rows(result_of(drift.chi_square_drift), expected)


def test_proportion_z_drift(result_of, sets):
    expected = []
    for dataset, _, a, b in iter_comparison_samples(sets, ["label"]):
        for label in {*a, *b}:
            outcome = (
                (
                    brute_force.z_statistic(a, b, label),
                    *evaluate_significance(brute_force.z_p_value(a, b, label)),
                )
                if a
                else (None, None, False)
            )
            expected.append(
                (
                    dataset,
                    label,
                    a.count(label) / len(a) if a else None,
                    b.count(label) / len(b),
                    *outcome,
                )
            )
    assert_rows(result_of(drift.proportion_z_drift), expected)


def test_column_report_and_dataset_drift(result_of, sets):
    report = [
        (dataset, name, *brute_force.report(a, b))
        for dataset, name, a, b in iter_comparison_samples(sets, [*FEATURES, "label"])
    ]
    assert_rows(result_of(drift.column_drift_report), report)
    drifted_counts = {
        name: sum(row[-1] for row in report if row[0] == name)
        for name in ("clean", "current")
    }
    assert_rows(
        result_of(drift.dataset_drift),
        [(name, 5, n, n / 5, n >= 3) for name, n in drifted_counts.items()],
    )


def test_drift_vote(result_of, sets):
    expected = [
        (name, *brute_force.vote(sets["baseline"], sets[name]))
        for name in ("clean", "current")
    ]
    assert_rows(result_of(drift.drift_vote), expected)


def test_only_drifted_dataset_triggers_retraining(spark, sample_dir):
    assert_rows(
        drift.drift_vote(spark, sample_dir).select("dataset", "retrain"),
        [("clean", False), ("current", True)],
    )


def test_drift_report_on_lineitem_table(result_of, every_folder):
    data_dir, _ = every_folder
    rows_by_year = group_rows(
        table(data_dir, "lineitem"),
        lambda row: row["l_shipdate"] and row["l_shipdate"].year,
    )
    expected = [
        (
            year,
            name,
            *brute_force.report(
                values(rows_by_year[year - 1], name), values(rows, name)
            ),
        )
        for year, rows in rows_by_year.items()
        if year - 1 in rows_by_year
        for name in (*drift.SHIPMENT_FEATURES, *drift.SHIPMENT_FLAGS)
    ]
    assert_rows(result_of(drift.any_table_drift_report), expected)


def test_device_drift_vote(result_of, sets):
    baseline_by_device = group_rows(sets["baseline"], "device_id")
    expected = [
        (
            device,
            len(baseline_by_device[device]),
            len(rows),
            *brute_force.vote(baseline_by_device[device], rows)[:-1],
        )
        for device, rows in group_rows(sets["current"], "device_id").items()
    ]
    assert_rows(result_of(drift.device_drift_vote), expected)


def test_daily_drift_vote(result_of, sets):
    rows_by_day = group_by_day(sets["current"])
    expected = [
        (day, len(rows), *brute_force.vote(sets["baseline"], rows))
        for day, rows in rows_by_day.items()
    ]
    assert_rows(result_of(drift.daily_drift_vote), expected)


def test_backfill_overwrites_only_reprocessed_day(spark, odd_dir, tmp_path):
    baseline = readings(spark, odd_dir, "baseline")
    current = readings(spark, odd_dir, "current")
    before = {
        row.capture_date: row
        for row in backfill_drift_votes(baseline, current, str(tmp_path)).collect()
    }
    day = min(before)
    corrected = with_capture_date(current).where(
        f"capture_date = '{day}' AND device_id = 1"
    )
    after = backfill_drift_votes(baseline, corrected, str(tmp_path)).collect()
    assert len(after) == len(before)
    assert [
        (row.capture_date, row.n_rows) for row in after if row not in before.values()
    ] == [(day, corrected.count())]


def test_detector_sensitivity_sweep(result_of, sets):
    def scale_features(gain):
        return [
            {**row, **{f: row[f] and row[f] * (gain / 100) for f in FEATURES}}
            for row in sets["clean"]
        ]

    gains = (50, 80, 95, 100, 105, 120, 160)
    expected = [
        (gain, *brute_force.vote(sets["baseline"], scale_features(gain))[:-1])
        for gain in gains
    ]
    assert_rows(result_of(drift.detector_sensitivity_sweep), expected)


def test_psi_alarm_shift_search(result_of, sets):
    def bisect_alarm_gain(a, b):
        def compute_psi(gain):
            return brute_force.psi(a, [value * gain for value in b])

        low, high = 1.0, 9.0
        for _ in range(12):
            mid = (low + high) / 2
            low, high = (low, mid) if compute_psi(mid) > 0.2 else (mid, high)
        return (
            low,
            high,
            compute_psi(low),
            compute_psi(high),
            compute_psi(low) <= 0.2 < compute_psi(high),
        )

    null_result = (None, None, None, None, False)
    expected = [
        (f, *(bisect_alarm_gain(a, b) if a and b else null_result))
        for dataset, f, a, b in iter_comparison_samples(sets)
        if dataset == "clean"
    ]
    assert_rows(result_of(drift.psi_alarm_shift_search), expected)


def replay_daily_drift(active_baseline, current):
    baseline_date = None
    for day, rows in group_by_day(current).items():
        psi_values = [
            brute_force.psi(values(active_baseline, name), values(rows, name))
            for name in FEATURES
        ]
        psi_values = [psi for psi in psi_values if psi is not None]
        n_critical = sum(psi > 0.2 for psi in psi_values)
        yield day, len(rows), baseline_date, n_critical, max(
            psi_values, default=None
        ), n_critical >= 2
        if n_critical >= 2:
            active_baseline, baseline_date = rows, day


def test_rolling_rebaseline(result_of, sets):
    assert_rows(
        result_of(drift.rolling_rebaseline),
        replay_daily_drift(sets["baseline"], sets["current"]),
    )


def test_active_baseline_is_preserved_across_scans(spark, odd_dir):
    baseline = readings(spark, odd_dir, "baseline")
    current = readings(spark, odd_dir, "current")
    verdicts = rolling_rebaseline(
        baseline, with_capture_date(current), "capture_date", days_per_scan=3
    )
    assert_rows(
        verdicts,
        replay_daily_drift(
            table(odd_dir, "baseline_readings"), table(odd_dir, "current_readings")
        ),
    )


def test_ks_estimates(result_of, sets):
    actual = {
        tuple(row[:2]): row[2:]
        for row in result_of(drift.ks_statistic_approx).collect()
    }
    assert actual == {
        (dataset, name): (
            len(a),
            len(b),
            pytest.approx(brute_force.ks_statistic(a, b), abs=0.003),
        )
        for dataset, name, a, b in iter_comparison_samples(sets)
    }


def test_wasserstein_estimates(result_of, sets):
    rows = result_of(drift.wasserstein_approx).collect()
    assert all(
        row.drift_detected == ((row.distance_estimate or 0) >= 0.1) for row in rows
    )
    assert {tuple(row[:2]): row[2:5] for row in rows} == {
        (dataset, name): (
            len(a),
            len(b),
            pytest.approx(brute_force.normalised_wasserstein(a, b), abs=0.003),
        )
        for dataset, name, a, b in iter_comparison_samples(sets)
    }


def test_weekly_estimates_from_summaries(result_of, sets):
    rows_by_day = group_by_day(sets["current"])
    expected = {}
    for name in FEATURES:
        for end_date in (
            day for day, rows in rows_by_day.items() if values(rows, name)
        ):
            window_values = [
                x
                for days_ago in range(7)
                for x in values(
                    rows_by_day.get(end_date - timedelta(days_ago), []), name
                )
            ]
            statistic = brute_force.ks_statistic(
                values(sets["baseline"], name), window_values
            )
            expected[name, end_date] = (
                len(window_values),
                pytest.approx(statistic, abs=0.003),
            )
    assert {
        row[:2]: row[2:]
        for row in result_of(drift.weekly_drift_from_summaries).collect()
    } == expected


def test_adding_a_day_preserves_existing_summaries(spark, odd_dir, tmp_path):
    current = with_capture_date(readings(spark, odd_dir, "current"))
    store = SummaryStore(spark, str(tmp_path))
    store.set_baseline(readings(spark, odd_dir, "baseline"))
    store.add_days(current.where("capture_date <> '2025-03-09'"))
    existing_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    store.add_days(current.where("capture_date = '2025-03-09'"))
    assert all(path.read_bytes() == content for path, content in existing_files.items())
    incremental_df = store.window_drift().select(
        "feature", "end_date", "n_compared", "ks_estimate"
    )
    assert_rows(
        incremental_df, drift.weekly_drift_from_summaries(spark, odd_dir).collect()
    )


def test_quantile_estimates(result_of, sets):
    groups = {
        (dataset, label, name): np.sort(values(rows, name))
        for dataset in ("baseline", "current")
        for label, rows in group_rows(sets[dataset], "label").items()
        for name in FEATURES
        if values(rows, name)
    }
    actual = records(result_of(profiling.feature_quantiles_approx))
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row["dataset"], row["label"], row["feature"]]
        assert row["n_values"] == len(group)
        for percentile in (1, 25, 50, 75, 99):
            left_rank, right_rank = (
                np.searchsorted(group, row[f"p{percentile:02}"], side)
                for side in ("left", "right")
            )
            tolerance = 0.001 * len(group) + 1
            assert (
                left_rank < right_rank
                and left_rank + 1 - tolerance
                <= percentile / 100 * len(group)
                <= right_rank + tolerance
            )


def filter_complete_rows(rows):
    return [
        row
        for row in rows
        if all(brute_force.is_present(row[name]) for name in FEATURES)
    ]


def test_feature_correlation_drift(result_of, sets):
    frames = {
        name: pd.DataFrame(filter_complete_rows(rows), columns=FEATURES, dtype=float)
        for name, rows in sets.items()
    }
    spearman = {name: frame.rank().corr() for name, frame in frames.items()}
    expected = []
    for dataset in ("clean", "current"):
        for a, b in combinations(FEATURES, 2):
            baseline_corr, compared_corr = (
                spearman["baseline"][a][b],
                spearman[dataset][a][b],
            )
            metrics = [
                None if math.isnan(value) else float(value)
                for value in (
                    baseline_corr,
                    compared_corr,
                    compared_corr - baseline_corr,
                )
            ]
            expected.append(
                (dataset, a, b, len(frames["baseline"]), len(frames[dataset]), *metrics)
            )
    assert_rows(result_of(drift.feature_correlation_drift), expected)


def test_quarantine_suspect_readings(result_of, sets):
    distance_by_id = {}
    threshold = None
    current_rows = filter_complete_rows(sets["current"])
    if baseline_rows := filter_complete_rows(sets["baseline"]):
        points = brute_force.feature_matrix(baseline_rows)
        offsets = brute_force.feature_matrix(
            baseline_rows + current_rows
        ) - points.mean(axis=0)
        mahalanobis_distances = np.sqrt(
            (offsets * np.linalg.solve(np.cov(points.T, bias=True), offsets.T).T).sum(
                axis=1
            )
        ).tolist()
        threshold = sorted(mahalanobis_distances[: len(baseline_rows)])[
            math.ceil(999 * len(baseline_rows) / 1000) - 1
        ]
        distance_by_id = {
            row["reading_id"]: dist
            for row, dist in zip(
                current_rows, mahalanobis_distances[len(baseline_rows) :]
            )
        }
    expected = []
    for row in sets["current"]:
        distance = distance_by_id.get(row["reading_id"])
        verdict = (
            "unverified"
            if distance is None
            else "suspect" if distance > threshold else "trusted"
        )
        expected.append(
            (row["reading_id"], row["device_id"], distance, threshold, verdict)
        )
    assert_rows(result_of(drift.quarantine_suspect_readings), expected)


def test_screening_is_scale_invariant_writes_rows_once_and_requires_invertible_covariance(
    spark, odd_dir, tmp_path
):
    baseline = readings(spark, odd_dir, "baseline")
    current = readings(spark, odd_dir, "current")
    screened = screen_outliers(baseline, current)
    rescaled = screen_outliers(
        *(df.withColumn("contrast", df.contrast * 1e-12) for df in (baseline, current))
    )
    assert_rows(
        rescaled.select("reading_id", "distance"),
        screened.select("reading_id", "distance").collect(),
    )

    write_screened_rows(screened, f"{tmp_path}/trusted", f"{tmp_path}/rest")
    trusted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("trusted", "rest")
    )
    assert_rows(
        trusted_df.union(quarantined_df.drop("distance", "verdict")),
        [row.values() for row in records(current)],
    )
    assert_rows(
        quarantined_df.select("verdict").distinct(), [("suspect",), ("unverified",)]
    )

    collinear_baseline = baseline.withColumn(
        "contrast", baseline.sharpness / 3 + baseline.noise_level
    )
    assert_rows(
        screen_outliers(collinear_baseline, current)
        .select("distance_limit", "verdict")
        .distinct(),
        [(None, "unverified")],
    )


def test_drift_report_distributions(result_of, sets):
    drift_results = {
        row[:2]: row[4:] for row in result_of(drift.column_drift_report).collect()
    }
    expected = []
    for dataset, column, a, b in iter_comparison_samples(sets, [*FEATURES, "label"]):
        bins = [
            (name, None, None, a.count(name), b.count(name))
            for name in sorted({*a, *b})
            if column == "label"
        ]
        if column != "label" and a + b:
            edges = np.linspace(min(a + b), max(a + b), 11).tolist()
            bin_assignments = [
                np.searchsorted(edges[1:-1], sample, "right") for sample in (a, b)
            ]
            counts = [
                np.bincount(indices, minlength=10).tolist()
                for indices in bin_assignments
            ]
            bins = zip([None] * 10, edges, edges[1:], *counts)
        for bin_index, row in enumerate(bins):
            proportions = [
                count / len(sample) if sample else None
                for count, sample in zip(row[3:], (a, b))
            ]
            expected.append(
                (
                    dataset,
                    column,
                    bin_index,
                    *row,
                    *proportions,
                    *drift_results[dataset, column],
                )
            )
    assert_rows(result_of(models.drift_report_distributions), expected)
