import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from driftwell.operators import perturb
from driftwell.operators.augment import oversample, plan_balance
from driftwell.plans.augmentation import check_fidelity
from driftwell.queries import resampling
from driftwell.queries.inputs import build_raw_balance_plan, load_raw_images, readings
from driftwell.schema import FEATURES
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from tests import brute_force
from tests.brute_force import feature_matrix, values
from tests.helpers import (
    INF,
    NAN,
    READINGS_SCHEMA,
    assert_rows,
    group_rows,
    records,
    settings,
    table,
)


def assert_normal(sample, mean, stddev):
    standard_error = stddev / math.sqrt(len(sample))
    assert np.mean(sample) == pytest.approx(mean, abs=5 * standard_error)
    assert np.std(sample) == pytest.approx(
        stddev, abs=5 * standard_error / math.sqrt(2)
    )


def get_source_and_result_features(data_dir, table_name, rows, key="reading_id"):
    """Return the source and result feature matrices for the given rows, with non-finite values as NaN."""
    sources = {row["reading_id"]: row for row in table(data_dir, table_name)}
    assert all(row["label"] == sources[row[key]]["label"] for row in rows)
    assert all(
        row[name] is None or math.isfinite(row[name])
        for row in rows
        for name in FEATURES
    )
    before = feature_matrix([sources[row[key]] for row in rows])
    return np.where(np.isfinite(before), before, NAN), feature_matrix(rows)


def test_smote_interpolates_between_neighbours(spark, data_dir):
    eligible = {
        row["image_id"]: row
        for row in brute_force.filter_eligible_rows(table(data_dir, "image_features"))
    }
    neighbours = brute_force.neighbours(list(eligible.values()), "image_id", 3)
    class_sizes = Counter(row["label"] for row in eligible.values())
    oversampled = records(resampling.smote_oversample(spark, data_dir))
    assert Counter(row["label"] for row in oversampled) == dict.fromkeys(
        class_sizes, max(900 // len(class_sizes), *class_sizes.values())
    )

    originals, synthetic = (
        group_rows(oversampled, "is_synthetic")[flag] for flag in (False, True)
    )
    assert sorted(row["image_id"] for row in originals) == sorted(eligible)
    np.testing.assert_array_equal(
        feature_matrix(originals),
        feature_matrix([eligible[row["image_id"]] for row in originals]),
    )

    assert all(
        row["image_id"] is None and row["label"] == eligible[row["parent_id"]]["label"]
        for row in synthetic
    )
    parent_features, neighbour_features = (
        feature_matrix([eligible[row[id_col]] for row in synthetic])
        for id_col in ("parent_id", "neighbour_id")
    )
    gaps = np.array([row["gap"] for row in synthetic])
    np.testing.assert_array_equal(
        feature_matrix(synthetic),
        parent_features + gaps[:, None] * (neighbour_features - parent_features),
    )
    assert brute_force.ks_statistic(
        gaps.tolist(), np.linspace(0, 1, 10_000).tolist()
    ) < 2 / math.sqrt(len(gaps))
    ranks = Counter(
        [key for _, key in neighbours[row["parent_id"]]].index(row["neighbour_id"])
        for row in synthetic
    )
    assert all(
        count / len(synthetic) == pytest.approx(1 / 3, abs=0.08)
        for count in ranks.values()
    )


def test_augment_balanced_scales_jitter_by_oversampled_stddev(spark, sample_dir):
    oversampled = records(resampling.smote_oversample(spark, sample_dir))
    jittered = records(resampling.augment_balanced(spark, sample_dir))
    assert Counter(row["label"] for row in jittered) == Counter(
        row["label"] for row in oversampled
    )
    before, after = (
        feature_matrix(
            [rows[0] for _, rows in sorted(group_rows(result, "image_id").items())]
        )
        for result in (oversampled, jittered)
    )
    sigma = 0.03 * feature_matrix(oversampled).std(axis=0)
    assert_normal(((after - before) / sigma)[before > 6 * sigma], 0, 1)


def test_smallest_class_limits_neighbour_count(spark):
    rows = [
        (i, float(i * i), 0.0, 0.0, 0.0, label) for i, label in enumerate("aabbbbbc")
    ]
    plan = plan_balance(
        create_local_dataframe(spark, rows, READINGS_SCHEMA), target_total=41
    )
    assert_rows(plan.per_class(), [("a", 2, 2, 20, 18, 1), ("b", 5, 2, 20, 15, 1)])
    pairs = (
        oversample(plan, "reading_id")
        .filter("is_synthetic")
        .select("parent_id", "neighbour_id")
        .collect()
    )
    assert set(pairs) <= {(0, 1), (1, 0), (2, 3), (3, 2), (4, 3), (5, 4), (6, 5)}


def test_augmentation_and_perturbation_ignore_order_and_partitioning(spark, odd_dir):
    def oversample_and_perturb(partition_fn):
        oversampled_df = oversample(
            plan_balance(partition_fn(load_raw_images(spark, odd_dir))), "image_id"
        )
        clean_df = partition_fn(readings(spark, odd_dir, "clean").drop("captured_at"))
        return oversampled_df, perturb.perturb_table(clean_df, "reading_id")

    expected = [df.collect() for df in oversample_and_perturb(lambda df: df)]
    with settings(spark, {ROWS_PER_SLICE: 100}):
        for df, rows in zip(
            oversample_and_perturb(lambda df: df.repartition(5, "contrast")), expected
        ):
            assert_rows(df, rows)


def test_perturbation_is_deterministic_across_task_retries(spark, odd_dir):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a made-up task failure")

    clean_df = readings(spark, odd_dir, "clean").drop("captured_at")
    flaky_df = clean_df.mapInArrow(fail_once, clean_df.schema)
    assert_rows(
        perturb.perturb_table(flaky_df, "reading_id"),
        perturb.perturb_table(clean_df, "reading_id").collect(),
    )


def test_fidelity_report_matches_written_table(spark, odd_dir, tmp_path):
    report = check_fidelity(
        build_raw_balance_plan(spark, odd_dir),
        "image_id",
        f"{tmp_path}/augmented.parquet",
    )
    augmented = group_rows(table(tmp_path, "augmented"), "label")
    expected = []
    for label, rows in group_rows(
        brute_force.filter_eligible_rows(table(odd_dir, "image_features")), "label"
    ).items():
        for name in FEATURES:
            before = values(rows, name)
            after = values(augmented[label], name)
            stats = (len(before), float(np.mean(before)), 225, float(np.mean(after)))
            expected.append(
                (
                    label,
                    name,
                    *stats,
                    brute_force.ks_statistic(before, after),
                    brute_force.psi(before, after),
                )
            )
    assert_rows(report, expected)


def test_jitter_is_proportional_to_stddev(spark, data_dir):
    jittered = records(resampling.gaussian_jitter(spark, data_dir))
    before, after = get_source_and_result_features(
        data_dir, "baseline_readings", jittered
    )
    np.testing.assert_array_equal(np.isnan(after), np.isnan(before))
    assert np.nanmin(after) == 0
    for old, new in zip(before.T, after.T):
        sigma = 0.03 * np.nanstd(old)
        assert_normal((new - old)[old > 6 * sigma], 0, sigma)


def test_zero_variance_column_is_clipped_at_zero_without_jitter(spark):
    df = create_local_dataframe(
        spark,
        [(1, 5.0, -1.0, NAN, 2.0, "a"), (2, 5.0, -1.0, INF, None, "a")],
        READINGS_SCHEMA,
    )
    for use_sample_stddev in (False, True):
        jittered = perturb.gaussian_jitter(
            df, ["reading_id"], 0.03, sample_deviation=use_sample_stddev
        )
        assert_rows(
            jittered, [(1, 5.0, 0.0, None, 2.0, "a"), (2, 5.0, 0.0, None, None, "a")]
        )


def test_covariate_shift_depends_on_class(spark, data_dir):
    rows = records(resampling.shift_covariates(spark, data_dir))
    before, after = get_source_and_result_features(data_dir, "clean_readings", rows)
    labels = np.array([row["label"] for row in rows])
    is_noisy = labels == "noisy"
    is_blur_or_clear = (labels == "blur") | (labels == "clear")
    np.testing.assert_array_equal(
        after[:, 0], np.maximum(before[:, 0] * np.where(labels == "dark", 0.8, 1), 0)
    )
    np.testing.assert_array_equal(
        after[~is_noisy, 1], np.maximum(before[~is_noisy, 1], 0)
    )
    np.testing.assert_array_equal(
        after[:, 2], np.maximum(before[:, 2] * np.where(is_blur_or_clear, 0.5, 1), 0)
    )
    assert_normal((after - before)[is_noisy & (before[:, 1] > 20), 1], 15, 5)
    assert_normal((after - 1.6 * before)[before[:, 3] > 800, 3], 0, 200)
    assert np.nanmin(after) == 0


def test_class_mix_shift_appends_jittered_copies_of_degraded_frames(spark, data_dir):
    rows_by_flag = group_rows(
        records(resampling.shift_class_mix(spark, data_dir)), "is_copy"
    )
    originals = rows_by_flag[False]
    copies = rows_by_flag[True]
    assert len(originals) == len(table(data_dir, "clean_readings"))
    np.testing.assert_array_equal(
        *get_source_and_result_features(data_dir, "clean_readings", originals)
    )
    assert len(copies) == round(
        0.2 * sum(row["label"] in ("blur", "dark") for row in originals)
    )
    assert {(row["reading_id"], row["label"]) for row in copies} == {
        (None, "blur"),
        (None, "dark"),
    }
    before, after = get_source_and_result_features(
        data_dir, "clean_readings", copies, "source_id"
    )
    sigma = 0.05 * np.nanstd(before, axis=0, ddof=1)
    assert_normal(((after - before) / sigma)[before > 6 * sigma], 0, 1)
    assert np.nanmin(after) >= 0


def test_injects_outliers_into_10_percent_of_rows(spark, data_dir):
    rows_by_flag = group_rows(
        records(resampling.inject_outliers(spark, data_dir)), "is_outlier"
    )
    assert len(rows_by_flag[True]) == round(
        0.1 * len(table(data_dir, "clean_readings"))
    )
    np.testing.assert_array_equal(
        *get_source_and_result_features(data_dir, "clean_readings", rows_by_flag[False])
    )
    before, after = get_source_and_result_features(
        data_dir, "clean_readings", rows_by_flag[True]
    )
    assert ((200 <= after[:, 0]) & (after[:, 0] <= 255)).all()
    np.testing.assert_array_equal(after[:, 1], before[:, 1])
    for column, low, high in ((2, 8, 15), (3, 3, 6)):
        is_positive = before[:, column] > 0
        factors = after[is_positive, column] / before[is_positive, column]
        assert low <= factors.min() < (low + high) / 2 < factors.max() <= high


def test_outliers_are_sampled_from_originals_and_copies(spark, sample_dir):
    rows = records(resampling.perturb_table(spark, sample_dir))
    outliers = [row for row in rows if row["is_outlier"]]
    assert len(outliers) == round(0.1 * len(rows))
    assert {row["is_copy"] for row in outliers} == {False, True}
    assert np.nanmin(feature_matrix(rows)) >= 0
