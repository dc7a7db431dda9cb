import math
from collections import Counter

import numpy as np
import pytest

from driftwell.functions.draws import HashRandom
from driftwell.operators import sampling
from driftwell.queries import resampling
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from tests import brute_force
from tests.helpers import (
    assert_rows,
    group_rows,
    get_executed_plan,
    records,
    settings,
    table,
)


def classes(spark, sizes):
    rows = [(f"{size}-{i}", str(size)) for size in sizes for i in range(size)]
    return create_local_dataframe(spark, rows, "id string, label string")


def test_hash_random_draws_are_independent_and_match_distributions(spark):
    n, rng = 50_000, HashRandom(["id"])
    columns = [
        rng.unit("a"),
        rng.unit("b"),
        HashRandom(["id"], seed=1).unit("a"),
        rng.normal("a", 3, 2),
    ]
    sample = spark.range(n).select("id", *columns).toDF(*"iabcd").toPandas().to_numpy()
    assert np.abs(np.corrcoef(sample.T) - np.eye(5)).max() < 5 / math.sqrt(n)
    normal_cdf_values = [
        (1 + math.erf((x - 3) / 2 / math.sqrt(2))) / 2 for x in sample[:, 4]
    ]
    for uniform in (sample[:, 1].tolist(), normal_cdf_values):
        assert brute_force.ks_statistic(
            uniform, np.linspace(0, 1, n).tolist()
        ) < 2 / math.sqrt(n)


def test_sample_sizes_round_half_to_even(spark, any_scale):
    sampled = sampling.sample_exact(
        classes(spark, [1, 5, 25, 35, 200]), ["id"], 0.1, by=["label"]
    )
    counts = sampled.where("selected").groupBy("label", "sample_size").count()
    assert_rows(counts, [("25", 2, 2), ("35", 4, 4), ("200", 20, 20)])
    assert sampled.count() == 266


def test_split_sizes_truncate_floating_point_product(spark, any_scale):
    split = sampling.stratified_split(classes(spark, [1, 10, 90]), ["id"])
    sizes = (
        split.groupBy("class_rows", "baseline_quota")
        .pivot("split", ["baseline", "clean"])
        .count()
    )
    assert_rows(sizes, [(1, 0, None, 1), (10, 7, 7, 3), (90, 62, 62, 28)])


@pytest.mark.parametrize("fraction", [0, 1])
def test_sample_exact_accepts_fractions_zero_and_one(spark, scaled_out, fraction):
    assert (
        sampling.sample_exact(spark.range(100), ["id"], fraction)
        .where("selected")
        .count()
        == 100 * fraction
    )


def test_sample_exact_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_exact(spark.range(1), ["id"], 1.5)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: sampling.shuffle_positions(df, ["id"], seed=seed),
        lambda df, seed: sampling.sample_exact(df, ["id"], 0.3, seed=seed),
        lambda df, seed: sampling.stratified_split(df, ["id"], seed=seed),
        lambda df, seed: sampling.sample_with_replacement(df, ["id"], 1.5, seed),
    ],
    ids=["shuffle", "sample", "split", "with_replacement"],
)
def test_result_depends_on_seed_not_row_order_or_partitioning(spark, operator):
    df = classes(spark, [3, 150, 60])
    expected = operator(df, 42).collect()
    with settings(spark, {ROWS_PER_SLICE: 20}):
        assert_rows(
            operator(df.orderBy("id", ascending=False).repartition(5), 42), expected
        )
    assert sorted(operator(df, 43).collect()) != sorted(expected)


def test_sampling_large_table_does_not_shuffle(spark, scaled_out):
    assert "Exchange" not in get_executed_plan(
        sampling.sample_exact(spark.range(1_000), ["id"], 0.1)
    )


def test_oversampling_with_replacement_is_uniform(spark, scaled_out):
    sampled = records(sampling.sample_with_replacement(spark.range(3), ["id"], 1_000))
    assert sorted(row["draw_no"] for row in sampled) == list(range(1, 3_001))
    assert all(
        abs(count - 1_000) < 130
        for count in Counter(row["id"] for row in sampled).values()
    )


def test_seeded_shuffle(spark, data_dir):
    rows = sorted(resampling.seeded_shuffle(spark, data_dir).collect())
    positions = [row.shuffle_position for row in rows]
    assert sorted(positions) == list(
        range(1, len(table(data_dir, "current_readings")) + 1)
    )
    assert abs(np.corrcoef(range(len(rows)), positions)[0, 1]) < 5 / math.sqrt(
        len(rows)
    )


def test_sample_exact(spark, data_dir):
    rows = resampling.sample_exact(spark, data_dir).collect()
    expected_size = round(0.1 * len(table(data_dir, "current_readings")))
    assert (
        {row.sample_size for row in rows}
        == {expected_size}
        == {sum(row.selected for row in rows)}
    )


def test_stratified_split(spark, data_dir):
    input_by_label = group_rows(
        brute_force.normalize_labels(table(data_dir, "image_features")), "label"
    )
    split_by_label = group_rows(
        records(resampling.stratified_split(spark, data_dir)), "label"
    )
    assert split_by_label.keys() == input_by_label.keys()
    for label, rows in split_by_label.items():
        assert sorted(row["image_id"] for row in rows) == sorted(
            row["image_id"] for row in input_by_label[label]
        )
        assert sum(row["split"] == "baseline" for row in rows) == int(len(rows) * 0.7)


def test_sample_with_replacement(spark, data_dir):
    pool = {
        row["reading_id"]: row
        for row in table(data_dir, "clean_readings")
        if row["label"] in ("blur", "dark")
    }
    sampled = resampling.sample_with_replacement(spark, data_dir)
    source_ids = dict(sampled.select("draw_no", "reading_id").collect())
    draw_numbers = range(1, round(0.2 * len(pool)) + 1)
    assert_rows(
        sampled,
        [
            (i, *(pool[source_ids[i]][name] for name in sampled.columns[1:]))
            for i in draw_numbers
        ],
    )


def test_adaptation_set(spark, data_dir):
    n, m = (
        len(brute_force.usable(table(data_dir, f"{name}_readings")))
        for name in ("baseline", "current")
    )
    counts = (
        resampling.adaptation_set(spark, data_dir)
        .groupBy("dataset", "in_training")
        .count()
    )
    n_sampled = round(0.3 * m)
    assert_rows(
        counts,
        [
            ("baseline", True, n),
            ("current", True, n_sampled),
            ("current", False, m - n_sampled),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        resampling.random_columns,
        resampling.seeded_shuffle,
        resampling.stratified_split,
        resampling.adaptation_set,
        resampling.perturb_table,
        resampling.augmentation_fidelity,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
