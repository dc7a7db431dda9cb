"""Tests for drift measures and detectors on small cases with known results."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit

from driftwell.operators.drift import detectors, sketches, stability
from driftwell.operators.drift.counting import MAX_NUMERIC_CATEGORIES, count_all_groups
from driftwell.operators.drift.exact import compute_measures
from driftwell.operators.drift.shared_baseline import compute_group_measures
from driftwell.operators.drift.thresholds import DEFAULT_THRESHOLDS
from driftwell.operators.drift.values import Samples, Wanted
from driftwell.session import ROWS_PER_SLICE, create_local_dataframe
from tests import brute_force
from tests.helpers import INF, NAN, assert_rows, get_executed_plan, records, settings

# (baseline, compared sample, expected (KS statistic, p-value, PSI, normalised Wasserstein distance))
KNOWN_CASES = {
    "same": (range(1, 11), range(1, 11), (0, 1, 0, 0)),
    "shifted": (range(1, 11), range(6, 16), (0.5, 0.167821, 14.370029, 1.740777)),
    "disjoint": (range(1, 6), range(6, 11), (1, 0.007937, 27.631023, 3.535534)),
    "ties": (
        [0, -0.0, 0, 1, 2, NAN],
        [0, 1, 1, 2, INF],
        (0.35, 0.873016, 0.592458, 0.5),
    ),
    "constant": ([5] * 4, [5] * 2, (0, 1, 1.559581e-6, 0)),
}

MEASURES = (
    "baseline_rows compared_rows n_baseline n_compared n_distinct n_unseen baseline_mean compared_mean baseline_sd "
    "ks_statistic wasserstein psi jensen_shannon chi_square z"
).split()


def create_numeric_df(spark, values):
    return create_local_dataframe(
        spark, [(float(value),) for value in values], "x double"
    )


def expected_measures(baseline, compared):
    a, b = (
        [value for value in sample if brute_force.is_present(value)]
        for sample in (baseline, compared)
    )
    is_low_cardinality = len({*a, *b}) <= MAX_NUMERIC_CATEGORIES
    counts = (
        len(baseline),
        len(compared),
        len(a),
        len(b),
        len({*a, *b}),
        len(set(b) - set(a)) if is_low_cardinality else None,
    )
    numeric, categorical = (None,) * 6, (None,) * 3
    if not any(isinstance(value, str) for value in [*a, *b]):
        moments = [
            float(agg_fn(sample)) if sample else None
            for agg_fn, sample in ((np.mean, a), (np.mean, b), (np.std, a))
        ]
        numeric = (
            *moments,
            brute_force.ks_statistic(a, b),
            brute_force.wasserstein(a, b),
            brute_force.psi(a, b),
        )
    if a and b and is_low_cardinality:
        z = abs(brute_force.z_statistic(a, b, a[0])) if len({*a, *b}) <= 2 else None
        categorical = (
            brute_force.jensen_shannon(a, b),
            brute_force.chi_square(a, b),
            z,
        )
    return (*counts, *numeric, *categorical)


def test_known_cases(spark, any_scale):
    rows = [
        [(name, float(x)) for name, case in KNOWN_CASES.items() for x in case[i]]
        for i in (0, 1)
    ]
    sample_dfs = [
        create_local_dataframe(spark, sample, "name string, x double")
        for sample in rows
    ]
    results = records(
        detectors.apply_detectors(
            compute_measures(Samples(*sample_dfs, ["name"]), ["x"])
        )
    )
    assert len(results) == len(KNOWN_CASES)
    for row in results:
        actual = [
            row[name]
            for name in ("ks_statistic", "ks_p_value", "psi", "normalised_distance")
        ]
        assert actual == pytest.approx(KNOWN_CASES[row["name"]][2], abs=1e-6)


@pytest.fixture(params=["whole", "condensed", "sliced"])
def any_counting(request, monkeypatch):
    if request.param != "whole":
        request.getfixturevalue("scaled_out")
    if request.param == "sliced":
        monkeypatch.setattr(
            "driftwell.operators.drift.counting.MAX_CONDENSED_GROUPS", 0
        )


def test_pooled_and_shared_baseline_measures_match_brute_force(spark, any_counting):
    rng = random.Random(3)

    def generate_rows(size, offset=0.0, tags="abc"):
        def generate_wide_value():
            return rng.choice(
                [
                    0.0,
                    0.0,
                    NAN,
                    None,
                    float(rng.randrange(-3, 9)),
                    rng.lognormvariate(0, 2) + offset,
                ]
            )

        return [
            (generate_wide_value(), float(rng.randrange(2)), rng.choice([*tags, None]))
            for _ in range(size)
        ]

    baseline = generate_rows(300)
    groups = [
        generate_rows(120),
        generate_rows(60, 5.0, "abd"),
        generate_rows(1),
        generate_rows(40, -500.0, "a"),
        [(1e6, 1.0, "a")] * 9,
        [(None,) * 3],
    ]
    columns = ["wide", "binary", "tag"]
    schema = "wide double, binary double, tag string"
    shared_baseline = create_local_dataframe(spark, baseline, schema)
    compared = create_local_dataframe(
        spark,
        [(g, *row) for g, rows in enumerate(groups) for row in rows],
        f"g int, {schema}",
    )
    replicated_baseline = shared_baseline.withColumn(
        "g", explode(lit(list(range(len(groups)))))
    )
    expected = [
        (
            g,
            name,
            *expected_measures([row[i] for row in baseline], [row[i] for row in rows]),
        )
        for g, rows in enumerate(groups)
        for i, name in enumerate(columns)
    ]
    for measures in (
        compute_measures(
            Samples(replicated_baseline, compared, ["g"]), columns[:2], columns[2:]
        ),
        compute_group_measures(
            shared_baseline, compared, ["g"], columns[:2], columns[2:]
        ),
    ):
        assert_rows(measures.select("g", "column_name", *MEASURES), expected)


def test_skewed_groups_match_brute_force_and_small_groups_shuffle_once(spark):
    rng = random.Random(8)
    samples = [
        [(g, rng.choice([0.0, rng.random()])) for g in [0] * 900 + [*range(1, 300)] * 3]
        for _ in range(2)
    ]
    baseline, compared = (
        create_local_dataframe(spark, sample, "g int, x double") for sample in samples
    )
    expected = [
        (
            g,
            *expected_measures(
                *([x for key, x in sample if key == g] for sample in samples)
            ),
        )
        for g in range(300)
    ]
    with settings(spark, {ROWS_PER_SLICE: 200}):
        assert_rows(
            compute_measures(Samples(baseline, compared, ["g"]), ["x"]).select(
                "g", *MEASURES
            ),
            expected,
        )
        small_groups = Samples(
            baseline.filter("g > 0"), compared.filter("g > 0"), ["g"]
        )
        assert (
            get_executed_plan(compute_measures(small_groups, ["x"])).count("Exchange")
            == 1
        )


@pytest.mark.parametrize("shift", [0.0, 0.1, 1.0])
def test_condensing_reduces_row_count_and_preserves_measures(spark, shift):
    rng = np.random.default_rng(6)
    a, b = (
        [5.0] * 5_000 + rng.normal(5, stddev, 20_000).tolist()
        for stddev in (1, 1 + shift)
    )
    samples = Samples(create_numeric_df(spark, a), create_numeric_df(spark, b))
    distance = brute_force.normalised_wasserstein(a, b)
    with settings(spark, {ROWS_PER_SLICE: 6_000}):
        assert_rows(
            compute_measures(samples, ["x"]).select(MEASURES), [expected_measures(a, b)]
        )
        for threshold in (distance * 0.999, distance * 1.001):
            result = compute_measures(
                samples, ["x"], wanted=Wanted.for_vote(threshold)
            ).first()
            assert result.distance_reached == (distance >= threshold)
        if shift == 1:
            assert count_all_groups(samples.pool(["x"])).counts.count() < 10_000
            assert "Join" not in get_executed_plan(
                compute_measures(samples, ["x"]).drop("n_distinct")
            )


@pytest.mark.parametrize(
    "wanted",
    [Wanted(bins=20), Wanted.for_vote(0.1), Wanted(distinct=False, distance=False)],
)
def test_results_are_independent_of_slice_size(spark, wanted):
    rng = np.random.default_rng(9)
    baseline = create_numeric_df(spark, 1e6 + rng.normal(0, 1, 9_000))
    rows = [
        (g, 1e6 + x) for g in range(3) for x in rng.normal(0, 1 + g / 8, 5_000).tolist()
    ]
    compared = create_local_dataframe(spark, rows, "g int, x double")

    def run_detectors():
        pooled = compute_measures(Samples(baseline, compared), ["x"], (), wanted)
        measure_dfs = pooled, compute_group_measures(
            baseline, compared, ["g"], ["x"], (), wanted
        )
        return [
            sorted(
                records(detectors.apply_detectors(measures)),
                key=lambda row: row.get("g"),
            )
            for measures in measure_dfs
        ]

    uncondensed = run_detectors()
    with settings(spark, {ROWS_PER_SLICE: 1_000}):
        condensed = run_detectors()
    for expected, actual in zip(sum(uncondensed, []), sum(condensed, []), strict=True):
        assert ("score" in actual, "wasserstein" in actual) == (
            wanted.distance,
            wanted.distance,
        )
        assert actual == {
            k: pytest.approx(v, 1e-6) if isinstance(v, float) else v
            for k, v in expected.items()
        }


def test_detectors_reject_flags_computed_with_different_threshold(spark):
    measures = compute_measures(
        Samples(create_numeric_df(spark, [1]), create_numeric_df(spark, [2])),
        ["x"],
        wanted=Wanted.for_vote(0.5),
    )
    with pytest.raises(ValueError, match="not measured against the limit 0.1"):
        detectors.apply_detectors(measures)


def test_group_keys_do_not_collide_with_internal_columns(spark, any_scale):
    group_cols = ["category", "value", "b", "c", "n", "m", "column_no"]
    group_literals = dict.fromkeys(group_cols, lit("g"))
    baseline, compared = (
        create_numeric_df(spark, range(start, start + 50)).withColumns(group_literals)
        for start in (0, 25)
    )
    samples = Samples(baseline, compared, group_cols)
    psi = brute_force.psi([*range(50)], [*range(25, 75)])
    group_measures = compute_group_measures(baseline, compared, group_cols, ["x"])
    for actual in (
        compute_measures(samples, ["x"]),
        group_measures,
        stability.stability_index(samples, ["x"]),
    ):
        assert_rows(actual.select(*group_cols, "psi"), [(*"g" * len(group_cols), psi)])


def test_supports_arbitrary_column_names_and_types(spark):
    schema = "`pixel count` int, b long, value decimal(4,1), c boolean"
    baseline = spark.sql("VALUES (1, 1L, 1.5, true), (2, 2L, 2.5, true)").toDF(
        "pixel count", "b", "value", "c"
    )
    compared = create_local_dataframe(spark, [(2, 5, None, False)], schema)
    measures = compute_measures(
        Samples(baseline, compared), ["pixel count", "b", "value"], ["c"]
    )
    assert_rows(
        measures.select("column_name", "n_distinct", "ks_statistic"),
        [("pixel count", 2, 0.5), ("b", 3, 1.0), ("value", 2, None), ("c", 2, None)],
    )


def test_bin_edge_assignment_matches_numpy(spark):
    tenths = create_numeric_df(spark, [i / 10 for i in range(11)])
    bins = (
        stability.shared_histogram(Samples(tenths, tenths), ["x"])
        .orderBy("bin_no")
        .collect()
    )
    assert [row.n_baseline for row in bins] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]


def test_severity_thresholds_are_exclusive(spark):
    severity_df = create_numeric_df(spark, [0.1, 0.10001, 0.2, 0.20001]).select(
        DEFAULT_THRESHOLDS.severity("x")
    )
    assert [row.severity for row in severity_df.collect()] == [
        "none",
        "warning",
        "warning",
        "critical",
    ]


def test_report_selects_stat_test_by_sample_size_and_cardinality(spark):
    cases = {
        (1_000, 6): "ks",
        (1_000, 5): "chi_square",
        (1_000, 3): "chi_square",
        (1_000, 2): "z",
        (1_000, 1): "z",
        (1_001, 6): "wasserstein",
        (1_001, 5): "jensen_shannon",
    }
    rows = [
        (size, cardinality, i % cardinality)
        for size, cardinality in cases
        for i in range(size)
    ]
    df = create_local_dataframe(spark, rows, "size int, kinds int, x int")
    group_cols = ["size", "kinds"]
    report = detectors.column_report(
        detectors.apply_detectors(compute_measures(Samples(df, df, group_cols), ["x"])),
        group_cols,
    )
    expected = [
        (*case, test_name, float(case[0] == 1_000), False)
        for case, test_name in cases.items()
    ]
    assert_rows(
        report.select(*group_cols, "test_name", "score", "drift_detected"), expected
    )


def test_stat_test_can_be_overridden(spark):
    measures = compute_measures(
        Samples(
            create_numeric_df(spark, range(1, 11)),
            create_numeric_df(spark, range(6, 16)),
        ),
        ["x"],
    )
    report = detectors.column_report(
        detectors.apply_detectors(measures, tests={"x": "wasserstein"})
    )
    assert_rows(report, [("x", 10, 15, "wasserstein", 1.7408, True)])
    with pytest.raises(ValueError, match="Unknown tests"):
        detectors.apply_detectors(measures, tests={"x": "anova"})


def test_inapplicable_override_raises_instead_of_reporting_no_drift(spark):
    measures = compute_measures(
        Samples(
            create_numeric_df(spark, range(21)), create_numeric_df(spark, [0] * 21)
        ),
        ["x"],
    )
    with pytest.raises(PySparkException, match="chi_square test does not suit"):
        detectors.vote(
            detectors.apply_detectors(measures, tests={"x": "chi_square"})
        ).collect()


def test_two_of_three_detectors_must_agree(spark):
    cases = {
        (2, 2, 2): (2, True, "KS: 2/4 features drifted; PSI: 2/4 features critical"),
        (4, 1, 0): (1, False, "KS: 4/4 features drifted"),
        (1, 1, 2): (0, False, "No significant drift detected"),
        (0, 3, 3): (
            2,
            True,
            "PSI: 3/4 features critical; Report: dataset drift detected (60% features)",
        ),
    }
    detector_results = create_local_dataframe(
        spark,
        [
            (str(case), 1, 1, i < 4, *(i < n_flagged for n_flagged in case))
            for case in cases
            for i in range(5)
        ],
        "name string, baseline_rows int, compared_rows int, is_numeric boolean, "
        "ks_drift boolean, psi_drift boolean, report_drift boolean",
    )
    verdicts = detectors.vote(detector_results, ["name"]).select(
        "name", "votes", "retrain", "reason"
    )
    assert_rows(verdicts, [(str(case), *verdict) for case, verdict in cases.items()])


def test_large_samples_with_ties_and_long_tails(spark):
    rng = np.random.default_rng(5)
    a = [0.0] * 9_000 + rng.lognormal(0, 2, 21_000).tolist()
    b = [0.0] * 6_000 + rng.lognormal(0.05, 2, 14_000).tolist() + [3e6, -1e5]
    samples = Samples(
        create_numeric_df(spark, a).repartition(7), create_numeric_df(spark, sorted(b))
    )

    exact = detectors.apply_detectors(compute_measures(samples, ["x"])).first()
    assert exact.ks_p_value == pytest.approx(brute_force.ks_p_value(a, b))
    estimate = sketches.estimate_ks(
        samples.baseline, {"b": samples.compared}, ["x"]
    ).first()
    assert estimate.ks_estimate == pytest.approx(
        brute_force.ks_statistic(a, b), abs=0.003
    )
    distance = brute_force.normalised_wasserstein(a, b)
    estimate = sketches.estimate_wasserstein(samples, ["x"]).first()
    assert estimate.distance_estimate == pytest.approx(
        distance, abs=0.003 + 0.001 * distance
    )
