import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwell.functions.pvalues import (
    asymptotic_ks_tail,
    chi_square_tail,
    exact_ks_tail,
    ks_tail,
)
from tests import brute_force


@pytest.mark.parametrize("n, m", [(1, 1), (1, 6), (3, 3), (5, 4), (7, 5)])
def test_exact_ks_tail_matches_permutation_test(n, m):
    ranks = range(n + m)
    statistics = [
        round(
            brute_force.ks_statistic(
                list(sample), [i for i in ranks if i not in sample]
            ),
            12,
        )
        for sample in itertools.combinations(ranks, n)
    ]
    for statistic in set(statistics):
        expected = sum(other >= statistic for other in statistics) / len(statistics)
        assert exact_ks_tail(statistic, n, m) == pytest.approx(expected, abs=1e-14)


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 120), st.integers(1, 120), st.floats(0, 1))
def test_exact_ks_tail_matches_integer_arithmetic(n, m, statistic):
    assert exact_ks_tail(statistic, n, m) == pytest.approx(
        brute_force.exact_ks_p(statistic, n, m), abs=1e-11
    )


@pytest.mark.parametrize(
    "statistic, n, m",
    [
        (0.019, 10_000, 9_999),
        (0.05, 10_000, 10_000),
        (0.2, 150, 10_000),
        (0.08, 2_500, 10_000),
    ],
)
def test_exact_ks_tail_neither_overflows_nor_underflows(statistic, n, m):
    assert exact_ks_tail(statistic, n, m) == pytest.approx(
        brute_force.exact_ks_p(statistic, n, m), abs=1e-11
    )


def test_vectorized_ks_tail_handles_mixed_inputs():
    rng = np.random.default_rng(1)
    cases = [
        (rng.random() ** 2, *rng.integers(1, 150, 2).tolist()) for _ in range(400)
    ] * 2
    expected = [brute_force.exact_ks_p(*case) for case in cases] + [
        asymptotic_ks_tail(0.01, 20_000, 30_000),
        math.nan,
    ]
    actual = ks_tail(*np.transpose([*cases, (0.01, 20_000, 30_000), (math.nan, 0, 5)]))
    assert actual.tolist() == pytest.approx(expected, abs=1e-11, nan_ok=True)


def test_exact_ks_tail_has_no_rounding_error_at_significance_threshold():
    assert exact_ks_tail(1.0, 1, 39) == 0.05
    assert exact_ks_tail(13 / 14, 2, 14) == 0.05


def test_ks_tail_switches_to_asymptotic_above_ten_thousand_values():
    assert ks_tail(0.098, 628, 272) == pytest.approx(0.0481, abs=1e-4)
    assert ks_tail(0.02, 10_000, 9_000) == exact_ks_tail(0.02, 10_000, 9_000)
    assert ks_tail(0.02, 10_001, 9_000) == asymptotic_ks_tail(0.02, 10_001, 9_000)
    assert ks_tail(0.02, 10_001, 9_000) == pytest.approx(
        ks_tail(0.02, 10_000, 9_000), abs=1e-3
    )
    assert ks_tail(0.0001, 20_000, 20_000) == 1


@pytest.mark.parametrize(
    "statistic, freedom",
    [(2.498328, 3), (3.84, 1), (0.01, 2), (30, 20), (2_100, 2_001)],
)
def test_chi_square_tail_matches_numerical_integration(statistic, freedom):
    assert chi_square_tail(statistic, freedom) == pytest.approx(
        brute_force.chi_square_tail(statistic, freedom), 1e-6
    )


def test_chi_square_tail_edge_cases():
    assert chi_square_tail(0, 3) == chi_square_tail(5, 0) == 1
    assert chi_square_tail(1e9, 4) == 0
    assert chi_square_tail(2.886751**2, 1) == pytest.approx(
        math.erfc(2.886751 / math.sqrt(2))
    )
