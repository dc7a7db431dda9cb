"""Tests for high-cardinality free-text labels, with too many classes for a single task."""

from collections import Counter

import pytest

from driftwell.operators.drift.categorical import category_counts
from driftwell.operators.drift.values import Samples
from driftwell.operators.ordering import SLICE
from driftwell.operators.prepare import build_label_codes
from driftwell.operators.profile import class_distribution
from driftwell.session import create_local_dataframe
from tests.helpers import assert_rows, get_executed_plan

SITES = ["north", "south", None]
ROWS = [(SITES[i % 3], f"label {i * i % 211}" if i % 50 else None) for i in range(900)]
SCHEMA = "site string, label string"


def sizes(rows, site):
    return Counter(
        label for row_site, label in rows if row_site == site and label is not None
    )


@pytest.fixture
def labelled(spark):
    return create_local_dataframe(spark, ROWS, SCHEMA)


def test_label_codes_follow_sort_order(labelled, any_scale):
    labels = sorted({label for _, label in ROWS} - {None})
    assert_rows(
        build_label_codes(labelled),
        [(label, code) for code, label in enumerate(labels)],
    )


def test_class_ranks_and_proportions_per_group_including_null_key(labelled, any_scale):
    expected = [
        (site, label, n, n / sizes(ROWS, site).total(), rank)
        for site in SITES
        for rank, (label, n) in enumerate(
            sorted(sizes(ROWS, site).items(), key=lambda item: (-item[1], item[0])), 1
        )
    ]
    assert_rows(class_distribution(labelled, by=["site"]), expected)


def test_category_counts_include_group_totals(spark, any_scale):
    samples, expected = (ROWS[:400], ROWS[400:]), []
    for site in SITES[:2]:
        baseline_counts, compared_counts = (sizes(sample, site) for sample in samples)
        expected += [
            (
                site,
                label,
                baseline_counts[label],
                compared_counts[label],
                baseline_counts.total(),
                compared_counts.total(),
            )
            for label in {*baseline_counts, *compared_counts, None}
        ]
    assert_rows(
        category_counts(
            Samples(
                *(create_local_dataframe(spark, sample, SCHEMA) for sample in samples),
                ["site"],
            )
        ),
        expected,
    )


def test_high_cardinality_labels_are_sorted_in_slices(labelled, scaled_out):
    assert SLICE in get_executed_plan(build_label_codes(labelled))
