"""Tests for model evaluation on the grid cells defined by its split thresholds. All data is synthetic."""

import sys

import numpy as np
import pytest

from driftwell.operators import classifier
from driftwell.operators.classifier import Classifier, Forest
from driftwell.operators.evaluation import confusion_counts
from driftwell.session import create_local_dataframe
from tests.helpers import INF, NAN, assert_rows


@pytest.fixture(scope="module")
def model(spark):
    grid = spark.range(700).selectExpr(
        "id % 10 - 4.5D AS x", "id % 7 AS y", "1D AS constant"
    )
    train_df = grid.selectExpr(
        "*", "CASE WHEN x < 0 THEN 'left' WHEN y < 3 THEN 'low' ELSE 'high' END AS kind"
    )
    return Classifier.train(
        train_df, Forest(trees=6, max_depth=3), ["x", "y", "constant"], "kind"
    )


def test_cell_confusion_counts_match_row_level_scoring(spark, model):
    boundary_values = np.arange(-5.0, 6.0)
    adjacent_values = np.concatenate(
        [np.nextafter(boundary_values, direction) for direction in (-INF, INF)]
    )
    special_values = [
        -0.0,
        None,
        NAN,
        INF,
        -INF,
        sys.float_info.max,
        -sys.float_info.max,
    ]
    xs = [*boundary_values.tolist(), *adjacent_values.tolist(), *special_values]
    rows = [
        (x, y, 1.0, label)
        for x in xs
        for y in (None, 2, 3)
        for label in ("left", "low", "unseen", None)
    ]
    weekly_rows = [(week, *row) for week in (1, 1, None) for row in rows]
    df = create_local_dataframe(
        spark, weekly_rows, "week int, x double, y long, constant double, kind string"
    )
    expected = confusion_counts(model.score(df), "kind", by=["week"]).collect()
    assert_rows(model.confusion(df, "kind", ["week"]), expected)


def test_scored_row_count_is_bounded_by_cell_count(spark, model, monkeypatch):
    monkeypatch.setattr(
        classifier, "confusion_counts", lambda scored_df, *_, **__: scored_df
    )
    df = spark.range(20_000).selectExpr(
        "id / 2000 - 5 AS x", "id % 7 AS y", "1D AS constant", "'low' AS kind"
    )
    assert model.confusion(df, "kind").count() <= 10 * 7
