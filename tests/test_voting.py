"""Tests for scoring multiple batches in a single tree traversal. All rows are synthetic."""

import numpy as np

from driftwell.operators.voting import VotingTrees, class_probabilities


def test_batches_are_scored_together_and_preserve_row_alignment(spark, monkeypatch):
    def fake_votes(_, columns):
        return np.column_stack(
            [
                np.ones_like(columns[0]),
                columns[0],
                np.full_like(columns[0], len(columns[0])),
            ]
        )

    monkeypatch.setattr(VotingTrees, "votes", fake_votes)
    probabilities = class_probabilities(
        spark.sparkContext.broadcast([(None, None)]), ["id"], 3
    )
    scored_df = spark.range(0, 75_000, 1, 1).withColumn("shares", probabilities)
    actual_df = scored_df.selectExpr(
        "round(shares[1] / shares[0]) = id AS own",
        "round(shares[2] / shares[0]) AS together",
    )
    assert sorted(actual_df.distinct().collect()) == [(True, 15_000), (True, 60_000)]
