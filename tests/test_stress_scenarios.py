"""Tests for stress test scenario generation. All tables are synthetic."""

from functools import partial
from threading import Barrier

from driftwell.operators import perturb
from driftwell.operators.classifier import Classifier
from driftwell.plans.experiments import stress_test_model
from driftwell.queries.inputs import readings
from tests.helpers import SMALL_FOREST


def test_scenarios_are_generated_concurrently_and_labeled_correctly(
    spark, odd_dir, monkeypatch
):
    row_counts = {
        "shift_covariates": 1,
        "shift_class_mix": 2,
        "inject_outliers": 3,
        "perturb_table": 4,
    }
    start_barrier = Barrier(len(row_counts), timeout=20)

    def fake_perturb(n_rows, df, *_, **__):
        start_barrier.wait()
        return df.limit(n_rows)

    for name, n_rows in row_counts.items():
        monkeypatch.setattr(perturb, name, partial(fake_perturb, n_rows))
    clean_df = readings(spark, odd_dir, "clean")
    scenario_counts = (
        stress_test_model(Classifier.train(clean_df, SMALL_FOREST), clean_df)
        .select("scenario", "n_rows")
        .collect()
    )
    assert dict(scenario_counts) == {
        "none": clean_df.count(),
        "covariates": 1,
        "class_mix": 2,
        "outliers": 3,
        "all": 4,
    }
