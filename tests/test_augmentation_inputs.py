"""Tests for the inputs to the augmentation experiment, using synthetic tables."""

import pytest

from driftwell.plans import experiments
from driftwell.queries import models
from tests.helpers import get_executed_plan
from tests.test_stored_inputs import StepReached


def test_normalized_labels_are_materialized_before_split(spark, odd_dir, monkeypatch):
    def capture_split_plan(df, *_, **__):
        raise StepReached(get_executed_plan(df))

    monkeypatch.setattr(experiments, "stratified_split", capture_split_plan)
    with pytest.raises(StepReached) as exc_info:
        models.augmentation_benefit(spark, odd_dir)
    assert "lower(" not in str(exc_info.value) and "FileScan" not in str(exc_info.value)
