"""Tests for the inputs a resumed monitor passes to the detection stage. All data is synthetic."""

import pytest

from driftwell.plans import monitor
from driftwell.plans.workspace import Workspace
from driftwell.schema import READING_COLUMNS
from driftwell.session import create_local_dataframe
from driftwell.sources.csv_tables import write_csv, write_readings
from tests.helpers import READINGS_SCHEMA, assert_rows, get_executed_plan


@pytest.mark.parametrize("write", [write_csv, write_readings])
def test_clean_split_is_parsed_once_and_preserves_all_rows(
    spark, tmp_path, monkeypatch, write
):
    workspace = Workspace(str(tmp_path))
    rows = [
        (i, 1.0 + i % 4, 2.0, 3.0, 4.0 if i % 5 else None, "blur" if i % 7 else None)
        for i in range(20)
    ]
    for path in (workspace.baseline_csv, workspace.clean_csv):
        write(create_local_dataframe(spark, rows, READINGS_SCHEMA), path)
    monkeypatch.setattr(
        monitor, "run_detection_stage", lambda store, baseline, clean, *_: clean
    )
    clean = monitor.run_monitor(spark, workspace, skip_augmentation=True).outcome
    assert "FileScan" not in get_executed_plan(clean)
    assert_rows(clean.select(*READING_COLUMNS), [row[1:] for row in rows])
