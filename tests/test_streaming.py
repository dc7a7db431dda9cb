"""Tests that streaming results are independent of batch boundaries, restarts and replays. All data is synthetic."""

import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from driftwell.cli import main
from driftwell.operators.classifier import Classifier
from driftwell.queries import streams_sql
from driftwell.queries.inputs import readings
from driftwell.session import SHUFFLE_PARTITIONS
from driftwell.sources.sensor_files import watch_folder
from driftwell.sources.tables import load_table, stream_parquet
from driftwell.streaming import jobs, monitors
from driftwell.streaming.drift import DailyLabelDrift, daily_stability
from driftwell.streaming.feed import FEED_SCHEMA, DeduplicationJob, ScoringJob
from driftwell.streaming.retraining import RetrainingLoop
from driftwell.tracking.store import RunStore
from tests.helpers import (
    FAST_SETTINGS,
    SMALL_FOREST,
    assert_matches_sql,
    assert_rows,
    settings,
)
from tests.odd_tables import HEADER, START, as_arrow

UPLOAD_PROFILES = f"""
SELECT batch_id, {streams_sql.PROFILE_COLUMNS}, max(received_at) AS last_received_at FROM stream_readings GROUP BY 1
"""


class Feed:
    """File-based streaming source that tests write to incrementally to simulate the live feed."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.inbox.mkdir()

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        )

    def stream(self):
        return stream_parquet(
            self.spark, str(self.inbox), FEED_SCHEMA, files_per_batch=1
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
        commits_dir = self.output / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()

    def run_with_a_crash(self, data_dir, make_job):
        arrow_table = pq.read_table(f"{data_dir}/stream_readings.parquet")
        self.deliver(arrow_table[:150])
        self.deliver(arrow_table[150:300])
        make_job(self.stream(), str(self.output)).catch_up()
        self.forget_last_commit()
        self.deliver(arrow_table[:0])
        self.deliver(arrow_table[300:400])
        self.deliver(arrow_table[400:])
        return make_job(self.stream(), str(self.output)).catch_up()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_SPANS", (2, 4))
    with settings(spark, {SHUFFLE_PARTITIONS: 2}):
        yield Feed(spark, tmp_path)


@pytest.fixture(scope="module")
def model_path(spark, odd_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('saved')}/model"
    Classifier.train(readings(spark, odd_dir, "baseline"), SMALL_FOREST).save(
        spark, path
    )
    return path


def make_noise_readings(*offset_noise_pairs):
    rows = [
        [0, 0, START, 1, START + offset, None, None, None, noise, None]
        for offset, noise in offset_noise_pairs
    ]
    return as_arrow("stream_readings", rows)


@pytest.mark.parametrize(
    "make_job, sql",
    [
        (monitors.upload_monitor, UPLOAD_PROFILES),
        (monitors.fleet_monitor, streams_sql.STREAM_SLIDING_FLEET_MONITOR),
        (monitors.device_profiles, streams_sql.STREAM_DEVICE_PROFILE_UPSERT),
        (monitors.HourlyAlerts, streams_sql.STREAM_DEVICE_HOURLY_ALERTS),
        (monitors.AlertEpisodes, streams_sql.STREAM_NOISE_EPISODES),
        (DeduplicationJob, streams_sql.STREAM_DEDUPLICATE_READINGS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_recovers_from_crash(feed, odd_dir, make_job, sql):
    assert_matches_sql(feed.run_with_a_crash(odd_dir, make_job), sql, odd_dir)


@pytest.mark.parametrize(
    "make_job, sql",
    [
        (daily_stability, streams_sql.STREAM_DAILY_PSI),
        (DailyLabelDrift, streams_sql.STREAM_LABEL_DRIFT),
    ],
    ids=["stability", "labels"],
)
def test_job_with_baseline_recovers_from_crash(spark, feed, odd_dir, make_job, sql):
    baseline_df = readings(spark, odd_dir, "baseline")
    result_df = feed.run_with_a_crash(
        odd_dir,
        lambda stream_df, output_dir: make_job(stream_df, baseline_df, output_dir),
    )
    assert_matches_sql(result_df, sql, odd_dir)


def test_stream_scoring_is_exactly_once_and_matches_batch_scoring(
    spark, feed, odd_dir, model_path
):
    result_df = feed.run_with_a_crash(
        odd_dir,
        lambda stream_df, output_dir: ScoringJob(stream_df, model_path, output_dir),
    )
    expected_df = Classifier.load(spark, model_path).score(
        load_table(spark, odd_dir, "stream_readings")
    )
    assert_rows(result_df, expected_df.select(result_df.columns).collect())


def test_table_reads_compacted_spans_and_subsequent_batches(feed):
    job = monitors.upload_monitor(feed.stream(), str(feed.output))
    for batch_no in range(7):
        feed.deliver(make_noise_readings((timedelta(0), float(batch_no))))
    result_df = job.catch_up()
    assert_rows(result_df.select("n_rows", "avg_noise_level"), [(7, 3.0)])
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "0-3",
        "4-5",
        "epoch=6",
    }
    assert job.table.read().count() == 3


def test_micro_batch_write_is_atomic(spark, tmp_path):
    table = jobs.EpochTable(spark, str(tmp_path), spark.range(0).schema)
    table.write(spark.range(2), 0)
    with pytest.raises(Exception, match="broken on purpose"):
        table.write(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('broken on purpose')) AS id"
            ),
            1,
        )
    for df in (table.read(), spark.read.parquet(str(tmp_path))):
        assert_rows(df, [(0, 0), (1, 0)])


def test_deduplication_preserves_negative_zero_and_drops_late_duplicates(feed):
    for ids in ([1, 1], [1_000], [1, 2_000]):
        feed.deliver(
            as_arrow(
                "stream_readings",
                [[i, 0, START, 1, START, None, None, None, -0.0, None] for i in ids],
            )
        )
    result_df = (
        DeduplicationJob(feed.stream(), str(feed.output))
        .catch_up()
        .selectExpr("reading_id", "string(noise_level)")
    )
    assert_rows(result_df, [(1, "-0.0"), (1_000, "-0.0"), (2_000, "-0.0")])


def test_late_row_merges_two_alert_episodes(feed):
    gap = timedelta(minutes=10)
    job = monitors.AlertEpisodes(feed.stream(), str(feed.output))
    feed.deliver(
        make_noise_readings(
            (0 * gap, 5e3),
            (2 * gap, 6e3),
            (3 * gap + timedelta.resolution, 7e3),
            (gap, 4e3),
        )
    )
    assert job.catch_up().count() == 3
    feed.deliver(make_noise_readings((gap, 4_001.0)))
    assert_rows(
        job.catch_up().select("n_rows", "peak_noise_level"), [(3, 6e3), (1, 7e3)]
    )


def test_late_row_retracts_hourly_alert_unless_dropped_by_watermark(feed):
    no_watermark_job = monitors.HourlyAlerts(feed.stream(), f"{feed.output}/patient")
    watermark_job = monitors.HourlyAlerts(
        feed.stream().withWatermark("captured_at", "1 day"), f"{feed.output}/bounded"
    )
    feed.deliver(make_noise_readings((timedelta(0), 5e3), (timedelta(days=9), 1.0)))
    assert (no_watermark_job.catch_up().count(), watermark_job.catch_up().count()) == (
        1,
        1,
    )
    feed.deliver(make_noise_readings((timedelta(minutes=59), 3e3)))
    assert (no_watermark_job.catch_up().count(), watermark_job.catch_up().count()) == (
        0,
        1,
    )


def test_file_monitor_profiles_each_micro_batch(spark, feed):
    job = monitors.FileMonitor(
        watch_folder(spark, str(feed.inbox)), str(feed.output), per_file=False
    )
    for batch_no, files in enumerate(
        [[["3000"], ["5000"]], [["4000.01"]], [[]], [[""]], [["NaN", "10"]]]
    ):
        for file_no, noise_levels in enumerate(files):
            lines = [HEADER, *(f"1,2,3,{level},clear" for level in noise_levels)]
            (feed.inbox / f"{batch_no}-{file_no}.csv").write_text("\n".join(lines))
        result_df = job.catch_up()
    assert_rows(
        result_df.select("batch_id", "n_rows", "avg_noise_level", "alert"),
        [
            (0, 2, 4000.0, False),
            (1, 1, 4000.01, True),
            (3, 1, None, False),
            (4, 2, 10.0, False),
        ],
    )


def test_restart_loads_only_new_files(spark, feed):
    for file_no in (1, 2):
        (feed.inbox / f"{file_no}.csv").write_text(f"{HEADER}\n{file_no},2,3,4,clear\n")
        assert (
            main(
                [
                    "load",
                    "--inbox",
                    str(feed.inbox),
                    "--output",
                    str(feed.output),
                    "--once",
                ]
            )
            == 0
        )
        feed.forget_last_commit()
    assert_rows(
        spark.read.parquet(f"{feed.output}/result").select("mean_intensity"),
        [(1.0,), (2.0,)],
    )


def test_file_monitor_runs_until_stopped_and_resumes_from_cli(
    spark, feed, tmp_path, caplog
):
    job = monitors.FileMonitor(watch_folder(spark, str(feed.inbox)), str(feed.output))
    query = job.start(processingTime="100 milliseconds")
    try:
        time.sleep(0.5)
        (tmp_path / "first.csv").write_text(f"{HEADER}\n1,2,3,4,clear\n")
        (tmp_path / "first.csv").rename(feed.inbox / "first.csv")
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()
    (feed.inbox / "second.csv").write_text(f"{HEADER}\n1,2,3,9000,noisy\n")
    with caplog.at_level("INFO", "driftwell"):
        assert (
            main(
                [
                    "watch",
                    "--inbox",
                    str(feed.inbox),
                    "--output",
                    str(feed.output),
                    "--once",
                ]
            )
            == 0
        )
    assert "second.csv" in caplog.text and "Batch 1 raised 1 alert" in caplog.text
    assert job.result().count() == 2


def test_persistent_drift_triggers_retraining_once(spark, feed, odd_dir, model_path):
    clean_df = readings(spark, odd_dir, "clean").selectExpr(
        "*", "0L AS batch_id", "captured_at AS received_at"
    )
    drifted_df = clean_df.withColumns(
        {name: clean_df[name] * 2.5 for name in FAST_SETTINGS.features}
    )
    store = RunStore(spark, f"{feed.output}/records")

    def make_loop():
        baseline_df = readings(spark, odd_dir, "baseline")
        return RetrainingLoop(
            feed.stream(),
            baseline_df,
            model_path,
            store,
            str(feed.output),
            150,
            FAST_SETTINGS,
        )

    # The first crash replays the micro-batch that triggers retraining; the second replays one that does not.
    for batch_dfs in (
        [
            clean_df,
            drifted_df.filter("reading_id <= 100"),
            drifted_df.filter("reading_id > 100"),
        ],
        [drifted_df],
    ):
        for batch_df in batch_dfs:
            batch_df.coalesce(1).write.mode("append").parquet(str(feed.inbox))
        make_loop().catch_up()
        feed.forget_last_commit()
    decisions_df = make_loop().catch_up()
    assert_rows(
        decisions_df.select(
            "batch_no",
            "n_rows",
            "served_version",
            "window_rows",
            "retrain",
            "next_version",
        ),
        [
            (0, 205, None, 205, False, None),
            (1, 100, None, 100, None, None),
            (2, 105, None, 205, True, 1),
            (3, 205, 1, 205, False, 1),
        ],
    )
    accuracy_by_batch = dict(decisions_df.select("batch_no", "accuracy").collect())
    assert accuracy_by_batch[3] > max(accuracy_by_batch[1], accuracy_by_batch[2])
    assert_rows(
        make_loop().predictions.read().groupBy("model_version").count(),
        [(None, 410), (1, 205)],
    )
    assert (
        store.versions().count(),
        store.runs().count(),
        store.metrics().count(),
    ) == (1, 4, 3 * 22 + 2)
