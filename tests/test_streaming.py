"""Check that streaming jobs match their batch equivalents regardless of arrival order or restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, session_window, window

from tests.awkward_tables import generate_edge_case_reports
from tests.building import (
    make_arrow_table,
    timestamp_at,
    get_file_mtimes,
    make_df,
    report,
    values,
    write_daily_file,
)
from tests.comparing import assert_same_rows
from tests.measuring import RowCounter, table_traffic
from tests.stopping import stopped_at
from wakeline.clustering.model import DEFAULT_MODEL
from wakeline.functions.rules import is_valid
from wakeline.operators.cleaning import (
    clean,
    fixes,
    select_movements,
    select_timestamped_reports,
)
from wakeline.operators.maps import geographic_traffic
from wakeline.sources.raw_files import stream_raw_reports
from wakeline.sources.tables import stream_reports
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import MAX_SMALL_FILES
from wakeline.streaming.cleaning import LiveCleanedTable
from wakeline.streaming.ingest import RawIngest
from wakeline.streaming.positions import LivePositions
from wakeline.streaming.scoring import LiveClusterLabels
from wakeline.streaming.sessions import LiveSessions
from wakeline.streaming.traffic_map import LiveTrafficMap
from wakeline.streaming.windows import LiveTrafficWindows


def plain_windows(reports):
    windows = select_timestamped_reports(reports).groupBy(
        window("event_ts", "1 hour", "15 minutes")
    )
    return windows.agg(
        count_distinct("mmsi", "event_ts").alias("fix_count"),
        count_distinct("mmsi").alias("unique_vessels"),
        F.max("sog").alias("max_speed_knots"),
    ).selectExpr("*", "window.start AS window_start", "window.end AS window_end")


def plain_sessions(reports):
    sessions = fixes(reports).groupBy(
        "mmsi", session_window("event_ts", "1799.5 seconds")
    )
    return sessions.agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("fix_count"),
    )


def plain_positions(reports):
    vessel_window = Window.partitionBy("mmsi")
    ts_bounds = {
        "first_ts": F.min("event_ts").over(vessel_window),
        "last_ts": F.max("event_ts").over(vessel_window),
    }
    return (
        fixes(reports, through="status")
        .withColumns(ts_bounds)
        .filter("event_ts = last_ts")
    )


BATCH_EQUIVALENTS = {
    LiveCleanedTable: clean,
    LiveTrafficWindows: plain_windows,
    LiveTrafficMap: lambda reports: geographic_traffic(clean(reports), exact=True),
    LivePositions: plain_positions,
    LiveSessions: plain_sessions,
    LiveClusterLabels: lambda reports: DEFAULT_MODEL.label(
        select_movements(reports.filter(is_valid()))
    ),
}


class StreamHarness:
    """Write batches to a file source folder and process them with a new job instance on each run."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.rows = []
        self.new_job = lambda: job(spark, str(folder / "job"))
        (folder / "feed").mkdir()

    def send(self, rows):
        self.rows += rows
        pq.write_table(
            make_arrow_table(rows), self.folder / "feed" / f"{len(self.rows)}.parquet"
        )

    def run(self):
        self.new_job().catch_up(stream_reports(self.spark, str(self.folder / "feed")))
        return self.new_job().result()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
        last_commit = max(
            (self.folder / "job" / "checkpoint" / "commits").glob("[0-9]*")
        )
        for file in last_commit.parent.glob(f"*{last_commit.name.partition('.')[0]}*"):
            file.unlink()


def assert_stream_matches_batch(harness, job):
    result_df = harness.run()
    expected_df = BATCH_EQUIVALENTS[job](make_df(harness.spark, harness.rows)).select(
        *result_df.columns
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


@pytest.mark.parametrize(("max_broadcast_keys", "scans"), [(100, 2), (3, 3)])
def test_cleaning_job_scans_batch_only_once_for_keys(
    spark, tmp_path, max_broadcast_keys, scans
):
    job = LiveCleanedTable(spark, str(tmp_path))
    counter = RowCounter(spark)
    job.max_broadcast_keys = max_broadcast_keys
    first_batch = [report(), report(base_date_time=None), report(base_date_time="")]
    second_batch = [
        report(sog=1.0),
        report(sog=1.0),
        report(base_date_time=None, sog=None),
        report(mmsi=None),
    ]
    second_batch += [
        report(base_date_time="", sog=20.0),
        report(base_date_time=timestamp_at(days=1)),
    ]
    for rows in ([], first_batch):
        job.merge(job.prepare(make_df(spark, rows)), 0)
    job.merge(counter.watch(job.prepare(make_df(spark, second_batch))), 1)
    assert counter.rows == scans * (len(second_batch) - 1)
    expected_df = clean(make_df(spark, first_batch + second_batch)).select(
        *job.result().columns
    )
    assert_same_rows(job.result().collect(), expected_df.collect())


@pytest.mark.parametrize("job", BATCH_EQUIVALENTS)
def test_result_is_correct_after_each_batch_and_after_replay(spark, tmp_path, job):
    rows = generate_edge_case_reports(random.Random(9), 600)
    harness = StreamHarness(spark, tmp_path, job)
    for batch in ([report(mmsi=None)], rows[::2], rows[1::2] + rows[:40]):
        harness.send(batch)
        assert_stream_matches_batch(harness, job)
    harness.forget_last_commit()
    assert_stream_matches_batch(harness, job)


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (LiveTrafficWindows, "rewrite"),
        (LiveTrafficWindows, "append"),
        (LiveTrafficMap, "rewrite"),
        (LiveTrafficMap, "append"),
        (LivePositions, "rewrite"),
        (LiveSessions, "append"),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(spark, tmp_path, job, step):
    rows = generate_edge_case_reports(random.Random(10), 400)
    harness = StreamHarness(spark, tmp_path, job)
    harness.send(rows[::2])
    harness.run()
    harness.send(rows[1::2])
    with stopped_at(PartitionedTable, step):
        harness.run()
    assert_stream_matches_batch(harness, job)


def test_superseding_duplicate_removes_report_from_previous_cell(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LiveTrafficMap)
    for latitude in (40.0, -40.0):
        harness.send([report(latitude=latitude)])
        assert values(harness.run(), "latitude_zone", "total_records") == [
            (latitude, 1)
        ]


def test_late_report_merges_two_multi_day_sessions(spark, tmp_path):
    rows = [report(base_date_time=timestamp_at(minutes=29 * n)) for n in range(400)]
    harness = StreamHarness(spark, tmp_path, LiveSessions)
    harness.send(rows[:150] + rows[151:])
    assert values(harness.run(), "fix_count") == [150, 249]
    harness.send(rows[150:152])
    assert values(harness.run(), "fix_count") == [400]


def test_each_daily_file_is_ingested_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    job = RawIngest(spark, str(tmp_path / "job"))
    for names in (["a.csv", "b [1].CSV", "notes.txt"], ["c.csv", "folder.csv/d.csv"]):
        for name in names:
            write_daily_file(raw_dir / name, [report(), report()])
        job.catch_up(stream_raw_reports(spark, str(raw_dir)))
    ingested_files = values(job.account(), "file_name", "record_count")
    assert ingested_files == [("a.csv", 2), ("b [1].CSV", 2), ("c.csv", 2)]

    mtimes_before = get_file_mtimes(tmp_path / "job" / "table")
    write_daily_file(raw_dir / "a.csv", [report()] * 5)
    job.catch_up(stream_raw_reports(spark, str(raw_dir)))
    assert get_file_mtimes(tmp_path / "job" / "table") == mtimes_before


@pytest.mark.parametrize("job", [LiveCleanedTable, LiveTrafficMap, LiveSessions])
def test_result_is_correct_when_batch_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch, settings, job
):
    monkeypatch.setattr(job, "max_broadcast_keys", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = generate_edge_case_reports(random.Random(11), 400)
    harness = StreamHarness(spark, tmp_path, job)
    for batch in (rows[::2], rows[1::2] + rows[:40]):
        harness.send(batch)
        assert_stream_matches_batch(harness, job)


@pytest.mark.parametrize(
    "job", [LiveCleanedTable, LiveTrafficWindows, LiveTrafficMap, LiveSessions]
)
def test_rows_read_for_small_batch_do_not_grow_with_history(
    spark, tmp_path_factory, job
):
    def count_rows_read(days):
        harness = StreamHarness(spark, tmp_path_factory.mktemp("history"), job)
        harness.send(
            [report(base_date_time=timestamp_at(days=day)) for day in range(days)]
        )
        harness.run()
        harness.send(
            [
                report(base_date_time=timestamp_at(days=2, minutes=1)),
                report(base_date_time="2000-01-01 00:00:00"),
            ]
        )
        with table_traffic() as io_metrics:
            harness.new_job().catch_up(
                stream_reports(spark, str(harness.folder / "feed"))
            )
        return io_metrics.rows_read

    assert 0 < count_rows_read(days=60) == count_rows_read(days=6)


@pytest.mark.parametrize("job", [LiveTrafficWindows, LiveTrafficMap, LiveSessions])
def test_log_with_many_small_files_is_compacted(spark, tmp_path, job):
    harness = StreamHarness(spark, tmp_path, job)
    harness.send([report(mmsi=f"2000000{n:02d}") for n in range(40)])
    harness.run()
    log_table = harness.new_job().log
    log_table.rewrite(
        log_table.partitions(),
        lambda df: df.repartition(MAX_SMALL_FILES),
        rebalance=False,
    )
    harness.send([report(base_date_time=timestamp_at(minutes=1))])
    assert_stream_matches_batch(harness, job)
    assert len(log_table.files()) == 1


def test_traffic_map_appends_totals_and_compacts_them_past_file_limit(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LiveTrafficMap)
    harness.send([report(mmsi=f"2000000{n:02d}") for n in range(40)])
    harness.run()
    totals_table = harness.new_job().totals
    totals_table.rewrite(
        totals_table.partitions(),
        lambda df: df.repartition(MAX_SMALL_FILES - 1),
        rebalance=False,
    )
    harness.send([report(mmsi="200000007", base_date_time=timestamp_at(minutes=1))])
    with table_traffic() as io_metrics:
        harness.run()
    assert (
        io_metrics.rows_written == 3
    ), "one row each for the log, the totals and the map"
    harness.send([report(mmsi="200000007", base_date_time=timestamp_at(minutes=2))])
    assert_stream_matches_batch(harness, LiveTrafficMap)
    assert (len(totals_table.files()), totals_table.read().count()) == (1, 40)


def test_position_state_partitions_and_buckets_are_configurable(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(LivePositions, state_partitions=3, vessel_buckets=2)
    )
    harness.send([report(mmsi=f"2000000{n:02d}") for n in range(20)])
    assert harness.run().count() == 20
    assert len(list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*"))) == 3
    assert harness.new_job().table.partitions() == [0, 1]
