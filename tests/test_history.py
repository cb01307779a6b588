"""Test that incremental loads preserve history and corrections and process only the affected data."""

from pathlib import Path

import pytest

from tests.building import (
    timestamp_at,
    csv_line,
    get_file_mtimes,
    make_delivery,
    make_df,
    make_line_rows,
    report,
    values,
    write_daily_file,
)
from tests.measuring import compared_reports, rows_taken, table_traffic
from tests.stopping import stopped_at
from wakeline.operators.cleaning import clean, clean_with_originals
from wakeline.plans.archive import upsert_period
from wakeline.plans.cleaning import (
    clean_raw_folder,
    get_cleaned_table,
    load_files,
    write_cleaned,
)
from wakeline.plans.merging import merge_into
from wakeline.plans.records import RecordStore
from wakeline.plans.workflow import Layout, Workflow
from wakeline.schema import CSV_HEADER
from wakeline.sources.deliveries import LineTableSource
from wakeline.sources.tables import DELIVERY_SCHEMA, LINE_SCHEMA, RESENT_SCHEMA
from wakeline.storage.folders import Folder
from wakeline.storage.updates import MAX_BROADCAST_KEYS


def make_report_on_day(day, sog=10.0, **overrides):
    return report(base_date_time=timestamp_at(days=day - 1), sog=sog, **overrides)


class TableHarness:
    """Manage a raw folder and a cleaned table, reopening the table for every operation."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.layout = Layout(str(folder))
        self.raw = Path(self.layout.raw)

    @property
    def table(self):
        return get_cleaned_table(self.spark, self.layout.cleaned)

    def store(self, *rows):
        write_cleaned(
            clean_with_originals(make_df(self.spark, list(rows))), self.layout.cleaned
        )

    def clean(self, **files):
        for name, rows in files.items():
            write_daily_file(self.raw / f"{name}.csv", rows)
        clean_raw_folder(str(self.raw), self.table)

    def correct(self, *rows, **options):
        resent_rows = [
            {**row, "resend_id": resend_id, "batch_no": 1}
            for resend_id, row in enumerate(rows)
        ]
        merge_into(
            self.table, make_df(self.spark, resent_rows, RESENT_SCHEMA), **options
        )

    def speeds(self):
        return values(
            self.table.read().selectExpr("day(event_date) AS day", "sog"), "day", "sog"
        )


@pytest.fixture
def site(spark, tmp_path):
    return TableHarness(spark, tmp_path)


def test_corrections_survive_file_touch_file_revision_and_period_upsert(spark, site):
    site.clean(a=[make_report_on_day(1)], b=[make_report_on_day(2)])
    site.correct(
        make_report_on_day(1, 20.0), make_report_on_day(2, 30.0, mmsi="200000002")
    )
    mtimes_before = get_file_mtimes(site.layout.cleaned)
    (site.raw / "b.csv").touch()
    site.clean()
    assert get_file_mtimes(site.layout.cleaned) == mtimes_before
    site.clean(a=[], b=[make_report_on_day(2, 11.0)])
    upsert_period(site.table, make_df(spark, [make_report_on_day(1, 1.0)]))
    assert site.speeds() == [(1, 20), (2, 11), (2, 30)]


def test_archive_rows_survive_first_load_and_are_restored_when_revision_drops_key(site):
    site.store(
        make_report_on_day(1, 1.0), make_report_on_day(2, 2.0, vessel_name=" old ")
    )
    site.clean(a=[make_report_on_day(2), make_report_on_day(3)])
    assert site.speeds() == [(1, 1), (2, 10), (3, 10)]
    site.clean(a=[make_report_on_day(3)])
    assert site.speeds() == [(1, 1), (2, 2), (3, 10)]
    assert values(site.table.read(), "vessel_name") == [None, None, "OLD"]


def test_partitions_without_raw_files_are_retained_until_rebuild(site, tmp_path):
    site.clean(a=[make_report_on_day(1)])
    site.raw = tmp_path / "after retention"
    site.clean(b=[make_report_on_day(2)])
    assert site.speeds() == [(1, 10), (2, 10)]
    clean_raw_folder(str(site.raw), site.table, rebuild=True)
    site.clean()
    assert site.speeds() == [(2, 10)]
    clean_raw_folder(site.layout.raw, site.table)
    assert site.speeds() == [(1, 10), (2, 10)]


@pytest.mark.parametrize("call", [1, 2, 3])
def test_key_dropped_by_interrupted_revision_is_restored_from_another_file(site, call):
    site.clean(
        a=[make_report_on_day(1, 1.0), make_report_on_day(2), make_report_on_day(3)],
        b=[make_report_on_day(1, 2.0)],
    )
    mtimes_before = get_file_mtimes(f"{site.layout.cleaned}/event_date=2025-11-02")
    with stopped_at(Folder, "write_marker", call):
        site.clean(a=[make_report_on_day(2)])
    site.clean()
    assert site.speeds() == [(1, 2), (2, 10)]
    assert (
        get_file_mtimes(f"{site.layout.cleaned}/event_date=2025-11-02") == mtimes_before
    )


def test_revision_removes_rows_merged_just_before_crash(site):
    site.clean(a=[make_report_on_day(1)])
    with stopped_at(Folder, "write_marker", call=3):
        site.clean(b=[make_report_on_day(2)])
    site.clean(b=[make_report_on_day(3), make_report_on_day(4)])
    assert site.speeds() == [(1, 10), (3, 10), (4, 10)]


def test_workflow_ingests_each_redelivery_once(spark, site):
    lines = make_line_rows(
        {
            number: [
                csv_line(make_report_on_day(1, float(number))),
                csv_line(make_report_on_day(2)),
            ]
            for number in (1, 2, 3)
        }
    )
    source = LineTableSource(make_df(spark, lines, LINE_SCHEMA))
    for count in (2, 3, 3):
        mtimes_before = get_file_mtimes(site.layout.root)
        deliveries_df = make_df(
            spark,
            [make_delivery(number + 1, "a.csv") for number in range(count)],
            DELIVERY_SCHEMA,
        )
        Workflow(spark, site.layout, deliveries_df, source, take_revisions=True).run(
            ["land", "clean"]
        )
        assert site.speeds() == [(1, count), (2, 10)]
    assert get_file_mtimes(site.layout.root) == mtimes_before


def test_loads_access_only_affected_partitions(site):
    site.clean(
        a=[make_report_on_day(1), make_report_on_day(2)],
        b=[make_report_on_day(3)],
        c=[make_report_on_day(4)],
    )
    for files, expected_partitions in (
        ({}, set()),
        ({"d": [make_report_on_day(2, 1.0)]}, {"2025-11-02"}),
        ({"b": []}, {"2025-11-03"}),
    ):
        with table_traffic() as io_stats:
            site.clean(**files)
        assert io_stats.partitions == expected_partitions
    assert site.speeds() == [(1, 10), (2, 1), (4, 10)]


@pytest.mark.parametrize("max_broadcast_keys", [0, MAX_BROADCAST_KEYS])
def test_merge_writes_each_row_once_and_rewrites_only_files_with_updates(
    site, max_broadcast_keys
):
    site.store(
        *(
            make_report_on_day(day, mmsi=f"3000000{n:02d}")
            for day in (1, 2)
            for n in range(50)
        )
    )
    with table_traffic() as io_stats:
        site.correct(
            make_report_on_day(1, mmsi="300000007"),
            make_report_on_day(1),
            make_report_on_day(2),
            max_broadcast_keys=max_broadcast_keys,
        )
    assert io_stats.rows_written == 51 + 1
    assert [file_count for file_count, _ in site.table.usage().values()] == [1, 2]


def test_revision_compares_only_changed_keys(site):
    unchanged_rows = [make_report_on_day(1, mmsi=f"3000000{n:02d}") for n in range(50)]
    site.clean(a=[make_report_on_day(1, 1.0), *unchanged_rows])
    with compared_reports("wakeline.plans.cleaning") as comparisons:
        site.clean(
            a=[make_report_on_day(1, 2.0), *unchanged_rows],
            b=[make_report_on_day(1, 3.0, mmsi="200000002")],
        )
    assert comparisons == [(0, 1)]
    assert site.speeds() == [(1, 2), (1, 3)] + [(1, 10)] * 50


@pytest.mark.parametrize(("count", "scans"), [(10, 3), (30_000, 1)])
def test_load_skips_recount_and_scans_records_once_if_table_is_relatively_small(
    spark, site, count, scans
):
    site.store(
        make_report_on_day(1, 1.0),
        make_report_on_day(1, 2.0, mmsi="200000002"),
        report(base_date_time=None, sog=3.0),
    )
    edge_case_rows = [
        make_report_on_day(1, 5.0),
        make_report_on_day(1, 5.0),
        report(base_date_time=None, sog=6.0),
        make_report_on_day(1, mmsi=None),
        make_report_on_day(2, 200.0),
    ]
    write_daily_file(
        site.raw / "a.csv",
        edge_case_rows
        + [make_report_on_day(1, mmsi=f"3{n:08d}") for n in range(count)],
    )
    with rows_taken(spark, RecordStore, "read") as read_counter:
        load_files(str(site.raw), site.table)
    assert site.speeds() == [(None, 6), (1, 2), (1, 5)] + [(1, 10)] * count
    assert read_counter.rows == scans * (count + len(edge_case_rows))


def test_revision_scans_stored_rows_once_for_lookup_and_once_for_rewrite(spark, site):
    site.store(make_report_on_day(1, 1.0), report(base_date_time=None, sog=3.0))
    site.clean(
        a=[
            make_report_on_day(1, 2.0),
            make_report_on_day(1, mmsi="200000002"),
            report(base_date_time=None, sog=4.0),
        ]
    )
    write_daily_file(
        site.raw / "a.csv",
        [
            make_report_on_day(1, 5.0),
            make_report_on_day(1, 5.0),
            make_report_on_day(1, mmsi="200000002"),
            make_report_on_day(1, mmsi=None),
        ],
    )
    table = site.table
    with rows_taken(spark, table, "read_files") as read_counter:
        load_files(str(site.raw), table)
    assert site.speeds() == [(None, 3), (1, 5), (1, 10)]
    # The third scan computes the row counts for the load metadata.
    assert read_counter.rows == 3 * 3


def test_inserts_and_discarded_duplicates_do_not_rewrite_existing_files(spark, site):
    site.store(make_report_on_day(1))
    mtimes_before = get_file_mtimes(site.layout.cleaned)
    merge_into(
        site.table,
        make_df(
            spark,
            [make_report_on_day(1, 11.0), make_report_on_day(1, mmsi="200000002")],
        ),
    )
    assert mtimes_before.items() < get_file_mtimes(site.layout.cleaned).items()
    assert site.speeds() == [(1, 10), (1, 10)]


def test_replayed_correction_with_nan_and_null_values_modifies_no_files(site):
    site.store(make_report_on_day(1))
    correction = make_report_on_day(
        1, cog=float("nan"), heading=None, vessel_name=" lower case "
    )
    site.correct(correction)
    mtimes_before = get_file_mtimes(site.layout.cleaned)
    site.correct(correction)
    assert get_file_mtimes(site.layout.cleaned) == mtimes_before


def test_warns_about_file_with_swapped_columns(site, capsys):
    write_daily_file(site.raw / "usual.csv", [make_report_on_day(1)])
    (site.raw / "swapped.csv").write_text(
        CSV_HEADER.replace("longitude,latitude", "latitude,longitude")
    )
    site.clean()
    warnings = [
        line
        for line in capsys.readouterr().err.splitlines()
        if "unexpected header" in line
    ]
    assert len(warnings) == 1 and "swapped.csv" in warnings[0]


def test_write_cleaned_rejects_reports_with_missing_columns(spark, site):
    with pytest.raises(ValueError, match="lack cog, heading"):
        write_cleaned(
            clean(make_df(spark, [make_report_on_day(1)]), through="sog"),
            site.layout.cleaned,
        )
