"""Test batch job outputs, incremental partition rewrites and crash recovery."""

import random
from datetime import date
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_reports
from tests.building import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    report,
    values,
    write_daily_file,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_at
from wakeline.operators.cleaning import clean
from wakeline.plans.archive import upsert_period
from wakeline.plans.cleaning import (
    IncompleteTableError,
    clean_raw_folder,
    get_cleaned_table,
    build_cleaning_summary,
    write_cleaned,
)
from wakeline.plans.compaction import compact
from wakeline.plans.corrections import (
    get_daily_report_table,
    refresh_daily_report,
    write_daily_report,
)
from wakeline.plans.merging import merge_into
from wakeline.plans.publishing import publish_tables
from wakeline.plans.reports import (
    REPORTS,
    build_reports,
    export_reports,
    read_export,
    read_report,
)
from wakeline.plans.totals import refresh_reports
from wakeline.plans.workflow import Layout, Workflow
from wakeline.queries.maintenance import MERGED_REPORTS_SQL
from wakeline.schema import REPORT_COLUMNS
from wakeline.sources.tables import RESENT_SCHEMA, position_reports, resent_reports
from wakeline.storage.folders import Folder
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import MAX_BROADCAST_KEYS


@pytest.fixture
def layout(tmp_path):
    return Layout(str(tmp_path / "run"))


@pytest.fixture
def three_days(spark, layout):
    """Create a cleaned table with one report at ten knots on each of 1, 2 and 3 November."""
    rows = [report(base_date_time=timestamp_at(days=day)) for day in range(3)]
    return write_cleaned(clean(make_df(spark, rows)), layout.cleaned)


def get_rewritten_days(table, mtimes_before):
    """Return the days of November whose partition files differ from the `mtimes_before` snapshot."""
    changed_files = set(get_file_mtimes(table.path).items()) ^ set(
        mtimes_before.items()
    )
    return sorted({int(name.partition("/")[0][-2:]) for name, _ in changed_files})


def make_correction_df(spark, **overrides):
    return make_df(spark, [report(resend_id=1, batch_no=1, **overrides)], RESENT_SCHEMA)


def test_incremental_cleaning_matches_full_load(spark, tmp_path):
    rows = generate_edge_case_reports(random.Random(8), 600)
    incremental_table, full_table = (
        get_cleaned_table(spark, str(tmp_path / name))
        for name in ("stepwise", "at once")
    )
    for n, name in enumerate("cab"):
        write_daily_file(tmp_path / "raw" / f"{name}.csv", rows[n::3])
        clean_raw_folder(str(tmp_path / "raw"), incremental_table)
    clean_raw_folder(str(tmp_path / "raw"), full_table)
    assert_same_rows(
        *(
            table.read().drop("as_received").collect()
            for table in (incremental_table, full_table)
        )
    )
    assert_same_rows(
        build_cleaning_summary(incremental_table).collect(),
        build_cleaning_summary(full_table).collect(),
    )


def test_new_and_changed_files_rewrite_only_affected_partitions(spark, layout):
    raw_dir = Path(layout.raw)
    table = get_cleaned_table(spark, layout.cleaned)
    write_daily_file(
        raw_dir / "a.csv",
        [report(), report(base_date_time=timestamp_at(days=1)), report(sog=-1.0)],
    )
    clean_raw_folder(layout.raw, table)
    mtimes_before = get_file_mtimes(table.path)
    clean_raw_folder(layout.raw, table)
    assert get_rewritten_days(table, mtimes_before) == []

    write_daily_file(
        raw_dir / "b.csv", [report(base_date_time=timestamp_at(days=1), sog=5.0)]
    )
    write_daily_file(raw_dir / "c.csv", [])
    clean_raw_folder(layout.raw, table)
    assert get_rewritten_days(table, mtimes_before) == [2]
    assert values(
        build_cleaning_summary(table),
        "source_file",
        "rows_before",
        "rows_after",
        "removed_pct",
    ) == [
        (None, 4, 2, 50.0),
        ("a.csv", 3, 1, 66.67),
        ("b.csv", 1, 1, 0.0),
        ("c.csv", 0, 0, None),
    ]

    write_daily_file(raw_dir / "b.csv", [])
    clean_raw_folder(layout.raw, table)
    assert values(table.read(), "sog") == [10.0, 10.0]
    assert get_rewritten_days(table, mtimes_before) == [2]


@pytest.mark.parametrize("call", [1, 2, 3])
def test_reporting_fails_until_interrupted_cleaning_completes(spark, layout, call):
    write_daily_file(
        Path(layout.raw) / "a.csv", [report(), report(), report(mmsi="200000002")]
    )
    workflow = Workflow(spark, layout, reports=("daily_traffic",))
    with stopped_at(Folder, "write_marker", call):
        workflow.run(["clean", "report"])
    with pytest.raises(IncompleteTableError):
        workflow.report()
    workflow.run(["report", "clean"])
    assert read_report(spark, layout.analytics, "daily_traffic").collect() == [
        ("2025-11-01", 2, 2, 10.0)
    ]


def test_file_merged_just_before_crash_is_not_double_counted(spark, layout):
    table = get_cleaned_table(spark, layout.cleaned)
    write_daily_file(Path(layout.raw) / "a.csv", [report()])
    clean_raw_folder(layout.raw, table)
    write_daily_file(Path(layout.raw) / "b.csv", [report(mmsi="200000002")])
    with stopped_at(Folder, "write_marker", call=3):
        clean_raw_folder(layout.raw, table)
    clean_raw_folder(layout.raw, table)
    assert values(build_cleaning_summary(table), "rows_before", "rows_after") == [
        (1, 1),
        (1, 1),
        (2, 2),
    ]


def test_failed_stage_aborts_workflow(spark, layout):
    with pytest.raises(FileNotFoundError):
        Workflow(spark, layout).run()
    assert get_file_mtimes(layout.root) == {}


@pytest.mark.parametrize("max_broadcast_keys", [0, MAX_BROADCAST_KEYS])
def test_correction_merge_is_order_independent_and_idempotent(
    spark, layout, awkward_dir, max_broadcast_keys
):
    table = write_cleaned(clean(position_reports(spark, awkward_dir)), layout.cleaned)
    for batch_no in (5, 1, 5):
        batch_df = resent_reports(spark, awkward_dir).filter(f"batch_no = {batch_no}")
        merge_into(table, batch_df, max_broadcast_keys=max_broadcast_keys)
    merged_df = (
        table.read()
        .fillna({"action": "kept"})
        .select(*REPORT_COLUMNS, "resend_id", "action")
    )
    assert_matches_sql(merged_df, MERGED_REPORTS_SQL, awkward_dir)


def test_correction_leaves_other_partitions_untouched_after_crash_and_retry(
    spark, three_days
):
    mtimes_before = get_file_mtimes(three_days.path)
    correction_df = make_correction_df(spark, sog=20.0)
    with stopped_at(Folder, "move", call=2):
        merge_into(three_days, correction_df)
    merge_into(three_days, correction_df)
    assert values(three_days.read(), "sog", "action") == [
        (10, None),
        (10, None),
        (20, "updated"),
    ]
    assert get_rewritten_days(three_days, mtimes_before) == [1]


def test_upsert_period_is_idempotent(spark, three_days):
    mtimes_before = get_file_mtimes(three_days.path)
    period_df = make_df(
        spark,
        [report(base_date_time=timestamp_at(days=day), sog=20.0) for day in (2, 3)],
    )
    for _ in range(2):
        upsert_period(three_days, period_df)
        assert values(three_days.read().filter("sog = 20"), "action") == [
            "inserted",
            "updated",
        ]
        assert (
            three_days.read().count(),
            get_rewritten_days(three_days, mtimes_before),
        ) == (4, [3, 4])


def test_refresh_recomputes_only_affected_days_before_or_after_merge(
    spark, tmp_path, three_days
):
    daily_table = get_daily_report_table(spark, str(tmp_path / "daily"))
    write_daily_report(daily_table, three_days.read())
    mtimes_before = get_file_mtimes(daily_table.path)
    correction_df = make_correction_df(
        spark, mmsi="200000002", base_date_time=timestamp_at(days=1), sog=20.0
    )
    for _ in range(2):
        refresh_daily_report(daily_table, three_days, correction_df)
        assert values(
            daily_table.read(),
            "refreshed",
            "records_before",
            "total_records",
            "avg_speed_knots",
        ) == [
            (False, 1, 1, 10.0),
            (False, 1, 1, 10.0),
            (True, 1, 2, 15.0),
        ]
        merge_into(three_days, correction_df)
    assert get_rewritten_days(daily_table, mtimes_before) == [2]


def test_report_refresh_matches_full_rebuild_and_rewrites_only_changed_partitions(
    spark, layout, three_days
):
    def refresh_and_compare():
        refresh_reports(three_days, layout.totals, layout.analytics)
        for name, spec in REPORTS.items():
            rebuilt_df = spec.build(three_days.read(), True)
            assert_same_rows(
                read_report(spark, layout.analytics, name).collect(),
                rebuilt_df.collect(),
            )

    refresh_and_compare()
    cells_folder = Folder(spark, f"{layout.totals}/cells")
    mtimes_before = get_file_mtimes(cells_folder.path)
    merge_into(
        three_days,
        make_correction_df(spark, base_date_time=timestamp_at(days=1), latitude=-5.0),
    )
    with stopped_at(PartitionedTable, "replace", call=2):
        refresh_and_compare()
    refresh_and_compare()
    assert get_rewritten_days(cells_folder, mtimes_before) == [2]

    write_cleaned(clean(make_df(spark, [report(sog=None)])), layout.cleaned)
    refresh_and_compare()


def test_compaction_merges_small_files_and_recovers_from_crash(spark, three_days):
    for n in range(3):
        three_days.append(clean(make_df(spark, [report(mmsi=f"30000000{n}")])))
    expected_rows = three_days.read().collect()
    mtimes_before = get_file_mtimes(three_days.path)
    with stopped_at(Folder, "move", call=2):
        compact(three_days)
    assert_same_rows(three_days.read().collect(), expected_rows)
    assert values(compact(three_days), "row_count", "files_after") == [
        (1, 1),
        (1, 1),
        (4, 1),
    ]
    assert_same_rows(three_days.read().collect(), expected_rows)
    assert get_rewritten_days(three_days, mtimes_before) == [1]


def test_large_partition_is_compacted_into_multiple_files(spark, layout):
    table = get_cleaned_table(spark, layout.cleaned)
    df = clean(
        make_df(
            spark, [report(base_date_time=timestamp_at(seconds=n)) for n in range(600)]
        )
    )
    df.repartition(6).write.partitionBy("event_date").parquet(table.path)
    _, partition_bytes = table.usage()[date(2025, 11, 1)]
    summary_df = compact(table, target_file_bytes=partition_bytes // 3 + 1)
    assert values(summary_df, "row_count", "files_before", "files_after") == [
        (600, 6, 3)
    ]


def test_rerun_overwrites_reports_exports_and_sql_tables(spark, layout, three_days):
    for expected_count in (3, 4):
        build_reports(three_days, layout.analytics)
        export_reports(spark, layout.analytics, layout.export)
        publish_tables(three_days, layout.analytics, "rerun", layout.warehouse)
        assert (
            spark.sql("SELECT count(*) FROM rerun.cleaned_reports").first()[0]
            == expected_count
        )
        for name, spec in REPORTS.items():
            assert (
                sum(values(read_export(spark, layout.export, name), spec.record_count))
                == expected_count
            )
            assert (
                sum(values(spark.table(f"rerun.{name}"), spec.record_count))
                == expected_count
            )
            file_counts = [
                len(get_file_mtimes(f"{folder}/{name}"))
                for folder in (layout.analytics, layout.export)
            ]
            assert file_counts == [1, 1] or not spec.single_file
        merge_into(
            three_days, make_correction_df(spark, base_date_time=timestamp_at(days=9))
        )
