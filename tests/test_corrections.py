"""Test that correction batches match sequential merges and avoid reprocessing unaffected rows."""

import pytest

from tests.building import NAN, timestamp_at, get_file_mtimes, make_df, report, values
from tests.comparing import assert_same_rows
from tests.measuring import RowCounter, rows_taken, table_traffic
from tests.stopping import stopped_at
from wakeline.operators.changes import merge_reports
from wakeline.operators.cleaning import clean
from wakeline.plans import corrections
from wakeline.plans.cleaning import get_cleaned_table, write_cleaned
from wakeline.plans.corrections import apply_correction_batches
from wakeline.sources.tables import RESENT_SCHEMA
from wakeline.storage.series import UpdateSeries
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import KeyFilter

STORED_ROW_COUNT = 500


def of_vessel(number, **changes):
    return report(mmsi=f"3{number:08d}", **changes)


def resent(spark, *rows):
    """Build a DataFrame of resent reports from (batch_no, resend_id, report) tuples."""
    records = [
        {**row, "batch_no": batch_no, "resend_id": resend_id}
        for batch_no, resend_id, row in rows
    ]
    return make_df(spark, records, RESENT_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        *map(of_vessel, range(STORED_ROW_COUNT)),
        *(of_vessel(n, base_date_time=None) for n in range(3)),
    ]
    return write_cleaned(clean(make_df(spark, rows)), str(tmp_path / "a table [1]"))


def test_unaffected_rows_are_read_and_rewritten_only_by_first_batch(spark, table):
    batches_df = resent(spark, *((n, n, of_vessel(n, sog=20.0)) for n in range(3)))
    incoming_counter = RowCounter(spark)
    with table_traffic() as io_stats, rows_taken(
        spark, UpdateSeries, "read_files"
    ) as stored_counter:
        apply_correction_batches(table, incoming_counter.watch(batches_df))
    assert STORED_ROW_COUNT <= io_stats.rows_written < STORED_ROW_COUNT + 20
    assert 2 * STORED_ROW_COUNT <= stored_counter.rows < 2 * STORED_ROW_COUNT + 40
    assert incoming_counter.rows == (1 + 3) * 3
    assert values(table.read().groupBy("action").count(), "count") == [
        3,
        STORED_ROW_COUNT,
    ]


@pytest.mark.parametrize(
    "stop", [(PartitionedTable, "_finish", 1), (corrections, "merge_into", 3)]
)
def test_edge_case_batches_match_single_merge_after_crash_and_are_idempotent(
    spark, table, stop
):
    batches_df = resent(
        spark,
        (1, 9, of_vessel(1, sog=1.0)),
        (1, 2, of_vessel(900, cog=NAN)),
        (1, 3, of_vessel(0, base_date_time=None)),
        (2, 4, of_vessel(1, sog=2.0)),
        *[(2, 5, of_vessel(1, base_date_time=None, vessel_name=" lower "))] * 2,
        (2, 6, of_vessel(900, sog=None)),
        (3, 7, report(mmsi=None)),
        (4, 8, of_vessel(2, base_date_time=timestamp_at(days=1))),
        (4, 10, of_vessel(3, sog=3.0)),
    )
    expected = merge_reports(table.read(), batches_df).collect()
    with stopped_at(*stop):
        apply_correction_batches(table, batches_df)
    assert table.read().count() == STORED_ROW_COUNT + 3 + 1

    apply_correction_batches(get_cleaned_table(spark, table.path), batches_df)
    assert_same_rows(table.read().collect(), expected)
    mtimes_before = get_file_mtimes(table.path)
    apply_correction_batches(table, batches_df)
    assert get_file_mtimes(table.path) == mtimes_before


def test_empty_invalid_and_unnumbered_batches_modify_no_files(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    for rows in ([], [(1, 1, of_vessel(1, latitude=91.0))], [(None, 1, of_vessel(1))]):
        apply_correction_batches(table, resent(spark, *rows))
    assert get_file_mtimes(table.path) == mtimes_before


@pytest.mark.parametrize("max_broadcast", [2, 100])
def test_key_filter_mark_preserves_rows_and_matches_pick(spark, max_broadcast):
    df = spark.range(300).selectExpr("id", "nullif(id % 100, 0) AS key")
    key_filter = KeyFilter(df.filter("id % 100 < 10"), ["key"], 30, max_broadcast)
    flagged_df = key_filter.mark(df, "is_picked")
    assert values(flagged_df, "id") == list(range(300))
    assert values(flagged_df.filter("is_picked"), "id") == values(
        key_filter.pick(df), "id"
    )
