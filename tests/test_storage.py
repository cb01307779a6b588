"""Tests for partitioned tables, CSV exports, catalog tables and scratch space."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.building import get_file_mtimes, make_df, values
from tests.stopping import stopped_at
from wakeline.storage.catalog import create_database, register_table
from wakeline.storage.csv_export import read_csv, read_header, write_csv
from wakeline.storage.folders import Folder
from wakeline.storage.scratch import materialize, create_scratch_dir
from wakeline.storage.tables import REPLACED_DIR, PartitionedTable
from wakeline.storage.updates import (
    MAX_SMALL_FILES,
    KeyFilter,
    compact_small_files,
    replace_rows,
    update_rows,
)

FIRST = date(2025, 11, 1)
SECOND = date(2025, 11, 2)


@pytest.fixture
def table(spark, tmp_path):
    df = spark.sql(
        f"VALUES (1, DATE '{FIRST}'), (2, DATE '{SECOND}'), (3, NULL) AS t(n, event_date)"
    )
    return PartitionedTable.create(df, str(tmp_path / "a table [1]"))


def tenfold(rows):
    return rows.selectExpr("10 * n AS n", "event_date")


def test_rewrite_modifies_only_target_partitions_and_cleans_up_staging(table):
    mtimes_before = get_file_mtimes(f"{table.path}/event_date={SECOND}")
    table.rewrite([FIRST, None], tenfold)
    assert values(table.read(), "n") == [2, 10, 30]
    assert values(table.read([None, date(2030, 1, 1)]), "n") == [30]
    assert get_file_mtimes(f"{table.path}/event_date={SECOND}") == mtimes_before
    assert not [name for name in table.folder.names() if "staged" in name]


def test_partition_filter_prunes_scan(table, capsys):
    df = table.within([FIRST, None], table.read())
    assert values(df, "n") == [1, 3]
    df.explain()
    assert "PartitionFilters: [coalesce(" in capsys.readouterr().out


def test_rewrite_clears_partition_with_no_remaining_rows(table):
    table.rewrite([FIRST, SECOND], lambda rows: rows.filter("n = 2"))
    assert values(table.read(), "n") == [2, 3]


@pytest.mark.parametrize("call", range(1, 7))
def test_interrupted_rewrite_is_atomic(table, call):
    # The first move commits the rewrite. Two more move the old files out, and two move the new files in.
    with stopped_at(Folder, "move", call):
        table.rewrite([FIRST, None], tenfold)
    factor = 1 if call == 1 else 10
    assert values(table.read(), "n") == sorted([factor, 2, 3 * factor])
    assert values(table.read([FIRST]), "n") == [factor]

    table.rewrite([SECOND], tenfold)
    assert values(table.read(), "n") == sorted([factor, 20, 3 * factor])


def test_replaced_files_are_deleted_only_if_written_by_same_run(table):
    for _ in range(3):
        table.rewrite([FIRST], tenfold)
    assert values(table.read([FIRST]), "n") == [1000]
    assert len(table.files([FIRST])) == len(table.folder.names(REPLACED_DIR)) == 1


def test_labelled_update_is_idempotent(table):
    key_filter = KeyFilter(
        table.spark.sql(f"SELECT DATE '{FIRST}' AS event_date"), ["event_date"], 1
    )
    for label in "aab":
        update_rows(table, [FIRST], key_filter, tenfold, label)
    assert values(table.read(), "n") == [2, 3, 100]


@pytest.mark.parametrize(("max_broadcast", "most_picked"), [(0, 5000), (100, 600)])
def test_large_key_filter_splits_rows_without_shuffle_join(
    spark, settings, capsys, max_broadcast, most_picked
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(5000)
    key_filter = KeyFilter(spark.range(500), ["id"], 500, max_broadcast)
    selected_ids = values(key_filter.pick(df), "id")
    assert selected_ids[:500] == list(range(500)) and len(selected_ids) <= most_picked
    assert sorted(selected_ids + values(key_filter.leave_out(df), "id")) == list(
        range(5000)
    )
    key_filter.pick(df).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_replace_rows_rewrites_small_and_large_files_in_one_scan(
    spark, table, settings, monkeypatch
):
    table.swap(
        [],
        spark.range(4, 2000, 1, 1).selectExpr(
            "int(id) AS n", f"DATE '{FIRST}' AS event_date"
        ),
    )
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    monkeypatch.setattr(table, "read_files", Mock(wraps=table.read_files))
    key_filter = KeyFilter(spark.sql("VALUES (3), (1999) AS t(n)"), ["n"], 2)
    replace_rows(table, [FIRST, None], key_filter, tenfold)
    assert table.read_files.call_count == 2
    assert values(table.read(), "n") == sorted([1, 2, 30, *range(4, 1999), 19990])


def test_compaction_skips_files_at_target_size(spark, table, settings):
    df = spark.range(0, 20_000, 1, MAX_SMALL_FILES + 1)
    table.swap([], df.selectExpr("hash(id) AS n", f"DATE '{FIRST}' AS event_date"))
    files_before = table.files()
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    compact_small_files(table, [FIRST])
    assert table.files() == files_before
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    compact_small_files(table, [FIRST])
    assert len(table.files([FIRST])) == 1


def test_task_failure_during_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="task is lost"):
        table.rewrite(
            [FIRST], lambda rows: rows.filter("raise_error('task is lost') IS NULL")
        )
    assert values(table.read(), "n") == [1, 2, 3]


def test_overwrite_replaces_all_partitions_in_dynamic_overwrite_mode(table, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(table.spark.sql(f"SELECT 9 AS n, DATE '{FIRST}' AS event_date"))
    assert values(table.read(), "n") == [9]


def test_create_rejects_folder_with_unrelated_files(table, tmp_path):
    with pytest.raises(FileExistsError, match="not this table's folder"):
        PartitionedTable.create(table.read(), str(tmp_path))
    assert values(table.read(), "n") == [1, 2, 3]


def test_move_raises_if_destination_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_marker("a", "first")
    folder.write_marker("b", "second")
    with pytest.raises(FileExistsError):
        folder.move("b", folder, "a")
    assert (folder.read_marker("a"), folder.read_marker("c")) == ("first", None)


@pytest.mark.parametrize("single_file", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, single_file):
    texts = [
        None,
        "",
        " ",
        "007",
        " 1234567 ",
        '"',
        '""',
        'a,"b"\\c',
        "\\",
        "line\nfeed",
        "#x",
        "null",
        "é𝒜",
    ]
    records = [{"text": text, "x": 0.1 * n or None} for n, text in enumerate(texts)]
    df = make_df(spark, records, "text string, x double")
    write_csv(df.repartition(3), str(tmp_path), single_file)
    assert values(read_csv(spark, str(tmp_path), df.schema), "x", "text") == values(
        df, "x", "text"
    )
    assert read_header(spark, str(tmp_path)) == "text,x"
    headers = [
        (tmp_path / name).read_text("utf-8").partition("\n")[0]
        for name in get_file_mtimes(tmp_path)
    ]
    assert headers == ["text,x"] * (1 if single_file else 3)


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    create_database(spark, "harbour", str(tmp_path / "database"))
    spark.range(3).write.saveAsTable("harbour.berths")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "harbour", "berths", str(tmp_path / "other"), "id bigint")
    assert spark.table("harbour.berths").count() == 3


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3), "numbers")
    assert values(df, "id") == [0, 1, 2]
    assert all(
        f"{checkpoint_dir}/wakeline-numbers-" in file for file in df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
