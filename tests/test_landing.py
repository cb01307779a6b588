"""Tests for landing delivered files and reading the raw folder. Truncated files are synthetic."""

import bz2
import gzip
import os
import random
from pathlib import Path

import pytest
import zstandard

from tests.building import (
    csv_line,
    get_file_mtimes,
    make_delivery,
    make_df,
    make_line_rows,
    report,
    values,
    write_daily_file,
)
from tests.stopping import stopped_at
from wakeline.plans.landing import land_deliveries, build_landing_summary
from wakeline.schema import CSV_HEADER
from wakeline.sources.deliveries import (
    CompressedInboxSource,
    DownloadFolderSource,
    LineTableSource,
)
from wakeline.sources.raw_files import list_daily_files, read_raw_reports
from wakeline.sources.tables import DELIVERY_SCHEMA, LINE_SCHEMA
from wakeline.storage.folders import Folder

COMPRESSORS = {
    "zst": zstandard.compress,
    "gz": gzip.compress,
    "bz2": lambda data: bz2.compress(data, 1),
}


def read_landed_bytes(path: Path) -> bytes:
    return b"".join(part_file.read_bytes() for part_file in sorted(path.glob("part-*")))


def make_numbered_lines(count: int) -> bytes:
    rng = random.Random(count)
    return "".join(f" {n},é,{rng.random()}\n\n" for n in range(count)).encode()


def land(spark, raw_dir, deliveries, lines_by_id):
    source = LineTableSource(
        make_df(spark, make_line_rows(lines_by_id)[::-1], LINE_SCHEMA)
    )
    return land_deliveries(
        make_df(spark, deliveries, DELIVERY_SCHEMA), source, str(raw_dir)
    )


def test_lands_first_complete_delivery_and_skips_redeliveries(spark, tmp_path):
    deliveries = [
        make_delivery(1, "a.csv", False),
        make_delivery(2, "a.csv"),
        make_delivery(3, "a.csv"),
        make_delivery(4, "x/b"),
    ]
    lines_by_id = {1: ["broken"], 2: ["é", "", "é"], 3: ["revised"]}
    summary_df = build_landing_summary(
        spark, land(spark, tmp_path, deliveries, lines_by_id), str(tmp_path)
    )
    assert values(summary_df, "delivery_id", "outcome", "line_count", "byte_count") == [
        (1, "failed", None, None),
        (2, "landed", 3, 7),
        (3, "skipped", None, None),
        (4, "landed", 0, 0),
    ]
    assert read_landed_bytes(tmp_path / "a.csv").decode() == "é\n\né\n"

    mtimes_before = get_file_mtimes(tmp_path)
    assert {
        result.outcome for result in land(spark, tmp_path, deliveries, lines_by_id)
    } == {"skipped"}
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_after_interruption_lands_only_missing_files(spark, tmp_path):
    deliveries = [make_delivery(1, "a.csv"), make_delivery(2, "b.csv")]
    lines_by_id = {1: ["a"], 2: ["b"]}
    with stopped_at(Folder, "move", call=2):
        land(spark, tmp_path, deliveries, lines_by_id)
    assert list_daily_files(spark, str(tmp_path)) == ["a.csv"]
    assert [
        result.outcome for result in land(spark, tmp_path, deliveries, lines_by_id)
    ] == ["skipped", "landed"]
    assert read_landed_bytes(tmp_path / "b.csv") == b"b\n"


def test_large_delivery_preserves_line_order_across_part_files(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = make_numbered_lines(500)
    land(
        spark, tmp_path, [make_delivery(1, "a.csv")], {1: content.decode().splitlines()}
    )
    assert len(get_file_mtimes(tmp_path)) > 1
    assert read_landed_bytes(tmp_path / "a.csv") == content


@pytest.mark.parametrize(
    "name", ["../outside.csv", "/absolute.csv", "a/./b.csv", "./notes.txt", "", "old"]
)
def test_unsafe_or_conflicting_name_fails_only_that_delivery(spark, tmp_path, name):
    deliveries = [make_delivery(1, "old/x.csv"), make_delivery(2, name)]
    for first_outcome in ("landed", "skipped"):
        results = land(spark, tmp_path / "raw", deliveries, {1: ["a"], 2: ["b"]})
        assert [result.outcome for result in results] == [first_outcome, "failed"]
    assert [file.rpartition("/")[0] for file in get_file_mtimes(tmp_path)] == [
        "raw/old/x.csv"
    ]


def test_inbox_parts_with_mixed_compression_land_in_order(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "30000")
    inbox = tmp_path / "inbox" / "delivery_id=1"
    inbox.mkdir(parents=True)
    contents = [make_numbered_lines(12_000 + n) for n in range(len(COMPRESSORS))]
    for n, (suffix, compress) in enumerate(COMPRESSORS.items()):
        (inbox / f"piece {n}.{suffix}").write_bytes(compress(contents[n]))
    deliveries_df = make_df(spark, [make_delivery(1, "a.csv")], DELIVERY_SCHEMA)
    land_deliveries(
        deliveries_df,
        CompressedInboxSource(spark, str(inbox.parent)),
        str(tmp_path / "raw"),
    )
    assert read_landed_bytes(tmp_path / "raw" / "a.csv") == b"".join(contents)


def test_downloads_land_without_compression_suffix(spark, tmp_path):
    contents = {
        f"day 1%{suffix}=.csv": make_numbered_lines(n)
        for n, suffix in enumerate(COMPRESSORS)
    }
    for (name, content), (suffix, compress) in zip(
        contents.items(), COMPRESSORS.items()
    ):
        (tmp_path / f"{name}.{suffix}").write_bytes(compress(content))
    (tmp_path / "under way.csv.zst.part").write_bytes(b"")
    source = DownloadFolderSource(spark, str(tmp_path))
    land_deliveries(source.deliveries(), source, str(tmp_path / "raw"))
    assert {
        path.name: read_landed_bytes(path) for path in (tmp_path / "raw").iterdir()
    } == contents


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_truncated_download_raises_and_writes_no_files(spark, tmp_path, suffix):
    compressed = COMPRESSORS[suffix](make_numbered_lines(20_000))
    (tmp_path / f"a.csv.{suffix}").write_bytes(compressed[: len(compressed) * 3 // 4])
    source = DownloadFolderSource(spark, str(tmp_path))
    with pytest.raises(Exception, match=f"a.csv.{suffix}"):
        land_deliveries(source.deliveries(), source, str(tmp_path / "raw"))
    assert get_file_mtimes(tmp_path / "raw") == {}


def test_reads_only_top_level_csv_files(spark, tmp_path):
    raw_dir = tmp_path / "raw é [1].csv"
    daily_files = ["B 1%20+.CSV", "a.csv", "part-1.csv"]
    for name in [
        *daily_files,
        "a.csv.bak",
        "notes.txt",
        "old/a.csv",
        "folder.csv/a.csv",
        "_unfinished.csv",
    ]:
        write_daily_file(raw_dir / name, [report()])
    assert list_daily_files(spark, str(raw_dir)) == daily_files
    for path_variant in (
        str(raw_dir),
        f"{raw_dir}/",
        f"file://{raw_dir}",
        os.path.relpath(raw_dir),
    ):
        assert (
            values(read_raw_reports(spark, path_variant), "source_file") == daily_files
        )


def test_reads_csv_with_bom_and_crlf_line_endings(spark, tmp_path):
    text = f"\ufeff{CSV_HEADER}\r\n{csv_line(report(mmsi='012345678', transceiver='A'))}\r\n"
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert values(read_raw_reports(spark, str(tmp_path)), "mmsi", "transceiver") == [
        ("012345678", "A")
    ]
