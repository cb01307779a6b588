"""End-to-end CLI tests, from ingesting downloaded files to querying with SQL."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard

from tests.building import (
    make_arrow_table,
    timestamp_at,
    csv_line,
    get_file_mtimes,
    report,
    values,
)
from wakeline.cli import main
from wakeline.plans.reports import REPORTS
from wakeline.schema import CSV_HEADER
from wakeline.sources.tables import RESENT_SCHEMA


def test_ingests_downloads_exports_reports_and_merges_corrections(
    spark, tmp_path, capsys
):
    def run_cli(*args):
        capsys.readouterr()
        main([str(arg) for arg in args], spark)
        return "".join(capsys.readouterr())

    root = Path(os.path.relpath(tmp_path / "a ship's root"))
    for day in (1, 2):
        lines = [
            csv_line(
                report(base_date_time=timestamp_at(days=day, minutes=n), sog=float(n))
            )
            for n in range(20)
        ]
        csv_text = "\n".join([CSV_HEADER, *lines])
        (tmp_path / f"day-{day}.csv.zst").write_bytes(
            zstandard.compress(csv_text.encode())
        )
    output = run_cli("run", root, "--downloads", tmp_path)
    assert (
        "40 cleaned reports" in output
        and "silhouette" in output
        and "removed_pct" in output
    )
    exports = {name.partition("/")[0] for name in get_file_mtimes(root / "export")}
    assert exports == {*REPORTS, "vessel_clusters"}

    pq.write_table(
        make_arrow_table([report(resend_id=1, batch_no=1)], RESENT_SCHEMA),
        tmp_path / "resent",
    )
    run_cli("merge", root, tmp_path / "resent")
    assert "3 of 3 dates" in run_cli("refresh", root) and "0 of 3 dates" in run_cli(
        "refresh", root
    )
    assert "2025-11-01" in run_cli("compact", root)
    assert "3 date partitions" in run_cli("inspect", root)
    assert "|41 " in run_cli(
        "publish", root, "--sql", "SELECT count(*) AS reports FROM cleaned_reports"
    )
    assert "2025-11-03 12:19:00" in run_cli(
        "stream", "positions", root / "raw", tmp_path / "live"
    )


def test_query_writes_result_to_output_path(spark, tmp_path, awkward_dir):
    main(
        ["--output", str(tmp_path / "out"), "query", "numeric_summary", awkward_dir],
        spark,
    )
    assert len(values(spark.read.parquet(str(tmp_path / "out")), "column_name")) == 8


@pytest.mark.parametrize(
    "arguments", [["query", "no_such_query", "."], ["run", ".", "--inbox", "."]]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)
