"""Helpers for building small test inputs. All vessels, names and positions are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import CSV_HEADER, RAW_REPORT_SCHEMA, REPORT_COLUMNS
from wakeline.sources.tables import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    RESENT_SCHEMA,
    TEXT_REPORT_SCHEMA,
)

NAN = float("nan")
NOON = datetime(2025, 11, 1, 12)

SCHEMAS = {
    "position_reports": RAW_REPORT_SCHEMA,
    "resent_reports": RESENT_SCHEMA,
    "archived_reports": TEXT_REPORT_SCHEMA,
    "file_deliveries": DELIVERY_SCHEMA,
    "file_lines": LINE_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def report(**overrides) -> dict:
    """Build a report row from valid defaults and the given overrides."""
    return {
        **dict.fromkeys(REPORT_COLUMNS),
        "mmsi": "200000001",
        "base_date_time": timestamp_at(),
        "longitude": -70.0,
        "latitude": 40.0,
        "sog": 10.0,
        "cog": 90.0,
        "source_file": "positions-2025-11-01.csv",
        **overrides,
    }


def timestamp_at(**offset) -> str:
    """Return the timestamp string at the given offset from 2025-11-01 12:00:00."""
    return str(NOON + timedelta(**offset))


def make_delivery(delivery_id: int, file_name: str, is_complete: bool = True) -> dict:
    """Build a `file_deliveries` row."""
    return {
        "delivery_id": delivery_id,
        "file_name": file_name,
        "delivered_at": NOON,
        "is_complete": is_complete,
    }


def make_line_rows(lines_by_delivery: dict[int, list[str]]) -> list[dict]:
    """Build `file_lines` rows from a mapping of delivery ID to lines."""
    pairs = [
        (delivery_id, line)
        for delivery_id, lines in lines_by_delivery.items()
        for line in lines
    ]
    return [
        {"line_id": 7 * index, "delivery_id": delivery_id, "line": line}
        for index, (delivery_id, line) in enumerate(pairs)
    ]


def csv_line(row: dict) -> str:
    """Format a report as a line of a daily CSV file."""

    def format_field(value) -> str:
        text = "" if value is None else "NaN" if value != value else str(value)
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    return ",".join(format_field(row[column]) for column in REPORT_COLUMNS)


def write_daily_file(path: Path, rows: list[dict]) -> None:
    """Write reports to an uncompressed CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [CSV_HEADER, *map(csv_line, rows)]), "utf-8"
    )


def make_arrow_table(rows: list[dict], schema: str = RAW_REPORT_SCHEMA) -> pa.Table:
    """Build an Arrow table from rows, ignoring keys that are not in the schema."""
    fields = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(
    spark: SparkSession, rows: list[dict], schema: str = RAW_REPORT_SCHEMA
) -> DataFrame:
    """Build a DataFrame from rows using the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `output_dir` as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under `root_dir`, keyed by relative path."""
    files = {
        path.relative_to(root_dir): path
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith((".", "_")) for part in relative_path.parts)
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars for one column, tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows
