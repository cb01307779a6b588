"""Synthetic edge-case input tables with deliberately corrupted values and lines.

Values are drawn from small pools so that ties, duplicate keys and boundary cases are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import NAN, csv_line, make_delivery, make_line_rows, write_tables
from wakeline.schema import CSV_HEADER, NUMERIC_COLUMNS, REPORT_COLUMNS

INF = float("inf")

MMSIS = ["111111111"] * 12 + [f"2000000{n:02d}" for n in range(22)]
EDGE_CASE_MMSIS = ["012345678", " 1234567 ", 'a,"b"\\cde', "ｚ12345678", "𝟗12345678"]
INVALID_MMSIS = ["12345678", "1234567890", "", None]

# Times around midnight, both New York DST transitions and the Unix epoch.
BURST_START_TIMES = [
    datetime(2025, 11, 1, 23, 30),
    datetime(2025, 11, 2, 1, 0),
    datetime(2025, 11, 2, 23, 45),
    datetime(2025, 11, 8, 12, 0),
    datetime(2025, 11, 9, 12, 0),
    datetime(2025, 3, 9, 1, 45),
    datetime(1969, 12, 31, 23, 30),
]
OFFSET_SECONDS = [0, 1, 60, 61, 120, 899, 900, 1799, 1800, 1860, 3599, 3600, 3660, 5460]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-11-01",
    "2025-11-02 01:00",
    "2025-11-31 10:00:00",
    "2025-11-01 24:00:00",
    "2025-11-01 23:59:60",
    " 2025-11-01 10:00:00",
    "2025-11-01 10:00:00Z",
    "2025-11-01t10:00:00",
    "2025-1-1 1:00:00.000",
]

POSITIONS = [
    (12.35, -0.04),
    (12.3501, -0.0399),
    (12.25, 0.05),
    (-0.05, 179.9995),
    (-0.05, -179.9995),
    (0.04, 180.0),
    (-0.0, -180.0),
    (0.1, 179.9),
    (90.0, 10.0),
    (89.9995, -170.0),
    (-90.0, 0.5),
    (-12.5, -1.005),
    (40.00005, -70.00005),
]
EDGE_CASE_POSITIONS = [
    (None, 1.0),
    (1.0, NAN),
    (91.0, 181.0),
    (90.00001, 0.0),
    (0.0, -180.00001),
    (INF, 0.0),
]

VESSEL_NAMES = [
    "alba",
    " Alba ",
    "ALBA",
    "",
    "  ",
    "\tÉtoile\xa0",
    'The "Ж", II',
    "back\\",
    "𝒜",
    "ｚ",
    None,
]

VALUE_POOLS = {
    "sog": [
        0.0,
        -0.0,
        0.4,
        0.5,
        1.005,
        2.675,
        7.3,
        12.0,
        12.0,
        50.0,
        50.1,
        102.2,
        102.3,
        -0.5,
        None,
        NAN,
    ],
    "cog": [0.0, 1.0, 90.5, 180.0, 359.9, 360.0, 360.1, -1.0, None, NAN],
    "heading": [0.0, 359.0, 360.0, 511.0, None, NAN, -INF],
    "vessel_name": VESSEL_NAMES,
    "imo": ["IMO0000000", "IMO1234567", "", None],
    "call_sign": [" wd8", "WD8", "", None],
    "vessel_type": [0, 30, 70, None],
    "status": [-2, -1, 0, 5, None],
    "length": [0.0, 25.0, NAN, None],
    "width": [0.0, 8.0, NAN, None],
    "draft": [3.5, NAN, None],
    "cargo": [70, None],
    "transceiver": ["A", "B", "a", None],
    "source_file": [
        "positions-2025-11-02.csv",
        "positions-2025-11-09.csv",
        "x-2025-02-30.csv",
        "undated",
    ],
}

EDGE_CASE_NUMBERS = ["", " ", " 7 ", "+7", "-0", "7.", ".5", "1e1", "5.0"]
INVALID_NUMBERS = ["12,5", "n/a", "1d", "0x1p3", "inf", "nan", "٣", "2147483648"]
EDGE_CASE_LINES = [
    "",
    "  ",
    "\t",
    CSV_HEADER,
    CSV_HEADER.upper(),
    "mast is down",
    ",",
    "," * 16,
    '"",""',
]

DELIVERIES = [
    make_delivery(1, "a.csv", is_complete=False),
    make_delivery(2, "a.csv"),
    make_delivery(3, "b day+1 %20 [x]{y}.CSV"),
    make_delivery(4, "_é.csv"),
    make_delivery(5, "old/a.csv"),
    make_delivery(6, "folder.csv/inner.csv"),
    make_delivery(7, "a.csv.bak"),
    make_delivery(8, "a.csv"),
    make_delivery(9, "a.csv", is_complete=False),
    make_delivery(10, "emptied.csv"),
    make_delivery(11, "emptied.csv"),
    make_delivery(12, "empty.csv"),
    make_delivery(13, "broken.csv", is_complete=False),
    make_delivery(14, "p-2025-11-01T00:00.csv"),
    make_delivery(15, "./notes.txt"),
    make_delivery(16, "old"),
    make_delivery(17, ".a,[b]{c}.csv"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all five input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    reports = generate_edge_case_reports(rng, 1200)
    resent_reports = [
        {**row, "resend_id": resend_id, "batch_no": rng.choice([1, 5])}
        for resend_id, row in enumerate(generate_edge_case_reports(rng, 200))
    ]
    lines_by_delivery = {
        delivery_id: _generate_csv_lines(rng)
        for delivery_id in (*range(1, 11), *range(14, 18), 99)
    }
    lines_by_delivery[8] += lines_by_delivery[2][::2]
    lines_by_delivery[10].append(
        csv_line(
            {**reports[0], "mmsi": "300000000", "base_date_time": "2024-01-01 00:00:00"}
        )
    )
    return write_tables(
        output_dir,
        position_reports=reports,
        resent_reports=resent_reports + resent_reports[:20],
        archived_reports=[
            _to_text_row(rng, row) for row in generate_edge_case_reports(rng, 400)
        ],
        file_deliveries=DELIVERIES,
        file_lines=make_line_rows(lines_by_delivery),
    )


def generate_edge_case_reports(rng: random.Random, count: int) -> list[dict]:
    """Generate `count` reports, plus duplicates that are exact or differ in one column."""
    rows = [_generate_report(rng) for _ in range(count)]
    for row in rng.sample(rows, count // 3):
        column = rng.choice(list(VALUE_POOLS))
        rows.append({**row, column: rng.choice(VALUE_POOLS[column])})
    rng.shuffle(rows)
    return rows


def _generate_report(rng: random.Random) -> dict:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)

    timestamp = rng.choice(BURST_START_TIMES) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )
    latitude, longitude = sample_value(POSITIONS, EDGE_CASE_POSITIONS)
    return {
        "mmsi": sample_value(MMSIS, EDGE_CASE_MMSIS + INVALID_MMSIS),
        "base_date_time": sample_value(
            [timestamp.isoformat(" "), timestamp.isoformat("T")], EDGE_CASE_TIMESTAMPS
        ),
        "latitude": latitude,
        "longitude": longitude,
        **{column: rng.choice(pool) for column, pool in VALUE_POOLS.items()},
    }


def _to_text_row(rng: random.Random, row: dict) -> dict:
    def format_value(column: str):
        if column not in NUMERIC_COLUMNS or row[column] is None:
            return row[column]
        if rng.random() < 0.08:
            return rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS)
        return str(row[column]).replace("nan", "NaN")

    return {column: format_value(column) for column in REPORT_COLUMNS}


def _generate_csv_lines(rng: random.Random) -> list[str]:
    lines = [
        csv_line(_to_text_row(rng, row)) for row in generate_edge_case_reports(rng, 90)
    ]
    truncated_lines = [
        line[: rng.randrange(len(line))] for line in rng.sample(lines, 8)
    ]
    extra_field_lines = [f"{line},extra," for line in rng.sample(lines, 3)]
    body = lines + truncated_lines + extra_field_lines + EDGE_CASE_LINES
    rng.shuffle(body)
    return [CSV_HEADER, *body]
