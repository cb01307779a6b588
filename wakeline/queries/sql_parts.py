"""DuckDB subqueries and expressions shared by the `_SQL` constants.

The rules are deliberately reimplemented rather than imported, so that a bug in either
implementation shows up as a mismatch.
"""

from wakeline.schema import CSV_HEADER, REPORT_COLUMNS, REPORT_TYPES

REPORT_COLUMNS_SQL = ", ".join(REPORT_COLUMNS)
ORDER_BY_ALL_COLUMNS = ", ".join(f"{name} NULLS FIRST" for name in REPORT_COLUMNS)

IS_VALID_POSITION = "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)"
IS_VALID_SPEED = "(sog IS NULL OR (sog >= 0 AND sog < 102.3::DOUBLE))"
IS_VALID_MMSI = "coalesce(length(mmsi) = 9, false)"
IS_VALID_REPORT = f"{IS_VALID_POSITION} AND {IS_VALID_SPEED} AND {IS_VALID_MMSI}"

EVENT_TS = r"""CASE
    WHEN regexp_full_match(base_date_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         AND base_date_time NOT LIKE '0000%'
    THEN try_strptime(replace(base_date_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""

REPLACE_NORMALISED_COLUMNS = """REPLACE (trim(upper(vessel_name), ' ') AS vessel_name,
    trim(upper(call_sign), ' ') AS call_sign, coalesce(status, -1) AS status)"""

IS_RECORD = rf"line <> '{CSV_HEADER}' AND NOT regexp_full_match(line, '[\s\pZ]*')"

CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%'
        THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"')
        ELSE field END)"""


def try_cast_number(expr: str, kind: str) -> str:
    """Return SQL that casts a string to `kind` ("double" or "int"), or to null if it is unparseable."""
    pattern = (
        r"[+-]?\d+" if kind == "int" else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
    )
    trimmed = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {kind}) END"


def double_to_decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"({expr})::VARCHAR::DECIMAL(38, 18)"


def mean(expr: str, decimals: int) -> str:
    """Return a SQL aggregate for the decimal mean, rounded half away from zero using integer arithmetic."""
    total = f"sum(replace({double_to_decimal(expr)}::VARCHAR, '.', '')::HUGEINT)"
    divisor = f"(nullif(count({expr}), 0)::HUGEINT * {10 ** (18 - decimals)})"
    scaled_mean = f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"
    return f"({scaled_mean})::DOUBLE / {10**decimals}"


def grid_cell_columns(decimals: int = 1, prefix: str = "", kind: str = "DOUBLE") -> str:
    """Return SQL for the latitude and longitude zone columns that identify a position's grid cell."""
    return ", ".join(
        f"round({double_to_decimal(prefix + axis)}, {decimals})::{kind} AS {prefix}{axis}_zone"
        for axis in ("latitude", "longitude")
    )


def distance_nm(from_prefix: str, to_prefix: str) -> str:
    """Return SQL for the haversine distance in nautical miles between two positions, given their column prefixes."""
    return f"""2 * 3440.065 * asin(sqrt(least(1,
        sin(radians({to_prefix}latitude - {from_prefix}latitude) / 2) ** 2
        + cos(radians({from_prefix}latitude)) * cos(radians({to_prefix}latitude))
          * sin(radians({to_prefix}longitude - {from_prefix}longitude) / 2) ** 2)))"""


def cleaned(relation: str, final_tiebreaker: str = "source_file") -> str:
    """Return a subquery that validates, deduplicates and normalises the reports in a table or subquery."""
    return f"""(
        SELECT * {REPLACE_NORMALISED_COLUMNS}, {EVENT_TS} AS event_ts, event_ts::DATE AS event_date
        FROM (FROM {relation} WHERE {IS_VALID_REPORT}
              QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time
                                         ORDER BY {ORDER_BY_ALL_COLUMNS}, {final_tiebreaker}) = 1))"""


def build_legs_sql(fixes_sql: str, partition_by: str = "mmsi") -> str:
    """Return a subquery that pairs consecutive fixes per `partition_by` key, with their distance and speed."""
    endpoint_columns = ", ".join(
        f"lag({name}) OVER track AS from_{name}, {name} AS to_{name}"
        for name in ("latitude", "longitude", "sog", "draft", "imo", "length", "width")
    )
    return f"""(
        SELECT *, date_diff('second', from_ts, to_ts) AS seconds,
               {distance_nm("from_", "to_")} AS distance_nm, distance_nm / (seconds / 3600) AS knots
        FROM (SELECT mmsi, event_date, lag(event_ts) OVER track AS from_ts, event_ts AS to_ts, {endpoint_columns}
              FROM {fixes_sql} WINDOW track AS (PARTITION BY {partition_by} ORDER BY event_ts))
        WHERE from_ts IS NOT NULL)"""


def build_delivered_records_sql(agg_func: str = "min") -> str:
    """Return a subquery of typed records from each daily file's first ("min") or last ("max") complete delivery."""
    typed_columns = ", ".join(
        (
            f"nullif(fields[{index}], '') AS {name}"
            if data_type == "string"
            else f"{try_cast_number(f'fields[{index}]', data_type)} AS {name}"
        )
        for index, (name, data_type) in enumerate(REPORT_TYPES.items(), 1)
    )
    return f"""(
        SELECT {typed_columns}, file_name AS source_file
        FROM (SELECT delivery_id, {CSV_FIELDS} AS fields FROM file_lines WHERE {IS_RECORD})
        JOIN (SELECT file_name, {agg_func}(delivery_id) AS delivery_id FROM file_deliveries
              WHERE is_complete AND file_name ILIKE '%.csv' AND file_name NOT LIKE '%/%'
              GROUP BY file_name) USING (delivery_id))"""


TRAFFIC_AGGREGATES = f"""count(*) AS total_records, count(DISTINCT mmsi) AS unique_vessels,
    {mean("sog", 2)} AS avg_speed_knots"""

ARCHIVE_CAST_COLUMNS = ", ".join(
    (
        name
        if data_type == "string"
        else f"{try_cast_number(f'archived_reports.{name}', data_type)} AS {name}"
    )
    for name, data_type in REPORT_TYPES.items()
)

CLEANED_REPORTS = cleaned("position_reports")
CLEANED_ARCHIVE = cleaned(
    f"(SELECT {ARCHIVE_CAST_COLUMNS} FROM archived_reports)", "mmsi"
)

FIXES = f"""(
    SELECT * {REPLACE_NORMALISED_COLUMNS}, event_ts::DATE AS event_date
    FROM (SELECT *, {EVENT_TS} AS event_ts FROM position_reports
          WHERE {IS_VALID_REPORT} AND event_ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY mmsi, event_ts ORDER BY {ORDER_BY_ALL_COLUMNS}) = 1))"""

LEGS = build_legs_sql(FIXES)
