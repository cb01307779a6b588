"""Schema definitions for position reports."""

from collections.abc import Mapping

# Report columns and their types, in the column order of the daily CSV files.
REPORT_TYPES = {
    "mmsi": "string",
    "base_date_time": "string",
    "longitude": "double",
    "latitude": "double",
    "sog": "double",
    "cog": "double",
    "heading": "double",
    "vessel_name": "string",
    "imo": "string",
    "call_sign": "string",
    "vessel_type": "int",
    "status": "int",
    "length": "double",
    "width": "double",
    "draft": "double",
    "cargo": "int",
    "transceiver": "string",
}

REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_KEY_COLUMNS = ("mmsi", "base_date_time")
VALUE_COLUMNS = tuple(name for name in REPORT_COLUMNS if name not in REPORT_KEY_COLUMNS)
NUMERIC_COLUMNS = tuple(
    name for name, data_type in REPORT_TYPES.items() if data_type != "string"
)
DOUBLE_COLUMNS = tuple(
    name for name, data_type in REPORT_TYPES.items() if data_type == "double"
)
CSV_HEADER = ",".join(REPORT_COLUMNS)

POSITION_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("latitude_zone", "longitude_zone")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


REPORT_SCHEMA = to_ddl(REPORT_TYPES)
RAW_REPORT_SCHEMA = f"{REPORT_SCHEMA}, source_file string"
DATED_SCHEMA = f"{RAW_REPORT_SCHEMA}, event_ts timestamp_ntz, event_date date"

# `resend_id` and `action` are null until a correction or a newer period upserts the row. The other
# columns are metadata for later merges: `as_received` is null unless normalisation changed one of its
# fields, and `displaced` is null unless a daily file's record (`from_file`) superseded a report from
# another source.
MERGE_METADATA_COLUMNS = ("as_received", "from_file", "displaced")
SUPERSEDED_TYPES = {
    **{name: REPORT_TYPES[name] for name in VALUE_COLUMNS},
    "source_file": "string",
    "action": "string",
}
CLEANED_SCHEMA = (
    f"{DATED_SCHEMA}, as_received struct<vessel_name string, call_sign string, status int>,"
    f" resend_id bigint, action string, from_file boolean, displaced struct<{to_ddl(SUPERSEDED_TYPES)}>"
)
