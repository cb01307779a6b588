"""Report timestamp helpers. Values are UTC stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# yyyy-MM-dd HH:mm:ss with a space or T separator. A bare cast would also accept padding, time zones
# and partial timestamps.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def matches_timestamp_format(col_name: str = "base_date_time") -> Column:
    """True if the string matches the timestamp format, even if it is not a valid date or time."""
    return expr(f"{col_name} RLIKE r'{TIME_PATTERN}'")


def parse_timestamp(col_name: str = "base_date_time") -> Column:
    """Parse a timestamp strictly, returning null for malformed or invalid values such as 31 November."""
    return when(
        matches_timestamp_format(col_name),
        expr(f"try_cast({col_name} AS TIMESTAMP_NTZ)"),
    )


def extract_first_date(col_name: str) -> Column:
    """Extract the first yyyy-MM-dd match as a date, or null if it is missing or invalid."""
    date_expr = f"try_cast(regexp_substr({col_name}, r'{DATE_PATTERN}') AS DATE)"
    return expr(f"IF(year({date_expr}) > 0, {date_expr}, NULL)")


def extract_date_string() -> Column:
    """Extract the date substring of the raw timestamp, so unparseable values can still be grouped."""
    return expr("substring(base_date_time, 1, 10) AS date")


def extract_hour_string() -> Column:
    """Extract the hour substring of the raw timestamp."""
    return expr("substring(base_date_time, 12, 2) AS hour")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch (negative before 1970)."""
    return expr(f"to_unix_timestamp({timestamp_col})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from `start_col` to `end_col`."""
    return epoch_seconds(end_col) - epoch_seconds(start_col)


def from_epoch_seconds(seconds_expr: str) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(f"{_EPOCH} + ({seconds_expr}) * INTERVAL 1 SECOND")
