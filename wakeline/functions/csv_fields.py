"""Column expressions for validating and parsing CSV lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from wakeline.schema import CSV_HEADER, REPORT_TYPES

# Matches a comma, an optional quoted part (up to its closing quote or end of line), then unquoted text.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'

# Common formats for each data type. Any matching value is guaranteed to parse.
_SIMPLE_FIELD_PATTERNS = {
    "string": '[^,"]*+',
    "double": r"(?:-?\d++\.?\d*+)?",
    "int": r"\d{0,9}+",
}


def is_simple_valid_line(line_col: str = "line") -> Column:
    """Run a fast-path check that accepts most valid lines and never accepts a malformed one."""
    line_pattern = ",".join(
        _SIMPLE_FIELD_PATTERNS[data_type] for data_type in REPORT_TYPES.values()
    )
    return expr(rf"{line_col} RLIKE r'\A{line_pattern}\z'")


def is_blank(line_col: str = "line") -> Column:
    """Return true for empty or whitespace-only lines."""
    return ~expr(rf"{line_col} RLIKE r'(?U)\S'")


def is_record(line_col: str = "line") -> Column:
    """Return false for blank lines and for header lines anywhere in the file."""
    return (col(line_col) != CSV_HEADER) & ~is_blank(line_col)


def split_fields(line_col: str = "line") -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    Most lines have no quotes and are split directly on commas. In the rest, each delimiter is first
    replaced with a newline, which cannot occur within a line.
    """
    newline_delimited = (
        rf"""regexp_replace(concat(',', {line_col}), r'{_FIELD_PATTERN}', '\n$1$2')"""
    )
    unquoted_fields = (
        rf"""split(replace(substring({newline_delimited}, 2), '""', '"'), '\n')"""
    )
    return expr(
        f"""IF(contains({line_col}, '"'), {unquoted_fields}, split({line_col}, ','))"""
    )
