"""Strict numeric parsing and exact aggregates that are independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat_ws, expr, lit, nullif

# Accepted format for each numeric type. A bare cast would also accept "1d", "0x1p3" or "inf".
NUMBER_PATTERNS = {
    "double": r"\A *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z",
    "int": r"\A *+[+-]?\d++ *+\z",
}

# Number of decimal places that receivers typically report for each measure.
TYPICAL_DECIMALS = {"sog": 1, "latitude": 5, "longitude": 5}

# Wide enough for the sum of 10^13 speeds or coordinates.
SUM_TYPE = "decimal(34, 18)"


def parse_number(col_name: str, data_type: str, plain: str = "false") -> Column:
    """Parse a string column as "double" or "int", returning null for malformed values.

    `plain` may name a boolean column built with `are_safe_to_cast`. Where it is true, the per-column
    regex check is skipped.
    """
    is_number = f"{col_name} != '' AND ({plain} OR {col_name} RLIKE r'{NUMBER_PATTERNS[data_type]}')"
    return expr(f"try_cast(IF({is_number}, {col_name}, NULL) AS {data_type})")


def are_safe_to_cast(col_names: Sequence[str]) -> Column:
    """True if the columns contain only digits, dots and minus signs, so a cast is strict enough."""
    return concat_ws("", *col_names).rlike(r"\A[-.0-9]*+\z")


def exact_sum(col_name: str) -> Column:
    """Aggregate a speed or coordinate column into the exact sum of its reported decimal values.

    Values with the typical number of decimal places are summed as scaled integers. Only the rest
    fall back to much slower high-precision decimal arithmetic.
    """
    decimals = TYPICAL_DECIMALS[col_name]
    scaled = f"rint({col_name} * {10**decimals})"
    is_typical = f"{scaled} / {10**decimals} = {col_name}"
    typical_sum = f"sum(IF({is_typical}, bigint({scaled}), 0)) * 1e-{decimals}BD"
    fallback_sum = f"sum(CAST(IF({is_typical}, NULL, {col_name}) AS DECIMAL(24, 18)))"
    return expr(
        f"CAST(CAST({typical_sum} AS {SUM_TYPE}) + coalesce({fallback_sum}, 0) AS {SUM_TYPE})"
    )


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Return `total / count`, rounded half away from zero, or null if `count` is 0.

    Decimal division would cause double rounding. Integer division instead truncates the result to
    one extra digit, which alone determines the rounding.
    """
    scale = 10 ** (decimals + 1)
    scaled = total.cast(SUM_TYPE) * scale
    return F.round(call_function("div", scaled, nullif(count, lit(0))), -1) / scale


def exact_mean(col_name: str, decimals: int) -> Column:
    """Aggregate the non-null values into their exact mean, rounded to `decimals` places."""
    return rounded_ratio(exact_sum(col_name), F.count(col_name), decimals)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({col_name}) < double('inf'), {col_name}, NULL)")
