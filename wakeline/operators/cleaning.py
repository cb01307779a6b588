"""Validate, deduplicate and normalise raw reports for analysis.

Deduplication keeps the row that sorts first in column order. The result is independent of arrival
order, and its leading columns do not depend on later ones. The `through` argument relies on this
for column pruning: a caller that needs nothing after `sog` reads and shuffles five columns instead
of eighteen, and gets the same values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif, struct, to_date

from wakeline.functions.columns import pushdown_barrier
from wakeline.functions.numbers import are_safe_to_cast, parse_number
from wakeline.functions.rules import (
    UNKNOWN_STATUS,
    first_failed_rule,
    is_movement,
    is_valid,
)
from wakeline.functions.times import matches_timestamp_format, parse_timestamp
from wakeline.operators.repeats import deduplicate_by_key, find_duplicate_rows
from wakeline.schema import (
    NUMERIC_COLUMNS,
    REPORT_KEY_COLUMNS,
    REPORT_TYPES,
    VALUE_COLUMNS,
)

# SQL expression for each column that cleaning normalises.
NORMALISATION_EXPRS = {
    "vessel_name": "trim(upper(vessel_name))",
    "call_sign": "trim(upper(call_sign))",
    "status": f"coalesce(status, {UNKNOWN_STATUS})",
}


def clean(reports: DataFrame, through: str | None = None) -> DataFrame:
    """Return one valid, normalised report per vessel and raw timestamp, with `event_ts` and `event_date`.

    Reports with an unparseable timestamp are kept, with null in both columns.
    """
    return with_event_time(normalise(_deduplicate_valid_reports(reports, through)))


def clean_with_originals(reports: DataFrame) -> DataFrame:
    """Like `clean`, but keep original values in `as_received` for comparison with later duplicates."""
    return with_event_time(
        normalise_with_originals(_deduplicate_valid_reports(reports))
    )


def fixes(reports: DataFrame, through: str = "sog") -> DataFrame:
    """Return vessel track points: one valid, normalised report per vessel and parsed timestamp.

    Unlike `clean`, this requires a parseable timestamp and deduplicates across both timestamp formats.
    Each MMSI therefore has at most 86,400 fixes per day, however many ships share it.
    """
    timestamped_df = select_timestamped_reports(reports).withColumn(
        "spelling", expr("contains(base_date_time, 'T')")
    )
    deduped_df = deduplicate_by_key(
        timestamped_df,
        ("mmsi", "event_ts"),
        ("spelling", *tiebreak_columns(reports, through)),
    )
    return normalise(deduped_df.drop("spelling")).withColumn(
        "event_date", to_date("event_ts")
    )


def select_movements(cleaned_df: DataFrame) -> DataFrame:
    """Select key, position, speed and course from the cleaned reports where all are realistic."""
    return cleaned_df.filter(is_movement()).select(
        *REPORT_KEY_COLUMNS, "longitude", "latitude", "sog", "cog"
    )


def rejected(reports: DataFrame) -> DataFrame:
    """Return the rows that `clean` removes, unchanged apart from an added `reason` column."""
    invalid_df = reports.withColumn("reason", first_failed_rule()).filter(
        "reason IS NOT NULL"
    )
    duplicates_df = find_duplicate_rows(
        reports.filter(is_valid()), REPORT_KEY_COLUMNS, tiebreak_columns(reports)
    )
    return invalid_df.unionByName(duplicates_df.withColumn("reason", lit("duplicate")))


def cast_to_schema(raw_df: DataFrame, through: str | None = None) -> DataFrame:
    """Cast string columns to the report schema, counting unparseable numbers in `unreadable_count`."""
    columns = (*REPORT_KEY_COLUMNS, *tiebreak_columns(raw_df, through))
    numeric_columns = [name for name in columns if name in NUMERIC_COLUMNS]
    parsed_df = raw_df.withColumn(
        "plain", are_safe_to_cast(numeric_columns)
    ).withColumns(
        {
            f"parsed_{name}": parse_number(name, REPORT_TYPES[name], "plain")
            for name in numeric_columns
        }
    )
    select_exprs = (
        f"parsed_{name} AS {name}" if name in numeric_columns else name
        for name in columns
    )
    error_flags = (
        f"IF(parsed_{name} IS NULL AND trim({name}) != '', 1, 0)"
        for name in numeric_columns
    )
    error_count_sql = f"{' + '.join(error_flags)} AS unreadable_count"
    return parsed_df.select(
        pushdown_barrier(*map(expr, (*select_exprs, error_count_sql)))
    )


def select_timestamped_reports(reports: DataFrame) -> DataFrame:
    """Return valid reports with a parseable timestamp, adding `event_ts`. Duplicates are kept."""
    return (
        reports.filter(is_valid() & matches_timestamp_format())
        .withColumn("event_ts", expr("try_cast(base_date_time AS TIMESTAMP_NTZ)"))
        .filter("event_ts IS NOT NULL")
    )


def normalise(reports: DataFrame) -> DataFrame:
    """Uppercase and trim vessel names and call signs, and fill null statuses with `UNKNOWN_STATUS`."""
    column_exprs = {
        name: expr(sql)
        for name, sql in NORMALISATION_EXPRS.items()
        if name in reports.columns
    }
    return reports.withColumns(column_exprs)


def normalise_with_originals(reports: DataFrame) -> DataFrame:
    """Apply `normalise`, storing the original values in `as_received` for rows that change."""
    values_struct = struct(*NORMALISATION_EXPRS)
    normalised_df = normalise(reports.withColumn("as_received", values_struct))
    return normalised_df.withColumn("as_received", nullif("as_received", values_struct))


def as_received(cleaned_df: DataFrame) -> DataFrame:
    """Undo `normalise_with_originals`."""
    originals = {
        name: expr(f"nvl2(as_received, as_received.{name}, {name})")
        for name in NORMALISATION_EXPRS
    }
    return cleaned_df.withColumns(originals).drop("as_received")


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add `event_ts` and `event_date`; both are null if the timestamp cannot be parsed."""
    timestamped_df = reports.withColumn("event_ts", parse_timestamp())
    return timestamped_df.withColumn("event_date", to_date("event_ts"))


def tiebreak_columns(reports: DataFrame, through: str | None = None) -> tuple[str, ...]:
    """Return the columns that break ties between reports with the same key, up to and including `through`."""
    if through:
        return VALUE_COLUMNS[: VALUE_COLUMNS.index(through) + 1]
    return (
        (*VALUE_COLUMNS, "source_file")
        if "source_file" in reports.columns
        else VALUE_COLUMNS
    )


def _deduplicate_valid_reports(
    reports: DataFrame, through: str | None = None
) -> DataFrame:
    return deduplicate_by_key(
        reports.filter(is_valid()),
        REPORT_KEY_COLUMNS,
        tiebreak_columns(reports, through),
    )
