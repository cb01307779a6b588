"""Upsert, merge and diff operations on reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first, lit

from wakeline.functions.rules import is_valid
from wakeline.operators.cleaning import (
    as_received,
    normalise_with_originals,
    with_event_time,
)
from wakeline.operators.repeats import group_by_key
from wakeline.schema import SUPERSEDED_TYPES, REPORT_KEY_COLUMNS, VALUE_COLUMNS


def null_safe_join(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames, aliased `old` and `new`, on `key` using null-safe equality."""
    join_condition = " AND ".join(f"old.{name} <=> new.{name}" for name in key)
    return old_df.alias("old").join(new_df.alias("new"), expr(join_condition), how)


def upsert(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], **values: str
) -> DataFrame:
    """Update matching rows and insert the rest, like SQL MERGE, using a single join.

    Upserted rows take each column of `old_df` from its SQL expression in `values`, if given, and
    otherwise from `new_df`. Keys must be unique on both sides.
    """
    joined_df = null_safe_join(
        old_df, new_df.withColumn("is_new", lit(True)), key, "full"
    )
    return joined_df.selectExpr(
        *(
            f"IF(is_new, {values.get(name, f'new.{name}')}, old.{name}) AS {name}"
            for name in old_df.columns
        )
    )


def merge_reports(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    replace: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge raw incoming reports into the rows of a cleaned table, keeping one row per key.

    The highest `resend_id` wins. Without one, `from_file` records take precedence over other reports,
    and ties go to the row that sorts first, as in cleaning. This makes the merge order-independent
    and idempotent. With `replace`, any incoming report overrides a stored one that is not a
    correction.

    A correction or replacement gets the `action` 'updated' if its key also arrived as a regular
    report, and 'inserted' otherwise. A stored row's `carry` columns are preserved whichever report wins.
    """
    old_df = as_received(stored_df).withColumn("gives_way", lit(replace))
    new_df = _prepare_incoming(incoming_df, replace).withColumn("gives_way", lit(False))
    # min() picks the winner: false sorts before true, and bitwise NOT puts the highest ID first.
    precedence_sql = "isnull(resend_id), ~resend_id, gives_way, isnull(from_file)"
    values_sql = ", ".join(SUPERSEDED_TYPES)
    candidate_sql = f"struct({precedence_sql}, {values_sql}, resend_id, from_file)"
    fallback_sql = (
        f"IF(from_file IS NULL AND resend_id IS NULL, struct({values_sql}), displaced)"
    )
    merged_df = (
        group_by_key(
            old_df.unionByName(new_df, allowMissingColumns=True), REPORT_KEY_COLUMNS
        )
        .agg(
            expr(f"min({candidate_sql}) AS winner"),
            expr(f"min({fallback_sql}) AS other"),
            expr("bool_and(action <=> 'inserted') AS is_new_key"),
            *(first(name, ignorenulls=True).alias(name) for name in carry),
        )
        .selectExpr(
            *REPORT_KEY_COLUMNS,
            "winner.*",
            "IF(winner.from_file, other, NULL) AS displaced",
            "is_new_key",
            *carry,
        )
        .withColumn(
            "action", expr("IF(action IS NULL OR is_new_key, action, 'updated')")
        )
    )
    return with_event_time(normalise_with_originals(merged_df)).selectExpr(
        *stored_df.columns
    )


def prepare_inserts(
    stored_df: DataFrame, incoming_df: DataFrame, replace: bool = False
) -> DataFrame:
    """Build the rows `merge_reports` would insert for dated reports with new, unique keys, without a shuffle."""
    inserts_df = stored_df.limit(0).unionByName(
        _prepare_incoming(incoming_df, replace), allowMissingColumns=True
    )
    return normalise_with_originals(inserts_df).selectExpr(*stored_df.columns)


def drop_file_records(stored_df: DataFrame) -> DataFrame:
    """Drop daily-file records from a cleaned table's rows and restore the reports they superseded."""
    superseded_df = stored_df.filter("displaced IS NOT NULL").select(
        *REPORT_KEY_COLUMNS, "displaced.*", "event_ts", "event_date"
    )
    return stored_df.filter("from_file IS NULL").unionByName(
        normalise_with_originals(superseded_df), allowMissingColumns=True
    )


def symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    flagged_df = combined_df.groupBy(*old_df.columns).agg(
        expr("min(is_new) = max(is_new) AS lone")
    )
    return flagged_df.filter("lone").drop("lone")


def merge_speed_corrections(
    stored_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the same key and `sog` as `merge_reports`, without reading the other value columns."""
    columns = (*REPORT_KEY_COLUMNS, "resend_id", "sog")
    combined_df = stored_df.select(*columns).unionByName(
        corrections_df.filter(is_valid()).select(*columns)
    )
    latest_sog = expr("max(struct(resend_id, sog)).sog AS sog")
    return (
        group_by_key(combined_df, REPORT_KEY_COLUMNS)
        .agg(latest_sog)
        .select(*REPORT_KEY_COLUMNS, "sog")
    )


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the 'inserted', 'deleted' and 'updated' keys, with their old and new position and speed."""
    unchanged_condition = " AND ".join(
        f"old.{name} <=> new.{name}" for name in VALUE_COLUMNS
    )
    output_columns = ("latitude", "longitude", "sog")
    return (
        null_safe_join(old_df, new_df, REPORT_KEY_COLUMNS, "full")
        .selectExpr(
            *(
                f"coalesce(old.{name}, new.{name}) AS {name}"
                for name in REPORT_KEY_COLUMNS
            ),
            f"""CASE WHEN old.mmsi IS NULL THEN 'inserted'
                     WHEN new.mmsi IS NULL THEN 'deleted'
                     WHEN NOT ({unchanged_condition}) THEN 'updated' END AS change""",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("old", "new")
                for name in output_columns
            ),
        )
        .filter("change IS NOT NULL")
    )


def _prepare_incoming(incoming_df: DataFrame, replace: bool) -> DataFrame:
    is_override = replace or "resend_id" in incoming_df.columns
    return incoming_df.filter(is_valid()).withColumn(
        "action", lit("inserted" if is_override else None)
    )
