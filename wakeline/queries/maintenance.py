"""Incremental maintenance of stored tables as corrections and new periods arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.functions.measures import mean_speed
from wakeline.plans.archive import (
    upsert_period,
    initialise_history,
    write_typed_archive,
)
from wakeline.plans.cleaning import load_files, write_cleaned
from wakeline.plans.corrections import (
    apply_correction_batches,
    get_daily_report_table,
    refresh_daily_report,
    write_daily_report,
)
from wakeline.plans.redelivery import land_revisions, plan_revisions
from wakeline.queries.inputs import create_scratch_workflow
from wakeline.queries.quality import clean_reports
from wakeline.queries.sql_parts import (
    CLEANED_REPORTS,
    CLEANED_ARCHIVE,
    REPORT_COLUMNS_SQL,
    EVENT_TS,
    REPLACE_NORMALISED_COLUMNS,
    ARCHIVE_CAST_COLUMNS,
    TRAFFIC_AGGREGATES,
    IS_VALID_REPORT,
    cleaned,
    build_delivered_records_sql,
    mean,
    try_cast_number,
)
from wakeline.schema import NUMERIC_COLUMNS, REPORT_COLUMNS, REPORT_TYPES
from wakeline.sources.tables import archived_reports, position_reports, resent_reports
from wakeline.storage.scratch import create_scratch_dir


def merge_resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, upsert each batch of corrections, and return the merged rows."""
    path = f"{create_scratch_dir(spark, 'merge')}/cleaned_reports"
    table = write_cleaned(clean_reports(spark, data_dir), path)
    apply_correction_batches(table, resent_reports(spark, data_dir))
    return table.read().selectExpr(
        *REPORT_COLUMNS, "resend_id", "coalesce(action, 'kept') AS action"
    )


MERGED_REPORTS_SQL = f"""
SELECT *, CASE WHEN resend_id IS NULL THEN 'kept'
               WHEN bool_or(resend_id IS NULL) OVER same_key THEN 'updated'
               ELSE 'inserted' END AS action
FROM (SELECT {REPORT_COLUMNS_SQL}, NULL::BIGINT AS resend_id FROM {CLEANED_REPORTS}
      UNION ALL BY NAME SELECT * EXCLUDE (batch_no) {REPLACE_NORMALISED_COLUMNS} FROM resent_reports WHERE {IS_VALID_REPORT})
WINDOW same_key AS (PARTITION BY mmsi, base_date_time)
QUALIFY row_number() OVER (same_key ORDER BY resend_id DESC NULLS LAST) = 1"""


def refresh_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact daily report, then recompute only the dates affected by corrections."""
    scratch_dir = create_scratch_dir(spark, "refresh")
    cleaned_table = write_cleaned(
        clean_reports(spark, data_dir), f"{scratch_dir}/cleaned_reports"
    )
    report_table = get_daily_report_table(spark, f"{scratch_dir}/daily_traffic")
    write_daily_report(report_table, cleaned_table.read())
    refresh_daily_report(report_table, cleaned_table, resent_reports(spark, data_dir))
    return report_table.read().drop("event_date")


REFRESHED_DAILY_TRAFFIC_SQL = f"""
SELECT base_date_time[1:10] AS date, count(*) FILTER (action <> 'inserted') AS records_before,
       bool_or(action <> 'kept') AS refreshed, {TRAFFIC_AGGREGATES}
FROM ({MERGED_REPORTS_SQL}) WHERE base_date_time IS NOT NULL GROUP BY 1"""


def maintain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, daily files, corrections and revised files, tagging each row with its origin."""
    workflow = create_scratch_workflow(spark, data_dir)
    history_table = initialise_history(
        archived_reports(spark, data_dir), workflow.layout.cleaned
    )
    workflow.land()
    load_files(workflow.layout.raw, history_table)
    apply_correction_batches(history_table, resent_reports(spark, data_dir))
    land_revisions(workflow.deliveries, workflow.source, workflow.layout.revised)
    plan_revisions(workflow.layout.revised, history_table).run()
    origin_expr = "CASE WHEN resend_id IS NOT NULL THEN 'resend' WHEN from_file THEN 'file' ELSE 'archive' END"
    return history_table.read().selectExpr(
        *REPORT_COLUMNS,
        "event_ts",
        "event_date",
        f"{origin_expr} AS origin",
        "resend_id",
    )


MAINTAINED_HISTORY_SQL = f"""
SELECT {REPORT_COLUMNS_SQL}, {EVENT_TS} AS event_ts, event_ts::DATE AS event_date, origin, resend_id
FROM (SELECT * EXCLUDE (batch_no) {REPLACE_NORMALISED_COLUMNS}, 'resend' AS origin FROM resent_reports WHERE {IS_VALID_REPORT}
      UNION ALL BY NAME SELECT {REPORT_COLUMNS_SQL}, 'file' AS origin FROM {cleaned(build_delivered_records_sql("max"))}
      UNION ALL BY NAME SELECT {REPORT_COLUMNS_SQL}, 'archive' AS origin FROM {CLEANED_ARCHIVE})
QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY origin DESC, resend_id DESC) = 1"""


def retype_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string archive to the report schema and write it, keeping rows with unparseable values."""
    path = f"{create_scratch_dir(spark, 'retype')}/typed_archive"
    typed_df = write_typed_archive(archived_reports(spark, data_dir), path).read()
    return typed_df.select(
        *REPORT_COLUMNS, "event_ts", "event_date", "unreadable_count"
    )


_UNPARSEABLE_COUNT_SQL = " + ".join(
    f"IF(trim({qualified_name}, ' ') <> '' AND {try_cast_number(qualified_name, REPORT_TYPES[name])} IS NULL, 1, 0)"
    for name in NUMERIC_COLUMNS
    for qualified_name in [f"archived_reports.{name}"]
)

TYPED_ARCHIVE_SQL = f"""
SELECT {ARCHIVE_CAST_COLUMNS}, {EVENT_TS} AS event_ts, event_ts::DATE AS event_date,
       {_UNPARSEABLE_COUNT_SQL} AS unreadable_count
FROM archived_reports"""


def append_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current period into the history table and count unchanged, updated and inserted rows per date."""
    path = f"{create_scratch_dir(spark, 'history')}/history"
    history_table = initialise_history(archived_reports(spark, data_dir), path)
    upsert_period(history_table, position_reports(spark, data_dir))
    return (
        history_table.read()
        .groupBy("event_date")
        .agg(
            expr("count_if(action IS NULL) AS from_archive"),
            expr("count_if(action = 'updated') AS replaced"),
            expr("count_if(action = 'inserted') AS added"),
            expr("count(*) AS total_records"),
            mean_speed(),
        )
    )


HISTORY_SUMMARY_SQL = f"""
WITH history AS (
    SELECT coalesce(fresh.event_date, kept.event_date) AS event_date,
           kept.mmsi IS NOT NULL AS is_old, fresh.mmsi IS NOT NULL AS is_new,
           IF(is_new, fresh.sog, kept.sog) AS sog
    FROM {CLEANED_ARCHIVE} kept FULL JOIN {CLEANED_REPORTS} fresh
      ON kept.mmsi = fresh.mmsi AND kept.base_date_time IS NOT DISTINCT FROM fresh.base_date_time)
SELECT event_date, count(*) FILTER (NOT is_new) AS from_archive,
       count(*) FILTER (is_old AND is_new) AS replaced, count(*) FILTER (NOT is_old) AS added,
       count(*) AS total_records, {mean("sog", 2)} AS avg_speed_knots
FROM history GROUP BY 1"""
