"""Queries over the delivered daily files."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import audits
from wakeline.plans.cleaning import load_files, read_cleaned
from wakeline.plans.profiling import profile_raw_folder
from wakeline.plans.redelivery import land_revisions, reload_revised_files
from wakeline.queries.inputs import create_scratch_workflow
from wakeline.queries.sql_parts import (
    REPORT_COLUMNS_SQL,
    CSV_FIELDS,
    IS_RECORD,
    grid_cell_columns,
    cleaned,
    build_delivered_records_sql,
    try_cast_number,
)
from wakeline.schema import CSV_HEADER, REPORT_COLUMNS, REPORT_TYPES
from wakeline.sources.raw_files import read_raw_reports
from wakeline.sources.tables import file_deliveries, file_lines


def scan_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files and read them as typed reports. Malformed fields become null; the row is kept."""
    workflow = create_scratch_workflow(spark, data_dir)
    workflow.land()
    records_df = read_raw_reports(spark, workflow.layout.raw)
    return records_df.selectExpr("source_file AS file_name", *REPORT_COLUMNS)


DAILY_FILE_RECORDS_SQL = f"SELECT source_file AS file_name, {REPORT_COLUMNS_SQL} FROM {build_delivered_records_sql()}"


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files and return each column's missing count and approximate distinct count."""
    workflow = create_scratch_workflow(spark, data_dir)
    workflow.land()
    return profile_raw_folder(spark, workflow.layout.raw)


RAW_PROFILE_SQL = f"WITH records AS {build_delivered_records_sql()}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           count(*) AS total_records,
           count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if data_type == "double" else ""})
               AS missing_count,
           count(DISTINCT {name}) AS approx_distinct
    FROM records"""
    for position, (name, data_type) in enumerate(REPORT_TYPES.items(), 1)
)


def clean_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files, clean them into a date-partitioned table and return its rows."""
    workflow = create_scratch_workflow(spark, data_dir)
    workflow.run(["land", "clean"])
    return read_cleaned(workflow.cleaned).select(
        *REPORT_COLUMNS, "event_ts", "event_date"
    )


CLEANED_FILES_SQL = (
    f"SELECT * EXCLUDE (source_file) FROM {cleaned(build_delivered_records_sql())}"
)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pipeline stage, from landing to export, and return counts of the stored outputs."""
    workflow = create_scratch_workflow(spark, data_dir)
    workflow.run()
    return workflow.account()


RUN_SUMMARY_SQL = f"""
WITH records AS {build_delivered_records_sql()}, cleaned AS {cleaned("records")},
reports(measure, value) AS (
    SELECT 'daily_rows', count(DISTINCT base_date_time[1:10]) FROM cleaned
    UNION ALL SELECT 'hourly_rows', count(DISTINCT base_date_time[12:13]) FROM cleaned
    UNION ALL SELECT 'vessel_rows', least(20, count(DISTINCT mmsi)) FROM cleaned
    UNION ALL SELECT 'geographic_rows', count(*) FROM (SELECT DISTINCT {grid_cell_columns()} FROM cleaned))
SELECT * FROM reports
UNION ALL SELECT 'exported_rows', sum(value)::BIGINT FROM reports
UNION ALL SELECT 'files', count(DISTINCT file_name) FROM file_deliveries
          WHERE is_complete AND file_name ILIKE '%.csv' AND file_name NOT LIKE '%/%'
UNION ALL SELECT 'raw_records', count(*) FROM records
UNION ALL SELECT 'cleaned_records', count(*) FROM cleaned
UNION ALL SELECT 'clustered_records', count(*) FROM cleaned
          WHERE sog BETWEEN 0 AND 50 AND cog BETWEEN 0 AND 360"""


def reload_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial deliveries, apply the revisions and return the changed reports."""
    workflow = create_scratch_workflow(spark, data_dir)
    workflow.land()
    load_files(workflow.layout.raw, workflow.cleaned)
    land_revisions(workflow.deliveries, workflow.source, workflow.layout.revised)
    return reload_revised_files(workflow.layout.revised, workflow.cleaned)


REVISED_REPORTS_SQL = f"""
WITH before AS (SELECT {REPORT_COLUMNS_SQL} FROM {cleaned(build_delivered_records_sql("min"))}),
after AS (SELECT {REPORT_COLUMNS_SQL} FROM {cleaned(build_delivered_records_sql("max"))}),
gone AS (FROM before EXCEPT FROM after), come AS (FROM after EXCEPT FROM before)
SELECT coalesce(gone.mmsi, come.mmsi) AS mmsi,
       coalesce(gone.base_date_time, come.base_date_time) AS base_date_time,
       CASE WHEN gone.mmsi IS NULL THEN 'inserted' WHEN come.mmsi IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       gone.latitude AS old_latitude, gone.longitude AS old_longitude, gone.sog AS old_sog,
       come.latitude AS new_latitude, come.longitude AS new_longitude, come.sog AS new_sog
FROM gone FULL JOIN come
  ON gone.mmsi = come.mmsi AND gone.base_date_time IS NOT DISTINCT FROM come.base_date_time"""


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's header with the expected header, since fields are read by position."""
    return audits.audit_headers(
        file_deliveries(spark, data_dir), file_lines(spark, data_dir)
    )


FILE_HEADERS_SQL = f"""
WITH heads AS (
    SELECT delivery_id, arg_min(line, line_id) FILTER (({IS_RECORD}) OR line = '{CSV_HEADER}') AS line,
           count(*) FILTER ({IS_RECORD}) AS records
    FROM file_lines GROUP BY 1),
named AS (
    SELECT *, {list(REPORT_COLUMNS)} AS expected,
           IF(line IS NULL, [], [translate(trim(name, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
                                 FOR name IN {CSV_FIELDS}]) AS names,
           [name FOR name IN expected IF name NOT IN names] AS missing
    FROM file_deliveries LEFT JOIN heads USING (delivery_id))
SELECT delivery_id, file_name, line AS header,
       CASE WHEN line IS NULL THEN 'empty' WHEN line = '{CSV_HEADER}' THEN 'ok'
            WHEN missing = expected THEN 'absent' ELSE 'differs' END AS verdict,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN expected
                                 IF list_position(names, name) <> list_position(expected, name)], ','), '')
           AS moved_columns,
       (len(names) - len(expected) + len(missing))::INT AS extra_fields, coalesce(records, 0) AS record_count
FROM named"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that do not match the schema, which the reader would fill with nulls."""
    return audits.find_malformed_lines(file_lines(spark, data_dir))


_UNPARSEABLE_COLUMNS_SQL = ", ".join(
    f"IF(fields[{position}] <> '' AND {try_cast_number(f'fields[{position}]', data_type)} IS NULL, '{name}', NULL)"
    for position, (name, data_type) in enumerate(REPORT_TYPES.items(), 1)
    if data_type != "string"
)

MALFORMED_LINES_SQL = f"""
SELECT line_id, delivery_id,
       CASE WHEN field_count < 17 THEN 'short' WHEN field_count > 17 THEN 'long'
            WHEN bad_columns <> '' THEN 'number' END AS problem,
       field_count, bad_columns, line
FROM (SELECT *, len(fields)::INT AS field_count, concat_ws(',', {_UNPARSEABLE_COLUMNS_SQL}) AS bad_columns
      FROM (SELECT *, {CSV_FIELDS} AS fields FROM file_lines WHERE {IS_RECORD}))
WHERE problem IS NOT NULL"""
