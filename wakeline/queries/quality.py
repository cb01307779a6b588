"""Cleaning and data quality queries for position reports."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sampling import is_drawn
from wakeline.operators import audits, profiling
from wakeline.operators.cleaning import clean
from wakeline.plans.cleaning import quarantine_rejected, write_cleaned
from wakeline.plans.profiling import inspect_cleaned
from wakeline.queries.sql_parts import (
    CLEANED_REPORTS,
    REPORT_COLUMNS_SQL,
    EVENT_TS,
    IS_VALID_MMSI,
    IS_VALID_POSITION,
    IS_VALID_SPEED,
    ORDER_BY_ALL_COLUMNS,
    IS_VALID_REPORT,
)
from wakeline.schema import DOUBLE_COLUMNS, REPORT_TYPES
from wakeline.sources.tables import position_reports
from wakeline.storage.scratch import create_scratch_dir


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports, deduplicated by vessel and time, with normalised text and parsed timestamps."""
    return clean(position_reports(spark, data_dir))


CLEAN_REPORTS_SQL = f"SELECT * FROM {CLEANED_REPORTS}"


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reports that cleaning rejects and return them unmodified, with a rejection reason."""
    path = f"{create_scratch_dir(spark, 'rejected')}/quarantine"
    return quarantine_rejected(position_reports(spark, data_dir), path).read()


_REPORTS_WITH_REASON_SQL = f"""(
    SELECT *, CASE WHEN NOT {IS_VALID_POSITION} THEN 'position'
                   WHEN NOT {IS_VALID_SPEED} THEN 'speed'
                   WHEN NOT {IS_VALID_MMSI} THEN 'mmsi'
                   WHEN row_number() OVER (PARTITION BY {IS_VALID_REPORT}, mmsi, base_date_time
                                           ORDER BY {ORDER_BY_ALL_COLUMNS}, source_file) > 1
                   THEN 'duplicate' END AS reason
    FROM position_reports)"""

REJECTED_REPORTS_SQL = (
    f"SELECT * FROM {_REPORTS_WITH_REASON_SQL} WHERE reason IS NOT NULL"
)


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule, per source file and in total."""
    return audits.reconcile_cleaning(position_reports(spark, data_dir))


CLEANING_RECONCILIATION_SQL = f"""
SELECT source_file, count(*) AS rows_before,
       count(*) FILTER (reason = 'position') AS bad_position,
       count(*) FILTER (reason = 'speed') AS bad_speed,
       count(*) FILTER (reason = 'mmsi') AS bad_mmsi,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) - count(reason) AS rows_after, count(reason) AS removed,
       ((20000 * removed + rows_before) // (2 * nullif(rows_before, 0))) / 100 AS removed_pct
FROM {_REPORTS_WITH_REASON_SQL} GROUP BY ROLLUP (source_file)"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and report whether their rows conflict or span multiple files."""
    return audits.repeated_keys(position_reports(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
SELECT mmsi, base_date_time, count(*) AS copies, count(DISTINCT ({REPORT_COLUMNS_SQL})) AS versions,
       count(DISTINCT source_file) AS file_count, min(source_file) AS first_file,
       max(source_file) AS last_file
FROM position_reports WHERE {IS_VALID_REPORT} GROUP BY 1, 2 HAVING copies > 1"""


def report_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit timestamp formats, unparseable timestamps and late-arriving reports per daily file."""
    return audits.audit_timestamp_formats(position_reports(spark, data_dir))


REPORT_TIMES_SQL = rf"""
SELECT source_file,
       CASE WHEN base_date_time IS NULL THEN 'missing' WHEN event_ts IS NULL THEN 'unreadable'
            WHEN base_date_time[11] = 'T' THEN 't' ELSE 'space' END AS time_form,
       (try_cast(regexp_extract(source_file, '\d{{4}}-\d\d-\d\d') AS DATE) - event_ts::DATE)::INT
           AS days_late,
       count(*) AS report_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT *, {EVENT_TS} AS event_ts FROM position_reports) GROUP BY 1, 2, 3"""


def hourly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily file's hourly report counts with the median to detect outages and truncated files."""
    return audits.audit_hourly_coverage(position_reports(spark, data_dir))


HOURLY_COVERAGE_SQL = rf"""
WITH dated AS (
    SELECT source_file, {EVENT_TS} AS event_ts,
           try_cast(regexp_extract(source_file, '\d{{4}}-\d\d-\d\d') AS DATE) AS file_date
    FROM position_reports WHERE file_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM dated),
hours AS (
    SELECT source_file, file_date, unnest(range(24))::INT AS hour
    FROM calendar LEFT JOIN (SELECT DISTINCT source_file, file_date FROM dated) USING (file_date))
SELECT source_file, file_date, hour, count(event_ts) AS report_count,
       median(IF(source_file IS NULL, NULL, count(event_ts))) OVER (PARTITION BY hour) AS usual_count,
       source_file IS NULL OR 4 * report_count < usual_count AS is_thin
FROM hours LEFT JOIN (SELECT *, hour(event_ts) AS hour FROM dated WHERE event_ts::DATE = file_date)
     USING (source_file, file_date, hour)
GROUP BY 1, 2, 3"""


def unavailable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, "not available" and out-of-range navigation values per file and transceiver class."""
    return audits.audit_unavailable_values(position_reports(spark, data_dir))


UNAVAILABLE_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT source_file, transceiver, '{field}' AS field, count(*) AS total_records,
           count(*) FILTER ({field} IS NULL OR isnan({field})) AS missing_count,
           count(*) FILTER ({field} = {sentinel}::DOUBLE) AS unavailable_count,
           count(*) FILTER ({range_check}) AS usable_count,
           count(*) FILTER (NOT (isnan({field}) OR {field} = {sentinel}::DOUBLE OR {range_check}))
               AS out_of_range_count
    FROM position_reports GROUP BY 1, 2"""
    for field, sentinel, range_check in (
        ("latitude", 91, "abs(latitude) <= 90"),
        ("longitude", 181, "abs(longitude) <= 180"),
        ("sog", 102.3, "sog >= 0 AND sog < 102.3::DOUBLE"),
        ("cog", 360, "cog >= 0 AND cog < 360"),
        ("heading", 511, "heading >= 0 AND heading < 360"),
    )
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min and max of the raw reports' double columns."""
    return profiling.numeric_summary(position_reports(spark, data_dir))


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value
    FROM position_reports WHERE isfinite({name})""" for name in DOUBLE_COLUMNS)


def numeric_summary_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric summary on a 1% sample.

    Sampling is keyed on file name and row index, so duplicates are sampled independently and the
    sample is deterministic regardless of cluster size.
    """
    is_sampled = is_drawn(("_metadata.file_name", "_metadata.row_index"))
    return profiling.numeric_summary(
        position_reports(spark, data_dir).filter(is_sampled)
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers and codes that occur in at least 1% of reports, such as a factory-default MMSI."""
    return audits.find_frequent_values(position_reports(spark, data_dir))


FREQUENT_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS approx_count,
           (SELECT count(*) FROM position_reports) AS total_records
    FROM position_reports WHERE {name} IS NOT NULL
    GROUP BY {name} HAVING 100 * count(*) >= (SELECT count(*) FROM position_reports)"""
    for name in audits.CODE_COLUMNS
)


def inspect_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then profile each column with exact null and distinct counts."""
    path = f"{create_scratch_dir(spark, 'inspect')}/cleaned_reports"
    return inspect_cleaned(write_cleaned(clean_reports(spark, data_dir), path))


CLEANED_PROFILE_SQL = f"WITH cleaned AS {CLEANED_REPORTS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
           count(*) AS total_rows, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM cleaned"""
    for position, (name, data_type) in enumerate(
        {**REPORT_TYPES, "event_ts": "timestamp_ntz"}.items(), 1
    )
)
