"""Time-based traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import traffic
from wakeline.queries.inputs import load_cleaned_reports, load_track_fixes
from wakeline.queries.sql_parts import CLEANED_REPORTS, FIXES, TRAFFIC_AGGREGATES, mean


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report count, approximate vessel count and mean speed per day."""
    return traffic.daily_traffic(load_cleaned_reports(spark, data_dir))


DAILY_TRAFFIC_SQL = f"""
SELECT base_date_time[1:10] AS date, {TRAFFIC_AGGREGATES}
FROM {CLEANED_REPORTS} WHERE base_date_time IS NOT NULL GROUP BY 1 ORDER BY 1"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report count, approximate vessel count and mean speed per hour of day, across all days."""
    return traffic.hourly_traffic(load_cleaned_reports(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
SELECT base_date_time[12:13] AS hour, {TRAFFIC_AGGREGATES}
FROM {CLEANED_REPORTS} WHERE base_date_time IS NOT NULL GROUP BY 1 ORDER BY 1"""


def traffic_rollup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact traffic metrics by date and hour, with subtotals for each and a grand total."""
    return traffic.traffic_rollup(load_cleaned_reports(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
SELECT ['date_hour', 'date', 'hour', 'all'][grouping(date, hour) + 1] AS level, date, hour, {TRAFFIC_AGGREGATES}
FROM (SELECT *, base_date_time[1:10] AS date, base_date_time[12:13] AS hour FROM {CLEANED_REPORTS})
WHERE base_date_time IS NOT NULL GROUP BY CUBE (date, hour) HAVING count(*) > 0"""


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and peak vessel counts by weekday and hour."""
    return traffic.weekly_traffic_pattern(load_track_fixes(spark, data_dir))


WEEKDAY_HOUR_TRAFFIC_SQL = f"""
WITH timed AS (SELECT *, isodow(event_ts)::INT AS weekday, hour(event_ts)::INT AS hour FROM {FIXES}),
days AS (SELECT weekday, count(DISTINCT event_date) AS day_count FROM timed GROUP BY 1),
heard AS (
    SELECT weekday, hour, sum(vessels) AS vessel_hours, max(vessels) AS peak_vessels
    FROM (SELECT weekday, hour, event_date, count(DISTINCT mmsi) AS vessels FROM timed GROUP BY ALL)
    GROUP BY ALL),
speeds AS (
    SELECT weekday, hour, count(*) AS fix_count, {mean("sog", 2)} AS avg_speed_knots
    FROM timed GROUP BY 1, 2)
SELECT weekday, hour, fix_count, day_count, vessel_hours / day_count AS avg_vessels, peak_vessels,
       avg_speed_knots
FROM speeds JOIN heard USING (weekday, hour) JOIN days USING (weekday)"""


def speed_by_vessel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a speed histogram for each vessel type and navigation status."""
    return traffic.speed_histogram(
        load_cleaned_reports(spark, data_dir, through="status")
    )


SPEED_BY_VESSEL_TYPE_SQL = f"""
SELECT vessel_type, status, floor(sog)::INT AS speed_bin, count(*) AS total_records,
       count(DISTINCT mmsi) AS unique_vessels,
       count(*) / sum(count(*)) OVER (PARTITION BY vessel_type, status) AS share
FROM {CLEANED_REPORTS} GROUP BY 1, 2, 3"""
