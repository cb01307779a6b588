"""Vessel and fleet queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import fleet
from wakeline.operators.cleaning import select_timestamped_reports
from wakeline.queries.inputs import load_cleaned_reports, load_track_fixes
from wakeline.queries.sql_parts import (
    CLEANED_REPORTS,
    FIXES,
    TRAFFIC_AGGREGATES,
    double_to_decimal,
    mean,
)
from wakeline.sources.tables import position_reports


def vessel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vessels by report count, with their speed statistics and mean position."""
    return fleet.most_active_vessels(load_cleaned_reports(spark, data_dir))


VESSEL_SUMMARY_SQL = f"""
SELECT mmsi, count(*) AS observation_count, {mean("sog", 2)} AS avg_speed_knots,
       round({double_to_decimal("max(sog)")}, 2)::DOUBLE AS max_speed_knots,
       {mean("latitude", 4)} AS avg_latitude, {mean("longitude", 4)} AS avg_longitude
FROM {CLEANED_REPORTS} GROUP BY mmsi ORDER BY observation_count DESC, mmsi LIMIT 20"""


def vessel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vessel's active period, speeds and mean position, handling the antimeridian."""
    return fleet.summarise_vessel_activity(load_track_fixes(spark, data_dir))


VESSEL_ACTIVITY_SQL = f"""
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east ** 2 + north ** 2) >= 1e-9 THEN degrees(atan2(east, north)) END
           AS centre_longitude
FROM (SELECT mmsi, count(*) AS fix_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
             count(DISTINCT event_date) AS active_days, avg(sog) AS avg_speed_knots,
             max(sog) AS max_speed_knots, avg(latitude) AS avg_latitude,
             avg(sin(radians(longitude))) AS east, avg(cos(radians(longitude))) AS north
      FROM {FIXES} GROUP BY mmsi)"""


def vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known name, identifiers and dimensions per MMSI, with its distinct name count."""
    return fleet.vessel_register(load_track_fixes(spark, data_dir, through="width"))


VESSEL_REGISTER_SQL = f"""
SELECT mmsi, max(event_ts) AS last_ts,
       arg_max(vessel_name, event_ts) FILTER (vessel_name <> '') AS vessel_name,
       arg_max(imo, event_ts) FILTER (imo <> '') AS imo,
       arg_max(call_sign, event_ts) FILTER (call_sign <> '') AS call_sign,
       arg_max(vessel_type, event_ts) FILTER (vessel_type IS NOT NULL) AS vessel_type,
       arg_max(length, event_ts) FILTER (NOT isnan(length)) AS length,
       arg_max(width, event_ts) FILTER (NOT isnan(width)) AS width,
       count(DISTINCT nullif(vessel_name, '')) AS name_count,
       count(DISTINCT nullif(call_sign, '')) AS call_sign_count
FROM {FIXES} GROUP BY mmsi"""


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned vessels per day."""
    return fleet.fleet_turnover(
        select_timestamped_reports(position_reports(spark, data_dir))
    )


FLEET_TURNOVER_SQL = f"""
WITH active AS (SELECT DISTINCT mmsi, event_date FROM {FIXES}),
days AS (
    SELECT today.event_date, count(*) AS active_vessels,
           count(*) FILTER (today.event_date = first_date) AS new_vessels,
           count(yesterday.mmsi) AS staying_vessels
    FROM active today
    JOIN (SELECT mmsi, min(event_date) AS first_date FROM active GROUP BY 1) USING (mmsi)
    LEFT JOIN active yesterday
           ON yesterday.mmsi = today.mmsi AND yesterday.event_date = today.event_date - 1
    GROUP BY 1)
SELECT today.*, today.active_vessels - today.new_vessels - today.staying_vessels AS returning_vessels,
       coalesce(yesterday.active_vessels, 0) - today.staying_vessels AS gone_vessels
FROM days today LEFT JOIN days yesterday ON yesterday.event_date = today.event_date - 1"""


def station_kind_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned traffic by station type, such as ship, buoy, coast station or invalid MMSI."""
    return fleet.traffic_by_station_kind(load_cleaned_reports(spark, data_dir))


STATION_KINDS_SQL = f"""
SELECT CASE WHEN id IS NULL THEN 'not a number'
            WHEN id // 1000000 BETWEEN 200 AND 799 THEN 'ship'
            WHEN id // 100000 BETWEEN 200 AND 799 THEN 'group of ships'
            WHEN id // 10000 BETWEEN 200 AND 799 THEN 'coast station'
            WHEN id // 1000 BETWEEN 111200 AND 111799 THEN 'rescue aircraft'
            WHEN id // 100000 BETWEEN 8200 AND 8799 THEN 'handheld radio'
            WHEN id // 1000000 IN (970, 972, 974) THEN 'distress beacon'
            WHEN id // 10000 BETWEEN 98200 AND 98799 THEN 'craft of a parent ship'
            WHEN id // 10000 BETWEEN 99200 AND 99799 THEN 'aid to navigation'
            ELSE 'unassigned' END AS station_kind, {TRAFFIC_AGGREGATES}
FROM (SELECT *, IF(regexp_full_match(mmsi, '[0-9]+'), try_cast(mmsi AS INT), NULL) AS id FROM {CLEANED_REPORTS})
GROUP BY 1"""
