"""Vessel track and voyage queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import (
    encounters,
    lanes,
    segments,
    shared_ids,
    simplifying,
    tracks,
    voyages,
)
from wakeline.queries.inputs import load_track_fixes
from wakeline.queries.sql_parts import (
    FIXES,
    LEGS,
    grid_cell_columns,
    distance_nm,
    build_legs_sql,
)


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance sailed and time tracked per vessel and day."""
    return tracks.daily_distance(load_track_fixes(spark, data_dir, through="latitude"))


DAILY_DISTANCE_SQL = f"""
SELECT mmsi, event_date, count(*) AS leg_count, sum(seconds)::BIGINT AS tracked_seconds,
       sum(distance_nm) AS distance_nm
FROM {LEGS} WHERE seconds < 1800 AND knots <= 50 GROUP BY 1, 2"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible jumps between consecutive positions, which indicate bad fixes or shared MMSIs."""
    return tracks.find_position_jumps(
        load_track_fixes(spark, data_dir, through="latitude")
    )


POSITION_JUMPS_SQL = f"""
SELECT mmsi, from_ts, to_ts, from_latitude, from_longitude, to_latitude, to_longitude, distance_nm,
       knots AS implied_knots
FROM {LEGS} WHERE distance_nm > 1 AND knots > 50"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells where moving vessels stop reporting, to distinguish poor reception from a lack of traffic."""
    return tracks.coverage_gaps(load_track_fixes(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
SELECT {grid_cell_columns()}, count(*) AS leg_count, count(*) FILTER (seconds >= 1800) AS gap_count,
       count(DISTINCT mmsi) FILTER (seconds >= 1800) AS silent_vessels,
       median(seconds) FILTER (seconds >= 1800) AS median_gap_seconds
FROM (SELECT *, from_latitude AS latitude, from_longitude AS longitude FROM {LEGS})
WHERE from_sog >= 0.5 GROUP BY 1, 2 HAVING gap_count > 0"""


def stop_and_trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vessel's track into stops and trips."""
    return segments.stops_and_trips(load_track_fixes(spark, data_dir))


SEGMENTS_SQL = f"""
WITH kinds AS (SELECT *, IF(sog < 0.5, 'stop', 'trip') AS kind FROM {FIXES} WHERE sog IS NOT NULL),
starts AS (
    SELECT *, IF(kind = lag(kind) OVER track
                 AND event_ts < lag(event_ts) OVER track + INTERVAL 30 MINUTE, 0, 1) AS is_start
    FROM kinds WINDOW track AS (PARTITION BY mmsi ORDER BY event_ts)),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY mmsi ORDER BY event_ts) AS n FROM starts)
SELECT mmsi, min(event_ts) AS start_ts, max(event_ts) AS end_ts, kind, count(*) AS fix_count,
       arg_min(latitude, event_ts) AS start_latitude, arg_min(longitude, event_ts) AS start_longitude,
       arg_max(latitude, event_ts) AS end_latitude, arg_max(longitude, event_ts) AS end_longitude,
       avg(sog) AS avg_sog
FROM numbered GROUP BY mmsi, kind, n"""


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate directed traffic flows between grid cells for route visualisation."""
    return tracks.cell_transitions(
        load_track_fixes(spark, data_dir, through="latitude")
    )


CELL_TRANSITIONS_SQL = f"""
SELECT from_latitude_zone, from_longitude_zone, to_latitude_zone, to_longitude_zone,
       count(*) AS transition_count, count(DISTINCT mmsi) AS unique_vessels,
       count(*) / sum(count(*)) OVER (PARTITION BY from_latitude_zone, from_longitude_zone) AS share
FROM (SELECT mmsi, {grid_cell_columns(prefix="from_")}, {grid_cell_columns(prefix="to_")} FROM {LEGS} WHERE seconds < 1800)
WHERE from_latitude_zone <> to_latitude_zone OR from_longitude_zone <> to_longitude_zone
GROUP BY 1, 2, 3, 4"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that came within 0.1 nautical miles, such as near misses and tows."""
    return encounters.find_close_encounters(load_track_fixes(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""
WITH moving AS (FROM {FIXES} WHERE sog >= 0.5)
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, count(*) AS contact_count,
       min(least(a.event_ts, b.event_ts)) AS first_ts,
       max(greatest(a.event_ts, b.event_ts)) AS last_ts,
       min({distance_nm("a.", "b.")}) AS min_distance_nm
FROM moving a JOIN moving b
  ON b.event_ts BETWEEN a.event_ts - INTERVAL 60 SECOND AND a.event_ts + INTERVAL 60 SECOND
WHERE IF(a.mmsi < b.mmsi, {distance_nm("a.", "b.")} <= 0.1, false) GROUP BY 1, 2"""


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster whole trips of similar shape into shipping lanes, each with its centre line and traffic."""
    return lanes.build_shipping_lanes(load_track_fixes(spark, data_dir))


def split_shared_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a track number to each fix to separate vessels that share an MMSI."""
    return shared_ids.split_shared_ids(
        load_track_fixes(spark, data_dir, through="call_sign")
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each track to the fixes needed to replay it within a tolerance of 0.05 nautical miles."""
    return simplifying.simplify_tracks(
        load_track_fixes(spark, data_dir, through="latitude")
    )


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vessel-hours per grid cell, independent of each vessel's reporting interval."""
    return voyages.traffic_density(
        load_track_fixes(spark, data_dir, through="latitude")
    )


TRAFFIC_DENSITY_SQL = f"""
WITH minutes AS (
    SELECT *, unnest(range(date_trunc('minute', from_ts), to_ts, INTERVAL 1 MINUTE)) AS minute,
           to_longitude - from_longitude AS east
    FROM {LEGS} WHERE seconds < 1800 AND knots <= 50),
placed AS (
    SELECT mmsi, knots, date_diff('second', from_ts, minute) / seconds AS part,
           from_latitude + (to_latitude - from_latitude) * part AS latitude,
           from_longitude + IF(abs(east) > 180, east - 360 * sign(east), east) * part AS unwrapped,
           IF(abs(unwrapped) > 180, unwrapped - 360 * sign(unwrapped), unwrapped) AS longitude
    FROM minutes WHERE minute >= from_ts)
SELECT {grid_cell_columns()}, count(*) / 60 AS vessel_hours, count(*) FILTER (knots >= 0.5) / 60 AS moving_hours,
       count(DISTINCT mmsi) AS unique_vessels
FROM placed GROUP BY 1, 2"""


def voyage_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voyage counts and durations between consecutive port calls by origin and destination cell."""
    return voyages.voyage_flows(stop_and_trip_segments(spark, data_dir))


VOYAGE_FLOWS_SQL = f"""
WITH calls AS (FROM ({SEGMENTS_SQL}) WHERE kind = 'stop' AND end_ts >= start_ts + INTERVAL 15 MINUTE),
voyages AS (
    SELECT mmsi, end_latitude AS from_latitude, end_longitude AS from_longitude,
           lead(start_latitude) OVER vessel AS to_latitude,
           lead(start_longitude) OVER vessel AS to_longitude,
           date_diff('second', end_ts, lead(start_ts) OVER vessel) / 3600 AS hours
    FROM calls WINDOW vessel AS (PARTITION BY mmsi ORDER BY start_ts))
FROM (SELECT {grid_cell_columns(prefix="from_")}, {grid_cell_columns(prefix="to_")}, count(*) AS voyage_count,
             count(DISTINCT mmsi) AS unique_vessels, min(hours) AS min_hours, avg(hours) AS avg_hours
      FROM voyages WHERE {distance_nm("from_", "to_")} <= 50 * hours GROUP BY 1, 2, 3, 4)
WHERE from_latitude_zone <> to_latitude_zone OR from_longitude_zone <> to_longitude_zone"""


def draft_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when and where vessels were loaded or unloaded, based on changes in reported draft."""
    return voyages.detect_draft_changes(
        load_track_fixes(spark, data_dir, through="draft")
    )


_FIXES_WITH_DRAFT = f"""(
    SELECT * REPLACE (nullif(nullif(imo, ''), 'IMO0000000') AS imo,
                      IF(length > 0 AND NOT isnan(length), length, NULL) AS length,
                      IF(width > 0 AND NOT isnan(width), width, NULL) AS width),
           coalesce(sign, max(sign) OVER (PARTITION BY mmsi, name), name) AS ship
    FROM (SELECT *, nullif(call_sign, '') AS sign, nullif(vessel_name, '') AS name FROM {FIXES})
    WHERE draft > 0 AND isfinite(draft))"""

DRAFT_CHANGES_SQL = f"""
SELECT mmsi, from_ts, to_ts, to_latitude AS latitude, to_longitude AS longitude, from_draft, to_draft,
       IF(to_draft > from_draft, 'loaded', 'unloaded') AS change
FROM {build_legs_sql(_FIXES_WITH_DRAFT, "mmsi, ship")}
WHERE abs(to_draft - from_draft) >= 0.4995 AND knots <= 50"""
