"""Geospatial traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import areas, maps
from wakeline.queries.inputs import (
    load_cleaned_archive,
    load_cleaned_reports,
    load_track_fixes,
)
from wakeline.queries.sql_parts import (
    CLEANED_REPORTS,
    CLEANED_ARCHIVE,
    FIXES,
    TRAFFIC_AGGREGATES,
    grid_cell_columns,
)
from wakeline.storage.scratch import create_scratch_dir
from wakeline.storage.tables import PartitionedTable


def geographic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report count, approximate vessel count and mean speed per 0.1-degree grid cell, busiest first."""
    return maps.geographic_traffic(load_cleaned_reports(spark, data_dir))


GEOGRAPHIC_TRAFFIC_SQL = f"""
SELECT {grid_cell_columns()}, {TRAFFIC_AGGREGATES} FROM {CLEANED_REPORTS} GROUP BY 1, 2 ORDER BY total_records DESC, 1, 2"""


def geographic_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic with exact vessel counts at grid resolutions of 1, 0.1 and 0.01 degrees."""
    return maps.traffic_by_zoom_level(load_cleaned_reports(spark, data_dir))


ZOOM_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT {decimals} AS decimals, {grid_cell_columns(decimals)}, {TRAFFIC_AGGREGATES} FROM {CLEANED_REPORTS} GROUP BY 2, 3"
    for decimals in (0, 1, 2)
)


def daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 grid cells by distinct vessel count."""
    return maps.daily_hotspots(load_track_fixes(spark, data_dir))


DAILY_HOTSPOTS_SQL = f"""
SELECT event_date,
       row_number() OVER (PARTITION BY event_date
           ORDER BY unique_vessels DESC, fix_count DESC, latitude_zone, longitude_zone)::INT AS place,
       latitude_zone, longitude_zone, unique_vessels, fix_count,
       fix_count / sum(fix_count) OVER (PARTITION BY event_date) AS day_share
FROM (SELECT event_date, {grid_cell_columns()}, count(DISTINCT mmsi) AS unique_vessels, count(*) AS fix_count
      FROM {FIXES} GROUP BY 1, 2, 3)
QUALIFY place <= 20"""


def cell_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per grid cell to show spread that the mean does not capture."""
    return maps.speed_percentiles(load_cleaned_reports(spark, data_dir))


CELL_SPEEDS_SQL = f"""
SELECT {grid_cell_columns()}, list(sog ORDER BY sog) AS speeds FROM {CLEANED_REPORTS} WHERE sog IS NOT NULL GROUP BY 1, 2"""


def rolling_unique_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day and rolling 7-day distinct vessels per one-degree cell from stored daily sketches."""
    sketches_df = maps.daily_vessel_sketches(load_track_fixes(spark, data_dir))
    sketch_table = PartitionedTable.create(
        sketches_df, f"{create_scratch_dir(spark, 'rolling')}/vessel_sketches"
    )
    return maps.rolling_vessel_counts(sketch_table.read())


ROLLING_VESSELS_SQL = f"""
WITH visits AS (SELECT {grid_cell_columns(0, kind="INT")}, event_date, mmsi, count(*) AS n FROM {FIXES} GROUP BY ALL),
days AS (SELECT latitude_zone, longitude_zone, event_date, sum(n)::BIGINT AS fix_count,
                count(*) AS vessels_1d
         FROM visits GROUP BY ALL)
SELECT days.*, count(DISTINCT mmsi) AS vessels_7d
FROM days JOIN visits USING (latitude_zone, longitude_zone)
WHERE visits.event_date BETWEEN days.event_date - 6 AND days.event_date GROUP BY ALL"""


def busy_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-traffic cells into connected components, such as harbours and their approaches."""
    return areas.find_busy_areas(
        load_cleaned_reports(spark, data_dir, through="latitude")
    )


BUSY_AREAS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT mmsi, round(latitude_zone * 10)::INT AS y,
           (round(longitude_zone * 10)::INT + 1800) % 3600 - 1800 AS x
    FROM (SELECT mmsi, {grid_cell_columns()} FROM {CLEANED_REPORTS})),
busy AS (SELECT y, x FROM placed GROUP BY y, x QUALIFY count(*) >= avg(count(*)) OVER ()),
touching AS (
    SELECT [a.y, a.x] AS here, [b.y, b.x] AS there
    FROM busy a JOIN busy b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) IN (0, 1, 3599)),
reach(here, there) AS (
    FROM touching
    UNION SELECT reach.here, touching.there FROM reach JOIN touching ON reach.there = touching.here),
named AS (SELECT here, min(there) AS area FROM reach GROUP BY here)
SELECT area[1] / 10 AS latitude_zone, area[2] / 10 AS longitude_zone,
       count(DISTINCT here) AS cell_count, count(*) AS total_records,
       count(DISTINCT mmsi) AS unique_vessels
FROM placed JOIN named ON here = [y, x] GROUP BY area"""


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic in the archived and current periods per one-degree cell."""
    return maps.compare_periods(
        load_cleaned_archive(spark, data_dir, through="sog"),
        load_cleaned_reports(spark, data_dir, "latitude"),
    )


PERIOD_COMPARISON_SQL = f"""
WITH placed AS (
    SELECT {grid_cell_columns(0, kind="INT")}, mmsi, true AS is_old FROM {CLEANED_ARCHIVE}
    UNION ALL SELECT {grid_cell_columns(0, kind="INT")}, mmsi, false FROM {CLEANED_REPORTS})
SELECT latitude_zone, longitude_zone,
       count(*) FILTER (is_old) AS archive_records, count(*) FILTER (NOT is_old) AS current_records,
       archive_records / nullif(sum(archive_records) OVER (), 0) AS archive_share,
       current_records / nullif(sum(current_records) OVER (), 0) AS current_share,
       count(DISTINCT mmsi) FILTER (is_old) AS archive_vessels,
       count(DISTINCT mmsi) FILTER (NOT is_old) AS current_vessels,
       archive_vessels + current_vessels - count(DISTINCT mmsi) AS common_vessels
FROM placed GROUP BY 1, 2"""
