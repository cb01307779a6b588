"""Vessel-level and fleet-level aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    to_date,
    when,
)

from wakeline.functions.geo import circular_mean_longitude
from wakeline.functions.measures import (
    POSITION_DECIMALS,
    SPEED_DECIMALS,
    merge_speed_aggregates,
    mean_speed,
    partial_speed_aggregates,
)
from wakeline.functions.numbers import exact_mean
from wakeline.functions.rules import has_realistic_speed, is_moving

TOP_VESSELS = 20

# Vessel attributes, each with the SQL predicate that checks whether a report has a value for it.
KNOWN_ATTRIBUTE_FILTERS = {
    "vessel_name": "vessel_name != ''",
    "imo": "imo != ''",
    "call_sign": "call_sign != ''",
    "vessel_type": "vessel_type IS NOT NULL",
    "length": "length IS NOT NULL AND NOT isnan(length)",
    "width": "width IS NOT NULL AND NOT isnan(width)",
}

# MMSI prefix pattern for each station type, based on Recommendation ITU-R M.585.
STATION_PREFIXES = {
    "ship": "[2-7]",
    "group of ships": "0[2-7]",
    "coast station": "00[2-7]",
    "rescue aircraft": "111[2-7]",
    "handheld radio": "8[2-7]",
    "distress beacon": "97[024]",
    "craft of a parent ship": "98[2-7]",
    "aid to navigation": "99[2-7]",
}


def most_active_vessels(cleaned_df: DataFrame, top_n: int = TOP_VESSELS) -> DataFrame:
    """Return the `top_n` vessels by report count, with speed statistics and arithmetic mean position."""
    return (
        cleaned_df.groupBy("mmsi")
        .agg(
            expr("count(*) AS observation_count"),
            mean_speed(),
            F.round(F.max("sog"), SPEED_DECIMALS).alias("max_speed_knots"),
            exact_mean("latitude", POSITION_DECIMALS).alias("avg_latitude"),
            exact_mean("longitude", POSITION_DECIMALS).alias("avg_longitude"),
        )
        .orderBy(desc("observation_count"), "mmsi")
        .limit(top_n)
    )


def summarise_vessel_activity(fixes: DataFrame) -> DataFrame:
    """Summarise each vessel's active period, speed and position. Mean longitude is antimeridian-safe."""
    return fixes.groupBy("mmsi").agg(
        expr("count(*) AS fix_count"),
        expr("min(event_ts) AS first_ts"),
        expr("max(event_ts) AS last_ts"),
        expr("count(DISTINCT event_date) AS active_days"),
        expr("avg(sog) AS avg_speed_knots"),
        expr("max(sog) AS max_speed_knots"),
        expr("avg(latitude) AS avg_latitude"),
        circular_mean_longitude().alias("centre_longitude"),
    )


def vessel_register(fixes: DataFrame) -> DataFrame:
    """Return the latest known attributes of each MMSI, with its distinct name and call sign counts."""
    identities_df = fixes.groupBy(
        "mmsi",
        expr("nullif(vessel_name, '') AS name"),
        expr("nullif(call_sign, '') AS sign"),
    ).agg(
        expr("max(event_ts) AS last_ts"),
        *(
            expr(
                f"max(IF({predicate}, struct(event_ts, {name} AS value), NULL)) AS {name}"
            )
            for name, predicate in KNOWN_ATTRIBUTE_FILTERS.items()
        ),
    )
    return identities_df.groupBy("mmsi").agg(
        expr("max(last_ts) AS last_ts"),
        *(expr(f"max({name}).value AS {name}") for name in KNOWN_ATTRIBUTE_FILTERS),
        expr("count(DISTINCT name) AS name_count"),
        expr("count(DISTINCT sign) AS call_sign_count"),
    )


def traffic_by_station_kind(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate traffic by the station type encoded in the MMSI. Cleaning validates only the MMSI's length."""
    prefix_cases = (
        when(col("mmsi").rlike(f"^{prefix}"), kind)
        for kind, prefix in STATION_PREFIXES.items()
    )
    station_kind = coalesce(
        when(col("mmsi").rlike(r"\D"), "not a number"), *prefix_cases, lit("unassigned")
    )
    stations_df = cleaned_df.groupBy("mmsi").agg(
        expr("count(*) AS reports"), *partial_speed_aggregates()
    )
    return stations_df.groupBy(station_kind.alias("station_kind")).agg(
        expr("sum(reports) AS total_records"),
        expr("count(*) AS unique_vessels"),
        merge_speed_aggregates(),
    )


def summarise_vessel_speeds(cleaned_df: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute speed statistics and the stopped fraction for vessels with at least `min_reports` realistic speeds."""
    return (
        cleaned_df.filter(has_realistic_speed())
        .groupBy("mmsi")
        .agg(
            expr("count(*) AS observation_count"),
            expr("avg(sog) AS avg_sog"),
            expr("max(sog) AS max_sog"),
            expr("stddev_samp(sog) AS stddev_sog"),
            (count_if(~is_moving()) / count("*")).alias("stopped_share"),
        )
        .filter(f"observation_count >= {min_reports}")
    )


def fleet_turnover(timestamped_df: DataFrame) -> DataFrame:
    """Count each day's new, staying and returning vessels, and those gone since the previous day."""
    vessel_days_df = timestamped_df.select(
        "mmsi", to_date("event_ts").alias("day")
    ).distinct()
    vessel_window = Window.partitionBy("mmsi").orderBy("day")
    events_df = vessel_days_df.withColumns(
        {
            "before": lag("day").over(vessel_window),
            "after": lead("day").over(vessel_window),
        }
    ).selectExpr(
        """stack(2,
             day, CASE WHEN before IS NULL THEN 'new'
                       WHEN before = day - 1 THEN 'staying'
                       ELSE 'returning' END,
             day + 1, IF(after <=> day + 1, NULL, 'gone')
           ) AS (event_date, kind)"""
    )
    event_kinds = ("new", "staying", "returning", "gone")
    return (
        events_df.groupBy("event_date")
        .agg(
            expr("count_if(kind != 'gone') AS active_vessels"),
            *(
                expr(f"count_if(kind = '{kind}') AS {kind}_vessels")
                for kind in event_kinds
            ),
        )
        .filter("active_vessels > 0")
    )
