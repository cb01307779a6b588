"""Traffic aggregations by time period and vessel type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr, hour

from wakeline.functions.measures import (
    merge_speed_aggregates,
    partial_speed_aggregates,
    traffic_measures,
)
from wakeline.functions.times import extract_date_string, extract_hour_string


def daily_traffic(cleaned: DataFrame, exact: bool = False) -> DataFrame:
    """Return report count, vessel count and mean speed per raw timestamp date, sorted by date."""
    return _aggregate_traffic(cleaned, extract_date_string(), exact).orderBy("date")


def hourly_traffic(cleaned: DataFrame, exact: bool = False) -> DataFrame:
    """Return report count, vessel count and mean speed per raw timestamp hour, sorted by hour."""
    return _aggregate_traffic(cleaned, extract_hour_string(), exact).orderBy("hour")


def traffic_rollup(cleaned: DataFrame) -> DataFrame:
    """Return exact traffic per date and hour, with subtotals per date, per hour and overall.

    Reports are pre-aggregated to one row per vessel and hour, so the cube does not expand every
    report into its four grouping levels.
    """
    vessel_hours = (
        cleaned.filter("base_date_time IS NOT NULL")
        .groupBy(extract_date_string(), extract_hour_string(), "mmsi")
        .agg(expr("count(*) AS reports"), *partial_speed_aggregates())
    )
    measures = vessel_hours.cube("date", "hour").agg(
        expr("array('date_hour', 'date', 'hour', 'all')[int(grouping_id())] AS level"),
        expr("sum(reports) AS total_records"),
        expr("count(DISTINCT mmsi) AS unique_vessels"),
        merge_speed_aggregates(),
    )
    return measures.select(
        "level", "date", "hour", "total_records", "unique_vessels", "avg_speed_knots"
    )


def weekly_traffic_pattern(fixes: DataFrame) -> DataFrame:
    """Return average and peak vessel counts per weekday and hour, where Monday is 1.

    On dates with at least one fix, hours with no fixes count as zero vessels in the average.
    """
    hourly_stats = (
        fixes.groupBy("event_date", hour("event_ts").alias("hour"))
        .agg(
            expr("count(*) AS fixes"),
            expr("count(DISTINCT mmsi) AS vessels"),
            *partial_speed_aggregates()
        )
        .withColumn("weekday", expr("weekday(event_date) + 1"))
    )
    weekday_window = Window.partitionBy("weekday")
    ranked = hourly_stats.withColumn(
        "nth", dense_rank().over(weekday_window.orderBy("event_date"))
    )
    return (
        ranked.withColumn("days", F.max("nth").over(weekday_window))
        .groupBy("weekday", "hour")
        .agg(
            expr("sum(fixes) AS fix_count"),
            expr("bigint(max(days)) AS day_count"),
            expr("sum(vessels) / max(days) AS avg_vessels"),
            expr("max(vessels) AS peak_vessels"),
            merge_speed_aggregates(),
        )
    )


def speed_histogram(cleaned: DataFrame) -> DataFrame:
    """Count reports and vessels in one-knot speed bins, per vessel type and navigation status."""
    bins = cleaned.groupBy(
        "vessel_type", "status", expr("int(floor(sog)) AS speed_bin")
    ).agg(
        expr("count(*) AS total_records"),
        expr("count(DISTINCT mmsi) AS unique_vessels"),
    )
    group_total = F.sum("total_records").over(
        Window.partitionBy("vessel_type", "status")
    )
    return bins.withColumn("share", col("total_records") / group_total)


def _aggregate_traffic(cleaned: DataFrame, period: Column, exact: bool) -> DataFrame:
    return (
        cleaned.filter("base_date_time IS NOT NULL")
        .groupBy(period)
        .agg(*traffic_measures(exact))
    )
