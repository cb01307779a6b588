"""Build the four traffic reports incrementally from per-date partial aggregates.

Counts, exact sums and vessel sketches are all mergeable, so a date is reprocessed only when it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wakeline.functions.geo import grid_cell_columns
from wakeline.functions.measures import (
    POSITION_DECIMALS,
    SPEED_DECIMALS,
    merge_speed_aggregates,
    merge_traffic_aggregates,
    partial_speed_aggregates,
    partial_traffic_aggregates,
)
from wakeline.functions.numbers import exact_sum, rounded_ratio
from wakeline.functions.times import extract_date_string, extract_hour_string
from wakeline.operators.fleet import TOP_VESSELS
from wakeline.schema import CELL_COLUMNS, POSITION_COLUMNS


def hour_totals(cleaned: DataFrame) -> DataFrame:
    """Compute partial aggregates per `event_date` and the date and hour in the raw timestamp string."""
    timestamped_df = cleaned.filter("base_date_time IS NOT NULL")
    return timestamped_df.groupBy(
        "event_date", extract_date_string(), extract_hour_string()
    ).agg(*partial_traffic_aggregates())


def cell_totals(cleaned: DataFrame) -> DataFrame:
    """Compute partial aggregates per `event_date` and 0.1-degree cell."""
    return cleaned.groupBy("event_date", *grid_cell_columns()).agg(
        *partial_traffic_aggregates()
    )


def vessel_totals(cleaned: DataFrame) -> DataFrame:
    """Compute partial aggregates per `event_date` and vessel."""
    return cleaned.groupBy("event_date", "mmsi").agg(
        expr("count(*) AS reports"),
        expr("max(sog) AS top_speed"),
        *partial_speed_aggregates(),
        *(exact_sum(axis).alias(f"{axis}_sum") for axis in POSITION_COLUMNS),
    )


def build_reports_from_totals(
    hours_df: DataFrame, cells_df: DataFrame, vessels_df: DataFrame
) -> dict[str, DataFrame]:
    """Merge the partial aggregates into the four reports, keyed by name. Vessel counts are approximate."""
    traffic_aggs = merge_traffic_aggregates()
    avg_position_aggs = (
        rounded_ratio(F.sum(f"{axis}_sum"), F.sum("reports"), POSITION_DECIMALS).alias(
            f"avg_{axis}"
        )
        for axis in POSITION_COLUMNS
    )
    vessel_summary_df = vessels_df.groupBy("mmsi").agg(
        expr("sum(reports) AS observation_count"),
        merge_speed_aggregates(),
        F.round(F.max("top_speed"), SPEED_DECIMALS).alias("max_speed_knots"),
        *avg_position_aggs,
    )
    return {
        "daily_traffic": hours_df.groupBy("date").agg(*traffic_aggs).orderBy("date"),
        "hourly_traffic": hours_df.groupBy("hour").agg(*traffic_aggs).orderBy("hour"),
        "vessel_summary": vessel_summary_df.orderBy(
            desc("observation_count"), "mmsi"
        ).limit(TOP_VESSELS),
        "geographic_traffic": cells_df.groupBy(*CELL_COLUMNS)
        .agg(*traffic_aggs)
        .orderBy(desc("total_records"), *CELL_COLUMNS),
    }
