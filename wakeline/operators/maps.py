"""Traffic aggregations by geographic grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_date,
)

from wakeline.functions.geo import degree_cell_columns, grid_cell_columns
from wakeline.functions.measures import traffic_measures, vessel_sketch
from wakeline.schema import CELL_COLUMNS
from wakeline.storage.scratch import materialize

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def geographic_traffic(cleaned: DataFrame, exact: bool = False) -> DataFrame:
    """Return the record count, vessel count and mean speed per 0.1-degree cell, busiest first."""
    cells_df = cleaned.groupBy(*grid_cell_columns()).agg(*traffic_measures(exact))
    return cells_df.orderBy(desc("total_records"), *CELL_COLUMNS)


def traffic_by_zoom_level(
    cleaned: DataFrame, levels: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Compute exact traffic per cell at several grid resolutions (`decimals`) in a single scan."""
    cell_structs = (
        struct(lit(decimals).alias("decimals"), *grid_cell_columns(decimals))
        for decimals in levels
    )
    return (
        cleaned.select("mmsi", "sog", inline(array(*cell_structs)))
        .groupBy("decimals", *CELL_COLUMNS)
        .agg(*traffic_measures(exact=True))
    )


def daily_hotspots(fixes_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` cells by vessel count, with their share of the day's fixes.

    The daily total is ranked together with the cells and always ranks first. A single ranking, whose
    limit Spark pushes down into each task, therefore yields both the top cells and the daily total.
    """
    vessel_cells_df = fixes_df.groupBy("event_date", *grid_cell_columns(), "mmsi").agg(
        expr("count(*) AS fixes")
    )
    rollup_df = vessel_cells_df.groupingSets(
        [["event_date", *CELL_COLUMNS], ["event_date"]], "event_date", *CELL_COLUMNS
    ).agg(expr("count(*) AS unique_vessels"), expr("sum(fixes) AS fix_count"))
    day_window = Window.partitionBy("event_date")
    rank_window = day_window.orderBy(
        desc("unique_vessels"), desc("fix_count"), *CELL_COLUMNS
    )
    return (
        rollup_df.withColumn("rank", row_number().over(rank_window))
        .filter(f"rank <= {top_n + 1}")
        .withColumn("day_fixes", F.max("fix_count").over(day_window))
        .filter("rank > 1")
        .selectExpr(
            "event_date",
            "rank - 1 AS place",
            *CELL_COLUMNS,
            "unique_vessels",
            "fix_count",
            "fix_count / day_fixes AS day_share",
        )
    )


def speed_percentiles(cleaned: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 speeds and the maximum speed per 0.1-degree cell."""
    return (
        cleaned.filter("sog IS NOT NULL")
        .groupBy(*grid_cell_columns())
        .agg(
            expr("count(*) AS speed_count"),
            percentile_approx("sog", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
                "knots"
            ),
            expr("max(sog) AS max_knots"),
        )
        .selectExpr(
            *CELL_COLUMNS,
            "speed_count",
            "knots[0] AS p50_knots",
            "knots[1] AS p90_knots",
            "knots[2] AS p99_knots",
            "max_knots",
        )
    )


def daily_vessel_sketches(fixes_df: DataFrame) -> DataFrame:
    """Return the fix count and an HLL sketch of distinct vessels per one-degree cell and day."""
    return fixes_df.groupBy(*degree_cell_columns(), "event_date").agg(
        expr("count(*) AS fix_count"), vessel_sketch().alias("vessels")
    )


def rolling_vessel_counts(sketches_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct vessels per cell, daily and over the trailing `days` days, using only the sketches."""
    # Each cell has one row per date, so the number of dates bounds the window partition size.
    rolling_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches_df.select(
        *CELL_COLUMNS,
        "event_date",
        "fix_count",
        hll_sketch_estimate("vessels").alias("vessels_1d"),
        hll_sketch_estimate(hll_union_agg("vessels").over(rolling_window)).alias(
            f"vessels_{days}d"
        ),
    )


def compare_periods(archive_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare the record and vessel counts of two periods per one-degree cell."""
    combined_df = archive_df.select(
        *degree_cell_columns(), "mmsi", expr("true AS is_old")
    ).unionByName(
        current_df.select(*degree_cell_columns(), "mmsi", expr("false AS is_old"))
    )
    vessel_cells_df = combined_df.groupBy(*CELL_COLUMNS, "mmsi").agg(
        expr("count_if(is_old) AS old"), expr("count_if(NOT is_old) AS new")
    )
    cells_df = vessel_cells_df.groupBy(*CELL_COLUMNS).agg(
        expr("sum(old) AS archive_records"),
        expr("sum(new) AS current_records"),
        expr("count_if(old > 0) AS archive_vessels"),
        expr("count_if(new > 0) AS current_vessels"),
        expr("count_if(old > 0 AND new > 0) AS common_vessels"),
    )
    cells_df = materialize(cells_df, "period-cells")
    totals_df = cells_df.selectExpr(
        "struct(sum(archive_records) AS old, sum(current_records) AS new)"
    )
    return cells_df.withColumn("total", totals_df.scalar()).selectExpr(
        *CELL_COLUMNS,
        "archive_records",
        "current_records",
        "try_divide(archive_records, total.old) AS archive_share",
        "try_divide(current_records, total.new) AS current_share",
        "archive_vessels",
        "current_vessels",
        "common_vessels",
    )
