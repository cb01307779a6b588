"""Cluster adjacent high-traffic grid cells into areas, such as a harbour and its approaches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from wakeline.functions.geo import grid_index
from wakeline.operators.components import connected_components
from wakeline.storage.scratch import materialize

# 0.1-degree cells get row-major IDs from the south-west, so ID order matches (latitude, longitude) order.
_GRID_COLUMNS = 3600
_EQUATOR_ROW = 900


def find_busy_areas(cleaned_df: DataFrame) -> DataFrame:
    """Cluster adjacent cells with at least mean traffic, identifying each area by its lowest-ID cell."""
    grid_row = grid_index("latitude", 1) + _EQUATOR_ROW
    grid_column = (grid_index("longitude", 1) + _GRID_COLUMNS // 2) % _GRID_COLUMNS
    visits_df = cleaned_df.groupBy(
        (grid_row * _GRID_COLUMNS + grid_column).alias("cell"), "mmsi"
    ).count()
    visits_df = materialize(visits_df, "cell-visits")

    cell_counts_df = visits_df.groupBy("cell").agg(expr("sum(count) AS reports"))
    ceil_mean_df = cell_counts_df.selectExpr(
        "(sum(reports) + count(*) - 1) div nullif(count(*), 0)"
    )
    busy_cells_df = cell_counts_df.filter(col("reports") >= ceil_mean_df.scalar())

    return (
        visits_df.join(_assign_cells_to_areas(busy_cells_df.select("cell")), "cell")
        .groupBy("area")
        .agg(
            expr("count(DISTINCT cell) AS cell_count"),
            expr("sum(count) AS total_records"),
            expr("count(DISTINCT mmsi) AS unique_vessels"),
        )
        .selectExpr(
            f"(area div {_GRID_COLUMNS} - {_EQUATOR_ROW}) / 10 AS latitude_zone",
            f"(area % {_GRID_COLUMNS} - {_GRID_COLUMNS // 2}) / 10 AS longitude_zone",
            "cell_count",
            "total_records",
            "unique_vessels",
        )
    )


def _assign_cells_to_areas(cells_df: DataFrame) -> DataFrame:
    """Map each cell to its area, first merging consecutive cells in a row into strips to shrink the graph."""
    row_window = Window.partitionBy(expr(f"cell div {_GRID_COLUMNS}")).orderBy("cell")
    strips_df = (
        cells_df.withColumn("west", lag("cell").over(row_window))
        .withColumn(
            "strip", F.max(expr("IF(west <=> cell - 1, NULL, cell)")).over(row_window)
        )
        .select("cell", "strip")
    )
    strips_df = materialize(strips_df, "cell-strips")

    # North-west, north, north-east and east neighbours; columns wrap around at the antimeridian.
    neighbours_sql = ", ".join(
        f"int((cell div {_GRID_COLUMNS} + {north}) * {_GRID_COLUMNS} + pmod(cell + {east}, {_GRID_COLUMNS}))"
        for north, east in ((1, -1), (1, 0), (1, 1), (0, 1))
    )
    edges_df = strips_df.selectExpr(
        "strip AS a", f"explode(array({neighbours_sql})) AS cell"
    ).join(strips_df.selectExpr("strip AS b", "cell"), "cell")
    components_df = connected_components(edges_df).withColumnRenamed("node", "strip")
    return strips_df.join(components_df, "strip", "left").selectExpr(
        "cell", "coalesce(component, strip) AS area"
    )
