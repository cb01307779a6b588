"""Summary reports for vessel movements with cluster labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from wakeline.clustering.model import ClusterModel
from wakeline.clustering.scaling import MOVEMENT_FEATURES
from wakeline.functions.geo import grid_cell_columns
from wakeline.schema import CELL_COLUMNS, REPORT_KEY_COLUMNS
from wakeline.session import union_all


def cluster_sizes(labelled_df: DataFrame) -> DataFrame:
    """Count the movements in each non-empty cluster."""
    return labelled_df.groupBy("vessel_cluster").agg(
        expr("count(*) AS observation_count")
    )


def count_rows_per_centroid(model: ClusterModel, **named_dfs: DataFrame) -> DataFrame:
    """Return each centroid in original units, with its assigned row count from each named DataFrame."""
    spark = next(iter(named_dfs.values())).sparkSession
    labels_df = union_all(
        model.label(df).select("vessel_cluster", lit(name).alias("row_set"))
        for name, df in named_dfs.items()
    )
    counts_df = labels_df.groupBy("vessel_cluster").agg(
        *(expr(f"count_if(row_set = '{name}') AS {name}") for name in named_dfs)
    )
    return (
        model.describe(spark)
        .join(counts_df, "vessel_cluster", "left")
        .fillna(0, list(named_dfs))
    )


def cluster_profile(labelled_df: DataFrame) -> DataFrame:
    """Return each cluster's size, distinct vessel count and mean position, speed and course."""
    return labelled_df.groupBy("vessel_cluster").agg(
        expr("count(*) AS observation_count"),
        expr("count(DISTINCT mmsi) AS unique_vessels"),
        *(expr(f"avg({name}) AS avg_{name}") for name in MOVEMENT_FEATURES),
    )


def cluster_map(labelled_df: DataFrame) -> DataFrame:
    """Compute each cluster's share of each 0.1-degree grid cell and flag the dominant cluster."""
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    rank_window = cell_window.orderBy(desc("observation_count"), "vessel_cluster")
    counts_df = labelled_df.groupBy(*grid_cell_columns(), "vessel_cluster").agg(
        expr("count(*) AS observation_count")
    )
    return counts_df.withColumns(
        {
            "cell_share": col("observation_count")
            / F.sum("observation_count").over(cell_window),
            "is_dominant": row_number().over(rank_window) == 1,
        }
    )


def vessel_cluster_mix(labelled_df: DataFrame, cluster_count: int) -> DataFrame:
    """Count each vessel's movements per cluster and identify its most frequent cluster."""
    count_columns = [f"in_cluster_{cluster_id}" for cluster_id in range(cluster_count)]
    counts_df = labelled_df.groupBy("mmsi").agg(
        expr("count(*) AS observation_count"),
        *(
            expr(f"count_if(vessel_cluster = {n}) AS {name}")
            for n, name in enumerate(count_columns)
        ),
    )
    counts_array = f"array({', '.join(count_columns)})"
    return counts_df.selectExpr(
        "*",
        f"int(array_position({counts_array}, array_max({counts_array})) - 1) AS main_cluster",
        f"array_max({counts_array}) / observation_count AS main_share",
    )


def cluster_outliers(labelled_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` movements farthest from each centroid. Tasks shuffle only their local top N."""
    rank_window = Window.partitionBy("vessel_cluster").orderBy(
        desc("distance"), *REPORT_KEY_COLUMNS
    )
    return (
        labelled_df.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(
            "vessel_cluster",
            "place",
            *REPORT_KEY_COLUMNS,
            *MOVEMENT_FEATURES,
            "distance",
        )
    )
