"""Training the movement clustering model and writing its labels."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.clustering.model import ClusterModel
from wakeline.clustering.quality import describe_clusters
from wakeline.clustering.scaling import MOVEMENT_FEATURES, Scaling
from wakeline.clustering.summaries import cluster_sizes
from wakeline.clustering.training import (
    CLUSTER_COUNT,
    train_kmeans,
    sample_training_rows,
)
from wakeline.console import show
from wakeline.functions.times import parse_timestamp
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.session import run_concurrently
from wakeline.storage.csv_export import read_csv, write_csv
from wakeline.storage.tables import read_parquet

RESULTS_DIR = "kmeans_results"
SUMMARY_DIR = "kmeans_summary"
MODEL_DIR = "kmeans_model"

RESULTS_SCHEMA = (
    "mmsi string, base_date_time string, timestamp timestamp_ntz,"
    " longitude double, latitude double, sog double, cog double, vessel_cluster int"
)
SUMMARY_SCHEMA = "vessel_cluster int, observation_count bigint"


def run_clustering(
    movements: DataFrame, ml_dir: str, k: int = CLUSTER_COUNT
) -> ClusterModel:
    """Train on a sample, label every movement, and overwrite the saved labels, cluster sizes and model."""
    spark = movements.sparkSession
    sample = sample_training_rows(movements)
    model = train_kmeans(sample, Scaling.fit(sample), k)
    run_concurrently(
        spark,
        lambda: _write_labels(model.label(movements), ml_dir),
        lambda: _show_training_summary(sample, model),
        lambda: model.save(spark, f"{ml_dir}/{MODEL_DIR}"),
    )
    return model


def read_labels(spark: SparkSession, ml_dir: str) -> DataFrame:
    """Read the saved movements with their `vessel_cluster` labels."""
    return read_parquet(spark, f"{ml_dir}/{RESULTS_DIR}", RESULTS_SCHEMA)


def read_cluster_sizes(spark: SparkSession, ml_dir: str) -> DataFrame:
    """Read the saved movement count per cluster."""
    return read_csv(spark, f"{ml_dir}/{SUMMARY_DIR}", SUMMARY_SCHEMA)


def _show_training_summary(sample: DataFrame, model: ClusterModel) -> None:
    cluster_stats = describe_clusters(sample, model).orderBy("vessel_cluster")
    show(
        "Clusters in the training sample; -1 is the whole sample",
        cluster_stats,
        len(model.centres) + 1,
    )


def _write_labels(labelled: DataFrame, ml_dir: str) -> None:
    columns = (
        *REPORT_KEY_COLUMNS,
        parse_timestamp().alias("timestamp"),
        *MOVEMENT_FEATURES,
        "vessel_cluster",
    )
    labelled.select(*columns).write.mode("overwrite").parquet(f"{ml_dir}/{RESULTS_DIR}")
    sizes = cluster_sizes(read_labels(labelled.sparkSession, ml_dir)).orderBy(
        "vessel_cluster"
    )
    write_csv(sizes, f"{ml_dir}/{SUMMARY_DIR}", single_file=True)
