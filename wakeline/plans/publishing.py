"""Register stored outputs as catalog tables and query them with SQL."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.cleaning import read_cleaned
from wakeline.plans.clustering import (
    RESULTS_DIR,
    RESULTS_SCHEMA,
    SUMMARY_DIR,
    SUMMARY_SCHEMA,
)
from wakeline.plans.reports import REPORTS
from wakeline.storage.catalog import create_database, quote_identifier, register_table
from wakeline.storage.tables import PartitionedTable

CLEANED_REPORTS_TABLE = "cleaned_reports"


def publish_tables(
    table: PartitionedTable, analytics_dir: str, database: str, database_dir: str
) -> None:
    """Register the cleaned table and the four reports in the session's catalog.

    With a shared metastore, the tables are visible to every SQL client on the cluster.
    """
    spark = table.spark
    schema = read_cleaned(table).schema
    table.recover()
    create_database(spark, database, database_dir)
    register_table(
        spark,
        database,
        CLEANED_REPORTS_TABLE,
        table.path,
        schema,
        table.partition_column,
    )
    for name, spec in REPORTS.items():
        register_table(spark, database, name, f"{analytics_dir}/{name}", spec.schema)


def publish_clusters(
    spark: SparkSession, ml_dir: str, database: str, database_dir: str
) -> None:
    """Register the labelled movements and the cluster sizes in the session's catalog."""
    create_database(spark, database, database_dir)
    register_table(
        spark, database, RESULTS_DIR, f"{ml_dir}/{RESULTS_DIR}", RESULTS_SCHEMA
    )
    register_table(
        spark,
        database,
        SUMMARY_DIR,
        f"{ml_dir}/{SUMMARY_DIR}",
        SUMMARY_SCHEMA,
        is_csv=True,
    )


def daily_cluster_shares(spark: SparkSession, database: str) -> DataFrame:
    """Return each cluster's share of daily movements, with its daily feature means."""
    quoted_database = quote_identifier(database)
    return spark.sql(f"""
        WITH days AS (
            SELECT date(timestamp) AS event_date, vessel_cluster, count(*) AS movements,
                   avg(longitude) AS avg_longitude, avg(latitude) AS avg_latitude,
                   avg(sog) AS avg_sog, avg(cog) AS avg_cog
            FROM {quoted_database}.{RESULTS_DIR} GROUP BY ALL
        )
        SELECT event_date, vessel_cluster, movements AS observation_count,
               movements / sum(movements) OVER (PARTITION BY event_date) AS day_share,
               avg_longitude, avg_latitude, avg_sog, avg_cog, sizes.observation_count AS cluster_total
        FROM days JOIN {quoted_database}.{SUMMARY_DIR} AS sizes USING (vessel_cluster)
    """)


def top_vessel_shares(spark: SparkSession, database: str) -> DataFrame:
    """Return the share of daily traffic for each of the 20 most active vessels."""
    quoted_database = quote_identifier(database)
    return spark.sql(f"""
        WITH vessel_days AS (
            SELECT /*+ BROADCAST(top_vessels) */
                   mmsi, substring(base_date_time, 1, 10) AS date, count(*) AS vessel_records
            FROM {quoted_database}.{CLEANED_REPORTS_TABLE}
            JOIN {quoted_database}.vessel_summary AS top_vessels USING (mmsi)
            GROUP BY ALL
        )
        SELECT mmsi, date, vessel_records, total_records, vessel_records / total_records AS share
        FROM vessel_days JOIN {quoted_database}.daily_traffic USING (date)
    """)
