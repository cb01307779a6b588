"""Register Parquet and CSV datasets as external tables in the Spark catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wakeline.storage.folders import Folder


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {_build_location_clause(spark, location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    path: str,
    schema: StructType | str,
    partition_column: str | None = None,
    is_csv: bool = False,
) -> None:
    """Create or replace an external table at `path`. No data is copied."""
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(table_name)}"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table; replacing it would destroy it"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(partition_column)})"
        if partition_column
        else ""
    )
    data_source = "csv OPTIONS (header true)" if is_csv else "parquet"
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema_ddl}) USING {data_source} {partition_clause} {_build_location_clause(spark, path)}"
    )
    if partition_column:
        spark.catalog.recoverPartitions(qualified_name)


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _build_location_clause(spark: SparkSession, path: str) -> str:
    # Use an absolute path: the catalog resolves relative paths against the warehouse directory.
    escaped_path = (
        Folder(spark, path).absolute_path().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"
