"""Readers for the input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wakeline.schema import RAW_REPORT_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA, to_ddl

DELIVERY_SCHEMA = "delivery_id bigint, file_name string, delivered_at timestamp_ntz, is_complete boolean"
LINE_SCHEMA = "line_id bigint, delivery_id bigint, line string"
RESENT_SCHEMA = f"resend_id bigint, batch_no int, {REPORT_SCHEMA}"
TEXT_REPORT_SCHEMA = to_ddl(dict.fromkeys(REPORT_COLUMNS, "string"))


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw position reports, typed but not cleaned, each with its source file."""
    return _read_table(spark, data_dir, "position_reports", RAW_REPORT_SCHEMA)


def resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections and late-arriving reports, which are sent in batches."""
    return _read_table(spark, data_dir, "resent_reports", RESENT_SCHEMA)


def archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical reports, in which every column is stored as a string."""
    return _read_table(spark, data_dir, "archived_reports", TEXT_REPORT_SCHEMA)


def file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery log, with one row per file transfer."""
    return _read_table(spark, data_dir, "file_deliveries", DELIVERY_SCHEMA)


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the delivered files, with one row per line."""
    return _read_table(spark, data_dir, "file_lines", LINE_SCHEMA)


def stream_reports(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream typed reports from Parquet files as they arrive in `folder` or its subdirectories."""
    return (
        create_file_stream_reader(spark, **options)
        .schema(RAW_REPORT_SCHEMA)
        .parquet(folder)
    )


def create_file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Create a stream reader that processes each file exactly once.

    By default, Spark ignores files more than a week older than the latest file. Without recursive
    lookup, a file name containing a glob character also makes it read the rest of that batch twice.
    """
    return spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup="true", **options
    )


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
