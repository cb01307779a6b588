"""Streaming job that ingests daily files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wakeline.functions.rules import is_valid
from wakeline.schema import RAW_REPORT_SCHEMA
from wakeline.streaming.job import StreamingAppendJob


class RawIngest(StreamingAppendJob):
    """Appends every record from `stream_raw_reports`, typed but not cleaned, to a raw table."""

    schema = RAW_REPORT_SCHEMA

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return reports_df

    def account(self) -> DataFrame:
        """Count the records, valid records and distinct vessels with a valid record in each ingested file."""
        return (
            self.result()
            .select(
                expr("source_file AS file_name"),
                when(is_valid(), col("mmsi")).alias("id"),
            )
            .groupBy("file_name")
            .agg(
                expr("count(*) AS record_count"),
                expr("count(id) AS valid_count"),
                expr("count(DISTINCT id) AS unique_vessels"),
            )
        )
