"""Profiling the data before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.console import show, print_message
from wakeline.functions.sampling import SAMPLE_FRACTION, SEED
from wakeline.operators.profiling import (
    approximate_profile,
    exact_profile,
    numeric_summary,
)
from wakeline.plans.cleaning import read_cleaned
from wakeline.schema import REPORT_COLUMNS
from wakeline.sources.raw_files import parse_records, read_record_lines
from wakeline.storage.tables import PartitionedTable


def profile_raw_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile the daily files directly, like `profile_records`, without persisting anything."""
    lines = read_record_lines(spark, raw_dir).select("line")
    return _show_and_profile(
        parse_records(lines), parse_records(lines.sample(SAMPLE_FRACTION, SEED))
    )


def profile_records(records: DataFrame) -> DataFrame:
    """Show a few raw records and summary statistics for a sample, and return a profile of all records."""
    reports = records.select(*REPORT_COLUMNS)
    return _show_and_profile(reports, reports.sample(SAMPLE_FRACTION, SEED))


def inspect_cleaned(table: PartitionedTable) -> DataFrame:
    """Show a few rows and the partition counts of the cleaned table, and return its exact profile."""
    reports = read_cleaned(table).select(*REPORT_COLUMNS, "event_ts")
    show("Cleaned reports", reports, 10)
    print_message(
        f"{len(table.usage())} date partitions,"
        f" read as {reports.rdd.getNumPartitions()} Spark partitions"
    )
    return exact_profile(reports)


def _show_and_profile(records: DataFrame, sample: DataFrame) -> DataFrame:
    show(f"Measured columns in a {SAMPLE_FRACTION:.0%} sample", numeric_summary(sample))
    show("Raw records", records, 5)
    return approximate_profile(records)
