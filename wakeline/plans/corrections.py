"""Applying corrected and late-arriving reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.rules import is_valid
from wakeline.functions.times import extract_date_string, extract_first_date
from wakeline.operators.changes import merge_speed_corrections, upsert
from wakeline.operators.cleaning import with_event_time
from wakeline.operators.traffic import daily_traffic
from wakeline.plans.merging import MergeStats, merge_into
from wakeline.plans.reports import TRAFFIC_SCHEMA
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.session import cached
from wakeline.storage.series import UpdateSeries
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import MAX_BROADCAST_KEYS, KeyFilter, select_key_hashes

DAILY_REPORT_SCHEMA = f"date string, records_before bigint, refreshed boolean, {TRAFFIC_SCHEMA}, event_date date"

# Eight bits per key gives the Bloom filter a false positive rate of about 4%.
_KEYS_PER_FILTER_WORD = 8


def apply_correction_batches(table: PartitionedTable, resent: DataFrame) -> None:
    """Merge resent reports in `batch_no` order, keeping the highest `resend_id` for each key.

    A single scan finds the dates and keys of all batches. A batch that rewrites a data file can
    then split out the rows that no later batch updates, so later batches skip them.
    """
    valid_reports = with_event_time(resent).filter(is_valid())
    series = UpdateSeries(table)
    with cached(
        select_key_hashes(valid_reports, REPORT_KEY_COLUMNS, "batch_no", "event_date")
    ) as keys:
        counts_by_batch = table.partitions_of(keys, per="batch_no")
        for batch_no in sorted(counts_by_batch):
            partition_counts, in_batch = (
                counts_by_batch.pop(batch_no),
                col("batch_no") == batch_no,
            )
            upcoming_keys = table.within(
                partition_counts, keys.filter(col("batch_no") > batch_no)
            )
            series.upcoming = _build_bloom_filter(
                upcoming_keys,
                sum(
                    counts.get(day, 0)
                    for counts in counts_by_batch.values()
                    for day in partition_counts
                ),
            )
            merge_stats = MergeStats(
                keys.filter(in_batch),
                list(partition_counts),
                sum(partition_counts.values()),
            )
            merge_into(
                series, valid_reports.filter(in_batch), dated=True, outline=merge_stats
            )


def get_daily_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the exact daily report table, partitioned so that individual dates can be overwritten."""
    return PartitionedTable(spark, path, DAILY_REPORT_SCHEMA)


def write_daily_report(report_table: PartitionedTable, cleaned: DataFrame) -> None:
    """Rebuild the full daily report as the baseline before any corrections."""
    days = _with_event_date(daily_traffic(cleaned, exact=True))
    report_table.overwrite(
        days.selectExpr("*", "total_records AS records_before", "false AS refreshed")
    )


def refresh_daily_report(
    report_table: PartitionedTable, cleaned_table: PartitionedTable, resent: DataFrame
) -> None:
    """Recompute the dates affected by resent reports, whether or not they are in `cleaned_table` yet.

    Each date keeps its `records_before` value from when the report was built.
    """
    corrections = resent.filter(is_valid()).filter("base_date_time IS NOT NULL")
    affected_dates = _with_event_date(
        corrections.select(extract_date_string()).distinct()
    )
    partitions = report_table.partitions_of(affected_dates)
    # A report with a truncated timestamp still has a date part, but is stored in the null partition.
    null_partition_rows = (
        cleaned_table.read([None])
        .select("*", extract_date_string())
        .join(affected_dates, "date", "semi")
        .drop("date")
    )
    existing_reports = cleaned_table.read(
        day for day in partitions if day is not None
    ).unionByName(null_partition_rows)
    days = _with_event_date(
        daily_traffic(
            merge_speed_corrections(existing_reports, corrections), exact=True
        )
    )
    audit_columns = {
        "records_before": "coalesce(old.records_before, 0)",
        "refreshed": "true",
    }
    report_table.rewrite(
        partitions, lambda existing: upsert(existing, days, ["date"], **audit_columns)
    )


def _build_bloom_filter(keys: DataFrame, count: int) -> KeyFilter | None:
    """Build a Bloom filter of `keys`, or return None if empty. False positives only cost an extra read."""
    word_count = min(count // _KEYS_PER_FILTER_WORD + 1, MAX_BROADCAST_KEYS)
    return KeyFilter(keys, REPORT_KEY_COLUMNS, count, word_count) if count else None


def _with_event_date(days: DataFrame) -> DataFrame:
    return days.withColumn("event_date", extract_first_date("date"))
