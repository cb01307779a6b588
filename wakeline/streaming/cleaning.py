"""Streaming job that incrementally updates the cleaned table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.rules import is_valid
from wakeline.operators.cleaning import with_event_time
from wakeline.plans.cleaning import get_cleaned_table, mark_complete
from wakeline.plans.merging import merge_into, compute_merge_stats
from wakeline.schema import REPORT_COLUMNS, REPORT_KEY_COLUMNS
from wakeline.session import cached
from wakeline.storage.updates import compact_small_files, select_key_hashes
from wakeline.streaming.job import StreamingMergeJob


class LiveCleanedTable(StreamingMergeJob):
    """Produces the same result as batch cleaning, regardless of arrival order or micro-batch boundaries.

    Spark's `dropDuplicates` would keep the first row per key instead of the minimum, and would hold
    every key ever seen in state. This job deduplicates against the target table instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = get_cleaned_table(spark, f"{folder}/table")

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.filter(is_valid())

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Every action on a micro-batch rereads all its columns from the source, even if it only needs the keys.
        with cached(
            select_key_hashes(
                with_event_time(batch_df), REPORT_KEY_COLUMNS, "event_date"
            )
        ) as keys_df:
            merge_stats = compute_merge_stats(self.table, keys_df)
            dates = merge_into(
                self.table,
                batch_df,
                max_broadcast_keys=self.max_broadcast_keys,
                outline=merge_stats,
            )
        compact_small_files(self.table, dates)
        mark_complete(self.table)

    def result(self) -> DataFrame:
        return self.table.read().select(*REPORT_COLUMNS, "event_ts")
