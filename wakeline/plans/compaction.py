"""Compacting the small files that appends and late-arriving reports create in a report table."""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from wakeline.operators.changes import null_safe_join
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.session import create_local_df
from wakeline.storage.tables import PartitionedTable, Transform

TARGET_FILE_BYTES = 256 * 1024 * 1024
DATES_PER_PASS = 31

# Maps each date partition to its (data file count, size in bytes).
FileStatsByDate = dict[date | None, tuple[int, int]]


def compact(
    table: PartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact date partitions with more files than their size requires, and return stats for all dates.

    Other partitions are left untouched. Rewriting `DATES_PER_PASS` partitions at a time bounds the
    temporary storage needed and the work lost if the job is interrupted.
    """
    table.recover()
    stats_before = table.usage()
    target_counts = {
        day: math.ceil(size / target_file_bytes)
        for day, (_, size) in stats_before.items()
    }
    fragmented = [
        (day, target)
        for day, target in target_counts.items()
        if 0 < target < stats_before[day][0]
    ]
    for offset in range(0, len(fragmented), DATES_PER_PASS):
        file_counts = dict(fragmented[offset : offset + DATES_PER_PASS])
        table.rewrite(file_counts, _make_file_partitioner(file_counts), rebalance=False)
    return describe_layout(table, stats_before)


def describe_layout(
    table: PartitionedTable, stats_before: FileStatsByDate
) -> DataFrame:
    """Return per-date row and source file counts, skew (rows / mean), and file counts before and after."""
    file_stats = create_local_df(
        table.spark,
        [
            (day, stats_before[day][0], *stats_after)
            for day, stats_after in table.usage().items()
        ],
        "event_date date, files_before bigint, files_after bigint, bytes_after bigint",
    )
    by_date = table.read().groupBy("event_date")
    mean_rows = by_date.count().agg(avg("count")).scalar()
    row_stats = by_date.agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT source_file) AS source_files"),
    ).withColumn("skew", col("row_count") / mean_rows)
    return null_safe_join(row_stats, file_stats, ["event_date"], "inner").select(
        "old.*", *file_stats.columns[1:]
    )


def _make_file_partitioner(file_counts: dict[date | None, int]) -> Transform:
    """Return a transform that hash-partitions each date's rows into one task per target file."""

    def repartition_rows(df: DataFrame) -> DataFrame:
        task_ranges = create_local_df(
            df.sparkSession,
            zip(
                file_counts,
                file_counts.values(),
                accumulate(file_counts.values(), initial=0),
            ),
            "event_date date, files int, first_task int",
        )
        task_id = expr(
            f"first_task + int(pmod(xxhash64({', '.join(REPORT_KEY_COLUMNS)}), files))"
        )
        return (
            null_safe_join(df, broadcast(task_ranges), ["event_date"], "inner")
            .select("old.*", task_id.alias("task"))
            .repartitionById(sum(file_counts.values()), "task")
            .sortWithinPartitions("event_date", *REPORT_KEY_COLUMNS)
            .drop("task")
        )

    return repartition_rows
