"""Upserting incoming reports into an existing cleaned table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from wakeline.functions.rules import is_valid
from wakeline.operators.changes import merge_reports, prepare_inserts
from wakeline.operators.cleaning import with_event_time
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.storage.tables import PartitionedTable, Transform
from wakeline.storage.updates import (
    MAX_BROADCAST_KEYS,
    ROW_ORIGIN_COLUMNS,
    MatchAllKeyFilter,
    KeyFilter,
    select_key_hashes,
    shared_keys,
    upsert_rows,
)


@dataclass(frozen=True)
class MergeStats:
    """Statistics about the valid incoming reports, used to plan a merge.

    `keys` has one row per report, `dates` covers every partition they fall in, and `count` is an
    upper bound on the number of reports.
    """

    keys: DataFrame
    dates: Collection[date | None]
    count: int


def merge_into(
    table: PartitionedTable,
    reports: DataFrame,
    replace: bool = False,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    dated: bool = False,
    outline: MergeStats | None = None,
) -> list[date | None]:
    """Upsert `reports` into the table using `merge_reports`, and return the date partitions scanned.

    No other partition is read, and a data file is rewritten only if one of its rows is superseded. In a
    large batch, only reports that share a key with another row are sorted and compared. Set `dated` if
    the reports already have `event_ts` and `event_date`. Pass precomputed stats as `outline` to skip
    the scan that computes them.
    """
    valid_reports = (reports if dated else with_event_time(reports)).filter(is_valid())
    outline = outline or compute_merge_stats(table, valid_reports)
    dates, count = outline.dates, outline.count

    def make_merge_transform(incoming: DataFrame) -> Transform:
        return lambda existing: merge_reports(
            existing, incoming, replace, carry=ROW_ORIGIN_COLUMNS
        )

    if count > max_broadcast_keys:
        table.recover()
        existing = table.read(dates)
        all_key_hashes = select_key_hashes(existing, REPORT_KEY_COLUMNS).union(
            select_key_hashes(outline.keys, REPORT_KEY_COLUMNS)
        )
        with shared_keys(
            all_key_hashes, REPORT_KEY_COLUMNS, max_broadcast_keys
        ) as key_filter:
            inserts = prepare_inserts(
                existing, key_filter.leave_out(valid_reports), replace
            )
            upsert_rows(
                table,
                dates,
                key_filter,
                make_merge_transform(key_filter.pick(valid_reports)),
                inserts,
            )
    elif count:
        # Each existing row is shuffled along with a copy of itself, both about four times their Parquet
        # size. Merging one stored byte therefore moves as much data as broadcasting one 8-byte key hash.
        should_filter = _exceeds_size_limit(table, dates, count)
        key_filter = (
            KeyFilter(outline.keys, REPORT_KEY_COLUMNS, count, max_broadcast_keys)
            if should_filter
            else MatchAllKeyFilter()
        )
        upsert_rows(table, dates, key_filter, make_merge_transform(valid_reports))
    return list(dates)


def compute_merge_stats(table: PartitionedTable, keys: DataFrame) -> MergeStats:
    """Compute merge stats for valid reports. `keys` needs `event_date` and the key columns or `key_hash`."""
    partition_counts = table.partitions_of(keys)
    return MergeStats(keys, list(partition_counts), sum(partition_counts.values()))


def _exceeds_size_limit(
    table: PartitionedTable, dates: Collection[date | None], max_bytes: int
) -> bool:
    table.recover()
    file_sizes = (table.folder.usage(name)[1] for name in table.files(dates))
    return any(total > max_bytes for total in accumulate(file_sizes))
