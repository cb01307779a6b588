"""Row-level updates to a partitioned table that rewrite only the affected files."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from wakeline.session import cached, setting
from wakeline.storage.tables import PartitionedTable, Transform

# Each key is broadcast as an 8-byte hash. Above this limit, use a Bloom filter of this many 64-bit words.
MAX_BROADCAST_KEYS = 1_000_000

SMALL_FILE_BYTES = 32 * 1024 * 1024
MAX_SMALL_FILES = 8

# A task that writes to at most this many partitions skips the sort, so it does not spill.
_MAX_OPEN_FILES = 16
# Parquet output is about 1/4 of a task's shuffle size, and a file counts as small below 1/4 of that.
_SMALL_FILES_PER_TASK = 16

# The file containing a key's existing row, and that row's stored values.
ROW_ORIGIN_COLUMNS = ("file", "stored_row")


def select_key_hashes(
    rows: DataFrame, key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select `key_hash` and `extra_columns`, computing the hash from `key` if it is not already present."""
    key_hash = (
        "key_hash" if "key_hash" in rows.columns else xxhash64(*key).alias("key_hash")
    )
    return rows.select(key_hash, *extra_columns)


class KeyFilter:
    """Filters other DataFrames by the keys of a DataFrame with at most `count` rows.

    The filtered DataFrame is never shuffled. Small key sets are broadcast as hashes, so collisions cause
    rare false positives. Large sets use a Bloom filter of `max_broadcast` rows, whose false positive rate
    grows as it fills. In both cases, all rows with the same key get the same result in every DataFrame.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        count: int,
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ):
        """Build the filter from `rows`, which must have the `key` columns or their `xxhash64` as `key_hash`."""
        probe_hash = xxhash64(*key)
        hashes_df = select_key_hashes(rows, key)
        if count <= max_broadcast:
            self._hashes = broadcast(hashes_df)
            self._matches = probe_hash == col("key_hash")
            return
        word, mask = _bloom_word_and_mask(col("key_hash"), max_broadcast)
        bloom_df = hashes_df.groupBy(word.alias("key_word")).agg(
            bit_or(mask).alias("key_bits")
        )
        word, mask = _bloom_word_and_mask(probe_hash, max_broadcast)
        self._hashes = broadcast(bloom_df)
        self._matches = (word == col("key_word")) & (
            mask.bitwiseAND(bitwise_not("key_bits")) == 0
        )

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter (semi join)."""
        return rows.join(self._hashes, self._matches, "semi")

    def leave_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key does not match the filter (anti join)."""
        return rows.join(self._hashes, self._matches, "anti")

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is true for the rows that `pick` returns."""
        # Bloom filter words are unique, but hashes can repeat and would duplicate rows in the join.
        lookup_df = (
            broadcast(self._hashes.distinct())
            if "key_hash" in self._hashes.columns
            else self._hashes
        )
        is_match = isnotnull(lookup_df.columns[0]).alias(flag_column)
        return rows.join(lookup_df, self._matches, "left").select(
            *rows.columns, is_match
        )


class MatchAllKeyFilter(KeyFilter):
    """Matches every row, for DataFrames so small that filtering would cost more than it saves."""

    def __init__(self):
        """Skip the base initializer, since there are no keys to broadcast."""

    def pick(self, rows: DataFrame) -> DataFrame:
        return rows

    def leave_out(self, rows: DataFrame) -> DataFrame:
        return rows.limit(0)

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        return rows.withColumn(flag_column, lit(True))


@contextmanager
def shared_keys(
    rows: DataFrame, key: Sequence[str], max_broadcast: int = MAX_BROADCAST_KEYS
) -> Iterator[KeyFilter]:
    """Yield a filter of the duplicate keys in `rows`, cached for the block. Only hashes are shuffled."""
    counts_df = select_key_hashes(rows, key).groupBy("key_hash").count()
    with cached(counts_df.filter("count > 1").drop("count")) as hashes_df:
        yield KeyFilter(hashes_df, key, hashes_df.count(), max_broadcast)


def upsert_rows(
    table: PartitionedTable,
    partitions: Iterable,
    key_filter: KeyFilter,
    merge_fn: Transform,
    adding: DataFrame | None = None,
) -> None:
    """Atomically replace the matching rows with `merge_fn(matching rows)` in a table with unique keys.

    The input to `merge_fn` includes `ROW_ORIGIN_COLUMNS`. It must return one row per key and pass those
    columns through, leaving them null for new keys. Detecting changes then takes only one scan and the
    merge's own shuffle. Only files with a replaced row are rewritten; pure inserts are appended. `adding`
    holds ready-to-write rows for additional new keys, which are committed in the same swap.
    """
    table.recover()
    row_struct = expr(f"struct({', '.join(table.schema.names)})")
    partition_dirs = _list_nonempty_partition_dirs(table, partitions)
    merged_df = merge_fn(
        key_filter.pick(table.read_files(partition_dirs, with_file=True)).withColumn(
            "stored_row", row_struct
        )
    )
    if not partition_dirs:
        _replace_rows_in_files(
            table, key_filter, [], merged_df.select(table.schema.names), adding
        )
        return
    is_changed = ~row_struct.eqNullSafe(col("stored_row"))
    diff_df = merged_df.withColumns({"changed": is_changed, "stays": lit(True)}).drop(
        "stored_row"
    )
    _rewrite_changed_files(table, key_filter, diff_df, adding=adding)


def update_rows(
    table: PartitionedTable,
    partitions: Iterable,
    key_filter: KeyFilter,
    update_fn: Transform,
    label: str | None = None,
) -> None:
    """Atomically replace the matching rows in the given partitions with `update_fn(matching rows)`.

    Unlike `upsert_rows`, a key may have any number of rows before and after, but no exact duplicates.
    The update is skipped if the table already has its `label`, which makes retries idempotent.
    """
    table.recover()
    if label is not None and table.has_label(label):
        return
    columns = table.schema.names
    partition_dirs = _list_nonempty_partition_dirs(table, partitions)
    if not partition_dirs:
        table.swap(
            [], table.rebalance(update_fn(table.read_files([])).select(columns)), label
        )
        return
    before_df = key_filter.pick(table.read_files(partition_dirs, with_file=True))
    after_df = update_fn(before_df.drop("file")).selectExpr(*columns, "NULL AS file")
    diff_df = (
        before_df.union(after_df)
        .groupBy(columns)
        .agg(expr("max(file) AS file"), expr("bool_or(file IS NULL) AS stays"))
    )
    _rewrite_changed_files(
        table,
        key_filter,
        diff_df.withColumn("changed", expr("NOT stays OR file IS NULL")),
        label,
    )


def replace_rows(
    table: PartitionedTable,
    partitions: Iterable,
    key_filter: KeyFilter,
    update_fn: Transform,
) -> None:
    """Like `update_rows`, for keys known to change: rewrite every matching file without change detection."""
    table.recover()
    matched_df = key_filter.pick(
        table.read_files(
            _list_nonempty_partition_dirs(table, partitions), with_file=True
        )
    )
    with cached(matched_df):
        files = sorted(
            file for (file,) in matched_df.select("file").distinct().collect()
        )
        _replace_rows_in_files(
            table,
            key_filter,
            files,
            update_fn(matched_df.drop("file")).select(table.schema.names),
        )


def compact_small_files(
    table: PartitionedTable,
    partitions: Iterable,
    max_small_files: int = MAX_SMALL_FILES,
    condense: Transform = lambda rows: rows,
) -> None:
    """Compact the small files in each given partition that has more than `max_small_files` of them.

    `condense` may reduce their rows to a smaller, equivalent set, for example by pre-aggregating.
    """
    table.recover()
    files_to_compact = []
    for partition in partitions:
        if len(files := table.files([partition])) > max_small_files:
            small_files = _find_compaction_candidates(table, files)
            files_to_compact += (
                small_files if len(small_files) > max_small_files else []
            )
    if files_to_compact:
        table.swap(
            files_to_compact,
            table.rebalance(condense(table.read_files(files_to_compact))),
        )


def _list_nonempty_partition_dirs(
    table: PartitionedTable, partitions: Iterable
) -> set[str]:
    return {file.partition("/")[0] for file in table.files(partitions)}


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and three-bit mask. Shifts use only the offset's low six bits."""
    one = lit(1).cast("bigint")
    bit_a, bit_b, bit_c = (
        call_function("shiftleft", one, F.hash(key_hash, lit(salt)))
        for salt in range(3)
    )
    return pmod(key_hash, lit(max(num_words, 1))), bit_a.bitwiseOR(bit_b).bitwiseOR(
        bit_c
    )


def _find_compaction_candidates(
    table: PartitionedTable, files: Iterable[str]
) -> list[str]:
    """Return the files small enough to benefit from compaction. Others would be rewritten at a similar size."""
    advisory_size = table.spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    number, unit = re.search(r"(\d+)([kmgtp]?)", advisory_size.lower()).groups()
    task_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    threshold_bytes = min(SMALL_FILE_BYTES, task_bytes // _SMALL_FILES_PER_TASK)
    return [file for file in files if table.folder.usage(file)[1] < threshold_bytes]


def _rewrite_changed_files(
    table: PartitionedTable,
    key_filter: KeyFilter,
    diff_df: DataFrame,
    label: str | None = None,
    adding: DataFrame | None = None,
) -> None:
    """Rewrite each `file` with a `changed` row. Write rows flagged `stays` unless their file is unchanged."""
    with cached(diff_df):
        changed_files = {
            file
            for (file,) in diff_df.filter("changed").select("file").distinct().collect()
        }
        if changed_files or adding is not None:
            files_to_rewrite = sorted(changed_files - {None})
            incoming_df = diff_df.filter(
                col("stays") & (isnull("file") | col("file").isin(files_to_rewrite))
            )
            _replace_rows_in_files(
                table,
                key_filter,
                files_to_rewrite,
                incoming_df.selectExpr(*table.schema.names),
                adding,
                label,
            )


def _replace_rows_in_files(
    table: PartitionedTable,
    key_filter: KeyFilter,
    files: list[str],
    incoming_df: DataFrame,
    adding: DataFrame | None = None,
    label: str | None = None,
) -> None:
    """Delete the matching rows from `files` and insert `incoming_df` and `adding`.

    The files are scanned once. If all are small, their retained rows are rebalanced with the incoming
    rows. Otherwise the retained rows are written by the tasks that read them, with no shuffle or sort.
    """
    retained_df = key_filter.leave_out(table.read_files(files))
    output_df = incoming_df if adding is None else incoming_df.union(adding)
    if _find_compaction_candidates(table, files) == files:
        output_df = table.rebalance(
            retained_df.union(output_df) if files else output_df
        )
    else:
        output_df = retained_df.union(table.rebalance(output_df))
    with setting(
        output_df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        table.swap(files, output_df, label)
