"""Helpers for reading document tables, building row keys and checkpointing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, pmod, xxhash64

from wakeline.session import setting
from wakeline.storage.scratch import materialize

# Composite key that identifies a row even if its `doc_id` is null or shared with a different text.
ROW_KEY = ["id_key", "text_key"]
ROW_KEY_SCHEMA = "id_key bigint, text_key bigint"
NULL_ID = -(1 << 63)
MAX_BROADCAST_KEYS = 500_000
BLOCK_BYTES = 4 << 20

_ROWS_PER_READ = 64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def row_key_columns(docs: DataFrame) -> list[Column]:
    """Build the `ROW_KEY` columns. A null `doc_id` sorts first."""
    id_key = coalesce(docs["doc_id"].cast("bigint"), lit(NULL_ID))
    return [id_key.alias("id_key"), xxhash64(text_or_empty(docs)).alias("text_key")]


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, the `ROW_KEY` columns, a non-null `text` and any `extra_cols`."""
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    return docs.select(
        doc_id, *row_key_columns(docs), text_or_empty(docs).alias("text"), *extra_cols
    )


def row_key_join_condition(docs: DataFrame, keys: DataFrame) -> list[Column]:
    """Build the condition for joining documents to a DataFrame that has the `ROW_KEY` columns."""
    return [
        key_col == keys[name] for key_col, name in zip(row_key_columns(docs), ROW_KEY)
    ]


def anti_join_on_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `ROW_KEY` appears in `keys`, preserving all columns."""
    excluded_keys = broadcast_if_small(keys.select(*ROW_KEY))
    return docs.join(
        excluded_keys, row_key_join_condition(docs, excluded_keys), "left_anti"
    )


def broadcast_if_small(
    keys: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Checkpoint a narrow DataFrame and broadcast it if small, to avoid shuffling the other join side.

    Size is the row count or, for rows that contain arrays, the sum of `entries_per_row`.
    """
    checkpointed = checkpoint_to_storage(keys, "keys")
    count = (
        checkpointed.count()
        if entries_per_row is None
        else checkpointed.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return broadcast(checkpointed) if count <= MAX_BROADCAST_KEYS else checkpointed


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit executors to processing texts and parcels in batches of about `BLOCK_BYTES`.

    Spark's defaults are tuned for small rows. With large rows they buffer several copies of a task's
    entire input, much of it in unbounded off-heap memory.
    """
    with (
        # A batch includes the row that exceeds the limit, so leave headroom for it to fit in one block.
        setting(
            spark,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(BLOCK_BYTES * 31 // 32),
        ),
        setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", str(_ROWS_PER_READ)
        ),
        # Vectored I/O reads each entire column chunk through a native buffer of the same size.
        setting(spark, "parquet.hadoop.vectored.io.enabled", "false"),
    ):
        yield


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage using `small_buffers`.

    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    with small_buffers(spark), setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return materialize(df, label)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def hash_fraction(column: Column | str, salt: str) -> Column:
    """Hash a column and a salt to a deterministic number in [0, 1)."""
    return pmod(xxhash64(column, lit(salt)), lit(1 << 53)) / float(1 << 53)
