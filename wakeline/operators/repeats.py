"""Skew-tolerant deduplication of position reports by vessel and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    row_number,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from wakeline.functions.times import epoch_seconds
from wakeline.storage.scratch import materialize

# Names of the vessel and timestamp columns, which may hold raw strings or parsed values.
KeyColumns = tuple[str, str]

_HOT_KEY_ROWS = 1000
_MAX_HOT_KEYS = 1000
_FINAL_ROUND = -1


def group_by_key(df: DataFrame, key_cols: KeyColumns) -> GroupedData:
    """Group by the key, prefixed with a numeric `track_order` that clusters keys by vessel and time.

    Spark uses sort-based aggregation for `min(struct(...))`, and sorts fastest when the eight-byte
    prefix decides the comparison. Rows in this order also compress well when written.
    """
    vessel_col, time_col = key_cols
    time_key = coalesce(
        epoch_seconds(f"try_cast({time_col} AS TIMESTAMP_NTZ)"), F.hash(time_col)
    )
    track_order = shiftleft(F.hash(vessel_col).cast("bigint"), 32).bitwiseXOR(time_key)
    return df.groupBy(track_order.alias("track_order"), *key_cols)


def deduplicate_by_key(
    df: DataFrame, key_cols: KeyColumns, order_cols: Sequence[str]
) -> DataFrame:
    """Return `key_cols` and `order_cols` of each key's first row in ascending order (nulls first, NaN last).

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    min_row = expr(f"min(struct({', '.join(order_cols)})) AS least")
    return group_by_key(df, key_cols).agg(min_row).select(*key_cols, "least.*")


def filter_candidate_duplicates(df: DataFrame, key_cols: KeyColumns) -> DataFrame:
    """Return all rows whose key occurs more than once, plus rare false positives.

    Keys are counted by hash, which reads only the key columns and shuffles an eight-byte value. A
    unique key is retained if its hash collides with another key's. The hottest keys are selected
    with a filter instead of the join, so that they cannot skew it.
    """
    hashed_df = df.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_keys_df = materialize(
        hashed_df.groupBy("key_hash").count().filter("count > 1"), "repeated-keys"
    )
    hot_keys = (
        duplicate_keys_df.filter(f"count > {_HOT_KEY_ROWS}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    is_hot_key = col("key_hash").isin([row.key_hash for row in hot_keys])
    non_hot_df = hashed_df.filter(~is_hot_key).join(
        duplicate_keys_df, "key_hash", "semi"
    )
    return hashed_df.filter(is_hot_key).unionByName(non_hot_df).drop("key_hash")


def find_duplicate_rows(
    df: DataFrame, key_cols: KeyColumns, order_cols: Sequence[str]
) -> DataFrame:
    """Return every row except the one per key that `deduplicate_by_key` keeps.

    These rows cannot be pre-aggregated before the shuffle, so ranking runs in two stages to avoid
    skew. Rows are first ranked per key and input partition, using `heat` as a salt. Only the top row
    of each such group is then ranked per key in a single task.
    """
    is_first = (
        row_number().over(Window.partitionBy(*key_cols, "heat").orderBy(*order_cols))
        == 1
    )
    return (
        filter_candidate_duplicates(df, key_cols)
        .withColumn("heat", spark_partition_id())
        .withColumn("heat", when(is_first, _FINAL_ROUND).otherwise(col("heat")))
        .withColumn("survives", is_first & (col("heat") == _FINAL_ROUND))
        .filter("NOT survives")
        .drop("heat", "survives")
    )
