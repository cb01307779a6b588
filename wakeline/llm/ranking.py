"""Row numbering for large groups that avoids sorting a whole group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)


def add_group_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add `output_col`, a contiguous zero-based row index within each `key` group.

    A group of n rows is hashed into sqrt(n) buckets. Each bucket is numbered independently and offset
    by the row count of the preceding buckets. The order is arbitrary but depends only on row content.

    `key` must be non-null and have bounded cardinality, because one row per key is broadcast. The
    input is scanned three times, so it should be materialized first.
    """
    row_struct = struct(
        *(df[index] for index, column in enumerate(df.columns) if column != output_col)
    )
    keyed = df.select(
        df[key].alias("key"),
        row_struct.alias("row"),
        xxhash64(row_struct).alias("order"),
    )
    buckets_per_key = df.groupBy(df[key].alias("key")).agg(
        ceil(sqrt(count("*"))).alias("lanes")
    )
    bucketed = keyed.join(broadcast(buckets_per_key), "key").withColumn(
        "lane", pmod("order", "lanes")
    )
    bucket_sizes = bucketed.groupBy("key", "lane").count()
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("lane")) - col(
        "count"
    )
    bucket_offsets = bucket_sizes.select("key", "lane", offset.alias("before"))
    local_index = (
        row_number().over(Window.partitionBy("key", "lane").orderBy("order")) - 1
    )
    return bucketed.join(bucket_offsets, ["key", "lane"]).select(
        "row.*", (col("before") + local_index).alias(output_col)
    )
