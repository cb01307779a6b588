"""Streaming job that maintains each vessel's last known position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import epoch_seconds
from wakeline.operators.changes import upsert
from wakeline.operators.cleaning import (
    normalise,
    tiebreak_columns,
    select_timestamped_reports,
)
from wakeline.session import cached, setting
from wakeline.storage.tables import PartitionedTable
from wakeline.streaming.job import StreamingMergeJob

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class LivePositions(StreamingMergeJob):
    """Keeps the latest position fix for each vessel, by event time rather than arrival time.

    State is only one row per vessel, so this job uses Spark's built-in streaming aggregation,
    which emits the vessels seen in each micro-batch.

    `state_partitions` defaults to the session's shuffle partition count and is fixed in the checkpoint on
    the first run. The table is hash-partitioned into `vessel_buckets`, which must not change for a folder.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_partitions: int | None = None,
        vessel_buckets: int = 8,
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions or int(
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        )
        self.vessel_buckets = vessel_buckets
        self.table = PartitionedTable(
            spark,
            f"{folder}/table",
            "mmsi string, first_ts timestamp_ntz, event_ts timestamp_ntz, longitude double,"
            " latitude double, sog double, cog double, status int, vessel_bucket int",
            "vessel_bucket",
        )

    def start(
        self, reports_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with setting(self.spark, _SHUFFLE_PARTITIONS_KEY, str(self.state_partitions)):
            return super().start(reports_df, interval)

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        latest_first = (-epoch_seconds("event_ts")).alias("age")
        sort_columns = (
            latest_first,
            "base_date_time",
            *tiebreak_columns(reports_df, through="status"),
        )
        # Select mmsi from the struct, because Spark 4.1 fails to cache a batch that is ordered by a column.
        fix_struct = struct(*sort_columns, "event_ts", "mmsi")
        latest_df = (
            select_timestamped_reports(reports_df)
            .groupBy("mmsi")
            .agg(expr("min(event_ts) AS first_ts"), F.min(fix_struct).alias("latest"))
            .select("first_ts", "latest.*")
            .withColumn(
                "vessel_bucket", expr(f"pmod(hash(mmsi), {self.vessel_buckets})")
            )
        )
        return normalise(latest_df.select(*self.table.schema.names))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Without caching, every action on the batch would reload and update the state store.
        with cached(batch_df):
            buckets = self.table.partitions_of(batch_df)
            self.table.rewrite(
                buckets, lambda existing_df: upsert(existing_df, batch_df, ["mmsi"])
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("vessel_bucket")
