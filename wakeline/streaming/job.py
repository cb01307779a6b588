"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.storage.updates import MAX_BROADCAST_KEYS


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables under one shared folder.

    Restarting with the same folder resumes from the checkpoint. No job sets a watermark, because
    reports can arrive days late and must still be included.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, reports_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "10 minutes", or with `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._sink(self.prepare(reports_df).writeStream).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, reports_df: DataFrame) -> None:
        """Process all currently available data and block until the query terminates."""
        self.start(reports_df).awaitTermination()

    @abstractmethod
    def prepare(self, reports_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append or merge."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter: ...


class StreamingAppendJob(StreamingJob):
    """Appends rows with exactly-once semantics using Spark's Parquet sink."""

    schema: str

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")


class StreamingMergeJob(StreamingJob):
    """Merges each micro-batch into stored tables.

    Per-report state is kept in date-partitioned tables instead of Spark's state store, so a
    micro-batch reads only the reports for the dates it affects, however large the history grows.
    """

    output_mode = "append"
    max_broadcast_keys = MAX_BROADCAST_KEYS

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Must be idempotent, because Spark may replay the batch after a restart."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(self.output_mode).foreachBatch(self.merge)
