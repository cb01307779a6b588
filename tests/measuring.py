"""Test helpers for measuring how much table data a job reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wakeline.operators.changes import merge_reports
from wakeline.storage.tables import PartitionedTable


@dataclass
class IOMetrics:
    """Partitions and rows opened for reading, and rows written as Parquet to any path."""

    partitions: set[str] = field(default_factory=set)
    rows_read: int = 0
    rows_written: int = 0


@contextmanager
def table_traffic() -> Iterator[IOMetrics]:
    """Collect I/O metrics for table reads and Parquet writes inside the `with` block."""
    metrics = IOMetrics()
    original_read = PartitionedTable.read_files
    original_write = DataFrameWriter.parquet

    def tracked_read(table, files, **kwargs):
        metrics.partitions.update(
            name.partition("/")[0].partition("=")[2] for name in files
        )
        metrics.rows_read += sum(
            _count_parquet_rows(Path(table.path, name)) for name in files
        )
        return original_read(table, files, **kwargs)

    def tracked_write(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        metrics.rows_written += _count_parquet_rows(Path(path))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "read_files", tracked_read)
        patch.setattr(DataFrameWriter, "parquet", tracked_write)
        yield metrics


class RowCounter:
    """Counts the rows Spark reads from watched DataFrames. Recomputed rows are counted again."""

    def __init__(self, spark: SparkSession):
        self._total = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)


@contextmanager
def rows_taken(spark: SparkSession, owner, name: str) -> Iterator[RowCounter]:
    """Count the rows read from every DataFrame that `owner.name` returns inside the `with` block."""
    counter = RowCounter(spark)
    original = getattr(owner, name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            owner,
            name,
            lambda *args, **kwargs: counter.watch(original(*args, **kwargs)),
        )
        yield counter


@contextmanager
def compared_reports(module: str) -> Iterator[list[tuple[int, int]]]:
    """Record the stored and incoming row counts of each `merge_reports` call made by `module`."""
    calls = []

    def tracked_merge(stored, incoming, *args, **kwargs):
        calls.append((stored.count(), incoming.count()))
        return merge_reports(stored, incoming, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{module}.merge_reports", tracked_merge)
        yield calls


def _count_parquet_rows(path: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    )
