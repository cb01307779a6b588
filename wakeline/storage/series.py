"""Apply a series of updates, reading and rewriting unaffected rows once rather than once per update."""

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import KeyFilter

_FILE_TAG_COLUMN = "file_tag"


class UpdateSeries(PartitionedTable):
    """A table view for consecutive updates whose keys are known in advance.

    When an update rewrites a file that predates the series, rows that match none of the `upcoming` keys
    are written to separate files, which later updates neither read nor rewrite. These are regular data
    files. Their name tags are meaningful only to this instance, so an interrupted series is harmless.
    """

    def __init__(self, table: PartitionedTable):
        super().__init__(table.spark, table.path, table.schema, table.partition_column)
        # Must match all keys of all later updates within the partitions that the next update rewrites.
        self.upcoming: KeyFilter | None = None
        self._own_files = table._own_files
        self._earlier_files = frozenset(table._own_files)
        self._settled = f"settled-{uuid.uuid4().hex}"

    def read_files(self, files: Collection[str], with_file: bool = False) -> DataFrame:
        """Read the rows that the series may still affect. Spark prunes the other files without opening them."""
        df = (
            super()
            .read_files(files, with_file=True)
            .filter(~col("file").contains(self._settled))
        )
        return df if with_file else df.drop("file")

    def swap(
        self, files: Iterable[str], rows: DataFrame, label: str | None = None
    ) -> None:
        files = list(files)
        if self.upcoming and not (self._own_files - self._earlier_files).issuperset(
            files
        ):
            tag = when(col("is_awaited"), "awaited").otherwise(self._settled)
            rows = (
                self.upcoming.mark(rows, "is_awaited")
                .withColumn(_FILE_TAG_COLUMN, tag)
                .drop("is_awaited")
            )
        super().swap(files, rows, label)

    def _table_at(self, path: str) -> PartitionedTable:
        return _TaggedStagingWriter(
            self.spark, path, self.schema, self.partition_column
        )


class _TaggedStagingWriter(PartitionedTable):
    """Staging table that writes separate files for each tag and includes the tag in the file names."""

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        if _FILE_TAG_COLUMN not in rows.columns:
            super()._write(rows, mode, **options)
            return
        rows.write.options(**options).parquet(
            self.path, mode, partitionBy=[_FILE_TAG_COLUMN, self.partition_column]
        )
        for dir_name in self.folder.names():
            if dir_name.startswith(f"{_FILE_TAG_COLUMN}="):
                tag = dir_name.partition("=")[2]
                tagged_table = self._table_at(f"{self.path}/{dir_name}")
                for name in tagged_table.files():
                    tagged_table.folder.move(
                        name, self.folder, name.replace("/part-", f"/part-{tag}-")
                    )
