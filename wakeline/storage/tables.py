"""Partitioned Parquet tables with file-level copy-on-write updates."""

import json
from collections.abc import Callable, Collection, Iterable
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wakeline.session import create_empty_df
from wakeline.storage.folders import Folder, TempFolder, escape_glob

Transform = Callable[[DataFrame], DataFrame]

REPLACED_DIR = "_replaced"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PARSERS = {"date": date.fromisoformat, "integer": int, "string": str}
_STAGING_DIR = "_staged"
_COMMITTED_MARKER = "_COMMITTED"
_DONE_MARKER = "_DONE"
_LABEL_PREFIX = "_label-"


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


class PartitionedTable:
    """A plain Parquet table partitioned by a date, integer or simple string column. Single writer only.

    Files are identified by their path relative to the table, e.g. `event_date=2025-11-01/part-0.parquet`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_column: str = "event_date",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_column = partition_column
        self._own_files: set[str] = set()

    @classmethod
    def create(
        cls, rows: DataFrame, path: str, partition_column: str = "event_date"
    ) -> "PartitionedTable":
        """Create or overwrite the table at `path` with `rows`."""
        table = cls(rows.sparkSession, path, rows.schema, partition_column)
        table.overwrite(rows)
        return table

    def partitions_of(self, rows: DataFrame, per: str | None = None) -> dict:
        """Return the row count for each partition value in `rows`. The null partition is keyed by None.

        If `per` is given, return one such mapping for each value of that column.
        """
        if per is None:
            return dict(rows.groupBy(self.partition_column).count().collect())
        counts_by_group = {}
        for group_key, partition, count in (
            rows.groupBy(per, self.partition_column).count().collect()
        ):
            counts_by_group.setdefault(group_key, {})[partition] = count
        return counts_by_group

    def within(self, partitions: Iterable, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the given partitions."""
        partition_expr = (
            f"coalesce(string({self.partition_column}), '{_NULL_PARTITION}')"
        )
        return rows.filter(
            expr(partition_expr).isin(
                [name.partition("=")[2] for name in self._folders_of(partitions)]
            )
        )

    def partitions(self) -> list:
        """List the table's partition values."""
        return list(map(self._partition_of, self._folders_of(None)))

    def files(self, partitions: Iterable | None = None) -> list[str]:
        """List the data files in the given partitions (default: all) without listing any other partition."""
        return [
            f"{partition_dir}/{name}"
            for partition_dir in self._folders_of(partitions)
            for name in self.folder.names(partition_dir)
            if not name.startswith((".", "_"))
        ]

    def usage(self) -> dict:
        """Return the file count and size in bytes of each partition."""
        return {
            self._partition_of(name): self.folder.usage(name)
            for name in self._folders_of(None)
        }

    def versions(self) -> dict:
        """Return a version hash for each partition, which changes whenever the partition is written to."""
        # Hashing the file names is enough: Spark includes a new UUID in them on every write.
        return {
            partition: sha256(str(self.files([partition])).encode()).hexdigest()
            for partition in self.partitions()
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (default: all), treating a committed but unfinished swap as applied."""
        requested_partitions = None if partitions is None else list(partitions)
        if not (staging_table := self._pending_swap()):
            existing_dirs = set(self._folders_of(None))
            return self.read_files(
                existing_dirs
                if requested_partitions is None
                else existing_dirs.intersection(self._folders_of(requested_partitions))
            )
        replaced_files = json.loads(staging_table.folder.read_marker(_COMMITTED_MARKER))
        return self.read_files(
            set(self.files(requested_partitions)).difference(replaced_files)
        ).unionByName(staging_table.read(requested_partitions))

    def read_files(self, files: Collection[str], with_file: bool = False) -> DataFrame:
        """Read the given files or partition directories. `with_file` adds each row's data file as `file`."""
        if not files:
            empty_df = create_empty_df(self.spark, self.schema)
            return (
                empty_df.selectExpr("*", "string(NULL) AS file")
                if with_file
                else empty_df
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(
            *(escape_glob(f"{self.path}/{name}") for name in sorted(files))
        )
        file_exprs = (
            ["substring_index(_metadata.file_path, '/', -2) AS file"]
            if with_file
            else []
        )
        return df.selectExpr(*self.schema.names, *file_exprs)

    def rebalance(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one file per small partition, with large ones split across tasks."""
        return rows.hint("rebalance", self.partition_column)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table, failing if its directory contains unrelated entries."""
        allowed_prefixes = (f"{self.partition_column}=", ".", "_")
        if unexpected_entries := [
            name
            for name in self.folder.names()
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} is not this table's folder: it holds {unexpected_entries[0]}"
            )
        self._write(self.rebalance(rows), "overwrite", partitionOverwriteMode="static")

    def append(self, rows: DataFrame) -> None:
        """Atomically append `rows` as new files."""
        self.swap([], self.rebalance(rows))

    def replace(self, partitions: Iterable, rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`."""
        self.rewrite(partitions, lambda _: rows)

    def rewrite(
        self, partitions: Iterable, transform: Transform, rebalance: bool = True
    ) -> None:
        """Atomically replace the given partitions with the result of applying `transform` to their rows.

        If `rebalance` is False, the output keeps the partitioning produced by `transform`.
        """
        self.recover()
        if partitions := list(partitions):
            transformed_df = transform(self.read(partitions))
            self.swap(
                self.files(partitions),
                self.rebalance(transformed_df) if rebalance else transformed_df,
            )

    def swap(
        self, files: Iterable[str], rows: DataFrame, label: str | None = None
    ) -> None:
        """Atomically replace `files` with `rows`, without repartitioning. Each row is written only once.

        Rows are written to a staging directory and committed with a marker file. Only renames remain, which
        `recover` completes after a crash. The table keeps `label` until a later swap sets a new one.
        """
        self.recover()
        staging_folder = TempFolder(self.spark, self.path, _STAGING_DIR)
        staging_table = self._table_at(staging_folder.path)
        try:
            staging_table._write(rows, "append")
        except Exception:
            staging_folder.discard()
            raise
        replaced_files = list(files)
        if label is not None:
            staging_folder.write_marker(_LABEL_PREFIX + label, "")
            replaced_files += [
                name for name in self.folder.names() if name.startswith(_LABEL_PREFIX)
            ]
        staging_folder.write_marker(_COMMITTED_MARKER, json.dumps(replaced_files))
        self._finish(staging_table, is_own=True)
        staging_folder.discard()

    def has_label(self, label: str) -> bool:
        """Return whether the most recent labelled swap used `label`."""
        self.recover()
        return self.folder.exists(_LABEL_PREFIX + label)

    def recover(self) -> None:
        """Complete any swap committed by an earlier run. Its emptied staging directory is not deleted."""
        if staging_table := self._pending_swap():
            self._finish(staging_table, is_own=False)

    def _finish(self, staging_table: "PartitionedTable", is_own: bool) -> None:
        """Apply a committed swap. Replaced files are deleted if this instance wrote them, else moved to `_replaced`."""
        for name in json.loads(staging_table.folder.read_marker(_COMMITTED_MARKER)):
            if name in self._own_files:
                self.folder.remove_own_file(name)
                self._own_files.remove(name)
            elif self.folder.exists(name):
                self.folder.move(
                    name, self.folder, f"{REPLACED_DIR}/{name.replace('/', ' ')}"
                )
        for name in staging_table.files() + [
            name
            for name in staging_table.folder.names()
            if name.startswith(_LABEL_PREFIX)
        ]:
            staging_table.folder.move(name, self.folder, name)
            if is_own:
                self._own_files.add(name)
        staging_table.folder.move(_COMMITTED_MARKER, staging_table.folder, _DONE_MARKER)

    def _pending_swap(self) -> "PartitionedTable | None":
        for name in self.folder.names():
            if name.startswith(_STAGING_DIR) and self.folder.exists(
                f"{name}/{_COMMITTED_MARKER}"
            ):
                return self._table_at(f"{self.path}/{name}")
        return None

    def _table_at(self, path: str) -> "PartitionedTable":
        return PartitionedTable(self.spark, path, self.schema, self.partition_column)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.options(**options).parquet(
            self.path, mode, partitionBy=self.partition_column
        )

    def _folders_of(self, partitions: Iterable | None) -> list[str]:
        if partitions is None:
            return [
                name
                for name in self.folder.names()
                if name.startswith(f"{self.partition_column}=")
            ]
        partition_values = {
            _NULL_PARTITION if value is None else value for value in partitions
        }
        return sorted(f"{self.partition_column}={value}" for value in partition_values)

    def _partition_of(self, partition_dir: str):
        raw_value = partition_dir.partition("=")[2]
        type_name = self.schema[self.partition_column].dataType.typeName()
        return (
            None
            if raw_value == _NULL_PARTITION
            else _PARTITION_VALUE_PARSERS[type_name](raw_value)
        )
