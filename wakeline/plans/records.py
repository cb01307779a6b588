"""Store typed records parsed from the daily files. Each file version is parsed only once.

Profiling, counting and cleaning all read from this store. It also retains the duplicates dropped
during cleaning, which serve as fallbacks when a revision removes a key from its file.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from wakeline.console import print_message
from wakeline.operators.cleaning import with_event_time
from wakeline.schema import DATED_SCHEMA
from wakeline.session import create_empty_df, run_concurrently, union_all
from wakeline.sources.raw_files import (
    list_daily_files,
    parse_records,
    read_record_lines,
    find_unexpected_header,
)
from wakeline.storage.folders import Folder
from wakeline.storage.tables import PartitionedTable

_MANIFEST_DIR = "_parsed"


@dataclass(frozen=True)
class ParsedFile:
    """One version of a daily file. `batch` names its records directory and sorts in creation order."""

    name: str
    version: str
    batch: str
    records: int
    days: tuple[str | None, ...]

    @property
    def dates(self) -> set[date | None]:
        """The distinct `event_date` values in this file."""
        return {day and date.fromisoformat(day) for day in self.days}


class RecordStore:
    """Immutable, date-partitioned batches of records, with a manifest for each completed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = StructType.fromDDL(DATED_SCHEMA)

    def history(self) -> list[ParsedFile]:
        """Return every parsed version of every file, oldest first."""
        manifests = (
            json.loads(self.folder.read_marker(f"{_MANIFEST_DIR}/{name}"))
            for name in self.folder.names(_MANIFEST_DIR)
        )
        return [
            ParsedFile(**{**file, "days": tuple(file["days"])})
            for manifest in manifests
            for file in manifest
        ]

    def parse(self, raw_dir: str) -> list[ParsedFile]:
        """Return the current version of each daily file in `raw_dir`, parsing only new versions."""
        raw_folder = Folder(self.spark, raw_dir)
        versions = {
            name: _get_file_version(raw_folder, name)
            for name in list_daily_files(self.spark, raw_dir)
        }
        known_files = [
            file for file in self.history() if versions.get(file.name) == file.version
        ]
        if not (
            new_names := sorted(versions.keys() - {file.name for file in known_files})
        ):
            return known_files
        batch = f"{len(self.folder.names(_MANIFEST_DIR)):06d}-{uuid.uuid4().hex}"
        record_counts, _ = run_concurrently(
            self.spark,
            lambda: self._store(batch, raw_dir, new_names),
            lambda: _warn_on_unexpected_headers(raw_folder, new_names),
        )
        new_files = [
            ParsedFile(
                name,
                versions[name],
                batch,
                sum(record_counts[name].values()),
                tuple(record_counts[name]),
            )
            for name in new_names
        ]
        self.folder.write_marker(
            f"{_MANIFEST_DIR}/{batch}.json", json.dumps(list(map(asdict, new_files)))
        )
        return known_files + new_files

    def read(
        self, files: Iterable[ParsedFile], dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the records of `files`, including invalid ones, optionally filtered to `dates`."""
        files_by_batch = defaultdict(list)
        for file in files:
            if dates is None or file.dates.intersection(dates):
                files_by_batch[file.batch].append(file)
        batch_dfs = []
        for batch, batch_files in files_by_batch.items():
            batch_dates = {
                day
                for file in batch_files
                for day in file.dates
                if dates is None or day in dates
            }
            batch_dfs.append(
                self._table(batch)
                .read(batch_dates)
                .filter(col("source_file").isin([f.name for f in batch_files]))
            )
        return (
            union_all(batch_dfs)
            if batch_dfs
            else create_empty_df(self.spark, self._schema)
        )

    def _store(
        self, batch: str, raw_dir: str, file_names: list[str]
    ) -> dict[str, dict[str | None, int]]:
        """Parse the files into a batch and return the record counts by file and date."""
        table = self._table(batch)
        table.overwrite(
            with_event_time(
                parse_records(read_record_lines(self.spark, raw_dir, file_names))
            )
        )
        record_counts = defaultdict(dict)
        counts_df = (
            table.read().groupBy("source_file", expr("string(event_date)")).count()
        )
        for name, day, count in counts_df.collect():
            record_counts[name][day] = count
        return record_counts

    def _table(self, batch: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder.path}/{batch}", self._schema)


def _get_file_version(raw_folder: Folder, name: str) -> str:
    # Landed part files are immutable, but a plain file may have been overwritten.
    _, size = raw_folder.usage(name)
    if raw_folder.is_file(name):
        return f"{size} bytes at {raw_folder.modified_at(name)}"
    return f"{size} bytes landed in {raw_folder.path.rpartition('/')[2]}"


def _warn_on_unexpected_headers(raw_folder: Folder, file_names: list[str]) -> None:
    for name in file_names:
        if (header := find_unexpected_header(raw_folder, name)) is not None:
            print_message(
                f"WARNING: {name} has an unexpected header, but is read by position: {header}"
            )
