"""Loading the cleaned table, which all downstream jobs read, and its quarantine table.

Each load finishes by writing a log entry under `_loads` that records the daily files it ingested
and the row count per source file for each affected date. A table with no log entry is considered
incomplete.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.console import show, print_message
from wakeline.functions.rules import is_valid
from wakeline.operators.audits import add_removal_stats
from wakeline.operators.changes import (
    symmetric_difference,
    merge_reports,
    drop_file_records,
)
from wakeline.operators.cleaning import clean_with_originals, rejected
from wakeline.plans.merging import MergeStats, merge_into
from wakeline.plans.records import ParsedFile, RecordStore
from wakeline.schema import (
    CLEANED_SCHEMA,
    MERGE_METADATA_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY_COLUMNS,
)
from wakeline.session import create_local_df
from wakeline.storage.scratch import materialize
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import KeyFilter, replace_rows

_LOAD_LOG_DIR = "_loads"


class IncompleteTableError(RuntimeError):
    """The cleaned table is missing, or the job that wrote it did not finish."""


def get_cleaned_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the cleaned table at `path`, partitioned by `event_date`."""
    return PartitionedTable(spark, path, CLEANED_SCHEMA)


def get_record_store(table: PartitionedTable) -> RecordStore:
    """Return the store of parsed daily file records, located next to the cleaned table."""
    return RecordStore(table.spark, f"{table.path}_records")


def read_cleaned(table: PartitionedTable) -> DataFrame:
    """Read all cleaned reports. Raises `IncompleteTableError` if the table has no completed load."""
    if not table.folder.names(_LOAD_LOG_DIR):
        raise IncompleteTableError(f"{table.path} is incomplete; run the cleaning job")
    return table.read().drop(*MERGE_METADATA_COLUMNS)


def write_cleaned(cleaned: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the table at `path` with cleaned reports, which must include every report column."""
    if missing_columns := [
        name for name in REPORT_COLUMNS if name not in cleaned.columns
    ]:
        raise ValueError(f"the cleaned reports lack {', '.join(missing_columns)}")
    table = get_cleaned_table(cleaned.sparkSession, path)
    table.overwrite(cleaned)
    mark_complete(table)
    return table


def mark_complete(table: PartitionedTable) -> None:
    """Mark a table that was not loaded from daily files as complete, so `read_cleaned` accepts it."""
    if not table.folder.names(_LOAD_LOG_DIR):
        _append_load_log(table, [], set())


def clean_raw_folder(
    raw_dir: str, table: PartitionedTable, rebuild: bool = False
) -> None:
    """Incrementally load new and changed daily files, and show the rows removed per file.

    Only those files and their date partitions are read. Corrections, backfilled history and rows from
    files no longer in the folder are preserved, unless `rebuild` forces a full refresh from the folder.
    """
    record_store = get_record_store(table)
    source_files = record_store.parse(raw_dir)
    if not source_files and (rebuild or not list_loaded_files(table)):
        raise FileNotFoundError(f"no daily .csv file in {raw_dir}")
    if rebuild:
        latest_versions = {file.name: file for file in record_store.history()}
        source_files = [latest_versions[file.name] for file in source_files]
        table.overwrite(
            _flag_file_records(clean_with_originals(record_store.read(source_files)))
        )
        _append_load_log(
            table,
            source_files,
            _get_file_dates(source_files),
            passed_over=record_store.history(),
        )
    plan = plan_load(table, source_files)
    print_message(
        f"{len(source_files)} daily files, {len(plan.files)} of them to clean"
    )
    plan.run()
    summary = build_cleaning_summary(
        table, [file.name for file in (source_files if rebuild else plan.files)]
    )
    show(
        "Rows before and after cleaning", summary.fillna("total"), len(source_files) + 1
    )


def load_files(raw_dir: str, table: PartitionedTable) -> None:
    """Load files like `clean_raw_folder`, but skip the summary and allow an empty folder."""
    plan_load(table, get_record_store(table).parse(raw_dir)).run()


@dataclass(frozen=True)
class LoadPlan:
    """An incremental load of parsed daily files into the cleaned table.

    `current` lists the current version of every file, `files` those still to be loaded, and `new_files`
    those with no version in the table yet. `revised_keys` and `revised_dates` identify the keys and
    partitions where an earlier file version may have left stale rows that must be removed.
    """

    table: PartitionedTable
    files: list[ParsedFile]
    current: list[ParsedFile]
    new_files: list[ParsedFile]
    revised_dates: set[date | None]
    revised_keys: KeyFilter | None

    def revise(
        self, existing: DataFrame, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Recompute the revised dates' rows as if only the current file versions had been loaded.

        With `key_filter`, `existing` must contain only matching rows, and only those keys are returned.
        """
        records = get_record_store(self.table).read(self.current, self.revised_dates)
        records = key_filter.pick(records) if key_filter else records
        return merge_reports(drop_file_records(existing), _flag_file_records(records))

    def run(self) -> None:
        """Apply the load. The log entry is written last, so an interrupted load is simply retried."""
        if not self.files:
            return
        if key_filter := self.revised_keys:
            replace_rows(
                self.table,
                self.revised_dates,
                key_filter,
                lambda existing: self.revise(existing, key_filter),
            )
        dates = _get_file_dates(self.new_files)
        records = get_record_store(self.table).read(self.new_files, dates)
        if self.table.files(dates):
            merge_stats = MergeStats(
                records.filter(is_valid()),
                dates,
                sum(file.records for file in self.new_files),
            )
            merge_into(
                self.table, _flag_file_records(records), dated=True, outline=merge_stats
            )
        elif dates:
            self.table.append(_flag_file_records(clean_with_originals(records)))
        _append_load_log(self.table, self.files, dates | self.revised_dates)


def plan_load(
    table: PartitionedTable, source_files: Sequence[ParsedFile] = ()
) -> LoadPlan:
    """Plan the load that syncs the table with the latest parsed version of every file.

    A file excluded by a rebuild stays excluded unless it reappears in `source_files`.
    """
    record_store = get_record_store(table)
    last_seen_batches = {
        name: batch
        for entry in _read_load_log(table)
        for name, batch in entry["seen"].items()
    }
    loaded = {file.name: file for file in list_loaded_files(table)}
    last_seen_batches |= {
        file.name: "" for file in source_files if file.name not in loaded
    }
    unseen_versions = [
        file
        for file in record_store.history()
        if file.batch > last_seen_batches.get(file.name, "")
    ]
    pending = {file.name: file for file in unseen_versions}

    # An interrupted load may have merged a version between the loaded one and the latest.
    superseded_names = {
        file.name for file in unseen_versions if file != pending[file.name]
    }
    revised_names = loaded.keys() & pending.keys()
    partition_counts, key_filter = {}, None
    if superseded_names or revised_names:
        versions = [
            file
            for file in [*loaded.values(), *unseen_versions]
            if file.name in superseded_names
        ]
        old_records, new_records = (
            record_store.read(map(files.get, revised_names)).filter(is_valid())
            for files in (loaded, pending)
        )
        changes = record_store.read(versions).unionByName(
            symmetric_difference(old_records, new_records)
        )
        changes = materialize(
            changes.select(*REPORT_KEY_COLUMNS, "event_date"),
            "revised-keys",
            record_store.folder.path,
        )
        if partition_counts := table.partitions_of(changes):
            key_filter = KeyFilter(
                changes, REPORT_KEY_COLUMNS, sum(partition_counts.values())
            )
    new_files = [file for name, file in pending.items() if name not in loaded]
    return LoadPlan(
        table,
        list(pending.values()),
        list((loaded | pending).values()),
        new_files,
        set(partition_counts),
        key_filter,
    )


def list_loaded_files(table: PartitionedTable) -> list[ParsedFile]:
    """Return the daily file versions currently loaded in the table."""
    loaded_batches = {
        name: batch
        for entry in _read_load_log(table)
        for name, batch in entry["files"].items()
    }
    return [
        file
        for file in get_record_store(table).history()
        if loaded_batches.get(file.name) == file.batch
    ]


def build_cleaning_summary(
    table: PartitionedTable, file_names: list[str] | None = None
) -> DataFrame:
    """Return row counts before and after cleaning for `file_names`, or for all files by default.

    The row with a null `source_file` holds the totals. Counts come from the load log, so they reflect
    each date as of its most recent load.
    """
    counts_by_date = {
        day: counts
        for entry in _read_load_log(table)
        for day, counts in entry["rows"].items()
    }
    retained_counts = sum(map(Counter, counts_by_date.values()), Counter())
    files = (
        file
        for file in list_loaded_files(table)
        if file_names is None or file.name in file_names
    )
    rows = sorted(
        (file.name, file.records, retained_counts[file.name]) for file in files
    )
    total_row = (None, sum(row[1] for row in rows), sum(row[2] for row in rows))
    schema = "source_file string, rows_before bigint, rows_after bigint"
    return add_removal_stats(create_local_df(table.spark, [*rows, total_row], schema))


def quarantine_rejected(reports: DataFrame, path: str) -> PartitionedTable:
    """Write the reports rejected by cleaning, partitioned by `reason`."""
    return PartitionedTable.create(rejected(reports), path, "reason")


def _flag_file_records(records: DataFrame) -> DataFrame:
    return records.withColumn("from_file", lit(True))


def _get_file_dates(files: list[ParsedFile]) -> set[date | None]:
    return {day for file in files for day in file.dates}


def _read_load_log(table: PartitionedTable) -> list[dict]:
    return [
        json.loads(table.folder.read_marker(f"{_LOAD_LOG_DIR}/{name}"))
        for name in table.folder.names(_LOAD_LOG_DIR)
    ]


def _append_load_log(
    table: PartitionedTable,
    files: list[ParsedFile],
    dates: set[date | None],
    passed_over: Sequence[ParsedFile] = (),
) -> None:
    counts_by_date = {str(day): {} for day in dates}
    if dates:
        counts = (
            table.read(dates)
            .filter("from_file")
            .groupBy("event_date", "source_file")
            .count()
        )
        for day, file_name, count in counts.collect():
            counts_by_date[str(day)][file_name] = count
    entry = {
        "files": {file.name: file.batch for file in files},
        "seen": {file.name: file.batch for file in [*files, *passed_over]},
        "rows": counts_by_date,
    }
    table.folder.write_marker(
        f"{_LOAD_LOG_DIR}/{len(table.folder.names(_LOAD_LOG_DIR)):06d}.json",
        json.dumps(entry),
    )
