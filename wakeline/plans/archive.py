"""Archiving and backfilling historical reports."""

from pyspark.sql import DataFrame

from wakeline.operators.cleaning import (
    clean_with_originals,
    cast_to_schema,
    with_event_time,
)
from wakeline.plans.cleaning import write_cleaned
from wakeline.plans.merging import merge_into
from wakeline.storage.tables import PartitionedTable


def write_typed_archive(raw_reports: DataFrame, path: str) -> PartitionedTable:
    """Cast all-string reports to the schema and write them partitioned by `event_date`.

    The source data is not modified.
    """
    return PartitionedTable.create(with_event_time(cast_to_schema(raw_reports)), path)


def initialise_history(raw_reports: DataFrame, path: str) -> PartitionedTable:
    """Create the cleaned history table from all-string reports."""
    return write_cleaned(clean_with_originals(cast_to_schema(raw_reports)), path)


def upsert_period(history: PartitionedTable, reports: DataFrame) -> None:
    """Upsert a period's reports into the history table.

    On a key conflict the incoming report replaces the existing row, unless that row is a correction.
    """
    merge_into(history, reports, replace=True)
