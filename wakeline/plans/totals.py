"""Refresh the traffic reports incrementally, without rescanning the full history."""

from wakeline.console import print_message
from wakeline.operators.totals import (
    cell_totals,
    hour_totals,
    build_reports_from_totals,
    vessel_totals,
)
from wakeline.plans.cleaning import read_cleaned
from wakeline.plans.reports import write_reports
from wakeline.session import create_local_df, map_concurrently
from wakeline.storage.tables import PartitionedTable

_TOTALS_BUILDERS = {
    "hours": hour_totals,
    "cells": cell_totals,
    "vessels": vessel_totals,
}
_VERSION_SCHEMA = "event_date date, version string"


def refresh_reports(
    table: PartitionedTable, totals_dir: str, analytics_dir: str
) -> None:
    """Re-aggregate the changed date partitions of the cleaned table and overwrite the four reports.

    Partition versions are recorded only after the totals are written, so an interrupted run is safe to retry.
    """
    spark = table.spark
    table.recover()
    cleaned_df = read_cleaned(table)
    versions = table.versions()
    versions_table = PartitionedTable(spark, f"{totals_dir}/versions", _VERSION_SCHEMA)
    stale_dates = {
        day
        for day, _ in set(versions.items())
        ^ set(map(tuple, versions_table.read().collect()))
    }
    print_message(f"{len(stale_dates)} of {len(versions)} dates have changed")

    def refresh_totals(name: str) -> PartitionedTable:
        totals_df = _TOTALS_BUILDERS[name](table.within(stale_dates, cleaned_df))
        totals_table = PartitionedTable(spark, f"{totals_dir}/{name}", totals_df.schema)
        totals_table.replace(stale_dates, totals_df)
        return totals_table

    hours, cells, vessels = (
        totals_table.read()
        for totals_table in map_concurrently(spark, refresh_totals, _TOTALS_BUILDERS)
    )
    versions_table.replace(
        stale_dates,
        versions_table.within(
            stale_dates, create_local_df(spark, versions.items(), _VERSION_SCHEMA)
        ),
    )
    write_reports(
        spark, build_reports_from_totals(hours, cells, vessels), analytics_dir
    )
