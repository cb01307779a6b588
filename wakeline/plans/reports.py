"""Build the four traffic reports as Parquet and export them as CSV."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from wakeline.console import show, print_message
from wakeline.operators.fleet import most_active_vessels
from wakeline.operators.maps import geographic_traffic
from wakeline.operators.traffic import daily_traffic, hourly_traffic
from wakeline.plans.cleaning import read_cleaned
from wakeline.session import map_concurrently, union_all
from wakeline.storage.csv_export import read_csv, read_header, write_csv
from wakeline.storage.tables import PartitionedTable, read_parquet

TRAFFIC_SCHEMA = "total_records bigint, unique_vessels bigint, avg_speed_knots double"


@dataclass(frozen=True)
class ReportSpec:
    """A report's builder and storage settings. `build` takes the cleaned data and an `exact` flag."""

    build: Callable[[DataFrame, bool], DataFrame]
    schema: str
    single_file: bool = True
    record_count: str = "total_records"


REPORTS = {
    "daily_traffic": ReportSpec(daily_traffic, f"date string, {TRAFFIC_SCHEMA}"),
    "hourly_traffic": ReportSpec(hourly_traffic, f"hour string, {TRAFFIC_SCHEMA}"),
    "vessel_summary": ReportSpec(
        lambda cleaned_df, _exact: most_active_vessels(cleaned_df),
        "mmsi string, observation_count bigint, avg_speed_knots double, max_speed_knots double,"
        " avg_latitude double, avg_longitude double",
        record_count="observation_count",
    ),
    "geographic_traffic": ReportSpec(
        geographic_traffic,
        f"latitude_zone double, longitude_zone double, {TRAFFIC_SCHEMA}",
        single_file=False,
    ),
}


def build_reports(
    table: PartitionedTable,
    analytics_dir: str,
    names: Iterable[str] = REPORTS,
    exact: bool = False,
) -> None:
    """Build and write the reports from the cleaned table, then print a preview of each."""
    names = list(names)
    cleaned_df = read_cleaned(table)
    print_message(f"{cleaned_df.count()} cleaned reports in {table.path}")
    materialise_reports(cleaned_df, analytics_dir, names, exact)
    for name in names:
        spec = REPORTS[name]
        report_df = read_report(table.spark, analytics_dir, name)
        show(
            name,
            (
                report_df
                if spec.single_file
                else report_df.orderBy(desc(spec.record_count))
            ),
        )


def materialise_reports(
    cleaned_df: DataFrame,
    analytics_dir: str,
    names: Iterable[str] = REPORTS,
    exact: bool = False,
) -> None:
    """Build and write the named reports. Distinct vessel counts are approximate unless `exact` is set."""
    reports = {name: REPORTS[name].build(cleaned_df, exact) for name in names}
    write_reports(cleaned_df.sparkSession, reports, analytics_dir)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], analytics_dir: str
) -> None:
    """Overwrite each report's Parquet directory."""

    def write_report(name: str) -> None:
        report_df = (
            reports[name].coalesce(1) if REPORTS[name].single_file else reports[name]
        )
        report_df.write.mode("overwrite").parquet(f"{analytics_dir}/{name}")

    map_concurrently(spark, write_report, reports)


def read_report(spark: SparkSession, analytics_dir: str, name: str) -> DataFrame:
    """Read a stored report from Parquet."""
    return read_parquet(spark, f"{analytics_dir}/{name}", REPORTS[name].schema)


def export_reports(
    spark: SparkSession,
    analytics_dir: str,
    export_dir: str,
    names: Iterable[str] = REPORTS,
) -> None:
    """Export the named reports from Parquet to CSV, overwriting previous exports."""

    def export_report(name: str) -> None:
        report_df = read_report(spark, analytics_dir, name)
        write_csv(report_df, f"{export_dir}/{name}", REPORTS[name].single_file)

    map_concurrently(spark, export_report, names)


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read an exported report from CSV, as a dashboard would."""
    return read_csv(spark, f"{export_dir}/{name}", REPORTS[name].schema)


def build_export_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each export's header, row count and control totals, computed from the CSV files."""

    def summarise_export(name: str) -> DataFrame:
        return read_export(spark, export_dir, name).agg(
            lit(name).alias("dataset"),
            lit(read_header(spark, f"{export_dir}/{name}")).alias("header"),
            expr("count(*) AS row_count"),
            expr(f"coalesce(sum({REPORTS[name].record_count}), 0) AS record_total"),
            expr(
                "double(coalesce(sum(avg_speed_knots::DECIMAL(5, 2)), 0)) AS speed_total"
            ),
        )

    return union_all(map_concurrently(spark, summarise_export, REPORTS))
