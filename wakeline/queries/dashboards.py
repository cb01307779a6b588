"""Queries that store, export and publish the traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.cleaning import select_movements
from wakeline.plans.archive import upsert_period, initialise_history
from wakeline.plans.cleaning import write_cleaned
from wakeline.plans.clustering import run_clustering
from wakeline.plans.publishing import (
    daily_cluster_shares,
    publish_clusters,
    publish_tables,
    top_vessel_shares,
)
from wakeline.plans.reports import (
    build_reports,
    build_export_summary,
    export_reports,
    read_report,
    materialise_reports,
)
from wakeline.plans.totals import refresh_reports
from wakeline.plans.workflow import Layout
from wakeline.queries.fleet import VESSEL_SUMMARY_SQL
from wakeline.queries.inputs import load_cleaned_reports
from wakeline.queries.maps import GEOGRAPHIC_TRAFFIC_SQL
from wakeline.queries.quality import clean_reports
from wakeline.queries.sql_parts import CLEANED_REPORTS, CLEANED_ARCHIVE
from wakeline.queries.traffic import DAILY_TRAFFIC_SQL, HOURLY_TRAFFIC_SQL
from wakeline.session import union_all
from wakeline.sources.tables import archived_reports, position_reports
from wakeline.storage.scratch import materialize, create_scratch_dir

# Use a separate database so scratch tables never overwrite a deployment's tables.
SCRATCH_DATABASE = "wakeline_scratch"

_COUNT_COLUMNS = ("total_records", "unique_vessels")
_OVERVIEW_COLUMNS = {
    "daily_traffic": ("date AS group_key", *_COUNT_COLUMNS),
    "hourly_traffic": ("hour AS group_key", *_COUNT_COLUMNS),
    "vessel_summary": (
        "mmsi AS group_key",
        "observation_count AS total_records",
        "bigint(NULL) AS unique_vessels",
    ),
    "geographic_traffic": (
        "concat(latitude_zone, ',', longitude_zone) AS group_key",
        *_COUNT_COLUMNS,
    ),
}


def build_traffic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four reports from a stored cleaned table and return the union of their rows."""
    layout = Layout(create_scratch_dir(spark, "reports"))
    build_reports(
        write_cleaned(clean_reports(spark, data_dir), layout.cleaned), layout.analytics
    )
    return _build_reports_overview(spark, layout)


TRAFFIC_REPORTS_SQL = f"""
SELECT 'daily_traffic' AS report, date AS group_key, * EXCLUDE (date) FROM ({DAILY_TRAFFIC_SQL})
UNION ALL SELECT 'hourly_traffic', * FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL SELECT 'vessel_summary', mmsi, observation_count, NULL, avg_speed_knots
          FROM ({VESSEL_SUMMARY_SQL})
UNION ALL SELECT 'geographic_traffic', printf('%.1f,%.1f', latitude_zone, longitude_zone),
                 * EXCLUDE (latitude_zone, longitude_zone)
          FROM ({GEOGRAPHIC_TRAFFIC_SQL})"""


def refresh_traffic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four reports from the archive, upsert the current period and refresh only its dates."""
    layout = Layout(create_scratch_dir(spark, "refresh"))
    history_table = initialise_history(
        archived_reports(spark, data_dir), layout.cleaned
    )
    refresh_reports(history_table, layout.totals, layout.analytics)
    upsert_period(history_table, position_reports(spark, data_dir))
    refresh_reports(history_table, layout.totals, layout.analytics)
    return _build_reports_overview(spark, layout)


_HISTORY_SQL = f"""(
    FROM (SELECT *, 1 AS period FROM {CLEANED_ARCHIVE} UNION ALL BY NAME SELECT *, 2 AS period FROM {CLEANED_REPORTS})
    QUALIFY period = max(period) OVER (PARTITION BY mmsi, base_date_time))"""

HISTORY_REPORTS_SQL = TRAFFIC_REPORTS_SQL.replace(CLEANED_REPORTS, _HISTORY_SQL)


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports, export them as CSV and return a summary of the exported files."""
    layout = Layout(create_scratch_dir(spark, "export"))
    cleaned_df = materialize(
        load_cleaned_reports(spark, data_dir).drop("event_ts", "event_date"), "cleaned"
    )
    materialise_reports(cleaned_df, layout.analytics)
    export_reports(spark, layout.analytics, layout.export)
    return build_export_summary(spark, layout.export)


_TRAFFIC_HEADER = "total_records,unique_vessels,avg_speed_knots"
_VESSEL_HEADER = (
    "observation_count,avg_speed_knots,max_speed_knots,avg_latitude,avg_longitude"
)

EXPORT_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, '{key},{measures}' AS header, count(*) AS row_count,
           coalesce(sum({measures.partition(",")[0]}), 0)::BIGINT AS record_total,
           coalesce(sum(avg_speed_knots::DECIMAL(5, 2)), 0)::DOUBLE AS speed_total
    FROM ({report_sql})"""
    for name, key, measures, report_sql in (
        ("daily_traffic", "date", _TRAFFIC_HEADER, DAILY_TRAFFIC_SQL),
        ("hourly_traffic", "hour", _TRAFFIC_HEADER, HOURLY_TRAFFIC_SQL),
        ("vessel_summary", "mmsi", _VESSEL_HEADER, VESSEL_SUMMARY_SQL),
        (
            "geographic_traffic",
            "latitude_zone,longitude_zone",
            _TRAFFIC_HEADER,
            GEOGRAPHIC_TRAFFIC_SQL,
        ),
    )
)


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned table and reports in the catalog, then query the top vessels' daily shares."""
    layout = Layout(create_scratch_dir(spark, "publish"))
    table = write_cleaned(clean_reports(spark, data_dir), layout.cleaned)
    materialise_reports(table.read(), layout.analytics)
    publish_tables(table, layout.analytics, SCRATCH_DATABASE, layout.warehouse)
    return top_vessel_shares(spark, SCRATCH_DATABASE)


TOP_VESSEL_SHARES_SQL = f"""
SELECT *, vessel_records / total_records AS share
FROM (SELECT mmsi, base_date_time[1:10] AS date, count(*) AS vessel_records,
             sum(count(*)) OVER (PARTITION BY base_date_time[1:10])::BIGINT AS total_records
      FROM {CLEANED_REPORTS} WHERE base_date_time IS NOT NULL GROUP BY 1, 2)
WHERE mmsi IN (SELECT mmsi FROM ({VESSEL_SUMMARY_SQL}))"""


def publish_cluster_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the movements, register the results in the catalog and query the daily cluster shares."""
    layout = Layout(create_scratch_dir(spark, "publish"))
    run_clustering(
        materialize(
            select_movements(load_cleaned_reports(spark, data_dir, "cog")), "movements"
        ),
        layout.ml,
    )
    publish_clusters(spark, layout.ml, SCRATCH_DATABASE, layout.warehouse)
    return daily_cluster_shares(spark, SCRATCH_DATABASE)


def _build_reports_overview(spark: SparkSession, layout: Layout) -> DataFrame:
    return union_all(
        read_report(spark, layout.analytics, name).selectExpr(
            f"'{name}' AS report", *columns, "avg_speed_knots"
        )
        for name, columns in _OVERVIEW_COLUMNS.items()
    )
