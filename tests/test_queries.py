"""Compare every query expressible in SQL against DuckDB on realistic, edge-case and empty tables."""

import bisect

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_sample_data_dir,
)
from wakeline.queries import (
    clusters,
    dashboards,
    files,
    fleet,
    maintenance,
    maps,
    quality,
    tracks,
    traffic,
)

EXACT_QUERIES = {
    files.scan_daily_files: files.DAILY_FILE_RECORDS_SQL,
    files.reload_redelivered_files: files.REVISED_REPORTS_SQL,
    files.malformed_lines: files.MALFORMED_LINES_SQL,
    files.file_header_audit: files.FILE_HEADERS_SQL,
    quality.clean_reports: quality.CLEAN_REPORTS_SQL,
    quality.rejected_reports: quality.REJECTED_REPORTS_SQL,
    quality.cleaning_reconciliation: quality.CLEANING_RECONCILIATION_SQL,
    quality.duplicate_key_audit: quality.DUPLICATE_KEYS_SQL,
    quality.report_time_audit: quality.REPORT_TIMES_SQL,
    quality.hourly_file_coverage: quality.HOURLY_COVERAGE_SQL,
    quality.unavailable_values: quality.UNAVAILABLE_VALUES_SQL,
    quality.numeric_summary: quality.NUMERIC_SUMMARY_SQL,
    quality.frequent_values: quality.FREQUENT_VALUES_SQL,
    quality.inspect_cleaned_table: quality.CLEANED_PROFILE_SQL,
    traffic.traffic_rollup_exact: traffic.TRAFFIC_ROLLUP_SQL,
    traffic.weekday_hour_traffic: traffic.WEEKDAY_HOUR_TRAFFIC_SQL,
    traffic.speed_by_vessel_type: traffic.SPEED_BY_VESSEL_TYPE_SQL,
    maps.geographic_zoom_levels: maps.ZOOM_LEVELS_SQL,
    maps.daily_hotspots: maps.DAILY_HOTSPOTS_SQL,
    maps.busy_areas: maps.BUSY_AREAS_SQL,
    maps.period_comparison: maps.PERIOD_COMPARISON_SQL,
    fleet.vessel_summary: fleet.VESSEL_SUMMARY_SQL,
    fleet.vessel_activity: fleet.VESSEL_ACTIVITY_SQL,
    fleet.vessel_register: fleet.VESSEL_REGISTER_SQL,
    fleet.fleet_turnover: fleet.FLEET_TURNOVER_SQL,
    fleet.station_kind_traffic: fleet.STATION_KINDS_SQL,
    dashboards.export_dashboard_csv: dashboards.EXPORT_SUMMARY_SQL,
    dashboards.publish_sql_tables: dashboards.TOP_VESSEL_SHARES_SQL,
    clusters.standardize_movements: clusters.STANDARDISED_MOVEMENTS_SQL,
    clusters.score_given_centres: clusters.LABELLED_MOVEMENTS_SQL,
    clusters.cluster_profile: clusters.CLUSTER_PROFILE_SQL,
    clusters.cluster_map: clusters.CLUSTER_MAP_SQL,
    clusters.vessel_cluster_mix: clusters.VESSEL_CLUSTER_MIX_SQL,
    clusters.cluster_outliers: clusters.CLUSTER_OUTLIERS_SQL,
    tracks.vessel_daily_distance: tracks.DAILY_DISTANCE_SQL,
    tracks.position_jumps: tracks.POSITION_JUMPS_SQL,
    tracks.coverage_gaps: tracks.COVERAGE_GAPS_SQL,
    tracks.stop_and_trip_segments: tracks.SEGMENTS_SQL,
    tracks.cell_transitions: tracks.CELL_TRANSITIONS_SQL,
    tracks.close_encounters: tracks.CLOSE_ENCOUNTERS_SQL,
    tracks.traffic_density: tracks.TRAFFIC_DENSITY_SQL,
    tracks.voyage_flows: tracks.VOYAGE_FLOWS_SQL,
    tracks.draft_changes: tracks.DRAFT_CHANGES_SQL,
    maintenance.merge_resent_reports: maintenance.MERGED_REPORTS_SQL,
    maintenance.refresh_daily_traffic: maintenance.REFRESHED_DAILY_TRAFFIC_SQL,
    maintenance.maintain_history: maintenance.MAINTAINED_HISTORY_SQL,
    maintenance.retype_archive: maintenance.TYPED_ARCHIVE_SQL,
    maintenance.append_to_archive: maintenance.HISTORY_SUMMARY_SQL,
}

# The listed columns are approximate counts; the reference SQL computes them exactly.
APPROXIMATE_QUERIES = {
    files.profile_raw_files: (files.RAW_PROFILE_SQL, ["approx_distinct"]),
    traffic.daily_traffic: (traffic.DAILY_TRAFFIC_SQL, ["unique_vessels"]),
    traffic.hourly_traffic: (traffic.HOURLY_TRAFFIC_SQL, ["unique_vessels"]),
    maps.geographic_traffic: (maps.GEOGRAPHIC_TRAFFIC_SQL, ["unique_vessels"]),
    maps.rolling_unique_vessels: (
        maps.ROLLING_VESSELS_SQL,
        ["vessels_1d", "vessels_7d"],
    ),
    dashboards.build_traffic_reports: (
        dashboards.TRAFFIC_REPORTS_SQL,
        ["unique_vessels"],
    ),
    dashboards.refresh_traffic_reports: (
        dashboards.HISTORY_REPORTS_SQL,
        ["unique_vessels"],
    ),
}

FILE_BASED_QUERIES = {
    files.clean_daily_files: files.CLEANED_FILES_SQL,
    files.end_to_end_run: files.RUN_SUMMARY_SQL,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXACT_QUERIES[query], data_dir)


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_counts_are_within_tolerance(spark, data_dir, query):
    sql, approx_columns = APPROXIMATE_QUERIES[query]
    assert_matches_sql(query(spark, data_dir), sql, data_dir, approx_columns)


@pytest.mark.parametrize("query", FILE_BASED_QUERIES)
@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_file_based_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), FILE_BASED_QUERIES[query], data_dir)


@pytest.mark.parametrize("query", FILE_BASED_QUERIES)
def test_file_based_query_raises_without_input_files(spark, empty_dir, query):
    with pytest.raises(FileNotFoundError, match="no daily .csv file"):
        query(spark, empty_dir)


def test_speed_percentiles_are_within_rank_tolerance(spark, data_dir):
    speeds_by_cell = {
        (lat, lon): speeds
        for lat, lon, speeds in run_sql(maps.CELL_SPEEDS_SQL, data_dir)[1]
    }
    cells = maps.cell_speed_percentiles(spark, data_dir).collect()
    assert sorted(
        (cell.latitude_zone, cell.longitude_zone) for cell in cells
    ) == sorted(speeds_by_cell)
    for cell in cells:
        speeds = speeds_by_cell[cell.latitude_zone, cell.longitude_zone]
        assert (cell.speed_count, cell.max_knots) == (len(speeds), speeds[-1])
        assert cell.p50_knots <= cell.p90_knots <= cell.p99_knots <= cell.max_knots
        for quantile, knots in (
            (0.5, cell.p50_knots),
            (0.9, cell.p90_knots),
            (0.99, cell.p99_knots),
        ):
            ranks = range(
                bisect.bisect_left(speeds, knots) + 1,
                bisect.bisect_right(speeds, knots) + 1,
            )
            assert any(
                abs(rank - quantile * len(speeds)) <= len(speeds) / 100 + 1
                for rank in ranks
            )


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (traffic.daily_traffic, "date", False),
        (traffic.hourly_traffic, "hour", False),
        (maps.geographic_traffic, "total_records", True),
        (fleet.vessel_summary, "observation_count", True),
    ],
)
def test_report_rows_are_sorted(spark, awkward_dir, query, column, descending):
    actual = [row[column] for row in query(spark, awkward_dir).collect()]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    "query",
    [
        quality.clean_reports,
        fleet.vessel_summary,
        maintenance.retype_archive,
        tracks.coverage_gaps,
    ],
)
def test_results_are_independent_of_ansi_mode_aqe_and_time_zone(
    spark, settings, awkward_dir, query
):
    settings("spark.sql.ansi.enabled", "false")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.session.timeZone", "Pacific/Chatham")
    assert_matches_sql(query(spark, awkward_dir), EXACT_QUERIES[query], awkward_dir)


@pytest.mark.parametrize(
    "query", [quality.rejected_reports, maps.busy_areas, clusters.score_given_centres]
)
def test_results_are_correct_after_losing_shuffle_files_and_caches(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert_matches_sql(result_df, EXACT_QUERIES[query], awkward_dir)


def test_sampled_summary_is_deterministic_and_approximates_full_summary(spark):
    data_dir = get_sample_data_dir("sf0.1")
    sampled_stats = quality.numeric_summary_sampled(spark, data_dir).collect()
    assert_same_rows(
        quality.numeric_summary_sampled(spark, data_dir).collect(), sampled_stats
    )
    full_stats = {
        name: stats
        for name, *stats in run_sql(quality.NUMERIC_SUMMARY_SQL, data_dir)[1]
    }
    assert sorted(row.column_name for row in sampled_stats) == sorted(full_stats)
    for row in sampled_stats:
        count, mean, stddev, min_value, max_value = full_stats[row.column_name]
        assert row.value_count == pytest.approx(
            count / 100, abs=6 * (count / 100) ** 0.5
        )
        assert row.mean_value == pytest.approx(
            mean, abs=6 * stddev / row.value_count**0.5
        )
        assert row.stddev_value == pytest.approx(stddev, rel=0.35)
        assert (
            min_value <= row.min_value <= row.mean_value <= row.max_value <= max_value
        )
