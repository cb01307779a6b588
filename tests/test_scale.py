"""Scalability tests for column pruning, predicate pushdown, shuffle counts and data skew."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.building import make_df, report
from tests.measuring import compared_reports
from wakeline.operators.audits import repeated_keys
from wakeline.operators.cleaning import clean, fixes, rejected
from wakeline.operators.fleet import vessel_register
from wakeline.operators.maps import geographic_traffic
from wakeline.operators.segments import stops_and_trips
from wakeline.operators.tracks import coverage_gaps, daily_distance
from wakeline.plans.cleaning import write_cleaned
from wakeline.plans.merging import merge_into
from wakeline.queries import clusters, fleet, maps, quality, tracks, traffic

ROW_COUNT = 240_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df) -> list[list[int]]:
    """Run the query and return the bytes sent to each reducer, with one list per shuffle."""

    def iter_shuffle_bytes(node):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_bytes(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_bytes(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(iter_shuffle_bytes(plan.executedPlan()))


def make_skewed_reports(spark, one_instant: bool):
    """Generate 60 days of synthetic reports, a third of them from one vessel at one position.

    If `one_instant` is true, that vessel's reports also share a single timestamp.
    """
    is_hot = "id % 3 = 0"
    offset_seconds = (
        f"IF({is_hot} AND {one_instant}, 0, id * {60 * 86_400 // ROW_COUNT})"
    )
    override_exprs = {
        "mmsi": f"IF({is_hot}, '111111111', string(200000000 + id div 20 % 1009))",
        "base_date_time": f"string(TIMESTAMP_NTZ '2025-11-01 00:00:00' + {offset_seconds} * INTERVAL 1 SECOND)",
        "longitude": f"IF({is_hot}, 0, id div 20 % 1009 / 10)",
        "sog": "id % 100003 / 2000",
    }
    template_df = make_df(spark, [report()])
    defaults = {
        name: lit(value).cast(dtype)
        for (name, dtype), value in zip(template_df.dtypes, template_df.first())
    }
    columns = defaults | {name: expr(sql) for name, sql in override_exprs.items()}
    return spark.range(0, ROW_COUNT, 1, 32).withColumns(columns).drop("id")


def test_daily_traffic_prunes_columns_and_pushes_down_filters(
    spark, settings, sample_dir
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(traffic.daily_traffic(spark, sample_dir))
    assert (
        "struct<mmsi:string,base_date_time:string,longitude:double,latitude:double,sog:double>"
        in plan
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "LessThanOrEqual(latitude,90.0)" in pushed_filters
        and "IsNotNull(base_date_time)" in pushed_filters
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.clean_reports, 1),
        (quality.numeric_summary, 1),
        (quality.unavailable_values, 1),
        (clusters.training_sample, 1),
        (fleet.vessel_summary, 2),
        (maps.cell_speed_percentiles, 2),
        (maps.geographic_zoom_levels, 3),
        (tracks.stop_and_trip_segments, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    spark, sample_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Pandas|Join", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=20" in get_executed_plan(
        fleet.vessel_summary(spark, sample_dir)
    )
    for query in (maps.daily_hotspots, clusters.cluster_outliers):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_dir))
        )


def test_standardising_and_labelling_reuse_exchange(spark, sample_dir):
    profile_df = clusters.cluster_profile(spark, sample_dir)
    profile_df.collect()
    assert "ReusedExchange" in get_executed_plan(profile_df)


def test_close_encounters_uses_equi_join(spark, sample_dir):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_executed_plan(tracks.close_encounters(spark, sample_dir)),
    )


@pytest.mark.parametrize("one_instant", [False, True], ids=["hot vessel", "hot key"])
@pytest.mark.parametrize(
    ("prepare", "operator"),
    [
        (clean, geographic_traffic),
        (fixes, daily_distance),
        (fixes, stops_and_trips),
        (fixes, coverage_gaps),
        (lambda reports_df: fixes(reports_df, "width"), vessel_register),
    ],
)
def test_skewed_input_does_not_overload_any_reducer(
    spark, settings, prepare, operator, one_instant
):
    settings("spark.sql.shuffle.partitions", "32")
    shuffle_bytes = measure_shuffle_bytes(
        operator(prepare(make_skewed_reports(spark, one_instant)))
    )
    assert max(map(max, shuffle_bytes)) < max(map(sum, shuffle_bytes)) / 10


@pytest.mark.parametrize("operator", [rejected, repeated_keys])
def test_operators_that_need_all_duplicates_avoid_hot_key_skew(
    spark, settings, operator
):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_bytes = measure_shuffle_bytes(
        operator(make_skewed_reports(spark, one_instant=True))
    )
    assert max(map(max, shuffle_bytes)) < max(map(sum, shuffle_bytes)) / 5


def test_large_merge_compares_only_matching_keys_and_does_not_shuffle_large_files(
    spark, settings, tmp_path
):
    reports_df = make_skewed_reports(spark, one_instant=False).where(
        "base_date_time < '2025-11-02'"
    )
    existing_df, new_df = (
        reports_df.where(f"base_date_time {op} '2025-11-01 23'") for op in ("<", ">=")
    )
    update_df = existing_df.where("base_date_time = '2025-11-01 00:00:00'").withColumn(
        "longitude", lit(-1.0)
    )
    table = write_cleaned(clean(existing_df), str(tmp_path / "table"))
    full_shuffle_bytes = sum(
        map(sum, measure_shuffle_bytes(table.rebalance(table.read())))
    )
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    shuffle_bytes, original_swap = [], table.swap

    def instrumented_swap(files, df, label=None):
        shuffle_bytes.extend(map(sum, measure_shuffle_bytes(df)))
        original_swap(files, df, label)

    table.swap = instrumented_swap
    with compared_reports("wakeline.plans.merging") as compared_counts:
        merge_into(table, new_df.union(update_df), max_broadcast_keys=100)
    assert compared_counts == [(1, 1)]
    assert 0 < sum(shuffle_bytes) < full_shuffle_bytes / 4
    expected_df = clean(reports_df.union(update_df))
    assert sorted(table.read().select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
