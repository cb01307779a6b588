"""Tests for tracks, encounters, lanes and areas, using synthetic tracks with known results."""

import random
from datetime import timedelta

import pytest

from tests.building import NOON, timestamp_at, make_df, report, values, write_tables
from tests.comparing import assert_matches_sql, get_sample_data_dir
from wakeline.operators.areas import find_busy_areas
from wakeline.operators.cleaning import fixes
from wakeline.operators.components import connected_components
from wakeline.operators.encounters import find_close_encounters
from wakeline.operators.lanes import build_shipping_lanes, extract_trip_shapes
from wakeline.operators.segments import stops_and_trips
from wakeline.operators.tracks import build_legs, find_position_jumps
from wakeline.operators.voyages import (
    detect_draft_changes,
    resample_tracks,
    traffic_density,
    voyage_flows,
)
from wakeline.queries import tracks
from wakeline.queries.inputs import load_track_fixes
from wakeline.queries.tracks import CLOSE_ENCOUNTERS_SQL


def make_fix(minutes, **overrides):
    return report(base_date_time=timestamp_at(minutes=minutes), **overrides)


def make_track_df(spark, rows):
    return fixes(make_df(spark, rows), through="draft")


def make_trip(mmsi, start_minutes, waypoints, steps=12):
    """Fixes every ten minutes along straight lines between corners of (latitude, longitude)."""
    positions = [
        [a + (b - a) * step / steps for a, b in zip(start, end)]
        for start, end in zip(waypoints, waypoints[1:])
        for step in range(steps)
    ]
    return [
        make_fix(
            start_minutes + 10 * n,
            mmsi=mmsi,
            latitude=lat,
            longitude=(lon + 180) % 360 - 180,
        )
        for n, (lat, lon) in enumerate([*positions, waypoints[-1]])
    ]


def test_legs_span_midnight_and_multi_day_gaps(spark):
    minutes = [0, 719, 721, 800, 9000, 20000, 20001]
    legs = values(
        build_legs(make_track_df(spark, [make_fix(m) for m in minutes])),
        "from_ts",
        "seconds",
    )
    assert [seconds for _, seconds in legs] == [
        60 * (b - a) for a, b in zip(minutes, minutes[1:])
    ]


def test_position_jumps_flag_outlier_but_not_antimeridian_crossing(spark):
    rows = [
        make_fix(10 * n, longitude=lon)
        for n, lon in enumerate([179.98, -179.98, 0.0, -179.96])
    ]
    assert values(find_position_jumps(make_track_df(spark, rows)), "to_longitude") == [
        -179.96,
        0.0,
    ]


def test_segment_spans_multiple_days_until_reporting_gap(spark):
    moored = [make_fix(29 * n, sog=0.4) for n in range(200)]
    last_minute = 29 * 199
    rows = [
        make_fix(-1, sog=0.5),
        *moored,
        make_fix(last_minute + 15, sog=None),
        make_fix(last_minute + 30, sog=0.0),
    ]
    segments = (
        stops_and_trips(make_track_df(spark, rows))
        .orderBy("start_ts")
        .select("kind", "fix_count")
    )
    assert segments.collect() == [("trip", 1), ("stop", 200), ("stop", 1)]


@pytest.mark.parametrize("crowd_fixes", [3, 2000])
def test_encounters_match_brute_force_regardless_of_skew_threshold(
    spark, tmp_path, crowd_fixes
):
    rng = random.Random(4)
    rows = [
        report(
            mmsi=f"2000000{rng.randrange(15):02d}",
            base_date_time=timestamp_at(hours=12, seconds=rng.randrange(-150, 150)),
            latitude=min(90.0, lat + rng.uniform(-0.003, 0.003)),
            longitude=(lon + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180,
        )
        for lat, lon, lon_jitter in [
            (0, 180, 0.003),
            (0, 0, 0.003),
            (90, 0, 180),
            (51.3, -70.2, 0.005),
        ]
        for _ in range(150)
    ]
    data_dir = write_tables(tmp_path, position_reports=rows)
    encounters_df = find_close_encounters(
        load_track_fixes(spark, data_dir), crowd_fixes=crowd_fixes
    )
    assert_matches_sql(encounters_df, CLOSE_ENCOUNTERS_SQL, data_dir)
    assert encounters_df.count() == 15 * 14 // 2


def test_lanes_group_trips_by_shape_and_direction_and_exclude_outliers(spark):
    rng = random.Random(5)
    routes = {
        "straight": (9, [(10, 179.7), (10, 180), (10, 180.3)]),
        "back": (7, [(10, 180.3), (10, 180), (10, 179.7)]),
        "detour": (5, [(10, 179.7), (10.3, 180), (10, 180.3)]),
        "rare": (2, [(20, 0), (20.3, 0)]),
    }
    rows = []
    for route_index, (trip_count, waypoints) in enumerate(routes.values()):
        for n in range(trip_count):
            jittered = [
                [x + rng.uniform(-0.01, 0.01) for x in waypoint]
                for waypoint in waypoints
            ]
            rows += make_trip(
                f"2000000{route_index}{n}",
                100 * n,
                jittered,
                steps=rng.randrange(8, 16),
            )
    *lanes, unassigned = build_shipping_lanes(make_track_df(spark, rows)).collect()
    assert (unassigned.lane_id, unassigned.trip_count) == (None, 2)
    assert [(lane.trip_count, lane.unique_vessels) for lane in lanes] == [
        (9, 9),
        (7, 7),
        (5, 5),
    ]
    for lane, (_, waypoints) in zip(lanes, routes.values()):
        vertices = (
            lane.centre_line.removeprefix("LINESTRING (").removesuffix(")").split(", ")
        )
        for vertex, waypoint in zip(
            vertices[:: len(vertices) // 2], waypoints, strict=True
        ):
            lon, lat = map(float, vertex.split())
            assert (lat, lon % 360) == pytest.approx(waypoint, abs=0.015)
    assert [lane.length_nm for lane in lanes] == pytest.approx(
        [35.5, 35.5, 50.6], abs=1
    )


def test_lanes_tolerate_reporting_gaps_but_require_multiple_vessels(spark):
    rows = []
    for n in range(4):
        trip = make_trip(f"20000000{n}", 0, [(10, 0), (11.5, 0)], steps=54)
        rows += [
            row
            for step, row in enumerate(trip)
            if step in (0, 54) or (step + 3 * n) % 14 < 5
        ]
        rows += make_trip("300000000", 5000 * n, [(20, 0), (21.5, 0)], steps=54)
    lane, unassigned = build_shipping_lanes(make_track_df(spark, rows)).collect()
    assert (lane.trip_count, lane.length_nm) == (4, pytest.approx(90, abs=1))
    assert (unassigned.trip_count, unassigned.unique_vessels) == (4, 1)


def test_lanes_account_for_every_trip_in_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    *lanes, unassigned = tracks.shipping_lanes(spark, data_dir).collect()
    assert all(
        lane.unique_vessels >= 2 and lane.trip_count >= 3 and lane.spread_nm <= 3
        for lane in lanes
    )
    assigned_count = sum(lane.trip_count for lane in lanes)
    assert (
        assigned_count + unassigned.trip_count
        == extract_trip_shapes(load_track_fixes(spark, data_dir), 5.0).count()
    )
    assert assigned_count > unassigned.trip_count / 2


def test_no_lane_is_found_without_trips(spark, empty_dir, awkward_dir):
    assert build_shipping_lanes(load_track_fixes(spark, empty_dir)).collect() == []
    long_lanes_df = build_shipping_lanes(
        load_track_fixes(spark, awkward_dir), min_reach_nm=50
    )
    assert long_lanes_df.dropna(subset="lane_id").collect() == []


def test_resampling_interpolates_across_antimeridian_but_not_across_gaps(spark):
    rows = [
        make_fix(0.5, longitude=179.99),
        make_fix(2.5, longitude=-179.99),
        make_fix(40, longitude=-179.9),
    ]
    assert values(
        resample_tracks(make_track_df(spark, rows)), "event_ts", "longitude"
    ) == [
        (NOON + timedelta(minutes=1), pytest.approx(179.995)),
        (NOON + timedelta(minutes=2), pytest.approx(-179.995)),
    ]


def test_density_is_independent_of_reporting_frequency(spark):
    rows = [
        make_fix(m, mmsi=f"2000000{n:02d}", latitude=float(n))
        for n in (1, 20)
        for m in range(0, 61, n)
    ]
    density = traffic_density(make_track_df(spark, rows))
    assert values(density, "latitude_zone", "vessel_hours", "moving_hours") == [
        (1, 1, 0),
        (20, 1, 0),
    ]


def test_voyage_links_long_stops_and_skips_short_ones(spark):
    stops = [(0, 15, 40.0), (60, 74, 40.2), (135, 150, 40.5)]
    rows = [
        make_fix(m, sog=0.0, latitude=lat) for *minutes, lat in stops for m in minutes
    ]
    flows = voyage_flows(stops_and_trips(make_track_df(spark, rows)))
    assert values(flows, "from_latitude_zone", "to_latitude_zone", "avg_hours") == [
        (40.0, 40.5, 2.0)
    ]


def test_draft_changes_ignore_unknown_drafts_and_other_vessels(spark):
    rows = [
        make_fix(n, draft=draft)
        for n, draft in enumerate([3.6, None, 0.0, 4.1, 4.5, 3.0])
    ]
    changes = detect_draft_changes(
        make_track_df(spark, [*rows, make_fix(9, draft=12.0, latitude=0.0)])
    )
    assert values(changes, "from_draft", "to_draft", "change") == [
        (3.6, 4.1, "loaded"),
        (4.5, 3, "unloaded"),
    ]


def test_draft_changes_distinguish_nearby_vessels_sharing_an_mmsi(spark):
    with_call_sign = [
        {"call_sign": "AAA", "draft": 2.1},
        {"call_sign": "BBB", "draft": 3.8},
    ]
    unnamed = [{"length": 20.0, "draft": 5.0}, {"length": 90.0, "draft": 7.0}]
    rows = [
        make_fix(n, **vessel) for n, vessel in enumerate((with_call_sign + unnamed) * 3)
    ]
    changes = detect_draft_changes(
        make_track_df(spark, [*rows, make_fix(30, call_sign="AAA", draft=3.0)])
    )
    assert values(changes, "from_draft", "to_draft") == [(2.1, 3.0)]


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(6)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + list(
        zip(chain, chain[1:])
    )
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert values(actual_df, "node", "component") == sorted(expected)


def test_busy_area_merges_diagonally_adjacent_cells_across_antimeridian(spark):
    cells = [(n / 10, (3580 + n) % 3600 / 10 - 180) for n in range(40)] + [(0.0, 178.3)]
    rows = [
        report(latitude=lat, longitude=lon) for lat, lon in cells * 2 + [(0.0, 178.2)]
    ]
    areas = find_busy_areas(make_df(spark, rows))
    assert values(areas, "longitude_zone", "cell_count", "total_records") == [
        (178.0, 40, 80),
        (178.3, 1, 2),
    ]
