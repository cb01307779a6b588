"""Check the invariants of track simplification and track splitting for every position fix."""

from itertools import pairwise

import numpy as np
import pandas as pd

from tests.building import timestamp_at, report, write_tables
from tests.comparing import run_sql
from wakeline.functions.geo import distances_nm
from wakeline.queries.sql_parts import FIXES
from wakeline.queries.tracks import simplify_tracks, split_shared_station_ids

FIX_COLUMNS = ["mmsi", "event_ts", "latitude", "longitude"]


def join_expected_fixes(result_df, data_dir):
    """Return all fixes in track order with vessel name and call sign, left-joined to `result_df`."""
    sql = f"""SELECT {", ".join(FIX_COLUMNS)}, epoch(event_ts) AS second, coalesce(vessel_name, '') AS name,
                     coalesce(call_sign, '') AS sign FROM {FIXES} ORDER BY mmsi, event_ts"""
    columns, expected_rows = run_sql(sql, data_dir)
    result_rows = result_df.collect()
    results_by_key = {row[:4]: row[4:] for row in result_rows}
    null_padding = [None] * len(result_df.columns[4:])
    assert len(results_by_key) == len(result_rows) and results_by_key.keys() <= {
        row[:4] for row in expected_rows
    }
    joined_rows = [
        (*row, *results_by_key.get(row[:4], null_padding)) for row in expected_rows
    ]
    return pd.DataFrame(
        joined_rows,
        columns=[name for name, _ in columns] + result_df.columns[4:],
        dtype=object,
    )


def get_distances_and_durations(track):
    timestamps, lat, lon = track[["second", "latitude", "longitude"]].to_numpy(float).T
    return distances_nm(lat[:-1], lon[:-1], lat[1:], lon[1:]), np.diff(timestamps)


def test_simplified_tracks_interpolate_every_fix_within_tolerance(
    spark, data_dir, sample_dir
):
    interior_count = retained_interior_count = 0
    for _, track in join_expected_fixes(
        simplify_tracks(spark, data_dir), data_dir
    ).groupby("mmsi"):
        miles, seconds = get_distances_and_durations(track)
        for _, segment in track.groupby(
            np.append(0, np.cumsum((seconds >= 1800) | (miles * 3600 > 50 * seconds)))
        ):
            retained_indices = np.flatnonzero(segment.piece_start.notna())
            assert (retained_indices[0], retained_indices[-1]) == (0, len(segment) - 1)
            assert set(segment.piece_start.iloc[retained_indices]) == {
                segment.event_ts.iloc[0]
            }
            assert set(segment.piece_fixes.iloc[retained_indices]) == {len(segment)}
            timestamps, lat, lon = (
                segment[["second", "latitude", "longitude"]].to_numpy(float).T
            )
            for start, end in pairwise(retained_indices):
                fraction = (timestamps[start:end] - timestamps[start]) / (
                    timestamps[end] - timestamps[start]
                )
                delta_lon = (lon[end] - lon[start] + 180) % 360 - 180
                interpolated = (
                    lat[start] + fraction * (lat[end] - lat[start]),
                    lon[start] + fraction * delta_lon,
                )
                assert (
                    distances_nm(*interpolated, lat[start:end], lon[start:end]).max()
                    <= 0.05
                )
            interior_count = interior_count + len(segment[1:-1])
            retained_interior_count = retained_interior_count + len(
                retained_indices[1:-1]
            )
    assert data_dir != sample_dir or retained_interior_count <= 0.15 * interior_count


def assert_plausible_speeds(fixes):
    assert fixes.track_no.isna().sum() <= 3 + len(fixes) / 20
    track_numbers = fixes.track_no.dropna().drop_duplicates().tolist()
    assert track_numbers == list(range(1, len(track_numbers) + 1))
    for _, track in fixes.groupby("track_no"):
        miles, seconds = get_distances_and_durations(track)
        assert not ((miles > 1) & (miles * 3600 > 50 * seconds)).any()


def test_split_assigns_each_sample_vessel_one_track_without_jumps(
    spark, sample_dir, empty_dir
):
    result_df = split_shared_station_ids(spark, sample_dir)
    all_fixes = join_expected_fixes(result_df, sample_dir)
    assert result_df.count() == len(all_fixes)
    for _, fixes in all_fixes.groupby("mmsi"):
        assert_plausible_speeds(fixes)
        vessels = fixes.dropna(subset="track_no")[
            ["name", "sign", "track_no"]
        ].drop_duplicates()
        assert (
            vessels.track_no.is_unique
            and not vessels.duplicated(["name", "sign"]).any()
        )
    assert split_shared_station_ids(spark, empty_dir).collect() == []


def test_split_separates_unnamed_vessels_by_trajectory_across_midnight(spark, tmp_path):
    rows = [
        report(base_date_time=timestamp_at(minutes=600 + n), latitude=40.0 + n % 2 * 20)
        for n in range(240)
    ]
    rows[120]["latitude"] = 0.0
    data_dir = write_tables(tmp_path, position_reports=rows)
    fixes = join_expected_fixes(split_shared_station_ids(spark, data_dir), data_dir)
    assert_plausible_speeds(fixes)
    assert set(zip(fixes.latitude, fixes.track_no)) == {(40, 1), (60, 2), (0, None)}
