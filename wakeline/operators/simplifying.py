"""Simplify tracks to the fixes needed to replay them on a map."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lag, struct

from wakeline.functions.geo import distance_nm, distances_nm
from wakeline.functions.rules import MAX_REALISTIC_KNOTS, REPORTING_GAP_SECONDS
from wakeline.functions.times import epoch_seconds, from_epoch_seconds
from wakeline.operators.segments import (
    PIECE_KEY,
    RUN_KEY,
    assign_run_ids,
    assign_piece_ids,
)
from wakeline.schema import POSITION_COLUMNS
from wakeline.storage.scratch import materialize


def simplify_tracks(fixes_df: DataFrame, tolerance_nm: float = 0.05) -> DataFrame:
    """Return the retained fixes, each with its run's start (`piece_start`) and original size (`piece_fixes`).

    A run is a maximal sequence of fixes with no reporting gap or implausible speed, and its endpoints are
    always retained. Every dropped fix is within the tolerance of the position interpolated at its timestamp
    from the retained fixes. Runs are simplified one day at a time, which bounds the work per task and
    retains the fix on each side of midnight.
    """
    fix_struct = struct(epoch_seconds("event_ts").alias("second"), *POSITION_COLUMNS)
    intervals_df = fixes_df.select(
        "mmsi",
        "event_date",
        col("event_ts").alias("start_ts"),
        fix_struct.alias("head"),
        fix_struct.alias("tail"),
    )
    pieces_df = (
        assign_piece_ids(intervals_df, _is_continuous_leg)
        .groupBy(*PIECE_KEY)
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("count(*) AS size"),
            expr("sort_array(collect_list(head)) AS fixes"),
        )
    )

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, end_offsets = batch["fixes"].flatten(), np.cumsum(
                batch["fixes"].value_lengths()
            )
            keep_mask = douglas_peucker(
                *(column.to_numpy() for column in points.flatten()),
                end_offsets,
                tolerance_nm,
            )
            offsets = np.append(0, np.cumsum(keep_mask)[end_offsets - 1]).astype(
                np.int32
            )
            simplified_fixes = pa.ListArray.from_arrays(
                offsets, points.filter(keep_mask), batch["fixes"].type
            )
            yield batch.drop_columns("fixes").append_column("fixes", simplified_fixes)

    simplified_df = materialize(
        pieces_df.mapInArrow(simplify_batches, pieces_df.schema), "thinned-tracks"
    )
    endpoints_df = simplified_df.selectExpr(
        *PIECE_KEY,
        "start_ts",
        "size",
        "fixes[0] AS head",
        "element_at(fixes, -1) AS tail",
    )
    run_window = Window.partitionBy(*RUN_KEY)
    run_stats_df = assign_run_ids(endpoints_df, _is_continuous_leg).select(
        *PIECE_KEY,
        F.min("start_ts").over(run_window).alias("piece_start"),
        F.sum("size").over(run_window).alias("piece_fixes"),
    )
    return (
        simplified_df.select(*PIECE_KEY, inline("fixes"))
        .join(run_stats_df, list(PIECE_KEY))
        .select(
            "mmsi",
            from_epoch_seconds("second").alias("event_ts"),
            *POSITION_COLUMNS,
            "piece_start",
            "piece_fixes",
        )
    )


def douglas_peucker(
    seconds: np.ndarray,
    latitudes: np.ndarray,
    longitudes: np.ndarray,
    end_offsets: np.ndarray,
    tolerance_nm: float,
) -> np.ndarray:
    """Return a boolean mask of the fixes to keep in concatenated pieces with exclusive `end_offsets`.

    Between each pair of retained fixes, the fix farthest from its time-interpolated position is also
    retained, until no error exceeds the tolerance.
    """
    keep_mask = np.zeros(len(seconds), bool)
    keep_mask[0] = keep_mask[end_offsets - 1] = keep_mask[end_offsets[:-1]] = True
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, candidates)
        left = anchors[segment_ids - 1]
        right = anchors[segment_ids]
        fraction = (seconds[candidates] - seconds[left]) / (
            seconds[right] - seconds[left]
        )
        interp_lat = latitudes[left] + fraction * (latitudes[right] - latitudes[left])
        interp_lon = longitudes[left] + fraction * (
            (longitudes[right] - longitudes[left] + 180) % 360 - 180
        )
        errors = distances_nm(
            interp_lat, interp_lon, latitudes[candidates], longitudes[candidates]
        )
        max_errors = np.zeros(len(anchors))
        np.maximum.at(max_errors, segment_ids, errors)
        needs_split = max_errors[segment_ids] > tolerance_nm * (1 - 1e-9)
        is_farthest = errors == max_errors[segment_ids]
        keep_mask[candidates[needs_split & is_farthest]] = True
        candidates = candidates[needs_split & ~is_farthest]
    return keep_mask


def _is_continuous_leg(window: WindowSpec) -> Column:
    prev_point = lag("tail").over(window)
    point = col("head")
    gap_seconds = point.second - prev_point.second
    return (gap_seconds < REPORTING_GAP_SECONDS) & (
        distance_nm(prev_point, point) / (gap_seconds / 3600) <= MAX_REALISTIC_KNOTS
    )
