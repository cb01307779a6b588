"""Separate the tracks of vessels that share an MMSI.

Fixes with the same name and call sign are assumed to come from one vessel. The largest chain of them
without a position jump is its track, and the rest are outliers. If an MMSI has too many outliers, for
example because its vessels report no names, the outliers are chained again into additional tracks.

Chains are built from stretches: jump-free runs of fixes within a day. The top few chains of each day
are selected first, so linking across days needs only a few rows per day, even for a high-volume MMSI.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
)

from wakeline.functions.geo import distance_nm, distances_nm
from wakeline.functions.rules import MAX_REALISTIC_KNOTS
from wakeline.functions.times import epoch_seconds
from wakeline.operators.tracks import MIN_JUMP_NM
from wakeline.schema import POSITION_COLUMNS
from wakeline.session import union_all
from wakeline.storage.scratch import materialize

FREE_STRAYS, STRAY_SHARE = 3, 0.05
MAX_LOOKBACK = 256
MAX_CHAINS_PER_DAY = 8
OPEN_ENDS = 3

_SHIP_KEY = ["mmsi", "signature"]
_SHIP_DAY_KEY = [*_SHIP_KEY, "event_date"]


def split_shared_ids(fixes_df: DataFrame) -> DataFrame:
    """Label each fix with a `track_no`, numbered from 1 per MMSI by earliest fix, or null for outliers."""
    signature = expr(
        "xxhash64(to_json(struct(nullif(vessel_name, ''), nullif(call_sign, ''))))"
    )
    point = struct(epoch_seconds("event_ts").alias("second"), *POSITION_COLUMNS)
    pending_df = fixes_df.select(
        "mmsi",
        "event_date",
        "event_ts",
        signature.alias("signature"),
        point.alias("point"),
    )
    layer_dfs, thresholds_df = [], None
    while True:
        flagged_df = materialize(_flag_chained_fixes(pending_df), "chained-fixes")
        counts_df = flagged_df.groupBy("mmsi").agg(
            expr("count(*) AS fixes"), expr("count_if(NOT is_chained) AS strays")
        )
        if thresholds_df is None:
            thresholds_df = counts_df.select(
                "mmsi", (FREE_STRAYS + STRAY_SHARE * col("fixes")).alias("allowed")
            )
        unresolved_ids_df = materialize(
            counts_df.join(thresholds_df, "mmsi")
            .filter("strays > allowed")
            .select("mmsi"),
            "crowded-ids",
        )
        layer_df = flagged_df.withColumn("layer", lit(len(layer_dfs)))
        if unresolved_ids_df.isEmpty():
            return _assign_track_numbers(union_all([*layer_dfs, layer_df]))
        outliers_df = layer_df.filter("NOT is_chained")
        layer_dfs.append(
            layer_df.filter("is_chained").unionByName(
                outliers_df.join(unresolved_ids_df, "mmsi", "anti")
            )
        )
        pending_df = outliers_df.join(unresolved_ids_df, "mmsi", "semi").select(
            pending_df.columns
        )


def find_max_weight_chain(
    start_points: np.ndarray, end_points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the time-ordered stretches that form the jump-free chain with the most fixes.

    Each column of `start_points` and `end_points` holds the epoch second, latitude and longitude of a
    stretch's first and last fix, and `weights` holds the fix counts. A stretch may follow any of the
    previous `MAX_LOOKBACK` stretches, or the end of the maximum-weight chain found so far.
    """
    chain_weights = weights.astype(np.int64)
    predecessors = np.full(len(weights), -1)
    best_idx = 0
    for i in range(1, len(weights)):
        candidates = np.append(best_idx, np.arange(max(i - MAX_LOOKBACK, 0), i))
        gap_nm = distances_nm(*end_points[1:, candidates], *start_points[1:, i])
        gap_seconds = start_points[0, i] - end_points[0, candidates]
        reachable = candidates[(gap_seconds > 0) & ~_is_jump(gap_nm, gap_seconds)]
        if len(reachable):
            predecessors[i] = reachable[chain_weights[reachable].argmax()]
            chain_weights[i] += chain_weights[predecessors[i]]
        best_idx = i if chain_weights[i] > chain_weights[best_idx] else best_idx
    chain_mask = np.zeros(len(weights), bool)
    while best_idx >= 0:
        chain_mask[best_idx], best_idx = True, predecessors[best_idx]
    return chain_mask


def _is_jump(
    gap_nm: Column | np.ndarray, gap_seconds: Column | np.ndarray
) -> Column | np.ndarray:
    return (gap_nm > MIN_JUMP_NM) & (gap_nm * 3600 > MAX_REALISTIC_KNOTS * gap_seconds)


def _flag_chained_fixes(fixes_df: DataFrame) -> DataFrame:
    """Add `is_chained`, which is true for fixes in the selected chain of their MMSI and signature."""
    day_window = Window.partitionBy(_SHIP_DAY_KEY).orderBy("event_ts")
    point = col("point")
    prev_point = lag("point").over(day_window)
    jumps_df = fixes_df.withColumn(
        "jumps",
        _is_jump(distance_nm(prev_point, point), point.second - prev_point.second),
    )
    stretch_fixes_df = materialize(
        jumps_df.withColumn("stretch", count_if("jumps").over(day_window)).drop(
            "jumps"
        ),
        "stretches",
    )
    stretches_df = stretch_fixes_df.groupBy(*_SHIP_DAY_KEY, "stretch").agg(
        expr("min(point) AS head"), expr("max(point) AS tail"), expr("count(*) AS size")
    )
    # Only the ends of a daily chain can conflict with other days, so collapse its middle into one link.
    link_id = expr(
        f"IF(place >= {OPEN_ENDS} AND place < places - {OPEN_ENDS}, -1, place) AS link"
    )
    links_df = (
        _select_top_chains(stretches_df, _SHIP_DAY_KEY, MAX_CHAINS_PER_DAY)
        .groupBy(*_SHIP_DAY_KEY, "chain", link_id)
        .agg(
            expr("min(head) AS head"),
            expr("max(tail) AS tail"),
            expr("sum(size) AS size"),
            expr("collect_list(stretch) AS stretches"),
        )
    )
    chained_df = _select_top_chains(
        links_df.drop("chain", "link"), _SHIP_KEY, 1
    ).selectExpr(*_SHIP_DAY_KEY, "explode(stretches) AS stretch", "true AS is_chained")
    flagged_df = stretch_fixes_df.join(chained_df, [*_SHIP_DAY_KEY, "stretch"], "left")
    return flagged_df.fillna({"is_chained": False}).drop("stretch")


def _select_top_chains(
    stretches_df: DataFrame, key_cols: list[str], max_chains: int
) -> DataFrame:
    """Return the rows of up to `max_chains` highest-weight chains per key.

    Adds the `chain` ID, the row's index in the chain (`place`) and the chain length (`places`).
    """
    value_cols = [
        name for name in stretches_df.columns if name not in (*key_cols, "head")
    ]
    grouped_df = stretches_df.groupBy(key_cols).agg(
        sort_array(collect_list(struct("head", *value_cols))).alias("rows")
    )

    def extract_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, end_offsets = batch["rows"].flatten(), np.cumsum(
                batch["rows"].value_lengths()
            )
            start_points, end_points = (
                np.array(rows.field(name).flatten(), float) for name in ("head", "tail")
            )
            weights = rows.field("size").to_numpy()
            group_indices = []
            chains = []
            for group_idx, remaining in enumerate(
                np.split(np.arange(len(rows)), end_offsets[:-1])
            ):
                for _ in range(max_chains):
                    if len(remaining):
                        chain_mask = find_max_weight_chain(
                            start_points[:, remaining],
                            end_points[:, remaining],
                            weights[remaining],
                        )
                        group_indices.append(group_idx)
                        chains.append(remaining[chain_mask])
                        remaining = remaining[~chain_mask]
            offsets = np.cumsum([0, *map(len, chains)], dtype=np.int32)
            chain_rows = pa.ListArray.from_arrays(
                offsets, rows.take(np.concatenate(chains)), batch["rows"].type
            )
            yield batch.drop_columns("rows").take(group_indices).append_column(
                "rows", chain_rows
            )

    exploded_df = grouped_df.mapInArrow(extract_chains, grouped_df.schema).selectExpr(
        *key_cols,
        "rows[0].head.second AS chain",
        "size(rows) AS places",
        "posexplode(rows) AS (place, row)",
    )
    return exploded_df.select(*key_cols, "chain", "place", "places", "row.*")


def _assign_track_numbers(flagged_df: DataFrame) -> DataFrame:
    track_key = [*_SHIP_KEY, "layer", "is_chained"]
    tracks_df = (
        flagged_df.filter("is_chained")
        .groupBy(track_key)
        .agg(expr("min(event_ts) AS first_ts"))
    )
    track_numbers_df = tracks_df.withColumn(
        "track_no", row_number().over(Window.partitionBy("mmsi").orderBy("first_ts"))
    )
    return flagged_df.join(track_numbers_df, track_key, "left").select(
        "mmsi", "event_ts", "point.latitude", "point.longitude", "track_no"
    )
