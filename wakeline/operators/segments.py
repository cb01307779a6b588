"""Segment tracks into runs of consecutive rows, such as stops and trips.

Runs are built in two stages. Consecutive rows are first grouped into pieces within each vessel-day.
The first and last piece of each day, the only ones that can cross midnight, are then linked per vessel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, when

from wakeline.functions.rules import REPORTING_GAP_SECONDS, is_moving
from wakeline.functions.times import epoch_seconds
from wakeline.operators.tracks import VESSEL_DAY_KEY
from wakeline.schema import POSITION_COLUMNS

# Takes a time-ordered window and returns whether a row belongs to the same run as the previous row.
ContinuationPredicate = Callable[[WindowSpec], Column]

PIECE_KEY = (*VESSEL_DAY_KEY, "piece")
RUN_KEY = ("mmsi", "inside_date", "run")


def assign_piece_ids(
    intervals_df: DataFrame, is_continuation: ContinuationPredicate
) -> DataFrame:
    """Add a `piece` ID, starting at 1 in each vessel-day, to rows with `start_ts` and `end_ts`."""
    day_window = Window.partitionBy(*VESSEL_DAY_KEY).orderBy("start_ts")
    return _number(intervals_df, "piece", day_window, is_continuation(day_window))


def assign_run_ids(
    pieces_df: DataFrame, is_continuation: ContinuationPredicate
) -> DataFrame:
    """Add the `RUN_KEY` columns, shared by all pieces of a run, to a DataFrame with one row per piece."""
    last_piece = F.max("piece").over(Window.partitionBy(*VESSEL_DAY_KEY))
    keyed_df = pieces_df.withColumn("last_piece", last_piece).withColumn(
        "inside_date", expr("IF(piece > 1 AND piece < last_piece, event_date, NULL)")
    )
    run_window = Window.partitionBy("mmsi", "inside_date").orderBy("start_ts")
    return _number(
        keyed_df.drop("last_piece"),
        "run",
        run_window,
        expr("piece = 1") & is_continuation(run_window),
    )


def stops_and_trips(fixes: DataFrame) -> DataFrame:
    """Segment each vessel's fixes into maximal stationary or moving runs. A reporting gap ends a run."""
    intervals_df = fixes.filter("sog IS NOT NULL").withColumns(
        {
            "start_ts": col("event_ts"),
            "end_ts": col("event_ts"),
            "kind": when(is_moving(), "trip").otherwise("stop"),
        }
    )
    time_range_aggs = [expr("min(start_ts) AS start_ts"), expr("max(end_ts) AS end_ts")]
    pieces_df = (
        assign_piece_ids(intervals_df, _is_same_kind_without_gap)
        .groupBy(*PIECE_KEY, "kind")
        .agg(
            *time_range_aggs,
            expr("count(*) AS fixes"),
            expr("sum(sog) AS speed_sum"),
            *(
                expr(f"min_by({axis}, start_ts) AS first_{axis}")
                for axis in POSITION_COLUMNS
            ),
            *(
                expr(f"max_by({axis}, end_ts) AS last_{axis}")
                for axis in POSITION_COLUMNS
            ),
        )
    )
    segments_df = (
        assign_run_ids(pieces_df, _is_same_kind_without_gap)
        .groupBy(*RUN_KEY, "kind")
        .agg(
            *time_range_aggs,
            expr("sum(fixes) AS fix_count"),
            *(
                expr(f"min_by(first_{axis}, start_ts) AS start_{axis}")
                for axis in POSITION_COLUMNS
            ),
            *(
                expr(f"max_by(last_{axis}, end_ts) AS end_{axis}")
                for axis in POSITION_COLUMNS
            ),
            expr("sum(speed_sum) / sum(fixes) AS avg_sog"),
        )
    )
    endpoint_cols = (
        f"{prefix}_{axis}" for prefix in ("start", "end") for axis in POSITION_COLUMNS
    )
    return segments_df.select(
        "mmsi", "start_ts", "end_ts", "kind", "fix_count", *endpoint_cols, "avg_sog"
    )


def merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each vessel's intervals that overlap or have no reporting gap between them.

    Intervals have `session_start`, `session_end` and `fix_count`, and may represent a single fix.
    Those that start in the same half-hour bucket always belong to the same session, so they are
    pre-aggregated, which limits the window to 48 rows per vessel per day.
    """

    def merge_intervals(df: DataFrame, group_key: Column) -> DataFrame:
        merged_df = df.groupBy("mmsi", group_key.alias("group")).agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(fix_count) AS fix_count"),
        )
        return merged_df.drop("group")

    bucketed_df = merge_intervals(
        intervals_df, floor(epoch_seconds("session_start") / REPORTING_GAP_SECONDS)
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("session_start")
    max_prev_end = F.max(epoch_seconds("session_end")).over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        epoch_seconds("session_start") - max_prev_end < REPORTING_GAP_SECONDS
    )
    return merge_intervals(
        _number(bucketed_df, "session", vessel_window, is_continuation), col("session")
    )


def _is_same_kind_without_gap(window: WindowSpec) -> Column:
    gap_seconds = (col("start_ts") - lag("end_ts").over(window)).cast("bigint")
    return (col("kind") == lag("kind").over(window)) & (
        gap_seconds < REPORTING_GAP_SECONDS
    )


def _number(
    df: DataFrame, output_col: str, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    flagged_df = df.withColumn("starts", when(is_continuation, 0).otherwise(1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn(
        output_col, F.sum("starts").over(cumulative_window)
    ).drop("starts")
