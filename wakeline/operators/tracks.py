"""Vessel track analysis based on consecutive position fixes.

The data is skewed: one MMSI can account for a large share of all fixes, so no window here spans a
whole track. Windows are partitioned by vessel and day (at most 86,400 fixes), and legs that cross
days are built from only the first and last row of each day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from wakeline.functions.geo import great_circle_nm, grid_cell_columns
from wakeline.functions.rules import (
    MAX_REALISTIC_KNOTS,
    REPORTING_GAP_SECONDS,
    is_moving,
)
from wakeline.functions.times import seconds_between
from wakeline.schema import CELL_COLUMNS, POSITION_COLUMNS

VESSEL_DAY_KEY = ("mmsi", "event_date")
MIN_JUMP_NM = 1


def build_legs(
    fixes: DataFrame, columns: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return one row per pair of consecutive fixes of a vessel.

    Each row has `from_ts`, `to_ts`, `seconds`, the later fix's `event_date`, and a `from_` and `to_`
    prefixed copy of each of `columns`.
    """
    leg_columns = ("ts", *columns)
    partitioned_fixes = fixes.selectExpr(
        *VESSEL_DAY_KEY,
        "event_ts AS to_ts",
        *(f"{name} AS to_{name}" for name in columns),
    ).repartition(*VESSEL_DAY_KEY)

    day_window = Window.partitionBy(*VESSEL_DAY_KEY).orderBy("to_ts")
    intraday_legs = partitioned_fixes.withColumns(
        {f"from_{name}": lag(f"to_{name}").over(day_window) for name in leg_columns}
    )

    day_boundaries = partitioned_fixes.groupBy(*VESSEL_DAY_KEY).agg(
        *(expr(f"min_by(to_{name}, to_ts) AS to_{name}") for name in leg_columns),
        *(expr(f"max_by(to_{name}, to_ts) AS last_{name}") for name in leg_columns),
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("event_date")
    cross_day_legs = day_boundaries.withColumns(
        {
            f"from_{name}": lag(f"last_{name}").over(vessel_window)
            for name in leg_columns
        }
    )
    return (
        intraday_legs.unionByName(cross_day_legs.select(*intraday_legs.columns))
        .filter("from_ts IS NOT NULL")
        .withColumn("seconds", seconds_between("from_ts", "to_ts"))
    )


def build_measured_legs(fixes: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return `build_legs` output with start and end positions, `distance_nm` and `implied_knots`."""
    return (
        build_legs(fixes, (*POSITION_COLUMNS, *columns))
        .withColumn("distance_nm", great_circle_nm())
        .withColumn("implied_knots", expr("distance_nm / (seconds / 3600)"))
    )


def is_plausible_leg() -> Column:
    """Return a predicate matching measured legs with no reporting gap and a realistic implied speed."""
    return expr(
        f"seconds < {REPORTING_GAP_SECONDS} AND implied_knots <= {MAX_REALISTIC_KNOTS}"
    )


def daily_distance(fixes: DataFrame) -> DataFrame:
    """Sum distance and tracked time per vessel and day, excluding reporting gaps and position jumps."""
    return (
        build_measured_legs(fixes)
        .filter(is_plausible_leg())
        .groupBy(*VESSEL_DAY_KEY)
        .agg(
            expr("count(*) AS leg_count"),
            expr("sum(seconds) AS tracked_seconds"),
            expr("sum(distance_nm) AS distance_nm"),
        )
    )


def find_position_jumps(fixes: DataFrame) -> DataFrame:
    """Return legs with an impossible implied speed, caused by bad fixes or vessels sharing an MMSI."""
    return (
        build_measured_legs(fixes)
        .filter(
            f"distance_nm > {MIN_JUMP_NM} AND implied_knots > {MAX_REALISTIC_KNOTS}"
        )
        .select(
            "mmsi",
            "from_ts",
            "to_ts",
            "from_latitude",
            "from_longitude",
            "to_latitude",
            "to_longitude",
            "distance_nm",
            "implied_knots",
        )
    )


def coverage_gaps(fixes: DataFrame) -> DataFrame:
    """Summarize reporting gaps of moving vessels per grid cell: count, vessels and median duration.

    The exact median is computed from a histogram with one row per distinct gap duration, which
    avoids collecting every gap of a busy cell in a single task.
    """
    is_gap = f"seconds >= {REPORTING_GAP_SECONDS}"
    moving_legs = (
        build_legs(fixes, (*POSITION_COLUMNS, "sog"))
        .filter(is_moving("from_sog"))
        .selectExpr(
            "from_latitude AS latitude",
            "from_longitude AS longitude",
            f"IF({is_gap}, seconds, NULL) AS gap",
            f"IF({is_gap}, mmsi, NULL) AS silent",
        )
        .select(*grid_cell_columns(), "gap", "silent")
    )
    # Group once by gap duration and once by vessel. Non-gap legs fall into each cell's null bin.
    histogram = (
        moving_legs.groupingSets(
            [[*CELL_COLUMNS, "gap"], [*CELL_COLUMNS, "silent"]],
            *CELL_COLUMNS,
            "gap",
            "silent",
        )
        .agg(expr("IF(grouping(gap) = 0, count(*), 0) AS legs"))
        .groupBy(*CELL_COLUMNS, "gap")
        .agg(expr("sum(legs) AS legs"), expr("count(silent) AS vessels"))
        .withColumn("gaps", expr("IF(gap IS NULL, 0, legs)"))
    )
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("gaps").over(cell_window.orderBy("gap")),
            "total": F.sum("gaps").over(cell_window),
        }
    )
    lower_median, upper_median = (
        f"min(IF(2 * so_far {op} total, gap, NULL))" for op in (">=", ">")
    )
    return (
        cumulative_histogram.groupBy(*CELL_COLUMNS)
        .agg(
            expr("sum(legs) AS leg_count"),
            expr("sum(gaps) AS gap_count"),
            expr("sum(vessels) AS silent_vessels"),
            expr(f"({lower_median} + {upper_median}) / 2 AS median_gap_seconds"),
        )
        .filter("gap_count > 0")
    )


def cell_transitions(fixes: DataFrame) -> DataFrame:
    """Count directed flows between 0.1-degree cells, with each flow's share of its origin's outflow."""
    origin_columns, destination_columns = (
        [f"{prefix}_{name}" for name in CELL_COLUMNS] for prefix in ("from", "to")
    )
    changes_cell = " OR ".join(f"from_{name} != to_{name}" for name in CELL_COLUMNS)
    flows = (
        build_legs(
            fixes.select(*VESSEL_DAY_KEY, "event_ts", *grid_cell_columns()),
            CELL_COLUMNS,
        )
        .filter(f"seconds < {REPORTING_GAP_SECONDS} AND ({changes_cell})")
        .groupBy(*origin_columns, *destination_columns)
        .agg(
            expr("count(*) AS transition_count"),
            expr("count(DISTINCT mmsi) AS unique_vessels"),
        )
    )
    # Each window partition has one row per destination, so its size is bounded by the grid.
    total_outflow = F.sum("transition_count").over(Window.partitionBy(*origin_columns))
    return flows.withColumn("share", col("transition_count") / total_outflow)
