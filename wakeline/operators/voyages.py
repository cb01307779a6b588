"""Voyage analysis: track resampling, traffic density, flows between port calls and draft changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from wakeline.functions.geo import great_circle_nm, grid_cell_columns, wrap_longitude
from wakeline.functions.rules import MAX_REALISTIC_KNOTS, is_moving
from wakeline.functions.times import epoch_seconds, from_epoch_seconds, seconds_between
from wakeline.operators.tracks import (
    VESSEL_DAY_KEY,
    is_plausible_leg,
    build_measured_legs,
)
from wakeline.schema import CELL_COLUMNS, POSITION_COLUMNS
from wakeline.storage.scratch import materialize

_HULL_COLUMNS = ("imo", "length", "width")
_KNOWN_VALUE_FILTERS = {
    "vessel_name": "vessel_name != ''",
    "call_sign": "call_sign != ''",
    "imo": "imo NOT IN ('', 'IMO0000000')",
    "length": "length > 0 AND NOT isnan(length)",
    "width": "width > 0 AND NOT isnan(width)",
}


def resample_tracks(fixes: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Linearly interpolate each vessel's position at every multiple of `step_seconds`.

    Positions are not interpolated across reporting gaps or position jumps.
    """
    plausible_legs = (
        build_measured_legs(fixes)
        .filter(is_plausible_leg())
        .withColumn("start", epoch_seconds("from_ts"))
    )
    return (
        plausible_legs.withColumn("wait", expr(f"pmod(-start, {step_seconds})"))
        .filter("wait < seconds")
        .withColumn(
            "elapsed", expr(f"explode(sequence(wait, seconds - 1, {step_seconds}L))")
        )
        .withColumn("part", expr("elapsed / seconds"))
        .withColumn("eastward", wrap_longitude("to_longitude - from_longitude"))
        .select(
            "mmsi",
            from_epoch_seconds("start + elapsed").alias("event_ts"),
            expr("from_latitude + (to_latitude - from_latitude) * part AS latitude"),
            wrap_longitude("from_longitude + eastward * part").alias("longitude"),
            "implied_knots",
        )
    )


def traffic_density(fixes: DataFrame) -> DataFrame:
    """Return total and moving vessel-hours per 0.1-degree cell.

    Uses resampled tracks, because raw report counts are biased towards vessels that report often
    and miss cells crossed between reports.
    """
    return (
        resample_tracks(fixes, step_seconds=60)
        .select(*grid_cell_columns(), "mmsi", "implied_knots")
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("count(*) / 60 AS vessel_hours"),
            (count_if(is_moving("implied_knots")) / 60).alias("moving_hours"),
            expr("count(DISTINCT mmsi) AS unique_vessels"),
        )
    )


def voyage_flows(segments: DataFrame, min_call_minutes: int = 15) -> DataFrame:
    """Aggregate counts and durations of voyages between port calls, by origin and destination cell.

    A port call is a stop of at least `min_call_minutes`. A vessel has only a few per day, so the
    size of the per-vessel window is bounded by the date range.
    """
    port_calls = segments.filter(
        (col("kind") == "stop")
        & (seconds_between("start_ts", "end_ts") >= 60 * min_call_minutes)
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("start_ts")
    voyages = (
        port_calls.withColumns(
            {
                f"from_{name}": lag(f"end_{name}").over(vessel_window)
                for name in ("ts", *POSITION_COLUMNS)
            }
        )
        .withColumnsRenamed(
            {f"start_{name}": f"to_{name}" for name in ("ts", *POSITION_COLUMNS)}
        )
        .filter("from_ts IS NOT NULL")
        .withColumn("hours", seconds_between("from_ts", "to_ts") / 3600)
        .filter(great_circle_nm() <= MAX_REALISTIC_KNOTS * col("hours"))
    )
    return (
        voyages.groupBy(
            *grid_cell_columns(prefix="from_"), *grid_cell_columns(prefix="to_")
        )
        .agg(
            expr("count(*) AS voyage_count"),
            expr("count(DISTINCT mmsi) AS unique_vessels"),
            expr("min(hours) AS min_hours"),
            expr("avg(hours) AS avg_hours"),
        )
        .filter(" OR ".join(f"from_{name} != to_{name}" for name in CELL_COLUMNS))
    )


def detect_draft_changes(fixes: DataFrame, min_metres: float = 0.5) -> DataFrame:
    """Detect draft changes between consecutive fixes and label them 'loaded' or 'unloaded'.

    Vessels sharing an MMSI are distinguished by call sign, falling back to vessel name. Pairs of fixes
    that disagree on IMO number, length or width, or that imply an impossible speed, are skipped.
    """
    draft_fixes = fixes.filter("draft > 0 AND draft < double('inf')").withColumns(
        {
            name: expr(f"IF({is_known}, {name}, NULL)")
            for name, is_known in _KNOWN_VALUE_FILTERS.items()
        }
    )
    draft_fixes = materialize(
        draft_fixes.select(
            *VESSEL_DAY_KEY,
            "event_ts",
            *POSITION_COLUMNS,
            "draft",
            *_KNOWN_VALUE_FILTERS,
        ),
        "drafts",
    )
    # Fill in missing call signs, which would otherwise start a second track with duplicate changes.
    call_signs = draft_fixes.groupBy("mmsi", "vessel_name").agg(
        expr("max(call_sign) AS usual_sign")
    )
    keyed_fixes = draft_fixes.join(
        call_signs, ["mmsi", "vessel_name"], "left"
    ).withColumn(
        "mmsi",
        expr("struct(mmsi, coalesce(call_sign, usual_sign, vessel_name) AS ship)"),
    )
    return (
        build_measured_legs(keyed_fixes, ["draft", *_HULL_COLUMNS])
        .filter("to_draft != from_draft")
        .filter(
            " AND ".join(
                f"coalesce(from_{name} = to_{name}, true)" for name in _HULL_COLUMNS
            )
        )
        .filter(F.abs(F.round(expr("to_draft - from_draft"), 3)) >= min_metres)
        .filter(col("implied_knots") <= MAX_REALISTIC_KNOTS)
        .selectExpr(
            "mmsi.mmsi",
            "from_ts",
            "to_ts",
            "to_latitude AS latitude",
            "to_longitude AS longitude",
            "from_draft",
            "to_draft",
            "IF(to_draft > from_draft, 'loaded', 'unloaded') AS change",
        )
    )
