"""Detect shipping lanes by density-based clustering of trip shapes.

1. Resample each trip to a few evenly spaced points. Two shapes are similar if every pair of
   corresponding points is within the tolerance, so direction matters.
2. Average trips whose start, midpoint and end fall in the same grid cubes into one bundle. Even a
   busy route produces only a few bundles.
3. Compute each bundle's density as the total trip count of the bundles similar to it. At each local
   density maximum, the weighted mean shape of those bundles becomes the centre line of a lane.
4. Assign each trip to the nearest lane within the tolerance, if any.

Trips are never compared pairwise. Similar shapes are found with an equi-join on the grid cubes of
their two endpoints.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    when,
)

from wakeline.functions.geo import to_ecef
from wakeline.functions.rules import MAX_REALISTIC_KNOTS, is_moving
from wakeline.operators.proximity import CubeGrid
from wakeline.operators.segments import (
    PIECE_KEY,
    RUN_KEY,
    assign_run_ids,
    assign_piece_ids,
)
from wakeline.operators.tracks import is_plausible_leg, build_measured_legs
from wakeline.storage.scratch import materialize

SHAPE_STEPS = 8
MIN_PROGRESS = 0.6

_METRES_PER_NM = 1852
_TRIP_KEY = ("mmsi", "trip_start")
_POINT_COLUMNS = [
    [f"{axis}{step}" for axis in "xyz"] for step in range(SHAPE_STEPS + 1)
]
_SHAPE_COLUMNS = [axis for point in _POINT_COLUMNS for axis in point]


def build_shipping_lanes(
    fixes_df: DataFrame,
    tolerance_nm: float = 3.0,
    min_reach_nm: float = 5.0,
    min_trips: int = 3,
    min_vessels: int = 2,
) -> DataFrame:
    """Return one row per lane with at least `min_trips` trips and `min_vessels` vessels, busiest first.

    `centre_line` is a WKT line string in the direction of travel, and `spread_nm` is the mean of each
    trip's maximum distance from it. A final row with a null `lane_id` counts the unassigned trips.
    """
    trips_df = materialize(extract_trip_shapes(fixes_df, min_reach_nm), "trip-shapes")
    lanes_df = materialize(find_lanes(trips_df, tolerance_nm, min_trips), "lanes")
    assigned_df = materialize(
        assign_trips(trips_df, lanes_df, tolerance_nm), "lane-trips"
    )
    count_aggs = expr("count(*) AS trip_count"), expr(
        "count(DISTINCT mmsi) AS unique_vessels"
    )
    has_min_traffic = f"trip_count >= {min_trips} AND unique_vessels >= {min_vessels}"
    busy_lanes_df = (
        assigned_df.groupBy("lane_id").agg(*count_aggs).filter(has_min_traffic)
    )
    traffic_df = (
        trips_df.join(
            assigned_df.join(busy_lanes_df, "lane_id", "semi"), list(_TRIP_KEY), "left"
        )
        .groupBy("lane_id")
        .agg(
            *count_aggs,
            expr("avg(knots) AS avg_speed_knots"),
            expr("avg(apart_nm) AS spread_nm"),
        )
    )
    with_geometry_df = traffic_df.join(
        _build_lane_geometry(lanes_df), "lane_id", "left"
    )
    return with_geometry_df.orderBy(isnull("lane_id"), desc("trip_count"), "lane_id")


def extract_trip_shapes(fixes_df: DataFrame, min_reach_nm: float) -> DataFrame:
    """Return the shape and mean `knots` of each trip that ends at least `min_reach_nm` from its start.

    A trip is a maximal sequence of legs under way, from one port call to the next. It continues across
    a reporting gap if the distance covered is roughly consistent with the vessel's reported speed.
    A gap that begins or ends with the vessel stationary may also include part of the port call.
    """
    reported_knots = expr("greatest(from_sog, to_sog)")
    max_knots = least(reported_knots / MIN_PROGRESS, lit(MAX_REALISTIC_KNOTS))
    min_knots = when(
        is_moving("from_sog") & is_moving("to_sog"), MIN_PROGRESS * reported_knots
    ).otherwise(0)
    is_speed_consistent = col("implied_knots").between(min_knots, max_knots)
    moving_seconds = when(min_knots > 0, col("seconds")).otherwise(
        3600 * col("distance_nm") / reported_knots
    )
    moving_legs_df = (
        build_measured_legs(fixes_df.filter("sog IS NOT NULL"), ["sog"])
        .filter(
            (is_moving("from_sog") | is_moving("to_sog"))
            & (is_plausible_leg() | is_speed_consistent)
        )
        .withColumn("seconds", greatest(moving_seconds, lit(1)))
        .withColumnsRenamed({"from_ts": "start_ts", "to_ts": "end_ts"})
        # Integer metres sum exactly to the trip length, so each shape point falls on exactly one leg.
        .withColumn(
            "metres", expr(f"greatest(1, ceil(distance_nm * {_METRES_PER_NM}))")
        )
    )
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy("start_ts")
    piece_legs_df = assign_piece_ids(moving_legs_df, _is_contiguous).withColumn(
        "piece_metres", F.sum("metres").over(piece_window)
    )
    piece_legs_df = materialize(piece_legs_df, "trip-legs")
    trip_legs_df = piece_legs_df.join(
        _assign_pieces_to_trips(piece_legs_df), list(PIECE_KEY)
    )
    return (
        _interpolate_shape_points(
            trip_legs_df.filter(col("trip_metres") >= min_reach_nm * _METRES_PER_NM)
        )
        .groupBy(*_TRIP_KEY)
        .agg(
            expr(
                f"max(trip_metres / {_METRES_PER_NM} / (trip_seconds / 3600)) AS knots"
            ),
            *(
                expr(f"max(IF(step = {name[1:]}, {name[0]}, NULL)) AS {name}")
                for name in _SHAPE_COLUMNS
            ),
        )
        .filter(
            expr(_distance_sql(_POINT_COLUMNS[0], _POINT_COLUMNS[-1])) >= min_reach_nm
        )
    )


def find_lanes(trips_df: DataFrame, tolerance_nm: float, min_trips: int) -> DataFrame:
    """Return the `lane_id` and shape of each local density maximum with at least `min_trips` similar trips."""
    anchor_cols = (
        _POINT_COLUMNS[0] + _POINT_COLUMNS[SHAPE_STEPS // 2] + _POINT_COLUMNS[-1]
    )
    cube_indices_sql = ", ".join(
        f"floor({axis} / {tolerance_nm!r}D)" for axis in anchor_cols
    )
    bundles_df = trips_df.groupBy(expr(f"xxhash64({cube_indices_sql}) AS bundle")).agg(
        expr("count(*) AS trips"),
        *(expr(f"avg({axis}) AS {axis}") for axis in _SHAPE_COLUMNS),
    )
    neighbours_df = _join_similar_shapes(bundles_df, bundles_df, tolerance_nm).drop(
        *_SHAPE_COLUMNS
    )
    neighbours_df = materialize(neighbours_df, "similar-bundles")
    density_df = neighbours_df.groupBy("bundle").agg(
        expr("sum(near_trips) AS density"),
        *(
            expr(f"sum(near_{axis} * near_trips) / sum(near_trips) AS {axis}")
            for axis in _SHAPE_COLUMNS
        ),
    )
    densest_neighbour_df = (
        neighbours_df.join(
            density_df.selectExpr("bundle AS near_bundle", "density"), "near_bundle"
        )
        .groupBy("bundle")
        .agg(expr("max(struct(density, near_bundle)).near_bundle AS densest"))
    )
    return (
        density_df.filter(f"density >= {min_trips}")
        .join(densest_neighbour_df.filter("densest = bundle"), "bundle", "left_semi")
        .selectExpr("bundle AS lane_id", *_SHAPE_COLUMNS)
    )


def assign_trips(
    trips_df: DataFrame, lanes_df: DataFrame, tolerance_nm: float
) -> DataFrame:
    """Return the trips that match a lane, with the nearest `lane_id` and the maximum deviation `apart_nm`."""
    return (
        _join_similar_shapes(trips_df, lanes_df, tolerance_nm)
        .groupBy(*_TRIP_KEY)
        .agg(expr("min(struct(apart_nm, near_lane_id AS lane_id)) AS best"))
        .select(*_TRIP_KEY, "best.*")
    )


def _is_contiguous(window: WindowSpec) -> Column:
    return col("start_ts") == lag("end_ts").over(window)


def _assign_pieces_to_trips(piece_legs_df: DataFrame) -> DataFrame:
    pieces_df = piece_legs_df.groupBy(*PIECE_KEY).agg(
        expr("min(start_ts) AS start_ts"),
        expr("max(end_ts) AS end_ts"),
        expr("sum(metres) AS metres"),
        expr("sum(seconds) AS seconds"),
    )
    trip_window = Window.partitionBy(*RUN_KEY)
    return assign_run_ids(pieces_df, _is_contiguous).select(
        *PIECE_KEY,
        F.min("start_ts").over(trip_window).alias("trip_start"),
        F.sum("seconds").over(trip_window).alias("trip_seconds"),
        F.sum("metres").over(trip_window).alias("trip_metres"),
        (F.sum("metres").over(trip_window.orderBy("start_ts")) - col("metres")).alias(
            "metres_before"
        ),
    )


def _interpolate_shape_points(legs_df: DataFrame) -> DataFrame:
    """Explode each leg into the shape points on it, with their `step` and interpolated `x`, `y` and `z`."""
    end_offset = "(metres_before + piece_metres)"
    start_offset = f"({end_offset} - metres)"
    first_step = (
        f"IF({start_offset} = 0, 0, {start_offset} * {SHAPE_STEPS} div trip_metres + 1)"
    )
    last_step = f"{end_offset} * {SHAPE_STEPS} div trip_metres"
    fraction = f"(step * trip_metres / {SHAPE_STEPS} - {start_offset}) / metres"
    return (
        legs_df.filter(f"{first_step} <= {last_step}")
        .withColumns({**to_ecef("from_"), **to_ecef("to_")})
        .withColumn("step", expr(f"explode(sequence({first_step}, {last_step}))"))
        .withColumns(
            {
                axis: expr(f"from_{axis} + (to_{axis} - from_{axis}) * {fraction}")
                for axis in "xyz"
            }
        )
    )


def _join_similar_shapes(
    shapes_df: DataFrame, candidates_df: DataFrame, tolerance_nm: float
) -> DataFrame:
    """Join each shape to every similar shape in `candidates_df`, whose columns are prefixed with `near_`."""
    grid = CubeGrid(tolerance_nm)
    endpoint_keys = {"first_cube": _POINT_COLUMNS[0], "last_cube": _POINT_COLUMNS[-1]}
    near_df = candidates_df.withColumnsRenamed(
        {name: f"near_{name}" for name in candidates_df.columns}
    )
    for cube_col, point in endpoint_keys.items():
        shapes_df = shapes_df.withColumn(cube_col, grid.home(*point))
        near_df = grid.cubes_in_reach(near_df, cube_col, *_near_columns(point))
    distances_sql = ", ".join(
        _distance_sql(point, _near_columns(point)) for point in _POINT_COLUMNS
    )
    return (
        shapes_df.join(near_df, list(endpoint_keys))
        .withColumn("apart_nm", expr(f"greatest({distances_sql})"))
        .filter(col("apart_nm") <= tolerance_nm)
        .drop(*endpoint_keys)
    )


def _build_lane_geometry(lanes_df: DataFrame) -> DataFrame:
    lon_lat_exprs = [
        (
            f"round(degrees(atan2({y}, {x})), 5)",
            f"round(degrees(atan2({z}, hypot({x}, {y}))), 5)",
        )
        for x, y, z in _POINT_COLUMNS
    ]
    vertices = (
        f"format_string('%.5f %.5f', {lon}, {lat})" for lon, lat in lon_lat_exprs
    )
    return lanes_df.selectExpr(
        "lane_id",
        " + ".join(map(_distance_sql, _POINT_COLUMNS, _POINT_COLUMNS[1:]))
        + " AS length_nm",
        f"{lon_lat_exprs[0][1]} AS start_latitude",
        f"{lon_lat_exprs[0][0]} AS start_longitude",
        f"{lon_lat_exprs[-1][1]} AS end_latitude",
        f"{lon_lat_exprs[-1][0]} AS end_longitude",
        f"concat('LINESTRING (', concat_ws(', ', {', '.join(vertices)}), ')') AS centre_line",
    )


def _near_columns(point: list[str]) -> list[str]:
    return [f"near_{axis}" for axis in point]


def _distance_sql(point: list[str], other: list[str]) -> str:
    return f"sqrt({' + '.join(f'pow({a} - {b}, 2)' for a, b in zip(point, other))})"
