"""Geospatial grid and distance functions, assuming a spherical Earth."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, least, lit, radians, sin, sqrt

EARTH_RADIUS_NM = 3440.065


def grid_index(degrees: str, decimals: int) -> Column:
    """Convert a coordinate to an index in steps of 10^-decimals, rounding half away from zero.

    The midpoint is computed as its nearest double, the same value that its decimal literal parses
    to. Rounding therefore matches decimal rounding (12.35 gives 124) without decimal arithmetic.
    """
    scale = 10**decimals
    floored = f"floor(abs({degrees}) * {scale})"
    rounded = f"{floored} + IF(abs({degrees}) >= ({floored} + 0.5D) / {scale}, 1, 0)"
    return expr(f"int(IF({degrees} < 0, -1, 1) * ({rounded}))")


def grid_cell_columns(decimals: int = 1, prefix: str = "") -> list[Column]:
    """Return `latitude_zone` and `longitude_zone` columns in degrees. Values are never -0.0."""
    return [
        (grid_index(prefix + axis, decimals) / 10**decimals).alias(
            f"{prefix}{axis}_zone"
        )
        for axis in ("latitude", "longitude")
    ]


def degree_cell_columns() -> list[Column]:
    """Return integer `latitude_zone` and `longitude_zone` columns in whole degrees."""
    return [
        grid_index(axis, 0).alias(f"{axis}_zone") for axis in ("latitude", "longitude")
    ]


def wrap_longitude(degrees: str) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180]."""
    return expr(
        f"IF(abs({degrees}) > 180, ({degrees}) - 360 * sign({degrees}), {degrees})"
    )


def great_circle_nm(start_prefix: str = "from_", end_prefix: str = "to_") -> Column:
    """Compute the haversine distance in nautical miles between positions with these column prefixes."""
    haversine = (
        f"pow(sin(radians({end_prefix}latitude - {start_prefix}latitude) / 2), 2)"
        f" + cos(radians({start_prefix}latitude)) * cos(radians({end_prefix}latitude))"
        f" * pow(sin(radians({end_prefix}longitude - {start_prefix}longitude) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_NM}D * asin(sqrt(least(1, {haversine})))")


def distance_nm(start: Column, end: Column) -> Column:
    """Compute `great_circle_nm` between two structs with `latitude` and `longitude` fields."""
    lat_term, lon_term = (
        sin(radians(end[axis] - start[axis]) / 2) ** 2
        for axis in ("latitude", "longitude")
    )
    haversine = (
        lat_term + cos(radians(start.latitude)) * cos(radians(end.latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_NM * asin(sqrt(least(lit(1.0), haversine)))


def distances_nm(
    from_latitude: np.ndarray,
    from_longitude: np.ndarray,
    to_latitude: np.ndarray,
    to_longitude: np.ndarray,
) -> np.ndarray:
    """Compute `great_circle_nm` on NumPy arrays, for use on executors."""
    lat_term = np.sin(np.radians(to_latitude - from_latitude) / 2) ** 2
    lon_term = np.sin(np.radians(to_longitude - from_longitude) / 2) ** 2
    haversine = (
        lat_term
        + np.cos(np.radians(from_latitude)) * np.cos(np.radians(to_latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(np.minimum(1, haversine)))


def to_ecef(prefix: str = "") -> dict[str, Column]:
    """Return ECEF `x`, `y` and `z` in nautical miles, continuous across the antimeridian and poles."""
    latitude = f"radians({prefix}latitude)"
    longitude = f"radians({prefix}longitude)"
    return {
        f"{prefix}x": expr(f"{EARTH_RADIUS_NM}D * cos({latitude}) * cos({longitude})"),
        f"{prefix}y": expr(f"{EARTH_RADIUS_NM}D * cos({latitude}) * sin({longitude})"),
        f"{prefix}z": expr(f"{EARTH_RADIUS_NM}D * sin({latitude})"),
    }


def circular_mean_longitude(longitude: str = "longitude") -> Column:
    """Aggregate longitudes to their circular mean, or null if their unit vectors cancel out."""
    mean_sin = f"avg(sin(radians({longitude})))"
    mean_cos = f"avg(cos(radians({longitude})))"
    return expr(
        f"IF(hypot({mean_sin}, {mean_cos}) < 1e-9, NULL, degrees(atan2({mean_sin}, {mean_cos})))"
    )
