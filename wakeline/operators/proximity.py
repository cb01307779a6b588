"""Spatial grid index for finding nearby points with an equi-join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.geo import EARTH_RADIUS_NM

# With smaller cubes, the cube IDs would overflow 64 bits.
_MIN_SIDE_NM = 0.01
_ROUNDING_MARGIN_NM = 1e-6


class CubeGrid:
    """A uniform 3D grid over earth-centred (ECEF) coordinates whose cube IDs serve as join keys.

    Joining `home` to `cubes_in_reach` matches two points within `reach_nm` of each other exactly once.
    A cube side of four times `reach_nm` expands each point to about three cubes; eight times reduces
    that to two, but produces more false-positive candidate pairs.
    """

    def __init__(self, reach_nm: float, side_in_reaches: int = 4):
        self._reach = reach_nm + _ROUNDING_MARGIN_NM
        self._side = max(side_in_reaches * self._reach, _MIN_SIDE_NM)
        self._width = 2 * math.ceil(EARTH_RADIUS_NM / self._side) + 3

    def home(self, *coord_cols: str) -> Column:
        """Return the ID of the cube containing the point given by three coordinate columns."""
        return self._number(*map(self._step, coord_cols))

    def cubes_in_reach(
        self, df: DataFrame, output_col: str, *coord_cols: str
    ) -> DataFrame:
        """Explode each row into one per cube within range of its point, with the cube ID in `output_col`."""
        index_cols = [f"{output_col}_step_{i}" for i in range(len(coord_cols))]
        for index_col, coord_col in zip(index_cols, coord_cols):
            min_index, max_index = (
                self._step(f"{coord_col} {sign} {self._reach!r}D") for sign in "-+"
            )
            df = df.withColumn(
                index_col, expr(f"explode(sequence({min_index}, {max_index}))")
            )
        return df.withColumn(output_col, self._number(*index_cols)).drop(*index_cols)

    def _step(self, coordinate: str) -> str:
        return f"floor(({coordinate}) / {self._side!r}D)"

    def _number(self, x_index: str, y_index: str, z_index: str) -> Column:
        return expr(
            f"({x_index} * {self._width} + {y_index}) * {self._width} + {z_index}"
        )
