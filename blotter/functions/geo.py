"""Geometry expressions for planar city coordinates (feet) and web map coordinates (degrees)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, asinh, floor, hypot, radians, tan


def grid_index(coordinate: Column, cell_size: int | Column) -> Column:
    """Return the index of the grid cell containing ``coordinate``; cell 0 covers ``[0, cell_size)``."""
    return floor(coordinate / cell_size).cast("int")


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile column, starting from 0 in the west."""
    return floor((longitude + 180.0) / 360.0 * 2**zoom).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile row, starting from 0 in the north."""
    return floor(
        (1.0 - asinh(tan(radians(latitude))) / math.pi) / 2.0 * 2**zoom
    ).cast("int")


def distances_to_points(
    x: Column, y: Column, points: Iterable[Sequence[float]]
) -> Column:
    """Return an array of Euclidean distances to a small set of fixed points."""
    return array(
        *[hypot(x - point_x, y - point_y) for point_x, point_y in points]
    ).cast("array<double>")
