"""Repair missing or invalid latitudes and longitudes.

Most locations have both a latitude/longitude and city grid coordinates in feet. Within one city the two are
linearly related. A least-squares fit with iterative outlier removal detects latitudes and longitudes that are
inconsistent with their grid coordinates and estimates the correct values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    desc,
    hypot,
    lit,
    nanvl,
    percentile_approx,
    rint,
    struct,
    when,
)

from blotter.operators.selection import has_grid_coordinates

# Points within this many degrees of the most frequent whole-degree position are considered inside the city.
CITY_RADIUS_DEGREES = 1.5

# Grid coordinates this many interquartile ranges beyond the quartiles are excluded, as they would distort the fit.
OUTLIER_FENCE = 5

# A point is an inlier if its residual is within this multiple of the median residual, or within about 35 feet.
INLIER_RESIDUAL_FACTOR = 5
INLIER_TOLERANCE_DEGREES = 1e-4

_GRID_COLUMNS = ("x_coord", "y_coord")
_LAT_LON_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class _CityBounds:
    latitude: float | None = None
    longitude: float | None = None

    def holds(self, latitude: Column, longitude: Column) -> Column:
        lat_delta = F.abs(latitude - lit(self.latitude))
        lon_delta = F.abs(longitude - lit(self.longitude))
        return (
            (lat_delta <= CITY_RADIUS_DEGREES) & (lon_delta <= CITY_RADIUS_DEGREES)
        ).eqNullSafe(True)


def repair_coordinates(locations: DataFrame) -> DataFrame:
    """Return each location's repaired latitude and longitude, the ``fault`` detected and the ``remedy`` applied.

    Faults are ``missing``, ``swapped``, ``outside_city`` and ``misplaced`` (inconsistent with grid coordinates
    inside the city). Remedies are ``swap`` and ``from_grid``. Both columns are null for a valid location. One
    with a fault but no remedy gets null coordinates rather than incorrect ones.
    """
    stored = [col(axis) for axis in _LAT_LON_COLUMNS]
    swapped = stored[::-1]
    bounds = _estimate_city_bounds(locations)
    predicted, tolerance = _fit_robustly(
        locations.where(bounds.holds(*stored) & has_grid_coordinates())
    )
    has_valid_grid = has_grid_coordinates() & bounds.holds(*predicted)

    def is_valid(lat_lon: list[Column]) -> Column:
        return bounds.holds(*lat_lon) & (
            ~has_valid_grid | (_euclidean_distance(lat_lon, predicted) <= tolerance)
        )

    def build_result(remedy: str | None, lat_lon: list[Column]) -> Column:
        fields = [
            value.alias(name)
            for value, name in zip(lat_lon, _LAT_LON_COLUMNS, strict=True)
        ]
        return struct(lit(remedy).cast("string").alias("remedy"), *fields)

    repaired = (
        when(is_valid(stored), build_result(None, stored))
        .when(is_valid(swapped), build_result("swap", swapped))
        .when(has_valid_grid, build_result("from_grid", predicted))
    )
    fault = (
        when(is_valid(stored), None)
        .when(bounds.holds(*stored), "misplaced")
        .when(bounds.holds(*swapped), "swapped")
        .when(nanvl(stored[0] + stored[1], lit(None)).isNull(), "missing")
        .otherwise("outside_city")
    )
    repaired_df = locations.select(
        "location_id", fault.alias("fault"), repaired.alias("repaired")
    )
    return repaired_df.select("location_id", "fault", "repaired.*")


def _estimate_city_bounds(locations: DataFrame) -> _CityBounds:
    valid_df = locations.where(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude * longitude <> 0"
    )
    position_counts = valid_df.groupBy(
        *[rint(axis).alias(axis) for axis in _LAT_LON_COLUMNS]
    ).count()
    return _CityBounds(
        *position_counts.orderBy(desc("count"), *_LAT_LON_COLUMNS).drop("count").first()
        or ()
    )


def _euclidean_distance(left: list[Column], right: list[Column]) -> Column:
    return hypot(left[0] - right[0], left[1] - right[1])


def _fit_robustly(points: DataFrame) -> tuple[list[Column], float]:
    """Return expressions predicting latitude and longitude from grid coordinates, and the residual tolerance.

    The model is refitted on its inliers as long as each iteration at least halves the tolerance.
    """
    for axis, quartiles in zip(
        _GRID_COLUMNS,
        points.approxQuantile(list(_GRID_COLUMNS), [0.25, 0.75], 0.01),
        strict=True,
    ):
        q1, q3 = quartiles or (0, 0)
        points = points.where(
            col(axis).between(
                q1 - OUTLIER_FENCE * (q3 - q1), q3 + OUTLIER_FENCE * (q3 - q1)
            )
        )
    inliers, previous_tolerance = points, float("inf")
    while True:
        predicted = _fit_lat_lon(inliers)
        residual = _euclidean_distance(
            [col(axis) for axis in _LAT_LON_COLUMNS], predicted
        )
        median_residual = points.agg(percentile_approx(residual, 0.5)).first()[0] or 0
        tolerance = max(
            INLIER_RESIDUAL_FACTOR * median_residual, INLIER_TOLERANCE_DEGREES
        )
        if tolerance > previous_tolerance / 2:
            return predicted, tolerance
        inliers = points.where(residual <= tolerance)
        previous_tolerance = tolerance


def _fit_lat_lon(points: DataFrame) -> list[Column]:
    """Fit latitude and longitude to the grid coordinates by least squares. Return nulls if underdetermined."""
    axes = (*_GRID_COLUMNS, *_LAT_LON_COLUMNS)
    moments = points.agg(
        array(*map(avg, axes)),
        *[
            array(*[covar_pop(grid_axis, axis) for axis in axes])
            for grid_axis in _GRID_COLUMNS
        ],
    )
    means, *covariances = moments.first()
    grid_cov, cross_cov = np.hsplit(np.nan_to_num(np.array(covariances, float)), 2)
    if np.linalg.matrix_rank(grid_cov, rtol=1e-9) < 2:
        return [lit(None).cast("double")] * 2
    dx = col("x_coord") - means[0]
    dy = col("y_coord") - means[1]
    slopes = np.linalg.solve(grid_cov, cross_cov).T.tolist()
    return [
        mean + slope_x * dx + slope_y * dy
        for mean, (slope_x, slope_y) in zip(means[2:], slopes, strict=True)
    ]
