"""Cluster incident locations with k-means, initialized from a density grid.

Spark first aggregates all incidents into a few thousand weighted grid cells. Running multiple initializations on
the grid is cheap and avoids the poor local optimum that a single one often reaches. Lloyd iterations over all
incidents then run in Spark until convergence, which takes only one or two from this starting point.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    floor,
)

from blotter.functions.columns import complex_literal
from blotter.functions.geo import distances_to_points
from blotter.runtime import materialize

MAP_CENTRES = 16
GRID_CELLS_PER_CENTRE = 256
NUM_INITIALIZATIONS = 8

# Refinement stops once moving every centre to its cluster mean would reduce the cost by less than this fraction.
TOLERANCE = 0.001

_COORDINATE_COLUMNS = ("x_coord", "y_coord")


def cluster_points(
    incidents: DataFrame, num_centres: int = MAP_CENTRES, seed: int = 42
) -> DataFrame:
    """Return each incident's coordinates and nearest centre. Clusters are numbered from 1, ordered by x, then y."""
    points = materialize(incidents.select("incident_key", *_COORDINATE_COLUMNS))
    centres = sorted(fit_centres(points, num_centres, seed).tolist())
    centre = element_at(
        complex_literal(centres, "array<array<double>>"), col("cluster_no")
    )
    return _with_nearest_centre(points, centres).select(
        *points.columns,
        "cluster_no",
        centre[0].alias("centre_x"),
        centre[1].alias("centre_y"),
    )


def fit_centres(points: DataFrame, num_centres: int, seed: int) -> np.ndarray:
    """Fit ``num_centres`` centres, or one per distinct point if there are fewer. No cluster is left empty."""
    cells = _build_density_grid(points, GRID_CELLS_PER_CENTRE * num_centres)
    if len(cells) <= num_centres:
        return cells[:, :2]
    rng = np.random.default_rng(seed)
    trials = [
        _fit_grid_kmeans(cells, num_centres, rng) for _ in range(NUM_INITIALIZATIONS)
    ]
    return _refine_centres(points, min(trials, key=lambda trial: trial[0])[1])


def _with_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the distance to the nearest centre as ``feet`` and its 1-based index in ``centres`` as ``cluster_no``."""
    min_distance = array_min("distances")
    distances_df = points.withColumn(
        "distances", distances_to_points(*map(col, _COORDINATE_COLUMNS), centres)
    )
    return distances_df.withColumns(
        {
            "feet": min_distance,
            "cluster_no": array_position("distances", min_distance).cast("int"),
        }
    )


def _build_density_grid(points: DataFrame, max_cells: int) -> np.ndarray:
    """Return mean x, mean y and weight per occupied cell, refining the grid as far as ``max_cells`` allows.

    Halving the cell size at most quadruples the cell count, which bounds how far each pass can refine. Unlike
    a grid over the bounding box, this does not lose resolution to a few outliers.
    """
    cell_size, num_cells, cells = 2**31, 4, []
    while cell_size > 1 and 4 * num_cells <= max_cells:
        cell_size = max(cell_size >> int(math.log2(max_cells / num_cells) / 2), 1)
        grid = points.groupBy(
            *[floor(col(axis) / cell_size) for axis in _COORDINATE_COLUMNS]
        )
        cells = [
            row[2:]
            for row in grid.agg(*map(avg, _COORDINATE_COLUMNS), count("*")).collect()
        ]
        num_cells = max(len(cells), 1)
    return np.array(sorted(cells), dtype=float).reshape(-1, 3)


def _fit_grid_kmeans(
    cells: np.ndarray, num_centres: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the grid cells from one k-means++ initialization and return the cost and centres."""
    points, weights = cells[:, :2], cells[:, 2]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centres[:, 0]) ** 2 + (
            points[:, 1:] - centres[:, 1]
        ) ** 2

    centres, sampling_weights = np.empty((0, 2)), weights
    for _ in range(num_centres):
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    previous_cost = np.inf
    while True:
        sq_distances = squared_distances(centres)
        cost, labels = weights @ sq_distances.min(axis=1), sq_distances.argmin(axis=1)
        if cost >= (1 - TOLERANCE / 10) * previous_cost:
            return cost, centres
        sizes = np.bincount(labels, weights, num_centres)
        sums = np.column_stack(
            [
                np.bincount(labels, weights * points[:, axis], num_centres)
                for axis in (0, 1)
            ]
        )
        centres[sizes > 0], previous_cost = (
            sums[sizes > 0] / sizes[sizes > 0, None],
            cost,
        )


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd iterations over all points, reseeding an empty cluster at the point farthest from any centre."""
    distance = col("feet")
    while True:
        assigned_df = _with_nearest_centre(points, centres.tolist())
        clusters = assigned_df.groupBy("cluster_no").agg(
            count("*").alias("size"),
            F.sum(distance * distance).alias("cost"),
            array(*map(avg, _COORDINATE_COLUMNS)).alias("mean"),
        )
        cluster_stats = {
            cluster.cluster_no - 1: cluster for cluster in clusters.collect()
        }
        means = np.array(
            [
                cluster_stats[i].mean if i in cluster_stats else centre
                for i, centre in enumerate(centres)
            ]
        )
        cost_reduction = sum(
            cluster.size * ((means[i] - centres[i]) ** 2).sum()
            for i, cluster in cluster_stats.items()
        )
        if empty_clusters := set(range(len(centres))) - set(cluster_stats):
            means[min(empty_clusters)] = (
                assigned_df.orderBy(distance.desc(), *_COORDINATE_COLUMNS)
                .select(*_COORDINATE_COLUMNS)
                .first()
            )
        elif cost_reduction <= TOLERANCE * sum(
            cluster.cost for cluster in cluster_stats.values()
        ):
            return centres
        centres = means
