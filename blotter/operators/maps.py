"""Spatial aggregations of incidents: map tiles, hotspots, bounds and frequent sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftleft,
    struct,
    year,
)

from blotter.functions.columns import weighted_mode
from blotter.functions.geo import grid_index, tile_x, tile_y
from blotter.functions.numbers import finite
from blotter.operators.components import connected_components
from blotter.operators.joins import join_skewed_groups
from blotter.runtime import materialize

FEET_PER_MILE = 5280

# Offsets to the east, north-east, south-east and north cells. The opposite directions are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (1, 1), (1, -1), (0, 1))


def _pack_int_pair(x: Column, y: Column) -> Column:
    """Pack two 32-bit integers into a bigint that uniquely identifies the pair."""
    return shiftleft(x.cast("bigint"), 32).bitwiseOR(
        y.cast("bigint").bitwiseAND(2**32 - 1)
    )


def count_by_tile(view: DataFrame, min_zoom: int = 10, max_zoom: int = 15) -> DataFrame:
    """Return the incident count, most frequent borough and latest date per zoom and non-empty Web Mercator tile.

    Incidents are counted once at ``max_zoom``, then rolled up to the lower zoom levels.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    in_bounds = view.where(
        latitude.between(-85, 85) & (longitude >= -180) & (longitude < 180)
    )
    tiles = (
        in_bounds.groupBy(
            tile_x(longitude, max_zoom).alias("x"),
            tile_y(latitude, max_zoom).alias("y"),
            "boro",
        )
        .agg(
            F.count("*").alias("incident_count"), F.max("occur_date").alias("last_date")
        )
        .withColumn("zoom", explode(sequence(lit(min_zoom), lit(max_zoom))))
        .withColumns(
            {
                f"tile_{axis}": expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in "xy"
            }
        )
    )
    tile_keys = ("zoom", "tile_x", "tile_y")
    count = F.sum("incident_count").alias("incident_count")
    last_date = F.max("last_date").alias("last_date")
    top_boro = weighted_mode(col("boro"), col("incident_count")).alias("top_boro")
    return (
        tiles.groupBy(*tile_keys, "boro")
        .agg(count, last_date)
        .groupBy(*tile_keys)
        .agg(count, top_boro, last_date)
    )


def compute_density_surface(
    incidents: DataFrame, step_feet: int = 250, radius_feet: int = 1000
) -> DataFrame:
    """Compute a quartic kernel density estimate on a grid, in incidents per square mile.

    Only grid points closer than ``radius_feet`` to an incident are returned. Incidents are counted per site, then
    repartitioned by spatial block so that each task combines its contributions to a grid point before the shuffle.
    """
    x = col("x_coord").cast("bigint")
    y = col("y_coord").cast("bigint")
    partition_keys = [grid_index(axis, 2 * radius_feet) for axis in (x, y)]
    candidates = (
        incidents.groupBy("x_coord", "y_coord").count().repartition(*partition_keys)
    )
    for name, axis in (("grid_x", x), ("grid_y", y)):
        start = floor((axis - radius_feet) / step_feet) * step_feet
        candidates = candidates.withColumn(
            name, explode(sequence(start, axis + radius_feet, lit(step_feet)))
        )
    dx, dy = x - col("grid_x"), y - col("grid_y")
    kernel_term = (radius_feet**2 - dx * dx - dy * dy).cast("double")
    scale = 3 * FEET_PER_MILE**2 / (math.pi * radius_feet**6)
    return (
        candidates.where(kernel_term > 0)
        .groupBy("grid_x", "grid_y")
        .agg(
            F.sum("count").alias("incident_count"),
            F.sum(col("count") * kernel_term * kernel_term).alias("density"),
        )
        .withColumn("density", col("density") * scale)
    )


def find_hotspot_regions(
    incidents: DataFrame, cell_feet: int = 500, times_mean: int = 2
) -> DataFrame:
    """Return dense grid cells, each labelled with its connected region of adjacent dense cells.

    A cell is dense if its count is at least ``times_mean`` times the mean count of non-empty cells. A region is
    identified by its cell with the lowest x, then y.
    """
    cell_x = col("cell_x")
    cell_y = col("cell_y")
    count = col("incident_count")
    cells = materialize(
        incidents.groupBy(
            grid_index(col("x_coord"), cell_feet).alias("cell_x"),
            grid_index(col("y_coord"), cell_feet).alias("cell_y"),
        ).agg(F.count("*").alias("incident_count"))
    )
    num_cells, total_incidents = cells.agg(F.count("*"), F.sum(count)).first()
    min_count = -(-times_mean * total_incidents // num_cells) if num_cells else 0
    dense_cells = cells.where(count >= min_count).withColumn(
        "node", _pack_int_pair(cell_x, cell_y)
    )

    neighbours = array(
        *[_pack_int_pair(cell_x + dx, cell_y + dy) for dx, dy in _NEIGHBOUR_OFFSETS]
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    ).join(dense_cells.select(col("node").alias("b")), "b")
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).select(cell_x, cell_y, count, coalesce("component", "node").alias("region"))
    min_cell = F.min(struct(cell_x, cell_y))
    regions = labelled_cells.groupBy("region").agg(
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum(count).alias("region_incidents"),
    )
    return join_skewed_groups(
        labelled_cells, materialize(regions), ["region"], "region_cells"
    ).drop("region")


def estimate_map_bounds(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per borough and axis, with a rank error of 1 / ``accuracy``."""
    axes = ("latitude", "longitude")
    valid_points = view.where(
        finite(col("latitude")).isNotNull() & finite(col("longitude")).isNotNull()
    )
    quantiles = valid_points.groupBy("boro").agg(
        F.count("*").alias("point_count"),
        *[
            percentile_approx(axis, [0.01, 0.5, 0.99], accuracy).alias(axis)
            for axis in axes
        ],
    )
    return quantiles.unpivot(["boro", "point_count"], axes, "axis", "found").selectExpr(
        "boro",
        "axis",
        "point_count",
        "found[0] AS p01",
        "found[1] AS p50",
        "found[2] AS p99",
    )


def estimate_distinct_sites(incidents: DataFrame, precision: int = 14) -> DataFrame:
    """Count incidents and estimate distinct sites over a cube of year and borough, where null marks a total.

    One HyperLogLog sketch is built per year and borough, and the totals merge those sketches. The default
    precision has a standard error of 0.8%.
    """
    site_key = _pack_int_pair(col("x_coord"), col("y_coord"))
    sketches = (
        incidents.where("occur_date IS NOT NULL AND boro IS NOT NULL")
        .groupBy(year("occur_date").alias("year"), "boro")
        .agg(
            F.count("*").alias("incidents"),
            hll_sketch_agg(site_key, precision).alias("sites"),
        )
    )
    return sketches.cube("year", "boro").agg(
        F.sum("incidents").alias("incident_count"),
        hll_sketch_estimate(hll_union_agg("sites")).alias("site_count"),
    )


def find_frequent_sites(incidents: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return sites that account for at least ``min_share`` of incidents, with their estimated count and the total.

    Counts come from a frequent-items sketch, which avoids shuffling by site. Their error is less than a third of
    ``min_share`` times the total.
    """
    sketch_size = int(15 / min_share)
    sites = incidents.select(
        _pack_int_pair(col("x_coord"), col("y_coord")).alias("site")
    )
    return (
        sites.selectExpr(
            "count(*) AS total_count",
            f"approx_top_k(site, {sketch_size}, {sketch_size}) AS top",
        )
        .select("total_count", inline("top"))
        .where(col("count") >= min_share * col("total_count"))
        .selectExpr(
            "int(shiftright(item, 32)) AS x_coord",
            "int(shiftright(shiftleft(item, 32), 32)) AS y_coord",
            "count AS estimated_count",
            "total_count",
        )
    )
