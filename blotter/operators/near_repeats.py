"""Near-repeat analysis: find incidents that are close in both space and time.

Both operators take incidents with ``incident_key``, ``occur_date``, ``x_coord`` and ``y_coord``. Incidents
with the same coordinates and date are pre-aggregated into a single weighted point before searching.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
)

from blotter.functions.geo import grid_index
from blotter.operators.components import connected_components
from blotter.operators.joins import join_skewed_groups, join_salted, force_shuffle_join
from blotter.operators.proximity import (
    ProximityConfig,
    aggregate_prior_neighbours,
    build_label_edges,
)
from blotter.runtime import MaterializationScope, materialize

NEAR_REPEAT_CONFIG = ProximityConfig(feet=500, days=7)

_POINT_COLUMNS = ["x", "y", "day"]


def _points(incidents: DataFrame) -> DataFrame:
    dated_incidents = incidents.where(col("occur_date").isNotNull())
    return materialize(
        dated_incidents.selectExpr(
            "incident_key",
            "bigint(x_coord) AS x",
            "bigint(y_coord) AS y",
            "unix_date(occur_date) AS day",
        )
    )


def count_prior_neighbours(
    incidents: DataFrame, config: ProximityConfig = NEAR_REPEAT_CONFIG
) -> DataFrame:
    """Count each dated incident's neighbours from earlier days, and return the nearest one's key and distance.

    Distance ties are broken by the lowest key in code point order.
    """
    points = _points(incidents)
    weighted_points = materialize(
        points.groupBy(*_POINT_COLUMNS).agg(
            count("*").alias("weight"), F.min("incident_key").alias("label")
        )
    )
    return join_skewed_groups(
        points,
        materialize(aggregate_prior_neighbours(weighted_points, config)),
        _POINT_COLUMNS,
        "weight",
    ).selectExpr(
        "incident_key",
        "close_weight AS forerunner_count",
        "nearest_label AS nearest_key",
        "feet AS nearest_feet",
    )


def build_incident_chains(
    incidents: DataFrame, config: ProximityConfig = NEAR_REPEAT_CONFIG
) -> DataFrame:
    """Group dated incidents into chains of neighbours, adding each chain's minimum key, size and date range.

    Space and time are divided into grid cells small enough that all incidents in a cell are neighbours. Each
    search block merges its cells into local components. The global graph contains only the components that share
    a cell across a block boundary, so it stays small regardless of incident density.
    """
    cell_size = math.isqrt(config.feet**2 // 2) + 1
    x, y, day = map(col, _POINT_COLUMNS)
    cell_id = concat_ws(
        ",",
        grid_index(x, cell_size),
        grid_index(y, cell_size),
        grid_index(day, config.days + 1),
    )
    points = _points(incidents)
    with MaterializationScope(incidents.sparkSession) as scope:
        weighted_points = scope.store(
            points.groupBy(*_POINT_COLUMNS).agg(count("*").alias("weight"))
        ).withColumn("label", cell_id)
        cell_chains = _find_connected_components(
            build_label_edges(weighted_points, config), scope
        )
        labelled_points = join_salted(
            force_shuffle_join(points.withColumn("cell", cell_id)),
            cell_chains,
            "cell",
            "incident_key",
            "left",
        )
        members = materialize(
            labelled_points.select(
                "incident_key", "day", coalesce("chain", "cell").alias("chain")
            )
        )
    chains = members.groupBy("chain").agg(
        F.min("incident_key").alias("chain_key"),
        count("*").alias("chain_size"),
        date_from_unix_date(F.min(day)).alias("first_date"),
        date_from_unix_date(F.max(day)).alias("last_date"),
    )
    return join_skewed_groups(
        members, materialize(chains), ["chain"], "chain_size"
    ).drop("chain", "day")


def _find_connected_components(
    edges: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Return ``(cell, chain)`` for each cell from ``build_label_edges``. A chain's ID is one of its cell IDs."""
    adjacency = edges.groupBy(col("a").alias("cell")).agg(
        F.min("b").alias("node"), collect_set("b").alias("pieces")
    )
    cells = scope.store(
        adjacency.select(
            "cell", "node", array_remove("pieces", col("node")).alias("others")
        )
    )
    components = connected_components(
        cells.select(col("node").alias("a"), explode("others").alias("b"))
    )
    joined = cells.join(force_shuffle_join(components), "node", "left")
    return joined.select("cell", coalesce("component", "node").alias("chain"))
