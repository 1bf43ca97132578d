"""Learn precinct areas from grid coordinates.

Where training data is dense, the prediction comes from the smallest grid cell with a clear majority vote, which
handles arbitrary boundaries and mislabelled precincts. Elsewhere it falls back to the nearest precinct centre. The
model is a lookup table with one precinct per occupied cell, so it scales with city area rather than incident count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    hypot,
    max_by,
    percentile,
    sequence,
    struct,
    when,
)

from blotter.functions.columns import complex_literal
from blotter.functions.geo import grid_index
from blotter.models.holdout import TEST, TRAIN, filter_by_role, with_data_role
from blotter.operators.joins import join_skewed_groups
from blotter.runtime import MaterializationScope, materialize, run_concurrently

CELL_SIZE_FEET = 100

# Side lengths, in cells, of the squares over which votes are pooled, smallest first.
POOL_SIZES = (1, 4, 16)
MIN_VOTES = 3
MIN_MAJORITY_SHARE = 0.8

# The nearest-centre search starts at this radius, in cells, and expands by the growth factor on each iteration.
INITIAL_SEARCH_RADIUS = 64
SEARCH_GROWTH_FACTOR = 16

_CELL_KEYS = ["cell_x", "cell_y"]
_POOL_KEYS = ["pool_x", "pool_y"]


def predict_precinct(incidents: DataFrame) -> DataFrame:
    """Return the data role, stored and predicted precinct of each dated incident with ``x_coord`` and ``y_coord``."""
    cell_columns = {
        f"cell_{axis}": grid_index(col(f"{axis}_coord"), CELL_SIZE_FEET)
        for axis in "xy"
    }
    dated_incidents = incidents.where(col("occur_date").isNotNull()).withColumns(
        cell_columns
    )
    examples = materialize(
        dated_incidents.select("incident_key", "occur_date", "precinct", *_CELL_KEYS)
    )
    examples = with_data_role(examples, col("precinct").isNotNull())
    vote = when(col("data_role") == TRAIN, col("precinct")).alias("vote")
    cell_precincts = _fit_cell_precincts(
        materialize(examples.groupBy(*_CELL_KEYS, vote).count())
    )
    predictions = join_skewed_groups(examples, cell_precincts, _CELL_KEYS, "incidents")
    return predictions.select(
        "incident_key", "data_role", "precinct", "predicted_precinct"
    )


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the precinct prediction accuracy on the test set, or None if it is empty."""
    is_correct = col("predicted_precinct").eqNullSafe(col("precinct")).cast("int")
    return filter_by_role(predictions, TEST).agg(avg(is_correct)).first()[0]


def _fit_cell_precincts(counts: DataFrame) -> DataFrame:
    """Compute each cell's ``predicted_precinct`` from incident counts by ``vote`` (null for non-training rows)."""
    votes = counts.where(col("vote").isNotNull())
    medians = [percentile(axis, 0.5, col("count")).alias(axis) for axis in _CELL_KEYS]
    with MaterializationScope(counts.sparkSession) as scope:
        majorities, centres = run_concurrently(
            counts.sparkSession,
            lambda: scope.store(_compute_majority_votes(votes)),
            lambda: scope.store(votes.groupBy("vote").agg(*medians)),
        )
        cells = counts.groupBy(*_CELL_KEYS).agg(F.sum("count").alias("incidents"))
        for size in POOL_SIZES:
            pool_majorities = majorities.where(col("side") == size).select(
                *_POOL_KEYS, col("winner").alias(f"by_{size}")
            )
            cells = cells.withColumns(_pool_indices(size)).join(
                pool_majorities, _POOL_KEYS, "left"
            )
        majority = coalesce(*[f"by_{size}" for size in POOL_SIZES]).alias(
            "predicted_precinct"
        )
        cell_precincts = search_results = scope.store(
            cells.select(*_CELL_KEYS, "incidents", majority)
        )

        is_unassigned, size = col("predicted_precinct").isNull(), INITIAL_SEARCH_RADIUS
        has_centres = not centres.isEmpty()
        while has_centres and not search_results.where(is_unassigned).isEmpty():
            search_results = scope.store(
                _assign_nearest_precinct(
                    search_results.where(is_unassigned), centres, size
                )
            )
            cell_precincts, size = (
                cell_precincts.where(~is_unassigned).unionByName(search_results),
                size * SEARCH_GROWTH_FACTOR,
            )
        return materialize(cell_precincts)


def _pool_indices(pool_size: int | Column) -> dict[str, Column]:
    return {
        pool_key: grid_index(col(axis), pool_size)
        for pool_key, axis in zip(_POOL_KEYS, _CELL_KEYS, strict=True)
    }


def _compute_majority_votes(votes: DataFrame) -> DataFrame:
    count = col("count")
    return (
        votes.withColumn("side", explode(complex_literal(POOL_SIZES, "array<int>")))
        .withColumns(_pool_indices(col("side")))
        .groupBy("side", *_POOL_KEYS, "vote")
        .agg(F.sum(count).alias("count"))
        .groupBy("side", *_POOL_KEYS)
        .agg(
            max_by("vote", count).alias("winner"),
            F.max(count).alias("won"),
            F.sum(count).alias("cast"),
        )
        .where(
            (col("won") >= MIN_VOTES) & (col("won") >= MIN_MAJORITY_SHARE * col("cast"))
        )
        .select("side", *_POOL_KEYS, "winner")
    )


def _assign_nearest_precinct(
    cells: DataFrame, centres: DataFrame, radius: int
) -> DataFrame:
    """Assign each cell the precinct of the nearest centre (lowest on a tie), or null if none is within ``radius``.

    With square buckets of side ``radius``, every centre in range is in the cell's bucket or its eight neighbours.
    """
    candidates = centres.select("vote", struct(*_CELL_KEYS).alias("centre"))
    for pool_key, axis in zip(_POOL_KEYS, _CELL_KEYS, strict=True):
        bucket = floor(col("centre")[axis] / radius)
        candidates = candidates.withColumn(
            pool_key, explode(sequence(bucket - 1, bucket + 1))
        )
    distance = hypot(*[col(axis) - col("centre")[axis] for axis in _CELL_KEYS])
    nearest = F.min(when(distance <= radius, struct(distance, "vote")))["vote"].alias(
        "predicted_precinct"
    )
    return (
        cells.withColumns(_pool_indices(radius))
        .join(candidates, _POOL_KEYS, "left")
        .groupBy(*_CELL_KEYS, "incidents")
        .agg(nearest)
    )
