"""Spatiotemporal neighbour search that avoids enumerating neighbour pairs.

More data means more incidents in the same area, so the number of neighbour pairs grows quadratically.
Instead of a self-join, Spark partitions space and time into blocks, replicates each point to the blocks within
range and sorts each block by day. Each task then slides a window over its rows and searches it with k-d trees.
It buffers only the last few days of a block, whose size is bounded because coordinates are whole feet.

A point is a row with a unique combination of ``x``, ``y`` (both bigint) and ``day``, plus a ``weight`` and a ``label``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode_outer,
    lit,
    pmod,
    sequence,
    sqrt,
)

from blotter.functions.geo import grid_index
from blotter.operators.joins import MAX_BROADCAST_GROUPS
from blotter.operators.kdtree import SearchNodePairs, KdForest

_BLOCK_KEY = ["block_x", "block_y", "block_day"]
_SALTED_BLOCK_KEY = [*_BLOCK_KEY, "share"]

# Edge searches scale blocks by this factor on each axis, so that few edges cross a block boundary.
_LINK_BLOCK_SCALE = 4


@dataclass(frozen=True)
class ProximityConfig:
    """Maximum distance (``feet``) and time gap (``days``) between neighbours. Other fields only tune performance."""

    feet: int = 500
    days: int = 7
    crowded_above: int = 2000
    rows_per_window: int = 100_000
    spots_per_search: int = 1024


def aggregate_prior_neighbours(points: DataFrame, config: ProximityConfig) -> DataFrame:
    """Sum the weights of each point's neighbours from earlier days, and find the nearest one's label and distance.

    Distances are in feet, and ties are broken by the lowest label.
    """
    schema = "x bigint, y bigint, day int, weight bigint, close_weight bigint, nearest_label string, feet double"

    def summarize_neighbours(window: _SearchWindow) -> Iterator[pa.RecordBatch]:
        for query_indices, matches in window.searches(
            config, range(1, config.days + 1)
        ):
            yield window.neighbour_summaries(query_indices, matches)

    return _search_blocks(
        _assign_blocks(points, config), config, summarize_neighbours, schema
    )


def build_label_edges(points: DataFrame, config: ProximityConfig) -> DataFrame:
    """Build ``(a, b)`` label edges with the same connectivity as the full set of neighbour pairs.

    Each window pairs a connected label ``a`` with only the lowest label ``b`` in its local component, which may be
    ``a`` itself. This gives at most one edge per replica of a point, regardless of how many neighbours it has.
    """

    def build_edges(window: _SearchWindow) -> Iterator[pa.RecordBatch]:
        yield window.links(window.searches(config, range(config.days + 1)))

    return _search_blocks(
        _assign_blocks(points, config, _LINK_BLOCK_SCALE),
        config,
        build_edges,
        "a string, b string",
    )


def _search_blocks(
    blocks: DataFrame, config: ProximityConfig, process_window: Callable, schema: str
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window in _sliding_windows(batches, config):
            yield from process_window(window)

    return (
        blocks.repartition(*_SALTED_BLOCK_KEY)
        .sortWithinPartitions(*_SALTED_BLOCK_KEY, "day")
        .mapInArrow(search_partition, schema)
    )


def _assign_blocks(
    points: DataFrame, config: ProximityConfig, scale: int = 1
) -> DataFrame:
    """Replicate each point to every block where it may be a neighbour; ``is_subject`` marks its one query replica.

    The most skewed blocks are salted: they are replicated per salt (``share``), and each query is hashed to one salt.
    """
    block_feet = 4 * scale * max(config.feet, 1)
    block_days = 4 * scale * (config.days + 1)
    skew_threshold = config.crowded_above * scale**3
    axes = {
        "x": (block_feet, config.feet, config.feet),
        "y": (block_feet, config.feet, config.feet),
        "day": (block_days, 0, config.days),
    }
    replicas, primary_block_cols = points, []
    for axis, (block_size, lower_margin, upper_margin) in axes.items():
        overlapping_blocks = sequence(
            grid_index(col(axis) - lower_margin, block_size),
            grid_index(col(axis) + upper_margin, block_size),
        )
        replicas = replicas.withColumn(
            f"block_{axis}", explode_outer(overlapping_blocks)
        )
        primary_block_cols.append(
            grid_index(col(axis), block_size).alias(f"block_{axis}")
        )

    skewed_blocks = (
        points.groupBy(*primary_block_cols).count().where(col("count") > skew_threshold)
    )
    top_skewed_blocks = broadcast(
        skewed_blocks.orderBy(desc("count"), *_BLOCK_KEY).limit(MAX_BROADCAST_GROUPS)
    )
    # A query costs about sqrt(block size), so a square-root salt count keeps replication from dominating the search.
    num_salts = coalesce(ceil(sqrt(col("count") / skew_threshold)), lit(1))
    matches_salt = col("share") == pmod(F.hash(*axes), num_salts)
    return (
        replicas.join(top_skewed_blocks, _BLOCK_KEY, "left")
        .withColumn("share", explode_outer(sequence(lit(0), num_salts - 1)))
        .withColumn(
            "is_subject",
            matches_salt & (array(*_BLOCK_KEY) == array(*primary_block_cols)),
        )
        .drop("count")
    )


def _encode_block_days(rows: pa.Table) -> np.ndarray:
    """Encode block and day as a non-decreasing key, with consecutive days 1 apart and a large gap between blocks."""
    block_keys = np.column_stack([rows[name].to_numpy() for name in _SALTED_BLOCK_KEY])
    block_indices = np.append(
        0, np.cumsum((block_keys[1:] != block_keys[:-1]).any(axis=1))
    )
    return (block_indices << 33) + rows["day"].to_numpy()


def _sliding_windows(
    batches: Iterator[pa.RecordBatch], config: ProximityConfig
) -> Iterator[_SearchWindow]:
    """Split a partition into windows of complete days, each overlapping the previous one by the lookback period."""
    buffer = []
    row_count = 0
    first_new_index = 0
    flush_threshold = config.rows_per_window
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= flush_threshold:
            rows = pa.Table.from_batches(buffer)
            day_keys = _encode_block_days(rows)
            lookback_start, last_day_start = np.searchsorted(
                day_keys, [day_keys[-1] - config.days, day_keys[-1]]
            )
            if last_day_start > first_new_index:
                yield _SearchWindow(rows[:last_day_start], first_new_index)
            buffer = rows[lookback_start:].to_batches()
            row_count = row_count - lookback_start
            first_new_index = last_day_start - lookback_start
            flush_threshold = max(config.rows_per_window, 2 * row_count)
    if row_count:
        yield _SearchWindow(pa.Table.from_batches(buffer), first_new_index)


def _merged(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return the updated ``roots`` (each node's lowest connected node)."""
    roots = roots.copy()
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


class _SearchWindow:
    """An in-memory window of a partition's rows, indexed by one k-d tree per block and day."""

    def __init__(self, rows: pa.Table, first_new_index: int):
        self.subjects = first_new_index + np.flatnonzero(
            rows["is_subject"].to_numpy()[first_new_index:]
        )
        self._spots = (
            rows.select(["x", "y", "day", "weight"]).combine_chunks().to_batches()[0]
        )
        self._points = np.column_stack([rows["x"].to_numpy(), rows["y"].to_numpy()])
        self._days = _encode_block_days(rows)
        self._tree_days, tree_starts = np.unique(self._days, return_index=True)
        self._forest = KdForest(self._points, tree_starts)
        self._node_weights = self._forest.node_totals(rows["weight"].to_numpy())
        self._labels = rows["label"].unique().sort()
        self._label_ranks = (
            pc.index_in(rows["label"], self._labels).to_numpy().astype(np.int64)
        )

    def searches(
        self, config: ProximityConfig, lookback_days: range
    ) -> Iterator[tuple[np.ndarray, SearchNodePairs]]:
        """Yield batches of query point indices with their matching tree nodes."""
        for start in range(0, len(self.subjects), config.spots_per_search):
            query_indices = self.subjects[start : start + config.spots_per_search]
            yield query_indices, self.close_boxes(
                query_indices, config.feet, lookback_days
            )

    def close_boxes(
        self, query_indices: np.ndarray, radius_feet: int, lookback_days: range
    ) -> SearchNodePairs:
        """Return the tree nodes that contain exactly the neighbours of each query point."""
        target_days = self._days[query_indices, None] - np.array(
            lookback_days, dtype=np.int64
        )
        tree_indices = np.searchsorted(self._tree_days, target_days)
        has_tree = self._tree_days[tree_indices] == target_days
        return self._forest.within(
            radius_feet,
            self._points[query_indices],
            SearchNodePairs(np.nonzero(has_tree)[0], tree_indices[has_tree]),
        )

    def neighbour_summaries(
        self, query_indices: np.ndarray, matches: SearchNodePairs
    ) -> pa.RecordBatch:
        """Compute the ``aggregate_prior_neighbours`` output rows for these query points."""
        query_points = self._points[query_indices]
        total_weights = np.zeros(len(query_indices), np.int64)
        np.add.at(total_weights, matches.searches, self._node_weights[matches.nodes])

        search_indices, nearest_indices = self._forest.closest(query_points, matches)
        distances = np.full(len(query_indices), np.nan)
        min_label_ranks = np.full(len(query_indices), len(self._labels))
        distances[search_indices] = np.sqrt(
            ((self._points[nearest_indices] - query_points[search_indices]) ** 2).sum(
                axis=1
            )
        )
        np.minimum.at(
            min_label_ranks, search_indices, self._label_ranks[nearest_indices]
        )
        return (
            self._spots.take(query_indices)
            .append_column("close_weight", pa.array(total_weights))
            .append_column(
                "nearest_label",
                self._labels.take(pa.array(min_label_ranks, mask=np.isnan(distances))),
            )
            .append_column("feet", pa.array(distances, mask=np.isnan(distances)))
        )

    def links(
        self, search_results: Iterator[tuple[np.ndarray, SearchNodePairs]]
    ) -> pa.RecordBatch:
        """Compute the ``build_label_edges`` output rows for this window.

        Each query point is connected to one point of each matching node, and a path connects the points in that node.
        """
        roots = np.arange(len(self._labels))
        for query_indices, matches in search_results:
            path_starts, path_ends = self._forest.paths(np.unique(matches.nodes))
            src = self._label_ranks[
                np.append(query_indices[matches.searches], path_starts)
            ]
            dst = self._label_ranks[
                np.append(self._forest.first_points(matches.nodes), path_ends)
            ]
            roots = _merged(roots, src, dst)
        connected_ranks = np.flatnonzero(np.bincount(roots)[roots] > 1)
        return pa.record_batch(
            {
                "a": self._labels.take(connected_ranks),
                "b": self._labels.take(roots[connected_ranks]),
            }
        )
