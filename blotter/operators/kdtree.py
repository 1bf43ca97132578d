"""Task-local radius searches that use k-d tree bounding boxes to avoid comparing every pair of points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SearchNodePairs(NamedTuple):
    """Parallel arrays that pair a search (an index into the search centres) with a node of the forest."""

    searches: np.ndarray
    nodes: np.ndarray

    def where(self, mask: np.ndarray) -> SearchNodePairs:
        """Filter the pairs with a boolean mask."""
        return SearchNodePairs(self.searches[mask], self.nodes[mask])


def _concat_pairs(parts: list[SearchNodePairs]) -> SearchNodePairs:
    return SearchNodePairs(*map(np.concatenate, zip(*parts, strict=True)))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers beginning at each ``starts[i]``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class KdForest:
    """One k-d tree per contiguous group of integer points, built and searched level by level.

    Node ``g`` is the root of group ``g``. A node holds the points ``_order[_first:_end]``, with a bounding box from
    ``_low`` to ``_high``. Its two children split the points at the median along the box's longer axis.
    """

    def __init__(self, points: np.ndarray, group_starts: np.ndarray):
        self._order = np.arange(len(points))
        starts = group_starts
        ends = np.append(group_starts[1:], len(points))
        levels = []
        while len(starts):
            sizes = ends - starts
            positions = _concat_ranges(starts, sizes)
            node_ids = np.repeat(np.arange(len(starts)), sizes)
            node_points = points[self._order[positions]]
            offsets = np.cumsum(sizes) - sizes
            low = np.minimum.reduceat(node_points, offsets)
            high = np.maximum.reduceat(node_points, offsets)
            levels.append((starts, ends, low, high))
            split_coords = node_points[
                np.arange(len(node_ids)), (high - low).argmax(axis=1)[node_ids]
            ]
            self._order[positions] = self._order[positions][
                np.lexsort((split_coords, node_ids))
            ]
            starts, ends = starts[sizes > 1], ends[sizes > 1]
            midpoints = (starts + ends) // 2
            starts = np.column_stack([starts, midpoints]).ravel()
            ends = np.column_stack([midpoints, ends]).ravel()
        self._first, self._end, self._low, self._high = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._is_leaf = self._end - self._first == 1
        self._left_child = len(group_starts) + 2 * (np.cumsum(~self._is_leaf) - 1)

    def within(
        self, radius: int, centres: np.ndarray, pairs: SearchNodePairs
    ) -> SearchNodePairs:
        """Expand and prune nodes until they cover exactly the points within ``radius`` of each search centre."""
        matches = []
        while True:
            min_dist_sq, max_dist_sq = self._squared_distances(centres, pairs)
            is_inside = max_dist_sq <= radius**2
            matches.append(pairs.where(is_inside))
            pairs = self._halves(pairs.where(~is_inside & (min_dist_sq <= radius**2)))
            if not len(pairs.nodes):
                return _concat_pairs(matches)

    def closest(
        self, centres: np.ndarray, pairs: SearchNodePairs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return search and point indices for each centre's nearest neighbour in its nodes, including ties."""
        upper_bounds = np.full(len(centres), np.iinfo(np.int64).max)
        while True:
            min_dist_sq, max_dist_sq = self._squared_distances(centres, pairs)
            np.minimum.at(upper_bounds, pairs.searches, max_dist_sq)
            pairs = pairs.where(min_dist_sq <= upper_bounds[pairs.searches])
            is_leaf = self._is_leaf[pairs.nodes]
            if is_leaf.all():
                return pairs.searches, self.first_points(pairs.nodes)
            pairs = _concat_pairs(
                [pairs.where(is_leaf), self._halves(pairs.where(~is_leaf))]
            )

    def node_totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of point weights for every node."""
        prefix_sums = np.append(0, np.cumsum(weights[self._order]))
        return prefix_sums[self._end] - prefix_sums[self._first]

    def first_points(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of the first point in each node."""
        return self._order[self._first[nodes]]

    def paths(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return edges, as pairs of point indices, that form a path through all the points of each node."""
        positions = _concat_ranges(
            self._first[nodes], self._end[nodes] - self._first[nodes] - 1
        )
        return self._order[positions], self._order[positions + 1]

    def _squared_distances(
        self, centres: np.ndarray, pairs: SearchNodePairs
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum squared distance from each search centre to its node's bounding box."""
        centre = centres.take(pairs.searches, axis=0)
        below = self._low.take(pairs.nodes, axis=0) - centre
        above = centre - self._high.take(pairs.nodes, axis=0)
        min_delta_sq = np.maximum(np.maximum(below, above), 0) ** 2
        max_delta_sq = np.minimum(below, above) ** 2
        return (
            min_delta_sq[:, 0] + min_delta_sq[:, 1],
            max_delta_sq[:, 0] + max_delta_sq[:, 1],
        )

    def _halves(self, pairs: SearchNodePairs) -> SearchNodePairs:
        left_children = self._left_child[pairs.nodes]
        return SearchNodePairs(
            np.tile(pairs.searches, 2),
            np.concatenate([left_children, left_children + 1]),
        )
