"""Exact set similarity join within one tile, with set-relation skipping (Wang et al., VLDB 2017).

Each posting list is split into blocks of equal-sized sets, sorted by the passage's position in the set, so one
failed position filter skips the rest of a block. Sets are probed in order of similarity, so that a probe's overlaps
can be computed incrementally from the previous probe's, using the few passages in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import concat_ranges, find_run_starts

# An incremental update may cost this many times a direct count, because later similar probes reuse the result.
_DERIVING_ALLOWANCE = 4


class Tile:
    """An inverted index over weighted sets whose passages are sorted in corpus-wide order, rarest first.

    The input has one row per set with its ``size``, its ``passages`` and their ``weights``, and ``is_listed``, which
    flags the prefix passages whose posting list is in this tile. Two sets are compared only in the tile that indexes
    their first common passage, so every link is found exactly once across the job.
    """

    def __init__(self, sets: pa.Table, threshold_pct: int):
        self._percent = threshold_pct
        self._sizes = sets["size"].to_numpy()
        lengths = pc.list_value_length(sets["passages"]).to_numpy().astype(np.int64)
        self._stops = np.cumsum(lengths)
        self._starts = self._stops - lengths
        self._owners = np.repeat(np.arange(len(sets)), lengths)
        distinct, self._passages = np.unique(
            pc.list_flatten(sets["passages"]).to_numpy(), return_inverse=True
        )
        self._weights = np.zeros(len(distinct), np.int64)
        self._weights[self._passages] = pc.list_flatten(sets["weights"]).to_numpy()
        self._is_listed = pc.list_flatten(sets["is_listed"]).to_numpy()

        # A set's unshared shingles sort before its passages, so positions are computed backwards from its size.
        cumulative_weights = np.append(0, np.cumsum(self._weights[self._passages]))
        self._positions = (self._sizes - cumulative_weights[self._stops])[
            self._owners
        ] + cumulative_weights[:-1]

        passage_order = np.argsort(self._passages)
        self._holders = self._owners[passage_order]
        self._holder_offsets = np.searchsorted(
            self._passages[passage_order], np.arange(len(distinct) + 1)
        )
        self._build_blocks()

        self._base = self._passages[:0]
        self._base_overlaps = np.zeros(len(sets))
        self._marks = np.zeros(len(distinct), np.int64)

    def _build_blocks(self) -> None:
        entries = np.flatnonzero(self._is_listed)
        block_keys = self._passages[entries] << 32 | self._sizes[self._owners[entries]]
        order = np.lexsort((self._positions[entries], block_keys))
        entries = entries[order]
        block_keys = block_keys[order]
        self._block_starts = find_run_starts(block_keys)
        self._blocks = block_keys[self._block_starts]
        self._index_sets = self._owners[entries]
        self._index_keys = (
            np.searchsorted(self._blocks, block_keys) << 32 | self._positions[entries]
        )

    def links(
        self, probe_mask: np.ndarray, target_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield sets in ``probe_mask`` with their matches in ``target_mask``, emitting each pair only once."""
        probe_mask = probe_mask.copy()
        target_mask = target_mask.copy()
        for _ in range(probe_mask.sum()):
            similarity = self._base_overlaps / np.sqrt(self._sizes)
            probe = int(np.where(probe_mask, similarity, -1).argmax())
            probe_mask[probe] = target_mask[probe] = False
            candidates = self._candidates(probe, target_mask)
            if len(candidates):
                is_linked = self._overlaps(probe, candidates) >= self._required(
                    probe, self._sizes[candidates]
                )
                yield probe, candidates[is_linked]

    def _required(self, probe: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed for ``probe`` and a set of each size to reach the threshold."""
        return -(-self._percent * (self._sizes[probe] + sizes) // (100 + self._percent))

    def _candidates(self, probe: int, target_mask: np.ndarray) -> np.ndarray:
        start = self._starts[probe]
        stop = (
            start + np.flatnonzero(self._is_listed[start : self._stops[probe]])[-1] + 1
        )
        is_unseen = target_mask.copy()
        candidates = [self._holders[:0]]
        for entry, passage in enumerate(self._passages[start:stop].tolist(), start):
            postings = self._holders[
                self._holder_offsets[passage] : self._holder_offsets[passage + 1]
            ]
            if is_unseen[postings].any():
                if self._is_listed[entry]:
                    eligible = self._scan(probe, passage, self._positions[entry])
                    candidates.append(eligible[is_unseen[eligible]])
                is_unseen[postings] = False
        return np.concatenate(candidates)

    def _scan(self, probe: int, passage: int, position: int) -> np.ndarray:
        """Return the sets in a posting list that can still reach the threshold, assuming no earlier common passage."""
        size = int(self._sizes[probe])
        min_size = -(-self._percent * size // 100)
        max_size = (size - position) * (100 + self._percent) // self._percent - size
        first, last = np.searchsorted(
            self._blocks, [(passage << 32) + min_size, (passage << 32) + max_size + 1]
        )
        sizes = self._blocks[first:last] & 0xFFFFFFFF
        max_positions = sizes - self._required(probe, sizes)
        stops = np.searchsorted(
            self._index_keys, (np.arange(first, last) << 32) + max_positions, "right"
        )
        return self._index_sets[concat_ranges(self._block_starts[first:last], stops)]

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes, incrementally from the cached base set if cheap, otherwise directly."""
        probe_passages = self._passages[self._starts[probe] : self._stops[probe]]
        self._marks[probe_passages] = self._weights[probe_passages]
        changed = np.setxor1d(probe_passages, self._base, assume_unique=True)
        starts = self._holder_offsets[changed]
        stops = self._holder_offsets[changed + 1]
        lengths = self._stops[candidates] - self._starts[candidates]
        if (stops - starts).sum() <= _DERIVING_ALLOWANCE * lengths.sum():
            deltas = np.repeat(
                2 * self._marks[changed] - self._weights[changed], stops - starts
            )
            self._base_overlaps += np.bincount(
                self._holders[concat_ranges(starts, stops)], deltas, len(self._sizes)
            )
            self._base = probe_passages
            overlaps = self._base_overlaps[candidates]
        else:
            candidate_passages = self._passages[
                concat_ranges(self._starts[candidates], self._stops[candidates])
            ]
            overlaps = np.add.reduceat(
                self._marks[candidate_passages], np.cumsum(lengths) - lengths
            )
        self._marks[probe_passages] = 0
        return overlaps


def link_tile(sets: pa.Table, threshold_pct: int) -> pa.Table:
    """Return one row per linked set, with the document count of its matches (``links``) and its component's ``root``.

    The roots encode the same connectivity as the links, so individual links never need to leave the task.
    """
    sets = sets.sort_by("set_id")
    set_ids, doc_counts, is_high = (
        sets[name].to_numpy() for name in ("set_id", "copies", "is_high")
    )
    target_mask = ~is_high if sets["low"][0] == sets["high"][0] else is_high
    link_counts = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for probe, matches in Tile(sets, threshold_pct).links(~is_high, target_mask):
        link_counts[probe] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[probe]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = merge_mask[roots[probe]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
