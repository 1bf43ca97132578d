"""Byte-level prediction by partial matching (PPM) using escape method C with exclusion (Moffat, 1990).

The model is static after training. An n-gram is a byte and its preceding context, packed into one integer with
the last byte in the least significant position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import flatten_bytes, find_run_starts

MAX_ORDER = 6

# Start-of-text padding for contexts; this byte never occurs in UTF-8.
_START_BYTE = 0xFF

# One dict of parallel arrays per tree depth, so broadcasting it does not depend on any class from this library.
ContextTree = list[dict[str, np.ndarray]]


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (256**count - 1)


def is_text(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask that is False for n-grams ending in the padding between texts."""
    return _last_bytes(ngrams, 1) != _START_BYTE


def iter_ngram_windows(
    texts: pa.Array, order: int, width: int = 2**21
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield the n-gram at every byte of ``texts``, in windows of at most ``width`` regardless of text length.

    Each item holds the n-grams, the slice of rows they overlap and the start offset of each row in the window.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(offsets, 7), _START_BYTE)
    starts = offsets[:-1] + 7 * np.arange(len(texts))
    sliding_view = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    for pos in range(0, len(sliding_view), width):
        ngrams = _last_bytes(sliding_view[pos : pos + width], order + 1)
        rows = slice(
            np.searchsorted(starts, pos, "right") - 1,
            np.searchsorted(starts, pos + len(ngrams)),
        )
        yield ngrams, rows, np.maximum(starts[rows] - pos, 0)


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> ContextTree:
    """Build statistics for all contexts of up to ``order`` bytes from the highest-order n-gram counts."""
    tree = []
    for depth in range(order + 1):
        suffixes, inverse = np.unique(
            _last_bytes(ngrams, depth + 1), return_inverse=True
        )
        suffix_counts = np.bincount(inverse, counts)
        context_starts = find_run_starts(suffixes >> 8)
        # Any byte seen after a context is also seen after its parent, so an escape excludes exactly these parent counts.
        parent_counts = np.zeros(len(suffixes))
        if tree:
            parent_counts = tree[-1]["counts"][
                np.searchsorted(tree[-1]["grams"], _last_bytes(suffixes, depth))
            ]
        tree.append(
            {
                "grams": suffixes,
                "counts": suffix_counts,
                "contexts": suffixes[context_starts] >> 8,
                "totals": np.add.reduceat(suffix_counts, context_starts),
                "kinds": np.diff(context_starts, append=len(suffixes)),
                "in_parent": np.add.reduceat(parent_counts, context_starts),
            }
        )
    return tree


def _lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


def ngram_code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including an escape from each context that lacks it."""
    bits, excluded_total, excluded_symbols = np.zeros((3, len(ngrams)))
    is_pending = is_text(ngrams)
    for depth, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(is_pending)
        context_idx, is_known = _lookup_sorted(
            level["contexts"], _last_bytes(ngrams[rows], depth + 1) >> 8
        )
        rows = rows[is_known]
        context_idx = context_idx[is_known]
        ngram_idx, is_seen = _lookup_sorted(
            level["grams"], _last_bytes(ngrams[rows], depth + 1)
        )
        num_symbols = level["kinds"][context_idx] - excluded_symbols[rows]
        mass = level["totals"][context_idx] - excluded_total[rows] + num_symbols
        # A context whose symbols are all excluded has zero mass, so its escape costs zero bits.
        bits[rows] += np.log2(
            np.maximum(mass, 1)
            / np.where(is_seen, level["counts"][ngram_idx], np.maximum(num_symbols, 1))
        )
        excluded_total[rows], excluded_symbols[rows] = (
            level["in_parent"][context_idx],
            level["kinds"][context_idx],
        )
        is_pending[rows[is_seen]] = False
    bits[is_pending] += np.log2(256 - excluded_symbols[is_pending])
    return bits


def code_lengths(trees: list[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return the total code length in bits of each text (row) under each tree (column)."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, rows, starts in iter_ngram_windows(texts, order=len(trees[0]) - 1):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        for column, tree in enumerate(trees):
            bits[rows, column] += np.add.reduceat(
                ngram_code_lengths(tree, unique_ngrams)[indices], starts
            )
    return bits
