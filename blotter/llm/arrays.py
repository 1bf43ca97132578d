"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limits memory use: Spark batches can be tens of megabytes, and intermediate arrays are many times the text size.
SLICE_BYTES = 2**21


def iter_row_ranges(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive row ranges, each with at most ``SLICE_BYTES`` of string data plus one row."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices by applying ``iter_row_ranges`` to ``column``."""
    return (
        batch[row_range]
        for batch in batches
        for row_range in iter_row_ranges(batch[column])
    )


def releases_memory(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a batch generator to release unused memory to the OS once it is exhausted.

    Spark reuses Python workers, so the Arrow and NumPy allocators would otherwise retain peak memory in later stages.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with one SplitMix64 step, a well-mixed 64-bit bijection."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
