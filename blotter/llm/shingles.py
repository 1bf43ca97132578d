"""Count word shingles across the corpus and aggregate them into weighted passages.

A *passage* represents all shingles that occur in exactly the same documents, and its weight is the shingle count.
Two documents share either all of a passage or none of it, so intersections can be computed on a few passages instead
of hundreds of shingles. Shingles unique to one document are in no intersection and need no passage.

Shingles are pre-aggregated within each slice of input rows, where a *group* is the shingles that occur in the same
rows of the slice. Each shingle is therefore shuffled once per slice, regardless of how many documents contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.arrays import (
    unflatten_bytes,
    concat_ranges,
    releases_memory,
    find_run_starts,
    splitmix64,
    slice_batches,
)
from blotter.runtime import MaterializationScope

# Target bytes of input text per shingle-counting task.
_BYTES_PER_BUCKET = 2**24

# Approximate shingles per pass over a bucket. Counting needs many times the memory of the shingles themselves.
_SHINGLES_PER_PASS = 2**17

# Row and group ids store a task-local index in this many low bits, and the partition id in the high bits.
_POSITION_BITS = 36

_PAYLOAD_SCHEMA = "shingles binary, runs binary"
_PASSAGE_WEIGHT_SCHEMA = (
    "group bigint, passage bigint, anchor bigint, holders bigint, weight bigint"
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    Texts are split on ASCII whitespace and only A to Z are lower-cased. A text with fewer than ``width`` words
    produces one shingle, and a text without words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with ``width`` zeros, so that a short text still fills one shingle.
    padded = np.zeros(len(row_indices) + width * len(texts), np.uint64)
    padded[np.arange(len(row_indices)) + width * row_indices] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = splitmix64(hashes) + padded[offset : offset - width]

    sets, start = [], 0
    for count in np.bincount(row_indices, minlength=len(texts)).tolist():
        sorted_hashes = np.sort(
            hashes[start : start + min(count, max(count - width + 1, 1))]
        )
        sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        start += count + width
    return sets


def find_shared_passages(
    texts: DataFrame, width: int, scope: MaterializationScope
) -> tuple[DataFrame, DataFrame]:
    """Count the shingles of all ``(key, text)`` rows and return two DataFrames backed by data stored in ``scope``.

    The first has one row per text: its ``key``, a unique ``row`` id, its shingle set's ``size`` and ``digest`` (equal
    for equal sets, null for the empty set) and its ``groups``. The second lists the ``passages`` of each ``group``
    that has any. Each passage has a document frequency (``holders``), hash, first row id (``anchor``) and ``weight``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // _BYTES_PER_BUCKET),
    )
    key_type = texts.schema["key"].dataType.simpleString()
    text_type = f"struct<key {key_type}, row bigint, size bigint, digest binary, groups array<bigint>>"
    shuffle_schema = StructType.fromDDL(
        f"bucket int, text {text_type}, parcel struct<{_PAYLOAD_SCHEMA}>"
    )
    output_schema = StructType.fromDDL(
        f"text {text_type}, share struct<{_PASSAGE_WEIGHT_SCHEMA}>"
    )
    shuffle_layout = to_arrow_schema(shuffle_schema)
    output_layout = to_arrow_schema(output_schema)

    # Sort so that row and group ids stay deterministic when a task is retried after executor loss.
    payloads = texts.sortWithinPartitions("key").mapInArrow(
        lambda batches: _emit_shingle_batches(batches, width, buckets, shuffle_layout),
        shuffle_schema,
    )
    shuffled = payloads.repartitionById(buckets, "bucket")
    counted = scope.store(
        shuffled.mapInArrow(
            lambda batches: _count(batches, output_layout), output_schema
        )
    )

    partial_weights = (
        counted.select("share.*").where(col("group").isNotNull()).repartition("group")
    )
    weights = partial_weights.groupBy("group", "holders", "passage", "anchor").agg(
        F.sum("weight").alias("weight")
    )
    passages = collect_list(struct("holders", "passage", "anchor", "weight")).alias(
        "passages"
    )
    return counted.select("text.*").where(col("row").isNotNull()), weights.groupBy(
        "group"
    ).agg(passages)


def _make_batch(layout: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the other fields of ``layout`` with nulls."""
    length = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(length, field.type)) for field in layout],
        layout.names,
    )


def _make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


@releases_memory
def _emit_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield one metadata row per text and one shingle payload per non-empty bucket."""
    first_row = first_group = TaskContext.get().partitionId() << _POSITION_BITS
    for batch in slice_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        shingles, group_indices, members, member_starts = _group_shingles(sets)
        doc_counts = np.diff(member_starts, append=len(members))
        group_ids = first_group + np.arange(len(doc_counts))

        member_order = np.argsort(members, kind="stable")
        offsets = np.searchsorted(
            members[member_order], np.arange(len(sets) + 1)
        ).astype(np.int32)
        row_ids = first_row + np.arange(len(sets))
        metadata = _make_struct_array(
            key=batch["key"],
            row=row_ids,
            size=np.array([len(hashes) for hashes in sets]),
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                    for hashes in sets
                ],
                pa.binary(),
            ),
            groups=pa.ListArray.from_arrays(
                offsets, np.repeat(group_ids, doc_counts)[member_order]
            ),
        )
        yield _make_batch(
            layout,
            bucket=pa.array(row_ids % buckets, pa.int32()),
            text=metadata.cast(layout.field("text").type),
        )
        if len(shingles):
            groups = np.column_stack(
                [group_ids, first_row + members[member_starts], doc_counts]
            )
            yield _make_batch(
                layout,
                **_build_bucket_payloads(shingles, group_indices, groups, buckets),
            )
        first_row = first_row + len(sets)
        first_group = first_group + len(doc_counts)


def _group_shingles(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their group indices, all groups' flattened row indices and each group's offset."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[
        order
    ]
    starts = find_run_starts(shingles)
    stops = np.append(starts[1:], len(shingles))
    signatures = pa.array(
        np.add.reduceat(splitmix64(np.arange(len(sets)))[row_indices], starts)
    ).dictionary_encode()
    group_indices = signatures.indices.to_numpy()
    representatives = np.zeros(len(signatures.dictionary), np.intp)
    representatives[group_indices] = np.arange(len(starts))
    counts = stops[representatives] - starts[representatives]
    members = row_indices[
        concat_ranges(starts[representatives], stops[representatives])
    ]
    members = members[np.lexsort((members, np.repeat(np.arange(len(counts)), counts)))]
    return shingles[starts], group_indices, members, np.cumsum(counts) - counts


def _build_bucket_payloads(
    shingles: np.ndarray, group_indices: np.ndarray, groups: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    """Serialize each bucket's shingles in group order, with one (group, first row, doc count, length) run per group."""
    sort_keys = (shingles % buckets).astype(np.int64) << 32 | group_indices
    order = np.argsort(sort_keys)
    starts = find_run_starts(sort_keys[order])
    sort_keys = sort_keys[order[starts]]
    runs = np.column_stack(
        [groups[sort_keys & 0xFFFFFFFF], np.diff(starts, append=len(order))]
    )
    first_runs = find_run_starts(sort_keys >> 32)
    payload = _make_struct_array(
        shingles=unflatten_bytes(
            shingles[order],
            np.append(starts[first_runs], len(order)) * shingles.itemsize,
        ),
        runs=unflatten_bytes(
            runs.ravel(), np.append(first_runs, len(runs)) * runs[0].nbytes
        ),
    )
    return {
        "bucket": pa.array(sort_keys[first_runs] >> 32, pa.int32()),
        "parcel": payload,
    }


@releases_memory
def _count(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pass text metadata through, then yield this bucket's shingle counts per group and passage."""
    shingles, runs = bytearray(), bytearray()
    for batch in batches:
        yield _make_batch(layout, text=batch["text"].drop_null())
        for payload in batch["parcel"].drop_null().to_pylist():
            shingles += payload["shingles"]
            runs += payload["runs"]
    for weights in _compute_passage_weights(
        np.frombuffer(shingles, np.uint64), np.frombuffer(runs, np.int64)
    ).to_batches():
        yield _make_batch(layout, share=weights.to_struct_array())


def _compute_passage_weights(shingles: np.ndarray, runs: np.ndarray) -> pa.Table:
    """Compute weights one hash range at a time. Equal shingles fall in the same range, so the weights are additive."""
    runs = runs.reshape(-1, 4)
    run_indices = np.repeat(np.arange(len(runs), dtype=np.int32), runs[:, 3])
    num_passes = len(shingles) // _SHINGLES_PER_PASS + 1
    partial_weights = []
    for low, high in pairwise(2**64 * i // num_passes for i in range(num_passes + 1)):
        in_range = np.flatnonzero((shingles >= low) & (shingles <= high - 1))
        partial_weights.append(
            _compute_passage_weights_in_range(
                shingles[in_range], run_indices[in_range], runs
            )
        )
    keys = partial_weights[0].column_names[:-1]
    weights = (
        pa.concat_tables(partial_weights)
        .group_by(keys, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    return weights.rename_columns([*keys, "weight"])


def _compute_passage_weights_in_range(
    shingles: np.ndarray, run_indices: np.ndarray, runs: np.ndarray
) -> pa.Table:
    group_ids, first_rows, doc_counts, _ = runs.T
    order = np.argsort(shingles)
    run_indices = run_indices[order]
    starts = find_run_starts(shingles[order])
    doc_frequencies = np.add.reduceat(doc_counts[run_indices], starts)
    counts = np.diff(starts, append=len(order))

    is_shared = doc_frequencies > 1
    run_indices = run_indices[np.repeat(is_shared, counts)]
    counts = counts[is_shared]
    starts = np.cumsum(counts) - counts
    columns = {
        "group": group_ids[run_indices],
        "passage": np.repeat(
            np.add.reduceat(splitmix64(group_ids)[run_indices], starts).view(np.int64),
            counts,
        ),
        "anchor": np.repeat(
            np.minimum.reduceat(first_rows[run_indices], starts), counts
        ),
        "holders": np.repeat(doc_frequencies[is_shared], counts),
    }
    weights = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return weights.rename_columns([*columns, "weight"])
