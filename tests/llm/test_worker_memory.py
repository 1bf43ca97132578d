"""Test that Python worker memory usage stays low across tasks and stages. All texts and shingles are synthetic."""

from __future__ import annotations

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from blotter.llm import bpe
from blotter.llm.arrays import releases_memory, splitmix64
from blotter.llm.shingles import _compute_passage_weights
from blotter.llm.vocabulary import ID_TYPE, Vocabulary


def test_tasks_encode_without_reparsing_vocabulary(spark, tokenizer, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def vocabulary_spy(definition):
        parse_count.add(int(isinstance(definition, str)))
        return Vocabulary(definition)

    monkeypatch.setattr(bpe, "Vocabulary", vocabulary_spy)
    docs = spark.range(0, 4, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('some words ', 60 * id) AS text"
    )
    encoded = sorted(bpe.encode_documents(docs, leaf_bytes=1000).collect())
    expected = [
        tokenizer.encode("some words " * 60 * doc_id, add_special_tokens=False).ids
        for doc_id in range(4)
    ]
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in encoded] == expected
    assert parse_count.value == 0


def test_passage_weights_are_exact_with_peak_memory_under_twice_bucket_size():
    boundary_hashes = np.array([0, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    hashes = np.append(boundary_hashes, splitmix64(np.arange(1_399_996)))
    shingle_sets = [
        hashes[:1_000_000],
        hashes[:500_000],
        np.append(hashes[:100_000], hashes[1_000_000:]),
    ]
    runs = np.array(
        [
            (group, 10 + group, 1, len(shingle_set))
            for group, shingle_set in enumerate(shingle_sets)
        ]
    ).ravel()
    shingles = np.concatenate(shingle_sets)

    tracemalloc.start()
    try:
        weights = _compute_passage_weights(shingles, runs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    actual = sorted(
        (row["holders"], row["group"], row["anchor"], row["weight"])
        for row in weights.to_pylist()
    )
    assert actual == [(2, group, 10, 400_000) for group in (0, 1)] + [
        (3, group, 10, 100_000) for group in (0, 1, 2)
    ]
    assert peak_bytes < 2 * shingles.nbytes


def test_unused_memory_is_released_after_last_batch(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    batches = [pa.record_batch({"number": [number]}) for number in range(2)]
    batch_iter = releases_memory(iter)(batches)
    assert [next(batch_iter) for _ in batches] == batches
    assert [pool.release_unused.call_count for pool in pools.values()] == [0, 0]
    assert list(batch_iter) == []
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
