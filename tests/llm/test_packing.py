"""Test that power-of-two sequence packing preserves every token ID and adds no padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import queries
from blotter.llm.packing import pack_documents, pack_ids, write_buckets
from blotter.llm.vocabulary import ID_TYPE
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    make_documents,
    prose,
    make_df_from_rows,
    read_parquet_rows,
    add_conflicting_columns,
)


def make_sequential_token_docs(spark, lengths):
    rows = [
        (doc_id, np.arange(1, length + 1, dtype=ID_TYPE).tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    return make_df_from_rows(spark, "doc_id bigint, ids binary", rows)


def test_splits_documents_into_full_sequences_and_power_of_two_remainders(spark):
    packed_df = pack_ids(
        make_sequential_token_docs(spark, [20, 7, 0]),
        max_length=8,
        end_id=99,
        batch_tokens=8,
    )
    rows = collect_sorted_rows(packed_df, "doc_id", "start", "ids")
    actual = [(*key, np.frombuffer(ids, ID_TYPE).tolist()) for *key, ids in rows]
    assert actual == [
        (0, 0, [1, 2, 3, 4, 5, 6, 7, 8]),
        (0, 8, [9, 10, 11, 12, 13, 14, 15, 16]),
        (0, 16, [17, 18, 19, 20]),
        (0, 20, [99]),
        (1, 0, [1, 2, 3, 4, 5, 6, 7, 99]),
        (2, 0, [99]),
    ]


def test_buckets_have_contiguous_sequence_ids_and_equal_token_batches(spark, tmp_path):
    packed_df = pack_ids(
        make_sequential_token_docs(spark, range(90)).repartition(5),
        max_length=16,
        batch_tokens=32,
    )
    write_buckets(packed_df, str(tmp_path / "buckets"))
    rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "buckets")), "sequence_id", "length", "batch"
    )
    assert [sequence_id for sequence_id, _, _ in rows] == list(range(len(rows)))
    bucket_sizes = Counter(length for _, length, _ in rows)
    expected = [
        (length, i * length // 32)
        for length in (16, 8, 4, 2, 1)
        for i in range(bucket_sizes[length])
    ]
    assert [row[1:] for row in rows] == expected
    assert len(list((tmp_path / "buckets").glob("length=*"))) == 5


def test_preserves_all_token_ids_of_edge_case_rows(spark, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (4, prose(30_000, 1)),
    ]
    sequences = pack_documents(
        add_conflicting_columns(
            make_documents(spark, rows), "ids", "length", "task", "start"
        )
    ).collect()
    actual, expected = Counter(), Counter()
    for sequence in sequences:
        actual.update(
            (sequence.doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(sequence.ids, ID_TYPE).tolist(), sequence.start
            )
        )
    for doc_id, text in rows:
        expected.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate([*tokenizer.encode(text or "").ids, 0])
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_input_returns_no_rows_and_invalid_max_length_raises(spark):
    assert pack_ids(make_sequential_token_docs(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_ids(make_sequential_token_docs(spark, []), max_length=1000)


def test_packs_entire_sample_corpus_without_padding(spark, sample_dir, tokenizer):
    sequences_by_doc = defaultdict(list)
    for sequence in (
        queries.packed_sequences(spark, sample_dir).orderBy("start").collect()
    ):
        sequences_by_doc[sequence.doc_id].append(sequence)
    for row in read_parquet_rows(sample_dir, "documents"):
        ids = np.array([*tokenizer.encode(row["text"]).ids, 0], ID_TYPE)
        position = 0
        for sequence in sequences_by_doc[row["doc_id"]]:
            assert (sequence.start, sequence.doc_tokens, sequence.offset) == (
                position,
                len(ids),
                0,
            )
            assert sequence.length.bit_count() == 1 and sequence.length <= 1024
            assert sequence.ids_crc32 == zlib.crc32(
                ids[position : position + sequence.length]
            )
            position += sequence.length
        assert position == len(ids)
