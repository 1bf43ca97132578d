"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.bpe import decode_documents, encode_documents, merge_leaf_ids
from blotter.llm.vocabulary import (
    ID_TYPE,
    TokenBytes,
    Vocabulary,
    read_tokenizer_definition,
)
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    make_documents,
    prose,
    make_df_from_rows,
    read_parquet_rows,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab s'.,!1<|>\n\t\r\x00\x1c\x7f\x85\xa0é×ß\u0301\u2003\u3000中😀",
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])),
    max_size=120,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module")
def coder(definition):
    return Vocabulary(definition), TokenBytes(definition)


def encode_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def encode_in_chunks(coder, text, chunk_size):
    leaves = coder[0].encode(
        pa.array(
            [text[i : i + chunk_size] for i in range(0, len(text) + 1, chunk_size)]
        )
    )
    return merge_leaf_ids(
        [np.frombuffer(leaf, ID_TYPE) for leaf in leaves.to_pylist()], *coder
    ).tobytes()


@settings(deadline=None, max_examples=150)
@given(TEXT_STRATEGY, st.integers(20, 400))
def test_chunked_encoding_matches_full_text_encoding(
    coder, tokenizer, text, chunk_size
):
    assert encode_in_chunks(coder, text, chunk_size) == encode_reference(
        tokenizer, text
    )


@pytest.mark.parametrize(
    "unit", ["a", "ab", " ", "\n", "0", "=", "😀", "中", "'s", "<|endoftext|>"]
)
def test_merge_window_expands_across_long_repeated_runs(coder, tokenizer, unit):
    text = "x" + unit * 3001 + "y"
    assert encode_in_chunks(coder, text, 997) == encode_reference(tokenizer, text)


def test_unicode_encoding_matches_reference(coder, tokenizer):
    code_points = [
        *range(0x900),
        *random.Random(0).sample(range(0xE000, 0x32000), 3000),
        *range(0x1FF0, 0x2070),
    ]
    texts = [
        f"a{char} {char}b{char}. {char}  {char}\n" for char in map(chr, code_points)
    ]
    assert coder[0].encode(pa.array(texts)).to_pylist() == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_edge_case_rows_match_reference_and_round_trip(spark, tokenizer):
    long_text = prose(20_000, 1)
    rows = [
        (None, long_text),
        (None, "é" * 3000),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, "other"),
        (4, "z" * 70_001),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "ids", "leaf", "document", "count"
    )
    result = decode_documents(
        add_conflicting_columns(encode_documents(docs, leaf_bytes=1000), "text")
    )
    expected = [
        (doc_id, encode_reference(tokenizer, text), text or "") for doc_id, text in rows
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark, definition):
    assert decode_documents(encode_documents(make_documents(spark, []))).collect() == []


def test_decoding_truncated_utf8_and_unknown_ids_matches_reference(spark, tokenizer):
    ids = [*tokenizer.encode("a😀").ids[:-1], 4_000_000, 50256, 64]
    encoded_df = make_df_from_rows(
        spark,
        "doc_id bigint, ids binary",
        [(1, np.array(ids, ID_TYPE).tobytes()), (2, None)],
    )
    expected = [(1, tokenizer.decode(ids, skip_special_tokens=False)), (2, "")]
    assert (
        collect_sorted_rows(decode_documents(encoded_df), "doc_id", "text") == expected
    )


def test_rejects_non_byte_level_tokenizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference(spark, sample_dir, tokenizer):
    def compute_digests(row):
        ids = encode_reference(tokenizer, row["text"])
        return (
            row["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())),
        )

    expected = sorted(map(compute_digests, read_parquet_rows(sample_dir, "documents")))
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected
