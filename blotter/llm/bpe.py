"""Distributed byte-pair encoding (BPE) using a tree merge, and decoding.

Long texts are split into the leaves of a binary tree, ignoring word boundaries, and the leaves are encoded in
parallel tasks. Adjacent results are then merged pairwise up the tree. Each merge re-encodes a window of tokens
around the boundary, expanding it until both edges match the existing tokens on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    format_string,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from blotter.llm.arrays import releases_memory, slice_batches
from blotter.llm.expressions import document_key, text_or_empty
from blotter.llm.vocabulary import (
    ID_TYPE,
    MergeTables,
    TokenBytes,
    Vocabulary,
    parse_merge_tables,
    read_tokenizer_definition,
)

LEAF_BYTES = 2**15

# Number of tokens that must match at each window edge. Pre-tokenizer splits depend on at most five characters
# or one special token, both shorter in bytes than this margin. Between splits, a token sequence is the correct
# encoding of its text if every adjacent pair is, so a match over this margin guarantees an exact merge.
_MARGIN = 32


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Encode each document to ``(doc_id, ids)``, exactly matching ``tokenizers`` output for the full ``text``.

    ``ids`` is binary, with four little-endian bytes per token id. Special tokens are not added, but are
    recognised if present in the text. Texts of up to ``leaf_bytes`` are encoded without a shuffle.

    Null or empty text produces empty ``ids``. Null ``doc_id`` values and duplicate rows are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    # Broadcast the tables so workers reuse them across tasks. Each rebuilt tokenizer would leak megabytes of memory.
    tables = docs_df.sparkSession.sparkContext.broadcast(parse_merge_tables(definition))
    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text"))
    is_long = octet_length("text") > leaf_bytes
    leaves_df = _encode_texts(
        _split_into_leaves(texts_df.where(is_long), leaf_bytes).repartition(
            "document", "leaf"
        ),
        tables,
    )
    return _encode_texts(texts_df.where(~is_long), tables).unionByName(
        _concatenate_leaves(leaves_df, tables, TokenBytes(definition))
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row to ``(doc_id, ids, text)``, keeping special tokens in the text.

    Null ``ids`` decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as a character
    truncated at the boundary of a packed chunk, becomes U+FFFD. Other columns are ignored.
    """
    token_bytes = TokenBytes(read_tokenizer_definition(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column("text", token_bytes.decode(batch["ids"]))

    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(decode, ids_df.withColumn("text", lit("")).schema)


def _encode_texts(texts_df: DataFrame, tables: Broadcast[MergeTables]) -> DataFrame:
    """Encode the ``text`` column and replace it with ``ids``."""

    @releases_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "ids", Vocabulary(tables.value).encode(batch["text"])
            )

    return texts_df.mapInArrow(
        encode, texts_df.drop("text").withColumn("ids", lit(b"")).schema
    )


def _split_into_leaves(texts_df: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split each text at character boundaries into a power-of-two number of roughly equal leaves."""
    num_leaves = F.pow(lit(2), ceil(log2(octet_length("text") / leaf_bytes)))
    # A regex splits the text in one pass; calling substring for each leaf would rescan from the start every time.
    leaf_pattern = format_string("(?s).{1,%d}+", ceil(length("text") / num_leaves))
    exploded_leaves = posexplode(regexp_extract_all("text", leaf_pattern, 0)).alias(
        "leaf", "text"
    )
    return texts_df.select(document_key(texts_df).alias("document"), "text").select(
        "document", exploded_leaves
    )


def _concatenate_leaves(
    leaves_df: DataFrame, tables: Broadcast[MergeTables], token_bytes: TokenBytes
) -> DataFrame:
    @releases_memory
    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves_per_doc = (
                [np.frombuffer(leaf, ID_TYPE) for leaf in row.as_py()]
                for row in batch["leaves"]
            )
            ids = [
                merge_leaf_ids(leaves, Vocabulary(tables.value), token_bytes).tobytes()
                for leaves in leaves_per_doc
            ]
            yield batch.drop_columns("leaves").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    grouped_df = leaves_df.groupBy("document").agg(
        sort_array(collect_set(struct("leaf", "ids")))["ids"].alias("leaves"),
        count_if(col("leaf") == 0).cast("int").alias("repeats"),
    )
    docs_df = grouped_df.select(
        explode(array_repeat("document.doc_id", "repeats")).alias("doc_id"), "leaves"
    )
    return docs_df.mapInArrow(
        concatenate, docs_df.drop("leaves").withColumn("ids", lit(b"")).schema
    )


def merge_leaf_ids(
    leaves: list[np.ndarray], vocabulary: Vocabulary, token_bytes: TokenBytes
) -> np.ndarray:
    """Merge consecutive, independently encoded leaves into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left, right = (
        merge_leaf_ids(half, vocabulary, token_bytes)
        for half in (leaves[:middle], leaves[middle:])
    )
    window_radius = 2 * _MARGIN
    while True:
        start = max(len(left) - window_radius, 0)
        stop = min(window_radius, len(right))
        while start > 0 and token_bytes.continues_character(left[start]):
            start -= 1
        while stop < len(right) and token_bytes.continues_character(right[stop]):
            stop += 1
        window_bytes, _ = token_bytes.spell(
            np.concatenate([left[start:], right[:stop]])
        )
        window_ids = vocabulary.encode_one(window_bytes.tobytes().decode())
        left_matches = start == 0 or np.array_equal(
            window_ids[:_MARGIN], left[start : start + _MARGIN]
        )
        right_matches = stop == len(right) or np.array_equal(
            window_ids[-_MARGIN:], right[stop - _MARGIN : stop]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window_ids, right[stop:]])
        window_radius *= 2
