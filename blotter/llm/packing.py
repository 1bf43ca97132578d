"""Sequence packing by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into maximum-length chunks, and the remainder into one chunk per set bit of its length. Each
chunk is a separate sequence, so sequences never cross document boundaries or need padding. Sequences of equal
length form a bucket, and a training batch takes a fixed number of tokens from one bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    transform,
)

from blotter.llm.arrays import SLICE_BYTES
from blotter.llm.bpe import encode_documents
from blotter.llm.expressions import bind, index_range
from blotter.llm.vocabulary import ID_TYPE
from blotter.runtime import configured, materialize

# The offsets table has one row per partition and bucket. Above this limit, use a shuffle join instead of a broadcast.
_MAX_BROADCAST_RUNS = 5_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize the ``text`` column of ``docs`` and pack it with ``pack_ids``. Null text is treated as empty."""
    # Sorting the chunks fills the heap, so cap the size of Arrow batches, which both the JVM and Python hold in memory.
    with configured(
        docs.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)},
    ):
        return pack_ids(
            encode_documents(docs, tokenizer_path), max_length, end_id, batch_tokens
        )


def pack_ids(
    encoded: DataFrame,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Append ``end_id`` to each document (``doc_id`` and packed ``ids``) and split it into one row per sequence.

    The output columns are ``doc_id``; ``start`` and ``length``, the chunk's position in its document; its ``ids``;
    ``doc_tokens``; ``sequence_id``, consecutive from 0 with the longest bucket first; ``offset``, the chunk's
    position in its sequence, which is always 0; and ``batch``, the index of its group of ``batch_tokens`` within
    the bucket. Order within a bucket follows the input partitions, which avoids shuffling the token ids.

    A document with null or empty ids yields only ``end_id``. Null ``doc_id`` values are preserved, duplicate rows
    are packed separately, empty input returns no rows, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    sorted_chunks = _split_into_pieces(
        encoded, max_length, end_id
    ).sortWithinPartitions("length")
    # Materialize before counting, so that a task retry cannot assign rows to different positions.
    chunks = materialize(
        sorted_chunks.withColumns(
            {"task": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    run_offsets = materialize(_compute_run_offsets(chunks))
    if run_offsets.count() <= _MAX_BROADCAST_RUNS:
        run_offsets = broadcast(run_offsets)
    sequence_id = col("first_sequence") + col("place") - col("first_place")
    batch = floor((sequence_id - col("bucket_start")) * col("length") / batch_tokens)
    return chunks.join(run_offsets, ["task", "length"]).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
        batch.alias("batch"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet table partitioned by length, for a data loader to read batches from."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def _split_into_pieces(encoded: DataFrame, max_length: int, end_id: int) -> DataFrame:
    def split_document(ids: Column) -> Column:
        num_tokens = floor(octet_length(ids) / ID_TYPE.itemsize)

        def make_chunk(start: Column, length: Column) -> Column:
            token_ids = ids.substr(
                start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ).alias("ids")
            return struct(
                start.alias("start"),
                length.alias("length"),
                token_ids,
                num_tokens.alias("doc_tokens"),
            )

        stride = lit(max_length).cast("bigint")
        full_chunks = transform(
            index_range(floor(num_tokens / stride)),
            lambda i: make_chunk(i * stride, stride),
        )
        powers = lit([2**bit for bit in range(max_length.bit_length() - 1)]).cast(
            "array<bigint>"
        )
        tail_sizes = F.filter(powers, lambda length: num_tokens.bitwiseAND(length) > 0)
        return concat(
            full_chunks,
            transform(
                tail_sizes, lambda n: make_chunk(num_tokens - num_tokens % (2 * n), n)
            ),
        )

    # Slice before exploding to avoid copying all of a document's ids for each chunk.
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(end_id, ID_TYPE).tobytes())
    )
    return encoded.select("doc_id", inline(bind(terminated_ids, split_document)))


def _compute_run_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the first row position, first sequence id and bucket start for each partition and chunk length."""
    counts = chunks.groupBy("task", "length").agg(
        F.min("place").alias("first_place"), count("*").alias("count")
    )
    running_total = F.sum("count").over(Window.orderBy(desc("length"), "task"))
    offsets = counts.withColumn("first_sequence", running_total - col("count")).drop(
        "count"
    )
    return offsets.withColumn(
        "bucket_start", F.min("first_sequence").over(Window.partitionBy("length"))
    )
