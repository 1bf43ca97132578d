"""Build training sequences from raw documents: language filtering, line and document deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and reads the previous stage's output. All but the last return the
``documents`` schema, so extra input columns are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from blotter.llm import jaccard, language, line_dedup, packing
from blotter.llm.arrays import SLICE_BYTES
from blotter.llm.tables import DOCUMENT_COLUMNS, read_corpus
from blotter.runtime import MaterializationScope, materialize


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batch size. Batches default to tens of megabytes and are held in both the JVM and Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents in unknown languages.

    Texts that are null or contain no letters are also dropped. A null ``lang`` is imputed; other nulls and
    duplicate rows are preserved.
    """
    _use_small_batches(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_known_languages(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Null and empty texts and duplicate rows pass through unchanged.
    """
    cleaned_df = line_dedup.remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = cleaned_df.where(
        (size("removed_lines") == 0) | col("text").rlike(r"(?U)\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word 5-gram Jaccard similarity (threshold 0.8) and keep the lowest ID per cluster.

    Texts without words match nothing and are retained. Duplicate rows are reduced to one, and null IDs sort last.
    """
    _use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences of up to 1,024 tokens. Null or empty text yields only the end token."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with MaterializationScope(spark) as scope:
        for _, stage in filter_stages:
            docs = scope.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
