"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, octet_length, sha2, size

from blotter.llm import (
    bpe,
    html_text,
    jaccard,
    language,
    licenses,
    line_dedup,
    packing,
    prefix_forest,
    simhash,
    urls,
)
from blotter.llm.license_examples import create_labelled_paragraphs, templates
from blotter.llm.page_examples import create_labelled_pages
from blotter.llm.tables import read_corpus
from blotter.llm.url_examples import create_labelled_urls
from blotter.llm.vocabulary import ID_TYPE
from blotter.runtime import materialize

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and class, linking within Hamming distance 3, or 6 for similar texts."""
    docs = read_corpus(spark, data_dir, "documents")
    return simhash.find_verified_classes(materialize(simhash.simhash(docs)), docs)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each chunk's position and token id checksum."""
    sequences = packing.pack_documents(read_corpus(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out), with_limits=False)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first, and return each text and its removed lines."""
    cleaned = line_dedup.remove_repeated_chunks(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("bigint"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, among all other embeddings, of each one whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return prefix_forest.find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.link_near_duplicates(read_corpus(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document, with the matching paragraphs."""
    model = licenses.train_license_model(create_labelled_paragraphs(spark), templates())
    return licenses.scan_licenses(read_corpus(spark, data_dir, "documents"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    model = html_text.train_block_model(create_labelled_pages(spark))
    return html_text.extract_main_text(read_corpus(spark, data_dir, "pages"), model)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    decoded = bpe.decode_documents(
        bpe.encode_documents(read_corpus(spark, data_dir, "documents"))
    )
    return decoded.select(
        "doc_id",
        floor(octet_length("ids") / ID_TYPE.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to the classifier."""
    model = urls.train_url_model(create_labelled_urls(spark))
    return urls.classify_urls(read_corpus(spark, data_dir, "pages"), model, URL_RULES)
