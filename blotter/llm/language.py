"""Language identification that selects the language whose PPM model gives the shortest code length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    length,
    lit,
    median,
    nullif,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from blotter.llm import ppm
from blotter.llm.arrays import slice_batches, iter_row_ranges
from blotter.llm.expressions import text_or_empty, row_struct
from blotter.runtime import MaterializationScope

UNDETERMINED = "und"

# One model per label is broadcast. A higher cardinality suggests the column does not contain language labels.
MAX_LANGUAGES = 500

# A language's limit is its median bits per byte times this factor. Other languages in the same script need about
# twice the median.
LIMIT_MARGIN = 1.5

_HOLDOUT_INTERVAL = 4
_MIN_HOLDOUT_TEXTS = 5
_PLAIN_BITS_PER_BYTE = 8.0

# Per-text tolerance above the limit, since one rare word can dominate the bit rate of a short text.
_SLACK_BITS = 16

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "bits_per_byte": pa.float64(),
        "is_foreign": pa.bool_(),
    }
)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree per language, and the maximum bits per byte expected for text in that language."""

    trees: dict[str, ppm.ContextTree]
    limits: dict[str, float] = field(default_factory=dict)

    def guess(self, spark: SparkSession, text: Column) -> Column:
        """Classify the full ``text``, returning a ``(lang_pred, score, bits_per_byte, is_foreign)`` struct.

        ``score`` is the language's posterior probability under a uniform prior; ties are broken by label order.
        Texts that are null or contain no letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts
        if the model has no languages. ``is_foreign`` flags texts that exceed the ``limits``.
        """
        languages = np.array(sorted(self.trees), object)
        broadcast_trees = spark.sparkContext.broadcast(
            [self.trees[lang] for lang in languages]
        )
        limits = (
            np.array(
                [self.limits.get(lang, _PLAIN_BITS_PER_BYTE) for lang in languages]
            )
            if self.limits
            else None
        )

        @arrow_udf(
            "lang_pred string, score double, bits_per_byte double, is_foreign boolean"
        )
        def predict_language_udf(texts: pa.Array) -> pa.Array:
            if not len(languages) or not len(texts):
                return pa.repeat(
                    pa.scalar(
                        {"lang_pred": UNDETERMINED, "score": 0.0}, _PREDICTION_TYPE
                    ),
                    len(texts),
                )
            bits = np.concatenate(
                [
                    ppm.code_lengths(broadcast_trees.value, texts[row_range])
                    for row_range in iter_row_ranges(texts)
                ]
            )
            byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
            min_bits = bits.min(axis=1)
            is_foreign = np.zeros(len(texts), bool)
            if limits is not None:
                outlier_indices = np.flatnonzero(
                    min_bits > limits[bits.argmin(axis=1)] * byte_lengths + _SLACK_BITS
                )
                outlier_texts = texts.take(outlier_indices)
                for row_range in iter_row_ranges(outlier_texts):
                    is_foreign[outlier_indices[row_range]] = (
                        _compute_excess_word_bits(
                            broadcast_trees.value, limits, outlier_texts[row_range]
                        )
                        > _SLACK_BITS
                    )
            field_arrays = (
                pa.array(
                    np.where(
                        byte_lengths > 0, languages[bits.argmin(axis=1)], UNDETERMINED
                    ),
                    pa.string(),
                ),
                pa.array(
                    (byte_lengths > 0) / np.exp2(min_bits[:, None] - bits).sum(axis=1)
                ),
                pa.array(
                    min_bits / np.maximum(byte_lengths, 1), mask=byte_lengths == 0
                ),
                pa.array(is_foreign),
            )
            return pa.StructArray.from_arrays(
                field_arrays, fields=list(_PREDICTION_TYPE)
            )

        # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice.
        return predict_language_udf.asNondeterministic()(when(_has_letter(text), text))


def _compute_excess_word_bits(
    trees: list[ppm.ContextTree], limits: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the number of bits by which each text's lower-cased words exceed the limits.

    Each sentence is normalized and scored against its best-matching language, because numbers, alphanumeric keys,
    symbols, capitalization and language switches all increase code length without indicating an unknown language.
    """
    sentences = pc.split_pattern_regex(texts, r"\n|\. ")
    words = pc.replace_substring_regex(
        pc.utf8_lower(sentences.flatten()), r"[\pL\pN]*\pN[\pL\pN]*", " "
    )
    words = pc.utf8_trim_whitespace(
        pc.replace_substring_regex(words, r"[^\pL\pM]+", " ")
    )
    # Score both forms, since a language may or may not capitalize the start of a sentence.
    bits = np.minimum(
        ppm.code_lengths(trees, words),
        ppm.code_lengths(trees, pc.utf8_capitalize(words)),
    )
    excess_bits = (
        bits.min(axis=1)
        - limits[bits.argmin(axis=1)] * pc.binary_length(words).to_numpy()
    )
    return np.bincount(
        pc.list_parent_indices(sentences).to_numpy(), excess_bits, len(texts)
    )


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    bytes_per_language: int = 4_000_000,
    with_limits: bool = True,
) -> LanguageModel:
    """Train PPM models with contexts of up to ``order`` bytes on rows with a ``lang`` and a letter in ``text``.

    ``bytes_per_language`` bounds the training sample and therefore the broadcast model size. Each language's
    distinct texts are taken in hash order, untruncated, until that budget is reached. The sample is independent
    of ids, row order and duplicate rows.

    ``with_limits`` also calibrates the limits used by ``filter_known_languages``. Languages with fewer than
    twenty sampled texts have too few for a holdout set and get no limit.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
    valid_df = labelled_df.select("lang", "text").where(
        col("lang").isNotNull() & _has_letter(col("text"))
    )
    sample_df = _sample_per_language(valid_df, bytes_per_language)
    if not with_limits:
        return LanguageModel(_build_context_trees(sample_df, order))
    with MaterializationScope(labelled_df.sparkSession) as scope:
        sample_df = scope.store(sample_df)
        return LanguageModel(
            _build_context_trees(sample_df, order),
            _compute_holdout_limits(sample_df, order),
        )


def _build_context_trees(
    sample_df: DataFrame, order: int
) -> dict[str, ppm.ContextTree]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for lang in pc.unique(batch["lang"]):
                for ngrams, _, _ in ppm.iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams[ppm.is_text(ngrams)]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    partial_counts_df = sample_df.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    ngram_counts = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in pc.unique(ngram_counts["lang"]):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang.as_py()] = ppm.build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return trees


def _compute_holdout_limits(sample_df: DataFrame, order: int) -> dict[str, float]:
    """Compute each language's limit from its median holdout bits per byte, using a tree trained on the rest."""
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("text"), "text")
    )
    split_df = sample_df.withColumn("is_held_out", row_number % _HOLDOUT_INTERVAL == 0)
    broadcast_trees = sample_df.sparkSession.sparkContext.broadcast(
        _build_context_trees(split_df.where(~col("is_held_out")), order)
    )

    def compute_bit_rates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                rates = (
                    ppm.code_lengths([broadcast_trees.value[lang.as_py()]], texts)[:, 0]
                    / pc.binary_length(texts).to_numpy()
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(rates)), "rate": rates}
                )

    rates_df = split_df.where("is_held_out").mapInArrow(
        compute_bit_rates, "lang string, rate double"
    )
    rate_stats = rates_df.groupBy("lang").agg(median("rate"), F.count("*")).collect()
    return {
        lang: LIMIT_MARGIN * median_rate
        for lang, median_rate, count in rate_stats
        if count >= _MIN_HOLDOUT_TEXTS
    }


def _sample_per_language(valid_df: DataFrame, byte_budget: int) -> DataFrame:
    """Sample each language's distinct texts in hash order, up to and including the one that reaches ``byte_budget``.

    The first pass sums text sizes by hash bit length to find a hash cutoff per language. The second pass then
    shuffles at most about twice the budget, regardless of how much data the language has.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    hashed_df = valid_df.withColumns({"draw": text_hash, "size": octet_length("text")})
    hash_bit_length = length(F.bin("draw"))
    bucket_sizes_df = (
        hashed_df.drop("text")
        .distinct()
        .groupBy("lang", hash_bit_length.alias("bits"))
        .agg(F.sum("size").alias("size"))
    )

    def take_within_budget(df: DataFrame, order_column: str) -> DataFrame:
        preceding_bytes = F.sum("size").over(
            Window.partitionBy("lang").orderBy(order_column)
        ) - col("size")
        return df.withColumn("before", preceding_bytes).where(
            col("before") < byte_budget
        )

    cutoffs = (
        take_within_budget(bucket_sizes_df, "bits")
        .groupBy("lang")
        .agg(F.max("bits"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    cutoff_by_lang = create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string,int>"
    )
    candidates_df = hashed_df.where(
        hash_bit_length <= cutoff_by_lang[col("lang")]
    ).distinct()
    return take_within_budget(candidates_df, "draw").select("lang", "text")


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, bits_per_byte)`` per row, predicted from ``text`` alone without a shuffle.

    See ``LanguageModel.guess`` for the output columns, tie-breaking and texts without letters. Null ids and
    duplicate rows are preserved. Empty input returns no rows, and other columns are ignored.
    """
    predictions_df = docs_df.select(
        "doc_id", model.guess(docs_df.sparkSession, col("text")).alias("guess")
    )
    return predictions_df.select(
        "doc_id", "guess.lang_pred", "guess.score", "guess.bits_per_byte"
    )


def filter_known_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = _PLAIN_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows in one of the model's languages, preserving all columns and filling null ``lang`` values.

    A text is rejected if it is null or contains no letters, if no language reaches ``min_score``, or if the best
    model needs more than ``max_bits_per_byte`` (by default, the uncompressed size). A model with no languages
    cannot score texts, so it only rejects those without letters.

    The score is only relative to the trained languages, so a text is also rejected if it exceeds the model's
    limits, unless its existing ``lang`` matches the prediction.
    """
    prediction = model.guess(docs_df.sparkSession, col("text"))
    predictions_df = docs_df.where(_has_letter(text_or_empty("text"))).select(
        row_struct(docs_df).alias("row"), prediction.alias("guess")
    )
    if model.trees:
        is_confident = col("guess.score") >= min_score
        is_known = ~col("guess.is_foreign") | col("row.lang").eqNullSafe(
            col("guess.lang_pred")
        )
        predictions_df = predictions_df.where(
            is_confident & is_known & (col("guess.bits_per_byte") <= max_bits_per_byte)
        )
    lang = coalesce("row.lang", nullif("guess.lang_pred", lit(UNDETERMINED)))
    return predictions_df.select(
        col("row").withField("lang", lang).alias("row")
    ).select("row.*")
