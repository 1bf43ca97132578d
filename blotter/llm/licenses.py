"""Licence scanning with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence family,
``unknown`` (any other licence) or ``none``. Its probabilities are calibrated on held-out paragraphs.
A family is reported only if the paragraph meets both the probability and the template match thresholds.
Scanning uses only built-in Spark expressions, scores every paragraph and requires no shuffle.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from blotter.functions.columns import complex_literal
from blotter.llm.expressions import bind, text_or_empty, create_text_table
from blotter.llm.fitting import (
    SparseBinaryMatrix,
    bounded_sample,
    fit_logistic,
    log_softmax,
)

NO_LICENSE, UNKNOWN = "none", "unknown"

# Split only on line breaks after a full sentence or an empty line, so hard-wrapped notices stay in one paragraph.
_PARAGRAPH_END = r"\n(?<=[.!?\n]\r?\n)"
_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 4, 33)


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier with calibrated weights (n-grams by classes) and the template n-grams of each class."""

    classes: list[str]
    grams: list[str]
    weights: np.ndarray
    biases: np.ndarray
    templates: list[list[list[str]]]

    def probabilities(self, ngrams: Column) -> Column:
        """Return the class probabilities for the n-grams of one paragraph."""
        # Spark scans map literals linearly, so hash the n-grams into many small maps.
        buckets = [{} for _ in range(len(self.grams) + 1)]
        for index, ngram in enumerate(self.grams):
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
        lookup = complex_literal(buckets, "array<map<string,int>>")
        feature_ids = transform(
            ngrams,
            lambda ngram: lookup[crc32(ngram.cast("binary")) % len(buckets)][ngram],
        )
        weights_by_class = complex_literal(
            np.round(self.weights.T, 3).tolist(), "array<array<double>>"
        )
        biases = complex_literal(self.biases.tolist(), "array<double>")

        def compute_logits(features: Column) -> Column:
            def score_class(weights: Column, bias: Column) -> Column:
                return aggregate(
                    features, bias, lambda acc, feature: acc + weights[feature]
                )

            return zip_with(weights_by_class, biases, score_class)

        return bind(
            bind(array_distinct(array_compact(feature_ids)), compute_logits), _softmax
        )

    def template_match(self, ngrams: Column, label: Column) -> Column:
        """Return the highest fraction of a template's n-grams found in the paragraph, for class ``label``."""
        templates = complex_literal(self.templates, "array<array<array<string>>>")[
            label
        ]
        ratios = transform(
            templates,
            lambda template: size(array_intersect(ngrams, template)) / size(template),
        )
        return coalesce(array_max(ratios), lit(0.0))


def train_license_model(
    labelled_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    penalty: float = 0.3,
    max_rows: int = 20_000,
) -> LicenseModel:
    """Train on paragraphs with ``text`` and ``family`` columns, which should include ``none`` and ``unknown`` examples.

    ``max_rows`` limits the sample size, and rows with nulls are excluded. The features are the n-grams that occur in
    at least two sampled paragraphs. The weights are calibrated by temperature scaling on cross-validated predictions
    (Guo et al., ICML 2017). ``templates`` maps each family to the reference texts used to confirm a prediction.
    """
    sample_df = bounded_sample(labelled_df.select("text", "family"), max_rows)
    rows = sample_df.select(
        array_distinct(_extract_ngrams(col("text"))).alias("grams"), "family"
    ).collect()
    classes = [
        NO_LICENSE,
        *sorted(({row.family for row in rows} | {UNKNOWN}) - {NO_LICENSE}),
    ]
    vocab = sorted(
        ngram
        for ngram, count in Counter(
            ngram for row in rows for ngram in row.grams
        ).items()
        if count > 1
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocab)}
    features = [
        [ngram_to_index[ngram] for ngram in row.grams if ngram in ngram_to_index]
        for row in rows
    ]
    labels = np.array([classes.index(row.family) for row in rows], np.intp)

    def build_matrix(row_mask: np.ndarray) -> SparseBinaryMatrix:
        return SparseBinaryMatrix(
            [features[row] for row in np.flatnonzero(row_mask)], len(vocab)
        )

    folds = np.arange(len(rows)) % _FOLDS
    cv_logits = np.zeros((len(rows), len(classes)))
    for fold in range(_FOLDS):
        weights, biases = fit_logistic(
            build_matrix(folds != fold), labels[folds != fold], len(classes), penalty
        )
        cv_logits[folds == fold] = build_matrix(folds == fold).times(weights) + biases
    temperature = max(
        _TEMPERATURES,
        key=lambda t: log_softmax(cv_logits / t)[range(len(rows)), labels].sum(),
    )
    weights, biases = fit_logistic(
        SparseBinaryMatrix(features, len(vocab)), labels, len(classes), penalty
    )

    template_rows = [
        (family, text) for family in templates for text in templates[family]
    ]
    templates_df = create_text_table(
        labelled_df.sparkSession, ("family", "text"), template_rows
    )
    template_ngrams = templates_df.select(
        "family", array_distinct(_extract_ngrams(col("text")))
    ).collect()
    class_templates = [
        [ngrams for family, ngrams in template_ngrams if family == name and ngrams]
        for name in classes
    ]
    return LicenseModel(
        classes, vocab, weights / temperature, biases / temperature, class_templates
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_match: float = 0.8,
) -> DataFrame:
    """Detect licences and return ``(doc_id, license, families, findings)`` for each row of ``docs``.

    ``findings`` lists the paragraphs of ``text`` whose probability of stating a licence exceeds 0.5, each with its
    zero-based index, ``family``, ``probability``, ``template_match`` and text. The family is ``unknown`` unless the
    top prediction meets both ``min_probability`` and ``min_match``. ``families`` lists the distinct families found,
    sorted and comma-separated. ``license`` is the most probable confirmed family, with ties broken by paragraph order.
    If no family is confirmed, it is ``unknown`` when there are findings and ``none`` otherwise.

    Null or empty text has no findings. Null ids and duplicate rows are preserved, empty input returns
    no rows, and other columns are ignored.
    """

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def verify_prediction(ngrams: Column, probs: Column, label: Column) -> Column:
            def build_finding(match_score: Column) -> Column:
                is_confirmed = (probs[label] >= min_probability) & (
                    match_score >= min_match
                )
                return struct(
                    index.alias("paragraph"),
                    when(is_confirmed, lit(model.classes)[label])
                    .otherwise(UNKNOWN)
                    .alias("family"),
                    probs[label].alias("probability"),
                    match_score.alias("template_match"),
                    paragraph.alias("text"),
                )

            return bind(model.template_match(ngrams, label), build_finding)

        def classify(ngrams: Column) -> Column:
            def select_license(probs: Column) -> Column:
                license_probs = F.slice(probs, 2, len(model.classes) - 1)
                label = array_position(license_probs, array_max(license_probs)).cast(
                    "int"
                )
                is_notice = (size(ngrams) > 0) & (probs[0] < 0.5)
                return when(
                    is_notice,
                    bind(
                        label,
                        lambda top_label: verify_prediction(ngrams, probs, top_label),
                    ),
                )

            return bind(model.probabilities(ngrams), select_license)

        return bind(_extract_ngrams(paragraph), classify)

    def summarise_findings(findings: Column) -> Column:
        def sort_key(finding: Column) -> Column:
            sort_fields = (
                finding["family"] == UNKNOWN,
                -finding["probability"],
                finding["paragraph"],
            )
            return struct(*sort_fields, finding["family"].alias("family"))

        return struct(
            coalesce(
                array_min(transform(findings, sort_key))["family"], lit(NO_LICENSE)
            ).alias("license"),
            array_join(sort_array(array_distinct(findings["family"])), ",").alias(
                "families"
            ),
            findings.alias("findings"),
        )

    findings = array_compact(
        transform(split(text_or_empty("text"), _PARAGRAPH_END), scan_paragraph)
    )
    return docs.select("doc_id", inline(transform(array(findings), summarise_findings)))


def _extract_ngrams(text: Column) -> Column:
    """Extract lower-cased word unigrams and bigrams, normalising "licence" to "license"."""
    words = regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(r"[\p{L}\p{N}]+"), 0
    )

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        return concat(
            tokens,
            transform(next_tokens, lambda token, i: concat(tokens[i], lit(" "), token)),
        )

    return bind(words, append_bigrams)


def _softmax(scores: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: transform(exp_scores, lambda x: x / denominator)
        )

    return bind(
        bind(
            array_max(scores),
            lambda maximum: transform(scores, lambda x: exp(x - maximum)),
        ),
        normalise,
    )
