"""URL filtering: explicit rules first, then a logistic regression on hashed character n-grams.

Classification uses only built-in Spark expressions and requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    get,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from blotter.functions.columns import complex_literal
from blotter.llm.expressions import text_or_empty
from blotter.llm.fitting import SparseBinaryMatrix, bounded_sample, fit_logistic

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression for the log-odds of blocking, with one weight per hash bucket and a bias."""

    weights: list[float]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = complex_literal(self.weights, "array<double>")
        buckets = _hash_features(host, path, len(self.weights))
        return 1 / (
            1
            + exp(
                -aggregate(
                    buckets, lit(self.bias), lambda acc, bucket: acc + weights[bucket]
                )
            )
        )


def train_url_model(
    labelled_df: DataFrame,
    slots: int = 2**15,
    penalty: float = 2.0,
    max_rows: int = 50_000,
) -> UrlModel:
    """Train on a sample of ``url`` and ``verdict`` rows, bounded by ``max_rows`` and excluding rows with nulls.

    With no training rows, the model predicts 0.5 for every URL.
    """
    sample_df = bounded_sample(labelled_df.select("url", "verdict"), max_rows)
    rows = sample_df.select(
        _hash_features(*_parse_host_and_path(), slots), col("verdict") == BLOCK
    ).collect()
    labels = np.array([is_blocked for _, is_blocked in rows], np.intp)
    weights, biases = fit_logistic(
        SparseBinaryMatrix([features for features, _ in rows], slots),
        labels,
        2,
        penalty,
    )
    return UrlModel(
        np.round(weights[:, 1] - weights[:, 0], 4).tolist(),
        round(float(biases[1] - biases[0]), 4),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, returning ``(page_id, host, path, rule, verdict, block_probability)``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lower-cased; the
    path continues to ``?``, ``#`` or the end. The longest matching rule applies, with ties broken by input order.
    If no rule matches, ``rule`` is null and the URL is blocked only if its probability strictly exceeds ``threshold``.

    A URL that is null or lacks ``://`` gets an empty host and path, which the model scores as usual.
    Null ids and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = col("host"), col("path")

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    longest_first = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rule_array = complex_literal(
        longest_first, "array<struct<verdict: string, host: string, path: string>>"
    )
    probability = model.block_probability(host, path).alias("block_probability")
    # Use a generator: Spark evaluates a projection over in-memory rows before constant-folding the model.
    match_and_score = inline(
        array(
            struct(
                get(F.filter(rule_array, matches_rule), 0).alias("fitting"), probability
            )
        )
    )
    scored_df = pages.select("page_id", *_parse_host_and_path()).select(
        "*", match_and_score
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        concat("fitting.host", "fitting.path").alias("rule"),
        coalesce("fitting.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _hash_features(host: Column, path: Column, slots: int) -> Column:
    """Return the distinct hash buckets of the host and path character n-grams. Separators collapse to one space."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        normalized = regexp_replace(
            concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{N}]+", " "
        )
        ngrams = concat(
            *(
                regexp_extract_all(normalized, lit(f"(?=(.{{{length}}}))"))
                for length in NGRAM_LENGTHS
            )
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(namespace), ngram), lit(slots))
        )

    return array_union(hash_ngrams("host", host), hash_ngrams("path", path))
