"""Test PPM code lengths against a reference implementation, and language identification on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import ppm, queries
from blotter.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    make_documents,
    make_df_from_rows,
    read_parquet_rows,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ka ta ra ma na".split(), "zz": "ös ül ich keit ung".split()}


def generate_text(lang, word_count, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


TRAINING_ROWS = [
    (seed, generate_text(lang, 60, seed), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "unlabelled", None),
        TRAINING_ROWS[0],
    ]
    return train_language_model(
        add_conflicting_columns(
            make_df_from_rows(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_case_rows),
            "size",
            "draw",
        ),
        order=3,
    )


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\xff" * order + training_text.encode()
        for i in range(order, len(data)):
            for depth in range(order + 1):
                counts_by_context[data[i - depth : i]][data[i]] += 1
    data, bits = b"\xff" * order + text.encode(), 0
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in counts_by_context[data[i - depth : i]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[i], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[i] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        generate_text("aa", 40, 99),
        generate_text("zz", 40, 99),
        "",
        "k",
        "kata 中文 q\x00ös",
    ]
    assert sorted(model.trees) == ["aa", "zz"]
    for lang, tree in model.trees.items():
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        expected = [compute_reference_bits(training_texts, text, 3) for text in texts]
        assert ppm.code_lengths([tree], pa.array(texts))[:, 0] == pytest.approx(
            expected
        )


def test_windows_cover_every_byte_once():
    texts = ["abc", "", "d" * 50, None, "éé"]
    byte_counts = np.zeros(5)
    for ngrams, rows, starts in ppm.iter_ngram_windows(pa.array(texts), 2, width=6):
        byte_counts[rows] += np.add.reduceat(ppm.is_text(ngrams).astype(int), starts)
    assert byte_counts.tolist() == [3, 0, 50, 0, 4]


def test_handles_edge_case_rows_and_scores_long_text_in_full(spark, model):
    mixed_text = generate_text("aa", 100_000, 1) + generate_text("zz", 300_000, 2)
    rows = [
        (None, "kata mana"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "ösung"),
        (4, "ösung"),
        (5, mixed_text),
    ]
    actual = collect_sorted_rows(
        identify_languages(
            add_conflicting_columns(
                make_documents(spark, rows), "guess", "score", "lang"
            ),
            model,
        )
    )
    assert [row[1] for row in actual] == ["aa", "und", "und", "und", "zz", "zz", "zz"]
    assert [row[2] for row in actual] == pytest.approx([1, 0, 0, 0, 1, 1, 1], abs=1e-3)
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_df_from_rows(
            spark, LABELLED_SCHEMA, [(1, "same text", "b"), (2, "same text", "a")]
        )
    )
    assert collect_sorted_rows(
        identify_languages(make_documents(spark, [(1, "same")]), tied_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_df_from_rows(
        spark, LABELLED_SCHEMA, [(1, "words", None), (2, "42", None)]
    )
    untrained_model = train_language_model(docs)
    assert collect_sorted_rows(identify_languages(docs, untrained_model)) == [
        (1, "und", 0, None),
        (2, "und", 0, None),
    ]
    assert collect_sorted_rows(filter_known_languages(docs, untrained_model)) == [
        (1, "words", None)
    ]


def test_filter_drops_texts_matching_no_known_language(spark, model):
    rows = [
        (1, generate_text("aa", 30, 77), None),
        (2, "совсем другой язык", "aa"),
        (3, None, "aa"),
        (4, "ösung ich", "old"),
    ]
    filtered_df = filter_known_languages(
        add_conflicting_columns(
            make_df_from_rows(spark, LABELLED_SCHEMA, rows), "row", "guess"
        ),
        model,
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "lang", "guess") == [
        (1, "aa", "extra"),
        (4, "old", "extra"),
    ]


def test_drops_unknown_language_in_same_script_without_flagging_noisy_texts(
    spark, model
):
    rng = random.Random(0)
    unknown_lang_text = " ".join(
        "".join(rng.choices("ka ta ra ma na an ar".split(), k=2)) for _ in range(60)
    )
    # The key and the uppercase text are synthetic test data.
    noisy_texts = [
        generate_text("aa", 5, 50) + ' = "3f9a0c77e1b24d58"',
        generate_text("zz", 30, 51).upper().replace(" ", "!! "),
    ]
    texts = [
        unknown_lang_text,
        *noisy_texts,
        f"{generate_text('aa', 30, 52)}\n{generate_text('zz', 30, 53)}",
        generate_text("aa", 60, 54),
        "ich",
    ]
    docs = make_df_from_rows(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
    )
    _, _, score, bits_per_byte = collect_sorted_rows(identify_languages(docs, model))[0]
    assert score > 0.99 and bits_per_byte < 8
    assert (0,) not in collect_sorted_rows(
        filter_known_languages(docs, model), "doc_id"
    )
    flags_df = docs.select(
        "doc_id", model.guess(spark, docs.text)["is_foreign"].alias("is_foreign")
    )
    assert [
        doc_id for doc_id, is_foreign in collect_sorted_rows(flags_df) if is_foreign
    ] == [0]


def test_filter_drops_sample_language_excluded_from_training(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents")
    spanish_ids = {row["doc_id"] for row in rows if row["lang"] == "es"}
    control_ids = {row["doc_id"] for row in rows[::2]} - spanish_ids
    held_out_ids = spanish_ids | control_ids
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            None if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in rows
    ]
    docs = make_df_from_rows(spark, LABELLED_SCHEMA, masked_rows)
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            filter_known_languages(docs, train_language_model(docs)), "doc_id"
        )
    }
    assert len(retained_ids & spanish_ids) < 0.05 * len(spanish_ids)
    assert len(retained_ids & control_ids) > 0.99 * len(control_ids)


def test_training_sample_size_is_bounded(spark):
    small_model = train_language_model(
        make_df_from_rows(spark, LABELLED_SCHEMA, TRAINING_ROWS),
        bytes_per_language=2000,
    )
    max_text_bytes = max(len(text.encode()) for _, text, _ in TRAINING_ROWS)
    assert all(
        2000 <= tree[0]["totals"][0] < 2000 + max_text_bytes
        for tree in small_model.trees.values()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.96
    )
