"""Test SimHash fingerprints and the block-table search against pure Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest
import xxhash

from blotter import runtime
from blotter.llm import queries
from blotter.llm.simhash import (
    MAX_TERM_WEIGHT,
    find_verified_classes,
    find_hamming_neighbours,
    find_near_duplicate_classes,
    simhash,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.builders import (
    assert_native_plan,
    make_documents,
    prose,
    make_df_from_rows,
    find_connected_components,
    read_parquet_rows,
    add_conflicting_columns,
    generate_words,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text):
    bit_weights = [0] * 64
    for word in set((text or "").lower().split()):
        word_hash = xxhash.xxh64_intdigest(word.encode(), seed=42)
        for bit in range(64):
            bit_weights[bit] += min(len(word), MAX_TERM_WEIGHT) * (
                1 if word_hash >> bit & 1 else -1
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def are_near_duplicates(*texts):
    tokenized = [(text or "").lower().split() for text in texts]
    left, right = (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    )
    return all(tokenized) and 5 * len(left & right) >= 4 * len(left | right)


def generate_clustered_fingerprints():
    rng, fingerprints = random.Random(0), []
    for cluster_size, num_variable_bits in [(200, 12), (60, 64), (5, 64), (1, 64)]:
        centre, bits = rng.getrandbits(64), [
            63,
            *rng.sample(range(63), num_variable_bits - 1),
        ]
        fingerprints += [
            to_signed_int64(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            )
            for _ in range(cluster_size)
        ]
    return fingerprints


def test_simhash_matches_reference_on_edge_cases(spark):
    long_text = prose(20_000, 1)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "tied vote"),
        (5, "Ünï  CODE ünï"),
        (6, long_text),
    ]
    result = simhash(
        add_conflicting_columns(
            make_documents(spark, [*rows, rows[4]]),
            "term",
            "hash",
            "fingerprint",
            "key_0",
        )
    )
    assert collect_sorted_rows(result) == [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    assert_native_plan(result)


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"),
    [(3, 6, 1000), (3, 4, 20), (5, 7, 40), (0, 1, 10)],
)
def test_hamming_search_matches_brute_force(spark, radius, blocks, tile_size):
    fingerprints = generate_clustered_fingerprints()
    neighbours = {
        a: sorted({b for b in fingerprints if 0 < hamming_distance(a, b) <= radius})
        for a in fingerprints
    }
    result = find_hamming_neighbours(
        make_df_from_rows(spark, FINGERPRINT_SCHEMA, enumerate(fingerprints)),
        radius,
        blocks,
        tile_size,
    )
    assert dict(result.collect()) == {
        fingerprint: matches for fingerprint, matches in neighbours.items() if matches
    }
    assert_native_plan(result)


def test_near_duplicate_classes_match_connected_components(spark):
    fingerprints = dict(enumerate(generate_clustered_fingerprints()))
    edges = [
        (a, b)
        for a in fingerprints
        for b in range(a)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    fingerprints_df = make_df_from_rows(
        spark,
        FINGERPRINT_SCHEMA,
        [*fingerprints.items(), (None, fingerprints[0]), (999, None)],
    )
    actual = dict(
        collect_sorted_rows(
            find_near_duplicate_classes(
                add_conflicting_columns(fingerprints_df, "component", "class_id")
            ),
            "doc_id",
            "class_id",
        )
    )
    assert actual == find_connected_components(fingerprints, edges) | {
        None: 0,
        999: 999,
    }


@pytest.mark.parametrize("tile_size", [1000, 6])
def test_distant_candidates_match_iff_any_text_pair_is_similar(spark, tile_size):
    rng = random.Random(1)
    fingerprints = dict(enumerate(generate_clustered_fingerprints()))
    # Texts of 44 and 36 words have 40 and 32 shingles, so their Jaccard similarity is exactly the 0.8 threshold.
    choices = [
        " ".join(generate_words(count, seed))
        for seed in range(6)
        for count in (44, 36, 35)
    ]
    texts = {
        doc_id: rng.choice(
            [*choices, f" {choices[0].upper()}\n", "two words", "", None]
        )
        for doc_id in fingerprints
    }
    candidate_pairs = [
        (a, b)
        for a, b in permutations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 6
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        or are_near_duplicates(texts[a], texts[b])
    ]
    neighbours = defaultdict(set)
    classes = find_connected_components(fingerprints, edges)
    for a, b in edges:
        neighbours[fingerprints[a]] |= {fingerprints[b]} - {fingerprints[a]}
    fingerprints_df = make_df_from_rows(
        spark, FINGERPRINT_SCHEMA, [*fingerprints.items(), (999, None)]
    )
    docs = add_conflicting_columns(
        make_documents(spark, texts.items()), "fingerprint", "id", "mark"
    )
    actual = collect_sorted_rows(
        find_verified_classes(fingerprints_df, docs, tile_size=tile_size),
        "doc_id",
        "class_id",
        "n_neighbours",
    )
    assert actual == [
        *(
            (doc_id, classes[doc_id], len(neighbours[fingerprint]))
            for doc_id, fingerprint in fingerprints.items()
        ),
        (999, 999, 0),
    ]


def test_rejected_edge_does_not_make_verified_edge_redundant(spark):
    words = generate_words(44, 0)
    docs = make_documents(
        spark,
        [(None, " ".join(words)), (1, " ".join(words[:36])), (2, " ".join(words[8:]))],
    )
    fingerprints_df = make_df_from_rows(
        spark, FINGERPRINT_SCHEMA, [(None, 0b1111110), (1, 0b0001111), (2, 0)]
    )
    actual = collect_sorted_rows(
        find_verified_classes(fingerprints_df, docs),
        "doc_id",
        "class_id",
        "n_neighbours",
    )
    assert actual == [(None, 1, 2), (1, 1, 1), (2, 1, 1)]


def test_block_tables_are_not_broadcast_for_small_input(spark):
    fingerprints_df = runtime.materialize(
        make_df_from_rows(
            spark, FINGERPRINT_SCHEMA, enumerate(generate_clustered_fingerprints())
        )
    )
    assert "Broadcast" not in get_physical_plan(
        find_hamming_neighbours(fingerprints_df, 6, 8)
    )


def test_only_bounded_mark_table_is_broadcast_despite_small_size_estimates(
    spark, monkeypatch
):
    words = generate_words(44, 0)
    plans = []
    original_store = runtime._store
    docs = make_documents(
        spark, [(1, " ".join(words)), (2, " ".join(words[:36])), (3, prose(44, 1))]
    )
    fingerprints_df = runtime.materialize(
        make_df_from_rows(spark, FINGERPRINT_SCHEMA, [(1, 0), (2, 0b11111), (3, -1)])
    )

    def capture_plan_and_store(df, directory):
        plans.append(get_physical_plan(df, "simple"))
        return original_store(df, directory)

    monkeypatch.setattr(runtime, "_store", capture_plan_and_store)
    monkeypatch.setattr("blotter.operators.components._MOST_BROADCAST_EDGES", 0)
    classes = runtime.materialize(find_verified_classes(fingerprints_df, docs))
    assert collect_sorted_rows(classes, "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    (broadcast_join,) = re.findall(r"Broadcast\w+Join .*", "".join(plans))
    assert "[mark#" in broadcast_join


def test_near_duplicate_recall_is_at_least_90_percent(spark, tmp_path):
    pairs = [
        (prose(200, seed), f"{prose(197, seed)} {prose(3, -seed)}")
        for seed in range(1, 101)
    ]
    assert all(are_near_duplicates(*pair) for pair in pairs)
    make_documents(spark, enumerate(sum(pairs, ()))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    classes = dict(
        collect_sorted_rows(
            queries.fingerprint_classes(spark, str(tmp_path)), "doc_id", "class_id"
        )
    )
    assert all(class_id // 2 == doc_id // 2 for doc_id, class_id in classes.items())
    assert sum(class_id != doc_id for doc_id, class_id in classes.items()) >= 0.9 * len(
        pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_classes(simhash(make_documents(spark, []))).collect() == []
    )


def test_sample_corpus_classes_group_duplicates_without_false_positives(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    classes_by_text = defaultdict(set)
    for row in queries.fingerprint_classes(spark, sample_dir).collect():
        classes_by_text[texts[row.doc_id]].add(row.class_id)
        doc_terms, representative_terms = (
            set(texts[doc_id].lower().split()) for doc_id in (row.doc_id, row.class_id)
        )
        assert (
            len(doc_terms & representative_terms)
            > len(doc_terms | representative_terms) / 2
        )
    assert all(len(class_ids) == 1 for class_ids in classes_by_text.values())
    assert len(set.union(*classes_by_text.values())) < len(classes_by_text)
