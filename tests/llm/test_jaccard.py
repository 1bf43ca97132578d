"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.llm import queries
from blotter.llm.jaccard import drop_near_duplicates, link_near_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    make_documents,
    prose,
    find_connected_components,
    read_parquet_rows,
    add_conflicting_columns,
    generate_words,
)


def cluster_brute_force(rows, shingle_size=5, threshold_percent=80):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size, 0) + 1)
            }
            if words
            else set()
        )

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}

    def is_near_duplicate(a, b):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= threshold_percent * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            min_size + max_size - overlap
        )

    edges = [pair for pair in combinations(shingle_sets, 2) if is_near_duplicate(*pair)]
    component_ids = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def families(seed):
    """Generate near-duplicate clusters around the similarity threshold. A third of the documents share boilerplate."""
    rng, texts, boilerplate = random.Random(seed), [], generate_words(45, "boilerplate")
    for cluster_id, cluster_size in enumerate([150, 40, 9, 3, 2, 1, 1]):
        variants = [generate_words(rng.randint(60, 160), (seed, cluster_id))]
        for _ in range(cluster_size - 1):
            variant = list(rng.choice(variants[:12]))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randrange(3)] = rng.choices(
                    "uvw", k=rng.randrange(2)
                )
            variants.append(variant)
        texts += variants
    texts += [boilerplate + generate_words(rng.randrange(25), i) for i in range(100)]
    rng.shuffle(texts)
    return [(7 * i - 50, " ".join(text)) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "block"),
    [(5, 80, 1500), (5, 80, 25), (2, 93, 60), (1, 100, 60)],
)
def test_edges_and_components_match_brute_force(
    spark, configure, width, percent, block
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "6000"})
    rows = families(block + width)
    result = link_near_duplicates(
        make_documents(spark, rows).repartition(5), width, percent, block
    )
    assert collect_sorted_rows(result) == cluster_brute_force(rows, width, percent)


def test_threshold_boundaries_transitive_matches_and_tokenization(spark):
    base = generate_words(14, 1)
    chain = generate_words(400, 2)
    texts = [
        " ".join(base),
        " ".join(base[:12]),
        " ".join(generate_words(14, 3)),
        " ".join(generate_words(14, 3)[:11]),
    ]
    texts += [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x x x x x x x",
        "x x x x x",
        None,
        "",
        " \n",
        "",
    ]
    texts += [" ".join(chain[i : i + 104]) for i in range(0, 290, 10)]
    texts += [prose(60_000, 4), prose(60_000, 4) + " and more"]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(link_near_duplicates(make_documents(spark, rows)))
    assert actual == cluster_brute_force(rows)
    assert actual[:4] == [(0, 10, 0, 1), (1, 8, 0, 1), (2, 10, 2, 0), (3, 7, 3, 0)]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "alone"),
        (None, "shared text"),
        (4, "Shared text"),
        (5, "again"),
        (5, "again"),
        (5, None),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "key", "row", "size", "repeat", "component_id"
    )
    expected = [
        (None, 1, None, 0),
        (None, 1, 4, 1),
        (4, 1, 4, 1),
        (5, 0, 5, 0),
        (5, 1, 5, 1),
        (5, 1, 5, 1),
    ]
    assert collect_sorted_rows(link_near_duplicates(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (4, "Shared text"),
        (5, None),
        (5, "again"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == cluster_brute_force(rows)
