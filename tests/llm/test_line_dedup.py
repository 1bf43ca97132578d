"""Test deduplication of content-defined line chunks: shift resistance, hash collisions and keep-first semantics."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from blotter.llm import line_dedup, queries
from blotter.llm.line_dedup import line_chunks, remove_repeated_chunks
from blotter.llm.tables import read_corpus
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.builders import make_documents, prose, add_conflicting_columns


def generate_lines(count, seed):
    return [prose(5, (seed, i)) for i in range(count)]


PASSAGE = generate_lines(40, "passage")


def get_deduplicated_texts(docs):
    return dict(collect_sorted_rows(remove_repeated_chunks(docs), "doc_id", "text"))


def find_minimal_long_runs(lines):
    """Yield the shortest line spans with more than 50 words, scanning forward and backward from each non-blank line."""
    word_counts = [len([word for word in line.split(" ") if word]) for line in lines]
    for first in filter(word_counts.__getitem__, range(len(lines))):
        for indices in (range(first, len(lines)), range(first, -1, -1)):
            running_totals = zip(indices, accumulate(word_counts[i] for i in indices))
            if (
                last := next((i for i, total in running_totals if total > 50), None)
            ) is not None:
                yield min(first, last), max(first, last) + 1


def deduplicate_sequentially(docs):
    """Compute the reference result by removing exact duplicate chunks and long runs in corpus order."""
    seen_chunks, seen_runs, result = set(), set(), {}
    for doc_id, text, chunks in (
        docs.select("doc_id", "text", line_chunks(col("text")))
        .orderBy("doc_id")
        .collect()
    ):
        lines, removed_indices = text.split("\n"), set()
        for seen, spans in (
            (seen_chunks, {chunk.span for chunk in chunks}),
            (seen_runs, {*find_minimal_long_runs(lines)}),
        ):
            for start, stop in sorted(spans):
                if tuple(lines[start:stop]) in seen:
                    removed_indices.update(range(start, stop))
                seen.add(tuple(lines[start:stop]))
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return result


def test_removes_only_duplicate_passage_at_any_offset(spark):
    unique_lines = {
        offset: (generate_lines(offset, offset), generate_lines(3, -offset - 1))
        for offset in range(12)
    }
    docs = make_documents(
        spark,
        [
            (offset, "\n".join(head + PASSAGE + tail))
            for offset, (head, tail) in unique_lines.items()
        ],
    )
    for offset, text in get_deduplicated_texts(docs).items():
        assert [line for line in text.split("\n") if line not in PASSAGE] == sum(
            unique_lines[offset], []
        )
        remaining_lines = [line for line in text.split("\n") if line in PASSAGE]
        assert remaining_lines == (PASSAGE if offset == 0 else [])


def test_removes_duplicate_passages_over_fifty_words_for_any_line_layout(spark):
    layouts = [
        (25, 26),
        (1, 50),
        (50, 1),
        (17, 17, 17),
        (2, 80, 3),
        (10, 0, 30, 0, 11),
        (1,) * 51,
    ]
    rows, expected = [], {}
    for layout in layouts:
        passage = [
            prose(word_count, (layout, i)) for i, word_count in enumerate(layout)
        ]
        for offset in range(6):
            head = generate_lines(offset, (layout, offset))
            tail = generate_lines(5 - offset, (offset, layout))
            expected[len(rows)] = "\n".join(head + tail if offset else passage + tail)
            rows.append((len(rows), "\n".join(head + passage + tail)))
    assert get_deduplicated_texts(make_documents(spark, rows)) == expected


def test_first_occurrence_keeps_line_shared_with_another_passage(spark):
    text_a, text_b = (
        f"{prose(30, (name, 1))}\nread more\n{prose(30, (name, 2))}" for name in "ab"
    )
    texts = get_deduplicated_texts(
        make_documents(spark, enumerate([text_a, text_a, text_b, text_b]))
    )
    assert texts == {0: text_a, 1: "", 2: text_b, 3: ""}


def test_repetitive_texts_match_sequential_reference(spark):
    rng = random.Random(4)
    line_pool = [prose(count, count) for count in (0, 1, 2, 9, 17, 25, 26, 49, 50, 51)]
    docs = make_documents(
        spark,
        [
            (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 14))))
            for n in range(200)
        ],
    )
    assert get_deduplicated_texts(docs) == deduplicate_sequentially(docs)


@pytest.mark.parametrize("window", [1, 2, 4])
def test_chunks_cover_each_line_once_and_span_multiple_lines(spark, window):
    docs = make_documents(
        spark,
        [
            (count, "\n".join(generate_lines(count, count)))
            for count in (2, 3, 4, 5, 300)
        ],
    )
    for count, spans in docs.select(
        "doc_id", line_chunks(col("text"), window)["span"]
    ).collect():
        assert [i for start, stop in spans for i in range(start, stop)] == list(
            range(count)
        )
        assert all(2 <= stop - start <= 12 for start, stop in spans)


@pytest.mark.parametrize("count", [9, 30])
def test_hash_collisions_do_not_remove_distinct_content(spark, monkeypatch, count):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda _: lit(7).cast("bigint"))
    text_a = "\n".join(generate_lines(count, 1))
    text_b = "\n".join(generate_lines(count, 2))
    assert get_deduplicated_texts(
        make_documents(spark, [(1, text_a), (2, text_b), (3, text_a)])
    ) == {1: text_a, 2: text_b, 3: ""}


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    short_line = prose(50, "short")
    paragraph = prose(51, "paragraph")
    texts = get_deduplicated_texts(
        make_documents(
            spark, [(n, f"a{n}\n{short_line}\nb{n}\n{paragraph}\nc{n}") for n in (1, 2)]
        )
    )
    assert texts == {
        1: f"a1\n{short_line}\nb1\n{paragraph}\nc1",
        2: f"a2\n{short_line}\nb2\nc2",
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\r\nd\n"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows),
        "document",
        "spans",
        "rows",
        "row",
        "hash",
        "removed_lines",
    )
    result = remove_repeated_chunks(docs)
    assert result.columns == docs.columns
    expected = [(None, "", [0, 1], "extra")] + [(*row, [], "extra") for row in rows[1:]]
    assert (
        collect_sorted_rows(result, "doc_id", "text", "removed_lines", "spans")
        == expected
    )
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_removes_duplicates_within_long_document(spark):
    remaining_lines = get_deduplicated_texts(
        make_documents(spark, [(1, "\n".join(PASSAGE * 1500))])
    )[1].split("\n")
    assert remaining_lines[:40] == PASSAGE and len(remaining_lines) < 60


def test_sample_corpus_matches_sequential_reference_and_shuffles_text_once(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.deduplicated_lines(spark, sample_dir)
    actual = {row.doc_id: row.text for row in result.collect()}
    assert actual == deduplicate_sequentially(
        read_corpus(spark, sample_dir, "documents")
    )
    assert any(
        "ReusedExchange" in line and "rows#" in line
        for line in get_physical_plan(result, "simple").splitlines()
    )
