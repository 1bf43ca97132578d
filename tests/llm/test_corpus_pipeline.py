"""Test the four pipeline stages on synthetic documents, edge-case rows and empty input."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from blotter.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from blotter.llm.vocabulary import ID_TYPE
from blotter.runtime import materialize
from tests.compare import collect_sorted_rows
from tests.llm.builders import prose, make_df_from_rows, add_conflicting_columns

PASSAGE = prose(70, "passage")
TEXTS = {
    1: f"{prose(80, 1)}\n{PASSAGE}",
    2: f"{PASSAGE}\n{prose(80, 2)}",
    3: f"{prose(80, 1)}\n{PASSAGE}",
    4: prose(300, 4),
    5: prose(300, 4) + " with an addition",
    6: "12345 !!!",
    7: None,
    8: "",
    9: prose(20_000, 9),
}


def make_corpus(spark, texts):
    rows = [
        (doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    return make_df_from_rows(spark, SCHEMAS["documents"], rows)


def test_each_stage_handles_edge_case_rows(spark, definition):
    edge_case_rows = [
        (None, prose(20, "unnamed"), None, None, None),
        *[(10, prose(20, "twice"), "xx", "web", 0)] * 2,
    ]
    docs = make_corpus(spark, TEXTS).union(
        make_df_from_rows(spark, SCHEMAS["documents"], edge_case_rows)
    )
    expected_ids_by_stage = [
        [None, 1, 2, 3, 4, 5, 9, 10, 10],
        [None, 1, 2, 4, 5, 9, 10, 10],
        [None, 1, 2, 4, 9, 10],
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(
            stage(
                spark,
                add_conflicting_columns(docs, "row", "key", "removed_lines"),
                "unused",
            )
        )
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")] == expected
    assert all(
        row.n_chars == len(row.text) and row.lang == "xx" for row in docs.collect()
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, add_conflicting_columns(docs, "ids", "ids_crc32"), "unused"
    )
    assert {sequence.doc_id for sequence in packed_df.collect()} == set(
        expected_ids_by_stage[-1]
    )


def test_packed_sequences_decode_to_cleaned_corpus(spark, tmp_path, tokenizer):
    make_corpus(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_doc = {}
    for doc_id, _, id_bytes in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, ID_TYPE).tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {1: TEXTS[1], 2: prose(80, 2), 4: TEXTS[4], 9: TEXTS[9]}


def test_empty_corpus_returns_no_sequences(spark, tmp_path, definition):
    make_corpus(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
