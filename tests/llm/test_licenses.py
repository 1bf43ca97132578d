"""Test license family classification, the unknown class and template matching on held-out paragraphs."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest

from blotter.llm import queries
from blotter.llm.license_examples import (
    generate_example_paragraphs,
    create_labelled_paragraphs,
    templates,
)
from blotter.llm.licenses import scan_licenses, train_license_model
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    assert_native_plan,
    make_documents,
    prose,
    read_parquet_rows,
    add_conflicting_columns,
)

MIT_NOTICE = "Released under the MIT License."


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(create_labelled_paragraphs(spark), templates())


def test_classifies_unseen_phrasings(spark, model):
    cases = {
        "All our code is shared under the MIT licence, so use it as you like.": "mit",
        "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software and "
        "associated documentation files, to deal\n# in the Software without restriction.": "mit",
        "The tool comes under version 3 of the GNU General Public License.": "gpl",
        "This library is covered by the GNU Lesser General Public License.": "lgpl",
        "Photos on this page: CC BY-SA 3.0": "cc-by-sa",
        "Content is offered under CC BY-NC-SA 2.5 terms.": "cc-by-nc",
        "Figures are published under CC BY 4.0.": "cc-by",
        "© 2021 Northwind Press. ALL RIGHTS RESERVED.": "proprietary",
        "Licensed under the Frobnitz Community License.": "unknown",
        "Released under the Sleepycat License.": "unknown",
        "My neighbour finally got a license to sell flowers.": "none",
        "Wir fahren mit dem Rad.": "none",
    }
    result = scan_licenses(make_documents(spark, enumerate(cases)), model)
    assert [
        family for _, family in collect_sorted_rows(result, "doc_id", "license")
    ] == list(cases.values())
    assert_native_plan(result)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    held_out = sorted(
        set(generate_example_paragraphs(seed=1)) - set(generate_example_paragraphs())
    )
    predictions = scan_licenses(
        make_documents(spark, enumerate(text for text, _ in held_out)), model
    ).collect()
    is_correct = {
        row.doc_id: row.license == held_out[row.doc_id][1] for row in predictions
    }
    assert np.mean(list(is_correct.values())) > 0.95
    flagged = [
        (row.findings[0].probability, is_correct[row.doc_id])
        for row in predictions
        if row.findings
    ]
    mean_confidence, accuracy = np.mean(flagged, axis=0)
    assert mean_confidence == pytest.approx(accuracy, abs=0.05)


def test_family_without_matching_template_is_unknown(spark, model):
    mismatched_model = replace(
        model, templates=[[["something else"]] for _ in model.classes]
    )
    assert collect_sorted_rows(
        scan_licenses(make_documents(spark, [(1, MIT_NOTICE)]), mismatched_model),
        "license",
    ) == [("unknown",)]


def test_handles_edge_case_rows_and_notices_at_any_position(spark, model):
    multi_license_text = f"{prose(30, 1)}.\n{MIT_NOTICE}\r\n\r\n{prose(60_000, 2)}.\nAll rights reserved.\n{MIT_NOTICE}"
    rows = [(None, MIT_NOTICE), (1, None), (2, ""), (2, ""), (3, multi_license_text)]
    docs = add_conflicting_columns(make_documents(spark, rows), "license", "findings")
    result = scan_licenses(docs, model).orderBy("doc_id").collect()
    assert [row.families for row in result] == ["mit", "", "", "", "mit,proprietary"]
    assert [row.license for row in result[:4]] == ["mit", "none", "none", "none"]
    expected = [(1, "mit"), (4, "proprietary"), (5, "mit")]
    assert [
        (finding.paragraph, finding.family) for finding in result[4].findings
    ] == expected
    assert scan_licenses(make_documents(spark, []), model).collect() == []


def test_untrained_model_detects_no_licenses(spark):
    untrained_model = train_license_model(
        create_labelled_paragraphs(spark).limit(0), {}
    )
    assert collect_sorted_rows(
        scan_licenses(make_documents(spark, [(1, MIT_NOTICE)]), untrained_model),
        "license",
    ) == [("none",)]


def test_flags_only_sample_documents_with_license_notices(spark, sample_dir):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "General Public",
        "mit": "MIT L",
    }
    keywords["proprietary"] = "rights res"
    actual = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, sample_dir), "doc_id", "families"
        )
    )
    rows = read_parquet_rows(sample_dir, "documents")
    is_correct = [
        actual[row["doc_id"]]
        == ",".join(family for family in keywords if keywords[family] in row["text"])
        for row in rows
    ]
    assert np.mean(is_correct) > 0.995
    assert not any(
        actual[row["doc_id"]]
        for row in rows
        if not re.search("licen|rights|under", row["text"].lower())
    )
