"""Test URL parsing, rule precedence and the classifier's held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import queries
from blotter.llm.url_examples import generate_example_urls, create_labelled_urls
from blotter.llm.urls import Rule, classify_urls, train_url_model
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    assert_native_plan,
    make_df_from_rows,
    read_parquet_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(create_labelled_urls(spark))


def make_pages(spark, rows):
    return make_df_from_rows(spark, "page_id bigint, url string", rows)


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://garden.net": ("garden.net", "", None, "allow"),
        "http://garden.net:80/": ("garden.net:80", "/", None, "allow"),
        "http://garden.planet/": ("garden.planet", "/", None, "allow"),
        "https://casino-poker.org/fr/1": (
            "casino-poker.org",
            "/fr/1",
            "org/fr/",
            "allow",
        ),
        "https://casino-poker.org/fr": ("casino-poker.org", "/fr", None, "block"),
        "x://a.example.com/de/://b\nc#": (
            "a.example.com",
            "/de/://b\nc",
            "example.com/de/",
            "block",
        ),
        "://ÉCOLE.org?/fr/": ("École.org", "", None, "allow"),
    }
    result = classify_urls(
        make_pages(spark, enumerate(cases)), model, queries.URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(result)] == list(cases.values())
    assert_native_plan(result)


def test_classify_urls_handles_edge_cases(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "example.net/"),
        (2, "example.net/"),
        (3, "http://a.net/" + "long/" * 40_000),
    ]
    result = classify_urls(
        add_conflicting_columns(
            make_pages(spark, rows), "host", "path", "rule", "fitting"
        ),
        model,
        queries.URL_RULES,
    )
    expected = [(page_id, "", None, "allow") for page_id in (None, 1, 2, 2)] + [
        (3, "a.net", "net/", "block")
    ]
    assert collect_sorted_rows(result, "page_id", "host", "rule", "verdict") == expected
    assert classify_urls(make_pages(spark, []), model).collect() == []


def test_rule_ties_use_first_rule_and_model_ties_default_to_allow(spark):
    untrained_model = train_url_model(create_labelled_urls(spark).limit(0), slots=8)
    rules = [Rule("block", "a.org"), Rule("allow", "a.org")]
    result = classify_urls(
        make_pages(spark, [(1, "http://a.org/"), (2, "http://b.org/")]),
        untrained_model,
        rules,
    )
    assert collect_sorted_rows(result, "page_id", "verdict", "block_probability") == [
        (1, "block", 0.5),
        (2, "allow", 0.5),
    ]


def test_held_out_accuracy(spark, model):
    held_out = sorted(
        set(generate_example_urls(600, seed=1)) - set(generate_example_urls())
    )
    predictions = collect_sorted_rows(
        classify_urls(make_pages(spark, enumerate(url for url, _ in held_out)), model),
        "page_id",
        "verdict",
    )
    assert (
        np.mean([verdict == held_out[page_id][1] for page_id, verdict in predictions])
        > 0.95
    )


def test_all_sample_pages_are_classified_and_model_predicts_both_labels(
    spark, sample_dir
):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(read_parquet_rows(sample_dir, "pages"))
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
