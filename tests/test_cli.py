"""Test the CLI by running each pipeline end to end."""

from __future__ import annotations

import json

import pytest

from blotter.cli import main
from tests.builders import BASE_TIMESTAMP, make_page, make_valid_records, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns the parsed JSON report."""
    pages = [
        make_page(
            0,
            make_valid_records(120) + make_valid_records(5, boro="copy"),
            page_limit=500,
            response_id=1,
        )
    ]
    updates = enumerate(make_valid_records(130, boro="bronx"))
    feed_records = [
        record | {"feed_seq": seq, "published_at": BASE_TIMESTAMP}
        for seq, record in updates
    ]
    write_tables(tmp_path, {"api_pages": pages, "incident_feed": feed_records[100:]})

    def run_command(line):
        main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_file_based_extract_and_clean_pipeline(run):
    assert run("extract @api_pages.parquet @raw")["row_count"] == 125
    row_counts = {"raw_rows": 125, "clean_rows": 120, "duplicates_removed": 5}
    date_range = {"first_date": "2020-06-15", "last_date": "2022-06-15"}
    assert run("clean @raw @clean --strict") == row_counts | date_range
    assert run("transform @raw @clean") == row_counts | date_range | {
        "rejected_files": 0
    }


def test_runs_catalog_query_by_name(run):
    assert run("query audit_fetches @ @result") == {"rows": 1}
    with pytest.raises(SystemExit):
        run("query no_such_query @ @result")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("clean @raw @raw/", "also an input"),
        ("merge @incident_feed.parquet @mistyped", "nothing has been loaded"),
        ("stream clean @inbox @live --seed @warehouse", "counts job only"),
    ],
)
def test_invalid_command_exits_before_writing(run, tmp_path, line, message):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SystemExit, match=message):
        run(line)
    assert sorted(tmp_path.rglob("*")) == paths_before
