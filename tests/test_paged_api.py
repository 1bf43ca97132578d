"""Tests for scanning a paginated endpoint of unknown size. HTTP is faked, so no server or network is needed."""

from __future__ import annotations

import io
import json
import traceback
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PySparkException

from blotter.plans.extract import extract_snapshot
from blotter.plans.load import load_records, run_etl
from blotter.sources.paged_api import (
    Endpoint,
    FetchError,
    http_get,
    record_responses,
    scan_endpoint,
)
from blotter.sources.warehouse import Warehouse
from tests.builders import make_raw_records
from tests.compare import collect_sorted_rows

URL = "https://example.invalid/incidents.json"

# Dummy token used only in these tests.
TOKEN = "not-a-real-token"


def make_fake_transport(count, overrides=None):
    """Return a fake transport serving ``count`` records. ``overrides`` replaces full-page responses by offset."""

    def transport(url, params, timeout):
        offset = params["$offset"]
        limit = params["$limit"]
        default_response = 200, json.dumps(
            [
                {"incident_key": str(key)}
                for key in range(count)[offset : offset + limit]
            ]
        )
        return (
            (overrides or {}).get(offset, default_response)
            if limit > 1
            else default_response
        )

    return transport


@pytest.mark.parametrize("count", [0, 2, 6, 7])
def test_scan_reads_each_record_once_with_page_and_record_number(spark, count):
    records_df = scan_endpoint(
        spark, Endpoint(URL, page_limit=3, transport=make_fake_transport(count))
    )
    expected = [(*divmod(key, 3), str(key)) for key in range(count)]
    assert (
        collect_sorted_rows(records_df, "page_no", "record_no", "incident_key")
        == expected
    )


@pytest.mark.parametrize("count", [*range(14), 10**12])
def test_finds_last_page_with_logarithmic_request_count(count):
    requests = []

    def transport(*request):
        requests.append(request)
        return make_fake_transport(count)(*request)

    assert Endpoint(URL, page_limit=3, transport=transport).last_page_no() == count // 3
    assert len(requests) <= 2 * count.bit_length() + 1


@pytest.mark.parametrize(
    ("token", "secret"), [(None, {}), ("", {}), (TOKEN, {"$$app_token": TOKEN})]
)
def test_request_orders_by_date_and_includes_token_only_when_set(token, secret):
    requests = []
    Endpoint(
        URL, token, transport=lambda *request: requests.append(request) or (200, "[]")
    ).request(100, 50)
    pagination_params = {
        "$limit": 50,
        "$offset": 100,
        "$order": "occur_date ASC, incident_key ASC",
    }
    assert requests == [(URL, pagination_params | secret, 30)]


def test_timeout_raises_without_leaking_token():
    def transport(url, params, timeout):
        raise TimeoutError(f"{url}?{params}")

    endpoint = Endpoint(URL, TOKEN, transport=transport)
    with pytest.raises(FetchError, match="TimeoutError") as exc_info:
        endpoint.last_page_no()
    assert TOKEN not in repr(endpoint) + "".join(
        traceback.format_exception(exc_info.value)
    )


@pytest.mark.parametrize(
    ("answer", "message"),
    [
        ((503, ""), "HTTP status 503"),
        ((200, "[{"), "damaged"),
        ((200, "[]"), "source changed"),
    ],
)
def test_scan_raises_on_invalid_page_response(spark, answer, message):
    with pytest.raises(PySparkException, match=message):
        scan_endpoint(
            spark,
            Endpoint(URL, page_limit=3, transport=make_fake_transport(7, {3: answer})),
        ).collect()


def test_recorded_responses_can_be_extracted(spark, tmp_path):
    responses_df = record_responses(
        spark,
        Endpoint(URL, page_limit=3, transport=make_fake_transport(6)),
        str(tmp_path / "responses"),
    )
    extraction = extract_snapshot(responses_df, str(tmp_path / "raw"))
    assert (extraction.row_count, extraction.failed_fetch_count) == (6, 0)


def run_live_etl(spark, warehouse, work_dir, transport):
    endpoint = Endpoint(URL, page_limit=4, transport=transport)
    return run_etl(
        lambda: record_responses(spark, endpoint, f"{work_dir}/responses"),
        warehouse,
        str(work_dir),
        force=True,
    )


def test_live_etl_publishes_complete_extracts_and_rejects_truncated_ones(
    spark, tmp_path
):
    def make_capped_transport(count):
        return lambda url, params, timeout: make_fake_transport(count)(
            url, params | {"$limit": min(params["$limit"], 2)}, timeout
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_records(make_raw_records(spark, [{"incident_key": "old"}]), warehouse)
    for index, truncating_transport in enumerate(
        [
            make_fake_transport(10, {4: (200, '[{"incident_key":"4"}]')}),
            make_capped_transport(10),
            make_capped_transport(3),
        ]
    ):
        with pytest.raises(PySparkException, match="damaged or short"):
            run_live_etl(spark, warehouse, tmp_path / str(index), truncating_transport)
    assert collect_sorted_rows(warehouse.tables().incidents, "incident_key") == [
        ("Old",)
    ]
    assert (
        run_live_etl(
            spark, warehouse, tmp_path / "whole", make_fake_transport(10)
        ).incident_count
        == 10
    )


def test_http_get_encodes_params_and_returns_error_status(monkeypatch):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == (f"{URL}?%24order=occur_date+ASC", 30)
        raise urllib.error.HTTPError(url, 429, "Too Many Requests", None, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(URL, {"$order": "occur_date ASC"}, 30) == (429, "")
