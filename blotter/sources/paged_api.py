"""Read an offset-paginated JSON endpoint of unknown size, fetching pages in parallel Spark tasks."""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    localtimestamp,
    raise_error,
    size,
    when,
)

from blotter.schema import API_PAGES
from blotter.sources.json_pages import (
    HTTP_OK,
    KEY_COLUMN,
    SOURCE_COLUMNS,
    parse_responses,
    explode_records,
)

# Takes a URL, query parameters and a timeout in seconds; returns the HTTP status and the body.
Transport = Callable[[str, dict[str, object], float], tuple[int, str]]


class FetchError(RuntimeError):
    """Raised when a request fails or times out. The message never contains the access token."""


def http_get(
    url: str, parameters: dict[str, object], timeout: float
) -> tuple[int, str]:
    """Send a single HTTP GET and return the status and body. This is the default transport."""
    request_url = (
        url + ("&" if "?" in url else "?") + urllib.parse.urlencode(parameters)
    )
    try:
        with urllib.request.urlopen(request_url, timeout=timeout) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class Endpoint:
    """Connection and pagination settings for an API endpoint.

    ``order`` should have no ties, or records can be duplicated or skipped at page boundaries. ``connections`` is
    the maximum number of concurrent requests.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    order: str = "occur_date ASC, incident_key ASC"
    page_limit: int = 50_000
    timeout: float = 30.0
    connections: int = 32
    transport: Transport = field(default=http_get, repr=False)

    def request(self, offset: int, limit: int) -> str:
        """Request up to ``limit`` records starting at ``offset`` and return the response body."""
        query_params = {"$limit": limit, "$offset": offset, "$order": self.order}
        auth_params = {"$$app_token": self.token} if self.token else {}
        try:
            status, body = self.transport(
                self.url, query_params | auth_params, self.timeout
            )
            failure_reason = None if status == HTTP_OK else f"HTTP status {status}"
        except Exception as error:
            failure_reason = type(error).__name__
        # Raise outside the except block to avoid chaining the transport's error, which may include the full URL.
        if failure_reason:
            raise FetchError(f"{self.url} at offset {offset}: {failure_reason}")
        return body

    def _count(self, body: str) -> int:
        with suppress(ValueError):
            if isinstance(records := json.loads(body), list):
                return len(records)
        raise FetchError(
            f"{self.url} sent a damaged answer, or one that is not a JSON array"
        )

    def ends_with(self, offset: int, body: str) -> bool:
        """Return True if no records follow those in ``body``. Some may if the source caps responses below the limit."""
        return self._count(self.request(offset + self._count(body), 1)) == 0

    def last_page_no(self) -> int:
        """Find the first partial or empty page by exponential search, using O(log n) single-record requests."""

        def is_partial_page(page_no: int) -> bool:
            return (
                self._count(self.request((page_no + 1) * self.page_limit - 1, 1)) == 0
            )

        low, high = 0, 0
        while not is_partial_page(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_partial_page)


def fetch_pages(
    spark: SparkSession, endpoint: Endpoint, columns: dict[str, str], fetch_id: int = 0
) -> DataFrame:
    """Return one response per page, with the ``API_PAGES`` fields and its ``records`` parsed into ``columns``.

    To avoid silent data loss, the fetch fails on an HTTP error, a timeout, a truncated body, a page with fewer
    records than are available, or a page count that changes mid-fetch. Every action on the result calls the
    endpoint again, so materialize it before reuse.
    """
    last_page_no = endpoint.last_page_no()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_no in batch.column("id").to_pylist():
                offset = page_no * endpoint.page_limit
                body = endpoint.request(offset, endpoint.page_limit)
                is_last = page_no == last_page_no and endpoint.ends_with(offset, body)
                yield pa.record_batch(
                    {"response_id": [page_no], "body": [body], "is_last": [is_last]}
                )

    pages = spark.range(
        last_page_no + 1, numPartitions=min(last_page_no + 1, endpoint.connections)
    )
    responses = pages.mapInArrow(
        fetch_partition, "response_id bigint, body string, is_last boolean"
    ).withColumns(
        {
            "fetch_id": lit(fetch_id).cast("bigint"),
            "page_no": col("response_id").cast("int"),
            "page_limit": lit(endpoint.page_limit),
            "fetched_at": localtimestamp(),
            "http_status": lit(HTTP_OK),
        }
    )
    record_count = when(col("records").isNotNull(), size("records"))
    is_complete = when(
        col("page_no") < last_page_no, record_count == endpoint.page_limit
    ).otherwise(col("is_last") & (record_count < endpoint.page_limit))
    page_error = raise_error(
        format_string(
            "page %d is damaged or short, or the source changed meanwhile", "page_no"
        )
    )
    validated_cols = {
        name: when(is_complete, col(name)).otherwise(page_error)
        for name in ("body", "records")
    }
    return parse_responses(responses, columns).withColumns(validated_cols)


def record_responses(spark: SparkSession, endpoint: Endpoint, path: str) -> DataFrame:
    """Fetch every page once into a new Parquet table at ``path`` and return it. See ``fetch_pages`` for failure modes.

    Pages can be many megabytes, so each is written to its own file to keep readers from buffering a batch of them.
    """
    pages = fetch_pages(spark, endpoint, KEY_COLUMN).select(*API_PAGES.names)
    pages.write.option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.schema(API_PAGES).parquet(path)


def scan_endpoint(
    spark: SparkSession, endpoint: Endpoint, columns: dict[str, str] = SOURCE_COLUMNS
) -> DataFrame:
    """Read all records as strings, ordered by ``page_no`` and ``record_no``. See ``fetch_pages`` for failure modes."""
    return explode_records(fetch_pages(spark, endpoint, columns), ["page_no"])
