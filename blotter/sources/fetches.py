"""Determine from recorded responses which paginated fetches completed and which responses they used.

Each page uses its first valid response. A fetch reads pages 0, 1, 2, ... and completes at the first empty or
partial page; it fails if an earlier page is missing. Everything is computed with aggregations, so no task
ever holds all the pages of a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    map_keys,
    min_by,
    size,
    struct,
    transform,
    when,
)

from blotter.operators.cleaning import clean_key
from blotter.operators.joins import join_skewed_groups
from blotter.runtime import materialize
from blotter.sources.json_pages import KEY_COLUMN, parse_responses, explode_records


def _summarize_pages(parsed_df: DataFrame) -> DataFrame:
    """Return one row per requested page, without bodies. ``response_id`` is null if no response was valid."""
    records = col("records")
    keys = array_distinct(flatten(transform(records, lambda record: map_keys(record))))
    response_summary = struct(
        "response_id",
        size(records).alias("record_count"),
        (size(records) < greatest("page_limit", lit(1))).alias("is_last"),
        keys.alias("keys"),
    )
    summaries = parsed_df.withColumn(
        "answer", when(records.isNotNull(), response_summary)
    )
    pages = summaries.groupBy("fetch_id", "page_no").agg(
        F.min("answer").alias("answer"),
        count("*").alias("responses"),
        count_if(col("answer").isNull()).alias("bad_responses"),
    )
    return pages.select("fetch_id", "page_no", "answer.*", "responses", "bad_responses")


def _find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find the page where each fetch stops, and whether it is a final page or a missing one."""
    page_no = col("page_no").cast("bigint")
    # A fetch can only stop at page 0 or right after a requested page, so add those candidates to detect gaps.
    expected_pages = pages.select(
        "fetch_id", explode(array(lit(0), page_no + 1)).alias("page_no")
    )
    candidate_pages = (
        pages.select("fetch_id", "page_no", "is_last")
        .unionByName(expected_pages, allowMissingColumns=True)
        .groupBy("fetch_id", "page_no")
        .agg(F.max("is_last").alias("is_last"))
    )
    stop_page_no = when((page_no >= 0) & coalesce("is_last", lit(True)), page_no)
    return candidate_pages.groupBy("fetch_id").agg(
        F.min(stop_page_no).alias("stop_page_no"),
        min_by(col("is_last").isNotNull(), stop_page_no).alias("complete"),
        count("*").alias("span"),
    )


def trace_pages(responses: DataFrame) -> DataFrame:
    """Return each page with its fetch's outcome and an ``is_read`` flag for whether the fetch reached and read it."""
    return trace_parsed_pages(parse_responses(responses))


def trace_parsed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the ``trace_pages`` output for responses already parsed into maps."""
    pages = materialize(_summarize_pages(parsed_df))
    traced_pages = join_skewed_groups(
        pages, materialize(_find_stop_pages(pages)), ["fetch_id"], "span"
    )
    is_reached = col("page_no").between(0, col("stop_page_no"))
    return traced_pages.withColumn(
        "is_read", is_reached & col("response_id").isNotNull()
    )


def summarize_fetches(traced_pages: DataFrame) -> DataFrame:
    """Aggregate ``trace_pages`` output to one row per fetch with its outcome, read counts and resume page."""
    is_complete = bool_and("complete")
    return traced_pages.groupBy("fetch_id").agg(
        when(is_complete, "complete").otherwise("failed").alias("outcome"),
        count_if("is_read").alias("pages_read"),
        F.sum(when(col("is_read"), col("record_count")).otherwise(0)).alias(
            "records_read"
        ),
        when(~is_complete, F.min("stop_page_no")).cast("int").alias("resume_page_no"),
        F.sum("responses").alias("response_count"),
        F.sum("bad_responses").alias("bad_responses"),
    )


def find_shifted_keys(responses: DataFrame) -> DataFrame:
    """Find incident keys that suggest the source's row order changed between the requests of a fetch.

    A key is flagged as ``on_several_pages``, or as ``only_in_a_later_answer`` if it is in no page's first valid
    response, in which case it is never extracted. The page range covers all of the fetch's valid responses that
    contain the key.
    """
    valid_response_id = when(col("records").isNotNull(), col("response_id"))
    parsed_df = parse_responses(responses, KEY_COLUMN).withColumn(
        "response_id", valid_response_id
    )
    exploded_df = explode_records(
        parsed_df, ["fetch_id", "page_no", "response_id"], keep_empty=True
    )
    keys = materialize(clean_key(exploded_df.drop("record_no")))
    first_responses = keys.groupBy("fetch_id", "page_no").agg(
        F.min("response_id").alias("first_id")
    )
    extracted_page_no = when(col("response_id") == col("first_id"), col("page_no"))
    finding = when(count(extracted_page_no) == 0, "only_in_a_later_answer").when(
        F.min(extracted_page_no) < F.max(extracted_page_no), "on_several_pages"
    )
    return (
        keys.where(col("incident_key").isNotNull())
        .join(first_responses, ["fetch_id", "page_no"])
        .groupBy("fetch_id", "incident_key")
        .agg(
            finding.alias("finding"),
            F.min("page_no").alias("first_page_no"),
            F.max("page_no").alias("last_page_no"),
        )
        .where(col("finding").isNotNull())
    )
