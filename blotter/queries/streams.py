"""Streaming jobs backfilled from the recorded tables, with a stop and restart during each replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.runtime import new_scratch_path, repartition_small_scan
from blotter.sources.tables import read_warehouse_tables, read_table
from blotter.streaming.bursts import PrecinctBursts
from blotter.streaming.clean_table import CleanTable
from blotter.streaming.daily_intake import DailyIntake
from blotter.streaming.jobs import StreamJob
from blotter.streaming.landing import PageLanding
from blotter.streaming.live_counts import LiveCounts
from blotter.streaming.replay import replay


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job,
        repartition_small_scan(read_table(job.spark, data_dir, "incident_feed")),
        "published_at",
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from incoming JSON responses exactly once, quarantining failed responses."""
    job = PageLanding(spark, new_scratch_path(spark, "landing"))
    return replay(job, read_table(spark, data_dir, "api_pages"), "fetched_at")


def stream_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the streaming feed, keeping the first published record for each incident."""
    return _replay_feed(CleanTable(spark, new_scratch_path(spark, "clean")), data_dir)


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts by year, borough and location type as the feed inserts and updates incidents."""
    job = LiveCounts(spark, new_scratch_path(spark, "counts")).seed(
        read_warehouse_tables(spark, data_dir)
    )
    return _replay_feed(job, data_dir)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts and reporting lag by publication day and borough."""
    return _replay_feed(DailyIntake(spark, new_scratch_path(spark, "intake")), data_dir)


def stream_precinct_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incident bursts per precinct as reports arrive, with a maximum gap of two hours between incidents."""
    return _replay_feed(
        PrecinctBursts(spark, new_scratch_path(spark, "bursts")), data_dir
    )
