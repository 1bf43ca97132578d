"""Tests for streaming jobs with duplicate, late and out-of-order data, compaction and crash recovery."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from blotter.queries import streams_sql
from blotter.sources.tables import read_warehouse_tables, read_table
from blotter.sources.versions import Version
from blotter.streaming import bursts
from blotter.streaming.bursts import PrecinctBursts
from blotter.streaming.clean_table import CleanTable
from blotter.streaming.daily_intake import DailyIntake
from blotter.streaming.landing import PageLanding
from blotter.streaming.live_counts import LiveCounts
from blotter.streaming.replay import read_inbox
from tests.builders import (
    day,
    make_feed,
    make_page,
    make_responses,
    make_warehouse_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def deliver_and_process(job, df):
    """Append ``df`` to the job's inbox and run the job until all available input is processed."""
    inbox_path = f"{job.root}/inbox"
    df.coalesce(1).write.mode("append").parquet(inbox_path)
    query = job.start(read_inbox(job.spark, inbox_path, df.schema))
    query.awaitTermination()
    return query


@contextmanager
def crashing(after_commit):
    original_commit = Version.commit

    def failing_commit(version, batch_id):
        if after_commit:
            original_commit(version, batch_id)
        raise OSError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(Version, "commit", failing_commit)
        yield


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (CleanTable, streams_sql.STREAM_CLEAN_INCIDENTS),
        (LiveCounts, streams_sql.STREAM_DASHBOARD_COUNTS),
        (DailyIntake, streams_sql.STREAM_DAILY_INTAKE),
        (PrecinctBursts, streams_sql.STREAM_PRECINCT_BURSTS),
    ],
    ids=["clean", "counts", "intake", "bursts"],
)
def test_result_is_unaffected_by_out_of_order_data_duplicates_and_crashes(
    spark, awkward_dir, tmp_path, job_type, statement
):
    job = job_type(spark, str(tmp_path))
    feed_df = read_table(spark, awkward_dir, "incident_feed")
    job.parts_before_compaction = 2
    if job_type is LiveCounts:
        job.seed(read_warehouse_tables(spark, awkward_dir))
    bucket = pmod(F.hash("feed_seq"), 4)
    with crashing(after_commit=True):
        deliver_and_process(job, feed_df.where(bucket.isin(0, 1)))
    with crashing(after_commit=False):
        deliver_and_process(job, feed_df.where(bucket.isin(1, 2)))
    deliver_and_process(job, feed_df.where(bucket.isin(0, 3)))
    assert_same_rows(job.result().toArrow(), run_sql(statement, awkward_dir))


def measure_small_batch_cost(job, history_size):
    """Count table rows read and written, and state rows updated, by a five-record batch after ``history_size`` records."""

    def make_batch(record_ids):
        defaults = {
            "occur_time": "1:00:00",
            "precinct": "75",
            "boro": "QUEENS",
            "loc_of_occur_desc": "INSIDE",
        }
        dates = {
            record_id: day("2024-06-01")
            - timedelta(200 * (record_id >= 20) + record_id % 3)
            for record_id in record_ids
        }
        rows = [
            defaults
            | {"feed_seq": n + 9, "incident_key": str(n), "occur_date": str(dates[n])}
            for n in record_ids
        ]
        return make_feed(job.spark, rows)

    def count_parquet_rows(directories):
        return sum(
            pq.read_metadata(part_file).num_rows
            for directory in directories
            for part_file in Path(directory).rglob("*.parquet")
        )

    deliver_and_process(job, make_batch(range(history_size)))
    existing_dirs = set(Path(job.root).glob("*/write_id=*"))
    read_dirs = []
    original_paths = Version.paths
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Version,
            "paths",
            lambda *args: read_dirs.extend(original_paths(*args))
            or original_paths(*args),
        )
        state_operators = deliver_and_process(
            job, make_batch(range(-3, 2))
        ).lastProgress.stateOperators
    assert all(
        "rocksdbGetCount" in operator.customMetrics for operator in state_operators
    )
    written_dirs = set(Path(job.root).glob("*/write_id=*")) - existing_dirs
    return (
        count_parquet_rows(read_dirs),
        count_parquet_rows(written_dirs),
        [operator.numRowsUpdated for operator in state_operators],
    )


@pytest.mark.parametrize(
    "job_type", [CleanTable, LiveCounts, DailyIntake, PrecinctBursts]
)
def test_small_batch_cost_is_independent_of_history_size(spark, tmp_path, job_type):
    short_history_cost, long_history_cost = (
        measure_small_batch_cost(job_type(spark, f"{tmp_path}/{size}"), size)
        for size in (100, 1000)
    )
    assert short_history_cost == long_history_cost
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_burst_spanning_period_boundary_extends_in_both_directions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(bursts, "SLOTS_PER_PERIOD", 2)
    job = PrecinctBursts(spark, str(tmp_path))
    defaults = {"occur_date": "1969-12-31", "precinct": "75"}
    for hours in (range(4, 20, 2), [2], [20]):
        records = [
            defaults | {"incident_key": str(hour), "occur_time": f"{hour}:00:00"}
            for hour in hours
        ]
        deliver_and_process(job, make_feed(spark, records))
    assert collect_sorted_rows(job.result()) == [
        (75, datetime(1969, 12, 31, 2), datetime(1969, 12, 31, 20), 10)
    ]


def test_start_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = CleanTable(spark, str(tmp_path))
    feed_df = make_feed(spark, [{"incident_key": "1"}])
    job.apply(feed_df.withColumn("displaces", lit(False)), batch_id=0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        deliver_and_process(job, feed_df)


def test_deduplication_keeps_lowest_feed_seq_when_it_arrives_late(spark, tmp_path):
    job = CleanTable(spark, str(tmp_path))
    null_key_record = {"feed_seq": 7, "incident_key": "(null)"}
    deliver_and_process(
        job,
        make_feed(
            spark,
            [
                {"feed_seq": 5, "incident_key": "tmp-1", "boro": "second"},
                null_key_record,
            ],
        ),
    )
    assert collect_sorted_rows(job.result(), "incident_key", "boro") == [
        ("Tmp-1", "Second")
    ]
    deliver_and_process(
        job,
        make_feed(
            spark,
            [
                {"feed_seq": 2, "incident_key": "TMP-1 ", "boro": "first"},
                null_key_record,
            ],
        ),
    )
    assert collect_sorted_rows(job.result(), "incident_key", "boro") == [
        ("Tmp-1", "First")
    ]
    assert collect_sorted_rows(job.quarantined(), "feed_seq", "incident_key") == [
        (7, "(null)")
    ]


def test_correction_moves_incident_to_new_group_and_drops_empty_group(spark, tmp_path):
    seed_tables = make_warehouse_tables(
        spark,
        [
            {
                "occur_date": day("2020-01-01"),
                "boro": "Queens",
                "loc_of_occur_desc": "Inside",
            }
        ],
    )
    job = LiveCounts(spark, str(tmp_path)).seed(seed_tables)
    assert collect_sorted_rows(job.result()) == [(2020, "Queens", "Inside", 1)]
    correction = {
        "incident_key": "1",
        "occur_date": "1/1/2021",
        "boro": "BRONX",
        "loc_of_occur_desc": "INSIDE",
    }
    deliver_and_process(job, make_feed(spark, [correction]))
    assert collect_sorted_rows(job.seed(seed_tables).result()) == [
        (2021, "The Bronx", "Inside", 1)
    ]


def test_late_record_merges_two_bursts(spark, tmp_path):
    def make_batch(*times):
        defaults = {"occur_date": "2024-03-10", "precinct": "75"}
        return make_feed(
            spark,
            [
                defaults | {"incident_key": time, "occur_time": f"{time}:00"}
                for time in times
            ],
        )

    def make_timestamp(hour, minute=0):
        return datetime(2024, 3, 10, hour, minute)

    job = PrecinctBursts(spark, str(tmp_path))
    deliver_and_process(job, make_batch("0:30", "1:00", "5:00", "7:00", "9:01"))
    assert collect_sorted_rows(job.result()) == [
        (75, make_timestamp(0, 30), make_timestamp(1), 2),
        (75, make_timestamp(5), make_timestamp(7), 2),
    ]
    deliver_and_process(job, make_batch("3:00"))
    assert collect_sorted_rows(job.result()) == [
        (75, make_timestamp(0, 30), make_timestamp(7), 5)
    ]


def test_landing_is_exactly_once_across_restarts_and_quarantines_malformed_responses(
    spark, tmp_path
):
    # Intentionally truncated JSON.
    truncated_body = '[{"boro":"lost"},{"bo'
    job = PageLanding(spark, str(tmp_path))
    deliver_and_process(
        job,
        make_responses(
            spark,
            [make_page(0, [{"boro": "a"}, {"boro": ""}]), make_page(1, truncated_body)],
        ),
    )
    deliver_and_process(
        job,
        make_responses(
            spark, [make_page(1, [{}], response_id=2), make_page(2, [], response_id=3)]
        ),
    )
    assert collect_sorted_rows(job.result(), "response_id", "record_no", "boro") == [
        (0, 0, "a"),
        (0, 1, ""),
        (2, 0, None),
    ]
    assert collect_sorted_rows(job.quarantined(), "response_id", "body") == [
        (1, truncated_body)
    ]
