"""Detect bursts by grouping each precinct's incidents into gap-based sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lag,
    sequence,
    when,
)
from pyspark.sql.types import StructField, StructType

from blotter.functions.dates import epoch_minute, epoch_minute_to_timestamp
from blotter.operators.cleaning import clean_fields
from blotter.runtime import MaterializationScope
from blotter.schema import LONG
from blotter.sources.versions import Version
from blotter.streaming.jobs import TableJob

MAX_GAP_MINUTES = 120
MIN_INCIDENTS = 2

# Time slots per table partition (period), just under three months.
SLOTS_PER_PERIOD = 1024

_SLOT_KEY = ["precinct", "slot"]
_BURST_KEY = ["precinct", "burst_start"]
_SESSION_SCHEMA = StructType(
    [
        StructField(name, LONG)
        for name in (*_BURST_KEY, "burst_end", "incident_count", "period")
    ]
)


class PrecinctBursts(TableJob):
    """Maintain the start time, end time and distinct incident count of each burst.

    A session window would drop late events or re-emit all results, and would send a skewed precinct to one
    task. Instead, time is bucketed into slots the size of the maximum gap, so a slot never spans two sessions.
    Each batch recomputes only the sessions in or adjacent to its slots, and reads and rewrites only the period
    partitions they overlap. Late events can therefore extend or merge bursts of any age. The ``runs`` table
    stores each session in every period it overlaps.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        minute = epoch_minute(col("occur_date"), col("occur_time")).cast("bigint")
        events = (
            clean_fields(stream)
            .select("incident_key", "precinct", minute.alias("minute"))
            .dropna()
        )
        return events.withColumn("slot", _slot_index("minute")).withColumn(
            "period", _period_index(col("slot"))
        )

    def update(self, tables: Version, batch: DataFrame) -> Version:
        with MaterializationScope(self.spark) as scope:
            new_events = scope.store(batch.distinct())
            slots = new_events.select(*_SLOT_KEY).distinct()
            candidate_slots = slots.withColumn(
                "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
            )
            candidate_sessions = tables.only_partitions(
                "runs", _get_period_partitions(candidate_slots)
            ).read("runs", if_absent=_SESSION_SCHEMA)
            affected_sessions = _explode_slots(
                candidate_sessions.drop("period").distinct()
            ).join(candidate_slots, _SLOT_KEY, "left_semi")
            affected_sessions = scope.store(
                affected_sessions.select(*_BURST_KEY, "burst_end").distinct()
            )
            affected_slots = slots.unionByName(
                _explode_slots(affected_sessions).select(*_SLOT_KEY)
            )
            batch_partitions = _get_period_partitions(slots)
            affected_partitions = _get_period_partitions(affected_slots)

            existing_events = tables.only_partitions("events", batch_partitions).read(
                "events", if_absent=batch.schema
            )
            tables = tables.overwrite_partitions(
                "events",
                batch_partitions,
                existing_events.unionByName(new_events).distinct(),
                "period",
            )
            events = tables.only_partitions("events", affected_partitions).read(
                "events", if_absent=batch.schema
            )
            recomputed_sessions = _sessionize_events(
                events.join(affected_slots, _SLOT_KEY, "left_semi")
            )
            existing_sessions = tables.only_partitions(
                "runs", affected_partitions
            ).read("runs", if_absent=_SESSION_SCHEMA)
            sessions = recomputed_sessions.unionByName(
                existing_sessions.join(affected_sessions, _BURST_KEY, "left_anti")
            )
            return tables.overwrite_partitions(
                "runs", affected_partitions, sessions, "period"
            )

    def result(self) -> DataFrame:
        sessions = (
            self.latest()
            .read("runs")
            .where(col("period") == _period_index(_slot_index("burst_start")))
        )
        return sessions.where(col("incident_count") >= MIN_INCIDENTS).select(
            "precinct",
            epoch_minute_to_timestamp(col("burst_start")).alias("first_at"),
            epoch_minute_to_timestamp(col("burst_end")).alias("last_at"),
            "incident_count",
        )


def _slot_index(minute_col: str) -> Column:
    return floor(col(minute_col) / MAX_GAP_MINUTES)


def _period_index(slot: Column) -> Column:
    return floor(slot / SLOTS_PER_PERIOD)


def _get_period_partitions(slots: DataFrame) -> set[str]:
    """Collect the names of the partitions containing ``slots``. There are only about four per calendar year."""
    return {
        f"period={period}"
        for (period,) in slots.select(_period_index(col("slot"))).distinct().collect()
    }


def _explode_slots(runs: DataFrame) -> DataFrame:
    return runs.withColumn(
        "slot", explode(sequence(_slot_index("burst_start"), _slot_index("burst_end")))
    )


def _sessionize_events(events: DataFrame) -> DataFrame:
    """Group events into sessions. The window runs over non-empty slots, so its size is bounded by the time range."""
    slots = events.groupBy(*_SLOT_KEY).agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")
    )
    window = Window.partitionBy("precinct").orderBy("slot")
    gap = col("first_minute") - lag("last_minute").over(window)
    session_start = when(gap <= MAX_GAP_MINUTES, None).otherwise(col("first_minute"))
    session_slots = slots.withColumn("opening", session_start).select(
        *_SLOT_KEY, F.max("opening").over(window).alias("burst_start")
    )
    return (
        events.join(session_slots, _SLOT_KEY)
        .groupBy(*_BURST_KEY)
        .agg(
            F.max("minute").alias("burst_end"),
            count_distinct("incident_key").alias("incident_count"),
        )
        .withColumn(
            "period",
            explode(
                sequence(
                    _period_index(_slot_index("burst_start")),
                    _period_index(_slot_index("burst_end")),
                )
            ),
        )
    )
