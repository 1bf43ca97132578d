"""Parquet warehouse that publishes the incident and location tables atomically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from blotter.operators.dedup import keep_last
from blotter.operators.joins import semi_join_batch
from blotter.operators.keys import require_valid_keys
from blotter.schema import INCIDENTS, LOCATIONS, YEAR_PARTITION, Tables
from blotter.sources.targets import Target
from blotter.sources.versions import Version

# Incidents are stored in three tables: the last full load, later appends from the feed, and upserts.
_LOADED = "incidents"
_APPENDED = "appended_incidents"
_MERGED = "merged_incidents"
_LOCATIONS = "locations"
_QUARANTINE = "quarantine"
_DATA_TABLES = (_LOADED, _APPENDED, _MERGED, _LOCATIONS)


class Warehouse(Target):
    """Incident and location tables under ``root``, supporting a single writer and concurrent readers.

    Each transaction writes locations, then incidents, and validates the written keys before committing.
    The ``on_written`` callback receives each table's name as soon as its files are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._on_written = on_written or (lambda table: None)

    def _latest(self) -> Version:
        return Version.latest(self.spark, self.root)

    def exists(self) -> bool:
        return _LOCATIONS in self._latest()

    def tables(self) -> Tables:
        """Return the published tables, or empty ones if none exist. Incidents from the feed include ``feed_seq``."""
        return _read_tables(self._latest())

    def quarantined(self) -> DataFrame:
        """Return the records quarantined by the last load, append or merge."""
        return self._latest().read_newest(_QUARANTINE)

    def adopt(self, tables: Tables) -> Warehouse:
        """Overwrite the warehouse tables with a copy of ``tables``, without validating or changing their keys."""
        self._write(self._latest().without(*_DATA_TABLES), tables, _LOADED).commit()
        return self

    def compact(self) -> list[str]:
        """Rewrite both tables, applying appends and upserts and dropping unreferenced locations.

        No files are deleted. The returned directories are safe to delete once readers of earlier versions finish.
        """
        incidents, locations = self.tables()
        referenced_locations = locations.join(
            incidents.select("location_id").distinct(), "location_id", "left_semi"
        )
        self.adopt(Tables(incidents, referenced_locations))
        return self._latest().unused_folders()

    def replace(self, tables: Tables, set_aside: DataFrame) -> None:
        self._publish(
            self._latest().without(*_DATA_TABLES, _QUARANTINE),
            tables,
            set_aside,
            _LOADED,
        )

    def append(self, tables: Tables, set_aside: DataFrame) -> None:
        """Append incidents with new keys, along with their locations."""
        self._publish(self._latest(), tables, set_aside, _APPENDED)

    def merge(self, tables: Tables, set_aside: DataFrame) -> None:
        """Upsert incidents by key. Only the new rows are written (merge-on-read)."""
        self._publish(self._latest(), tables, set_aside, _MERGED)

    def _write(self, version: Version, tables: Tables, incident_table: str) -> Version:
        version = version.append(_LOCATIONS, tables.locations)
        self._on_written("locations")
        with_year_df = tables.incidents.withColumn(YEAR_PARTITION, year("occur_date"))
        sorted_df = with_year_df.sortWithinPartitions(YEAR_PARTITION, "occur_date")
        version = version.append(incident_table, sorted_df, [YEAR_PARTITION])
        self._on_written("incidents")
        return version

    def _publish(
        self,
        base_version: Version,
        tables: Tables,
        set_aside: DataFrame,
        incident_table: str,
    ) -> None:
        staged = base_version.together(
            lambda version: version.append(_QUARANTINE, set_aside),
            lambda version: self._write(version, tables, incident_table),
        )
        require_valid_keys(
            _read_tables(staged)
            if incident_table == _LOADED
            else _get_affected_rows(staged, incident_table)
        )
        staged.commit()


def _read_tables(version: Version) -> Tables:
    incidents = version.read(_LOADED, if_absent=INCIDENTS)
    if _APPENDED in version:
        incidents = incidents.unionByName(
            version.read(_APPENDED), allowMissingColumns=True
        )
    if _MERGED in version:
        upserts = version.read(_MERGED)
        incidents = incidents.join(
            upserts.select("incident_key"), "incident_key", "left_anti"
        ).unionByName(
            keep_last(upserts, ["incident_key"], ["feed_seq"]), allowMissingColumns=True
        )
    return Tables(incidents, version.read(_LOCATIONS, if_absent=LOCATIONS))


def _get_affected_rows(version: Version, incident_table: str) -> Tables:
    """Return rows sharing a key with the latest write. Other rows cannot conflict, so they need not be shuffled."""
    full_tables = _read_tables(version)
    new_incidents = version.read_newest(incident_table)
    new_ids = new_incidents.select("location_id").union(
        version.read_newest(_LOCATIONS).select("location_id")
    )
    return Tables(
        semi_join_batch(full_tables.incidents, new_incidents, "incident_key"),
        semi_join_batch(full_tables.locations, new_ids, "location_id"),
    )
