"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a numbered commit file lists the directories (parts) of each table.
Readers use the latest commit, so they never see partial writes, and an interrupted job needs no recovery.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.runtime import run_concurrently
from blotter.sources.folders import Folder


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables under ``root`` at one commit, plus any uncommitted writes.

    ``batch_id`` identifies the last micro-batch applied to the tables.
    """

    spark: SparkSession
    root: str
    number: int = -1
    tables: dict[str, dict] = field(default_factory=dict)
    batch_id: int = -1

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Version:
        """Load the latest committed version, or an empty version numbered -1 if there are no commits."""
        commit_dir = Folder(spark, f"{root}/_commits")
        filename = commit_dir.last_name("[0-9]*.json")
        if filename is None:
            return cls(spark, root)
        return cls(
            spark,
            root,
            int(filename.removesuffix(".json")),
            **json.loads(commit_dir.read_text(filename)),
        )

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> list[str]:
        """Return the directory names of a table's parts, oldest first."""
        return self.tables[table]["parts"] if table in self else []

    def paths(self, table: str) -> list[str]:
        """Return the full paths of a table's parts."""
        return [f"{self.root}/{table}/{part}" for part in self.parts(table)]

    def read(self, table: str, if_absent: StructType | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with schema ``if_absent``, or raise if unset."""
        schema = (
            StructType.fromJson(self.tables[table]["schema"])
            if table in self
            else if_absent
        )
        if schema is None:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        if not self.parts(table):
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*self.paths(table)).drop("write_id")

    def read_newest(self, table: str, num_parts: int = 1) -> DataFrame:
        """Read the rows added to a table by its last ``num_parts`` writes."""
        return self._with_parts(table, self.parts(table)[-num_parts:]).read(table)

    def _with_parts(self, table: str, parts: list[str]) -> Version:
        if table not in self:
            return self
        return replace(
            self, tables=self.tables | {table: self.tables[table] | {"parts": parts}}
        )

    def only_partitions(self, table: str, partitions: Collection[str]) -> Version:
        """Return a version with ``table`` pruned to the given ``column=value`` partitions.

        The table must have been written by ``overwrite_partitions``.
        """
        return self._with_parts(
            table,
            [part for part in self.parts(table) if part.split("/")[1] in partitions],
        )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Append ``df`` to a table and return the uncommitted version."""
        part = f"write_id={self.number + 1}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{table}/{part}")
        entry = {"parts": [*self.parts(table), part], "schema": df.schema.jsonValue()}
        return replace(self, tables=self.tables | {table: entry})

    def without(self, *tables: str) -> Version:
        """Return a version that excludes the given tables."""
        return replace(
            self,
            tables={
                name: entry for name, entry in self.tables.items() if name not in tables
            },
        )

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Overwrite a table with ``df`` and return the uncommitted version."""
        return self.without(table).append(table, df, partition_by)

    def overwrite_partitions(
        self, table: str, partitions: Collection[str], df: DataFrame, column: str
    ) -> Version:
        """Overwrite the given ``column=value`` partitions with ``df``, leaving other partitions unchanged."""
        retained_parts = [
            part for part in self.parts(table) if part.split("/")[1] not in partitions
        ]
        staged = self.overwrite(table, df.hint("rebalance", column), [column])
        new_paths = Folder(self.spark, *staged.paths(table)).paths(f"{column}=*")
        return staged._with_parts(
            table,
            retained_parts + ["/".join(path.split("/")[-2:]) for path in new_paths],
        )

    def merge_newest(
        self, table: str, num_parts: int, partition_by: Sequence[str] = ()
    ) -> Version:
        """Compact the last ``num_parts`` parts of a table into one."""
        base_version = self._with_parts(table, self.parts(table)[:-num_parts])
        return base_version.append(
            table, self.read_newest(table, num_parts), partition_by
        )

    def together(self, *writes: Callable[[Version], Version]) -> Version:
        """Run writes to different tables concurrently and return the combined version."""
        tables = dict(self.tables)
        for staged in run_concurrently(
            self.spark, *[partial(write, self) for write in writes]
        ):
            tables |= {
                name: entry
                for name, entry in staged.tables.items()
                if entry != self.tables.get(name)
            }
        return replace(self, tables=tables)

    def unused_folders(self) -> list[str]:
        """List directories under ``root`` that were superseded, or orphaned by an interrupted job."""
        referenced_dirs = {
            f"{table}/{part.split('/')[0]}"
            for table in self.tables
            for part in self.parts(table)
        }
        all_paths = Folder(self.spark, self.root).paths("*/write_id=*")
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-2:]) not in referenced_dirs
        ]

    def commit(self, batch_id: int | None = None) -> None:
        """Commit this version as the latest. Fails if another job has committed since it was read."""
        manifest = {
            "tables": self.tables,
            "batch_id": self.batch_id if batch_id is None else batch_id,
        }
        Folder(self.spark, f"{self.root}/_commits").create_text(
            f"{self.number + 1:012d}.json", json.dumps(manifest)
        )
