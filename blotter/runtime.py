"""Materialization and checkpointing that survive executor loss, plus job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _get_temp_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="blotter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates lineage and gives the planner the actual size, so a join broadcasts the result only
    when it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "step"))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class MaterializationScope:
    """Context manager that materializes intermediate results and deletes them on exit.

    Only directories created by this scope are deleted. DataFrames used after the ``with`` block must not
    read from them, so store the final result with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for materialized_df in list(self._folders):
            self.release(materialized_df)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the shared directory and track the result for cleanup."""
        folder = new_scratch_path(self._spark, "step")
        materialized_df = _store(rows, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``store``. It must not be read afterwards."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(
            self._folders.pop(materialized_df)
        )
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, keeping its partitioning and row order stable."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan with at least one file or full split per core is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session's SQL settings for the duration of the ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
