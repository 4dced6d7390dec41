"""Intermediate storage in the cluster's shared folder, where results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder.

    Results are read lazily from these paths, so only :class:`ScratchTables` ever deletes them. Paths are
    grouped by application ID so they can be cleaned up externally after the application ends.
    """
    return f"{shared_folder(spark)}/tickloom/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def draft_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleted on success and kept for recovery on failure."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    yield path
    _delete_scratch_folder(spark, path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and return a DataFrame that reads from it.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins
    broadcast the table only if it is actually small.
    """
    return _write_and_read_back(
        rows, new_unique_path(rows.sparkSession, label), partition_by
    )


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    return ScratchTables().store_measuring(rows, label, metric)


class ScratchTables:
    """Tracks the intermediate tables of a multi-step job so they can be deleted once no longer needed.

    As a context manager, it deletes all stored tables on exit, except those passed to :meth:`keep`.
    """

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release_all_but()

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but track the table for cleanup."""
        path = new_unique_path(rows.sparkSession, label)
        table = _write_and_read_back(rows, path)
        self._made.append((table, path))
        return table

    def store_measuring(
        self, rows: DataFrame, label: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like :func:`materialize_with_metric`, but track the table for cleanup."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, metric.alias("value")), label),
            observation.get["value"],
        )

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup so the job's result can still read from it."""
        self._made = [
            (tracked_table, path)
            for tracked_table, path in self._made
            if tracked_table is not table
        ]
        return table

    def release_all_but(self, *retained_tables: DataFrame) -> None:
        """Delete all tracked tables except ``retained_tables``."""
        tracked_tables, self._made = self._made, []
        for table, path in tracked_tables:
            if any(table is retained for retained in retained_tables):
                self._made.append((table, path))
            else:
                _delete_scratch_folder(table.sparkSession, path)


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder whose UUID-suffixed path this module generated earlier in the same run."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
