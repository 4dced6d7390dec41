"""Idempotent micro-batch sinks that are safe to retry after a failure at any point."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files
from tickloom.sources.day_table import DayTable, collect_distinct_days
from tickloom.sources.table import create_empty_df


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the context. Blocks lost to executor failure are recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class IdempotentAppendSink:
    """Appends micro-batches to a plain table that batch jobs can backfill and compact between runs.

    A start marker is written before each batch, so only retries need to check which rows were
    already written. Each call returns all days in the batch, even on a retry.
    """

    table: DayTable
    key: Sequence[str]
    folder: str

    def __call__(self, rows: DataFrame, batch_id: int) -> list[date]:
        spark = self.table.spark
        marker_path = f"{self.folder}/started/{batch_id}"
        if not files.exists(spark, marker_path):
            files.write_once(spark, marker_path)
            return self.table.append(rows)
        with cached(rows):
            self.table.append(self.table.missing(rows, self.key))
            return collect_distinct_days(rows)


@dataclass(frozen=True)
class UpsertSink:
    """Upserts each micro-batch into the affected day partitions, replacing existing rows with the same key."""

    table: DayTable
    key: Sequence[str]

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            self.table.upsert(rows, self.key)


@dataclass(frozen=True)
class CarryoverStore:
    """Stores state carried from one micro-batch to the next.

    Writes alternate between two directories, so an unfinished batch's input state is always available for a retry.
    """

    spark: SparkSession
    folder: str
    schema: str

    def into(self, batch_id: int) -> DataFrame:
        """Read the state written by the batch before ``batch_id``."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id - 1))

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Write the state for the batch after ``batch_id`` to read."""
        rows.write.mode("overwrite").parquet(self._path(batch_id))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/carried-{batch_id % 2}"
