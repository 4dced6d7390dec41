"""Helpers for running streaming queries with the ``availableNow`` trigger and inspecting their state."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.functions.times import format_interval
from tickloom.market import ALLOWED_LATENESS
from tickloom.operators.joins import SaltingConfig
from tickloom.operators.ticks import TICK_KEY, is_on_time, priced
from tickloom.session import scoped_settings, filter_unset_configs
from tickloom.sources import files
from tickloom.sources.day_table import DayTable
from tickloom.sources.topics import Topic

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Required for correct results: joins wait for the slower feed, and each run ends with a no-data
# micro-batch that applies the final watermark.
_REQUIRED_CONFIGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_DEFAULT_CONFIGS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_STATE_STORE_PROVIDER,
    STATE_CHANGELOG_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Mounted file systems have atomic renames and already get Hadoop's checksum files. On them, Spark's
# default checkpoint file manager spawns a process for every rename.
_MOUNTED_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# Arrow batches have 10,000 rows by default, so a task deduplicates up to two million records at a time.
_BATCHES_AT_ONCE = 200

Batches = list[StreamingQueryProgress]


def with_watermark(ticks: DataFrame) -> DataFrame:
    """Add a watermark that trails the latest event time by the allowed lateness, so older state can be evicted."""
    return ticks.withWatermark("ts", format_interval(ALLOWED_LATENESS))


def stream_on_time_ticks(topic: Topic) -> DataFrame:
    """Return a watermarked stream of a topic's priced, on-time ticks."""
    return with_watermark(priced(topic.stream_ticks()).filter(is_on_time()))


def deduplicate_tick_versions(ticks: DataFrame, *value_cols: str) -> DataFrame:
    """Return a stream's on-time ticks, deduplicated by tick key and ``value_cols``.

    Streaming ``dropDuplicates`` sends all duplicates of a row to one task. Each Arrow batch is therefore
    deduplicated map-side first, so a vendor that keeps resending the same tick cannot skew the shuffle.
    """
    versions = ticks.filter(is_on_time()).select(*TICK_KEY, *value_cols)
    return with_watermark(
        versions.mapInArrow(_distinct_per_batch, versions.schema)
    ).dropDuplicates()


def stream_distinct_prices(topic: Topic) -> DataFrame:
    """Return a stream of a topic's on-time ticks, deduplicated by tick key and price."""
    return deduplicate_tick_versions(priced(topic.stream_ticks()), "price")


def deduplicate_ticks_per_batch(ticks: DataFrame) -> DataFrame:
    """Keep the latest record for each tick within a micro-batch, so duplicates do not fan out in a join.

    An aggregation would delay output until the watermark passes, and ``dropDuplicates`` would keep the first
    price. This approach is stateless: it deduplicates map-side, then again after repartitioning by tick key.
    Duplicates millions of rows apart in one task remain, and are removed downstream like those across runs.
    """
    locally_deduped = ticks.mapInArrow(_last_per_tick, ticks.schema)
    return locally_deduped.repartition(*TICK_KEY).mapInArrow(
        _last_per_tick, ticks.schema
    )


def run_append_stream(
    df: DataFrame, folder: str, table: DayTable, files_per_day: int = 16
) -> Batches:
    """Append a stream to a table that has no other writer. The file sink's metadata log ensures exactly-once writes.

    Each batch adds at most ``files_per_day`` files per day, regardless of the number of state partitions.
    """
    aligned_df = table.laid_out(df)
    repartitioned_df = aligned_df.repartition(
        "day", F.pmod(F.hash(*aligned_df.columns), F.lit(files_per_day))
    )
    writer = repartitioned_df.writeStream.format("parquet").partitionBy(
        *table.partition_columns
    )
    return _run_query(df.sparkSession, writer.option("path", table.path), folder)


def run_foreach_batch(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> Batches:
    """Call ``process_batch`` on each micro-batch. It must tolerate the last batch being retried after a restart."""
    return _run_query(
        df.sparkSession,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        folder,
    )


def validate_salting_unchanged(
    spark: SparkSession, folder: str, salting: SaltingConfig
) -> None:
    """Raise if the salting config differs from the stream's first run, since the join state is keyed by salt."""
    path = f"{folder}/salting"
    requested_config = f"{salting.ways} ways for {', '.join(sorted(salting.hot_keys))}"
    files.write_once(spark, path, requested_config)
    if (stored_config := files.read_text(spark, path)) != requested_config:
        raise ValueError(
            f"the stream in {folder} is salted {stored_config}, and cannot change to {requested_config}"
        )


def has_completed_batch(spark: SparkSession, folder: str) -> bool:
    """Return whether the stream in ``folder`` has committed at least one batch."""
    return bool(files.list_child_names(spark, f"{_checkpoint_path(folder)}/commits"))


def read_state(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read the state store values of the stopped stream in ``folder`` without modifying them."""
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(_checkpoint_path(folder))
        .select("value.*")
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _last_per_tick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_AT_ONCE)):
        latest_ids = chunk.group_by(TICK_KEY, use_threads=False).aggregate(
            [("tick_id", "max")]
        )["tick_id_max"]
        yield from chunk.filter(pc.is_in(chunk["tick_id"], latest_ids)).to_batches()


def _run_query(spark: SparkSession, writer: DataStreamWriter, folder: str) -> Batches:
    defaults = _DEFAULT_CONFIGS | (
        _MOUNTED_DEFAULTS if files.is_mounted(spark, folder) else {}
    )
    with scoped_settings(
        spark, filter_unset_configs(spark, defaults) | _REQUIRED_CONFIGS
    ):
        query = (
            writer.option("checkpointLocation", _checkpoint_path(folder))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"
