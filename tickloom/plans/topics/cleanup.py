"""Broker cleanup policies (log compaction and retention), applied to stored records."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import shift_timestamp
from tickloom.market import ASSET, TOPIC_RETENTION
from tickloom.operators.ticks import SERIES_KEY, TICK_KEY, deduplicate_ticks, priced
from tickloom.sources.records import decode
from tickloom.sources.tables import union_feeds, read_records
from tickloom.workspace import materialize, new_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionResult:
    """The retained records, with a ``cutoff`` column, and the count of expired records."""

    retained: DataFrame
    expired: int


def get_latest_record_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per key with its ``superseded`` count. A tombstone (null value) deletes its key."""
    latest_record = F.max_by(
        F.struct("record_id", "msg_value", "received_at"), "record_id"
    )
    return (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(latest_record.alias("newest"), (F.count("*") - 1).alias("superseded"))
        .select("msg_key", "newest.*", "superseded")
        .filter(F.col("msg_value").isNotNull())
    )


def find_ticks_lost_to_compaction(records: DataFrame, feed: str) -> DataFrame:
    """Return the priced ticks whose last delivery :func:`get_latest_record_per_key` would remove.

    The ``cause`` is ``no_key``, ``deleted`` by a later tombstone, or ``replaced`` by a later record with a
    different tick or no tick. Asset keys omit the quote currency, so a coin's two quotes overwrite each other.
    """
    deliveries = priced(decode(records, feed, names=SERIES_KEY)).withColumnRenamed(
        "record_id", "tick_id"
    )
    ticks = deduplicate_ticks(
        deliveries.select(*TICK_KEY, "tick_id", "price", "msg_key")
    )
    latest_per_key = records.groupBy("msg_key").agg(
        F.max("record_id").alias("newest_id"),
        F.max_by(F.col("msg_value").isNull(), "record_id").alias("deletes"),
    )
    cause = (
        F.when(F.col("newest_id").isNull(), "no_key")
        .when(F.col("deletes"), "deleted")
        .otherwise("replaced")
    )
    return (
        ticks.join(latest_per_key, "msg_key", "left")
        .filter(~F.col("tick_id").eqNullSafe(F.col("newest_id")))
        .select(
            F.col("tick_id").alias("record_id"),
            *TICK_KEY,
            "price",
            cause.alias("cause"),
        )
    )


def apply_retention(
    records: DataFrame, path: str, retention: timedelta = TOPIC_RETENTION
) -> RetentionResult:
    """Write the records received within ``retention`` of the latest record to ``path``."""
    total_count, cutoff_micros = records.agg(
        F.count("*"), F.unix_micros(shift_timestamp(F.max("received_at"), -retention))
    ).first()
    cutoff = F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
    write_metrics = Observation()
    records.filter(F.col("received_at") >= cutoff).observe(
        write_metrics, F.count("*").alias("records")
    ).write.parquet(path)
    retained = records.sparkSession.read.schema(records.schema).parquet(path)
    return RetentionResult(
        retained.withColumn("cutoff", cutoff),
        total_count - write_metrics.get["records"],
    )


def compact_asset_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the asset topic with one record per key, dropping the vendor's cached duplicates.

    Returns each retained record's id, arrival time and size, and the number of records it superseded.
    """
    compacted = materialize(
        get_latest_record_per_key(read_records(spark, data_dir, ASSET)),
        "compacted-topic",
    )
    value_bytes = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    return compacted.select("record_id", "received_at", value_bytes, "superseded")


def compaction_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticks that compacting the asset topic would lose, excluding the duplicates it is meant to drop.

    One row per lost tick, with the id of its last record and the cause.
    """
    return find_ticks_lost_to_compaction(read_records(spark, data_dir, ASSET), ASSET)


def expire_old_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of each topic with only its last two days, and log how many records expired.

    Returns each retained record's id and arrival time, with its feed's cutoff. Payloads are not inspected.
    """

    def apply_feed_retention(feed: str) -> DataFrame:
        result = apply_retention(
            read_records(spark, data_dir, feed),
            new_unique_path(spark, f"retained-{feed}-topic"),
        )
        log.info("%d records of the %s feed expired", result.expired, feed)
        return result.retained.select("record_id", "received_at", "cutoff")

    return union_feeds(apply_feed_retention)
