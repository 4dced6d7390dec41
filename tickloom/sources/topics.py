"""Topics of keyed records, backed by Kafka or by a Parquet directory with the same columns."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources import files
from tickloom.sources.records import decode_ticks
from tickloom.sources.table import create_empty_df
from tickloom.sources.tables import RECORD_SCHEMA, read_parquet_stream


@dataclass(frozen=True)
class Topic(ABC):
    """The records of one feed, with columns ``record_id, msg_key, msg_value, received_at``."""

    spark: SparkSession
    feed: str
    field_prefix: str = field(default="", kw_only=True)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the records as a stream, starting from the earliest offset."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current records as a batch."""

    @abstractmethod
    def publish(self, records: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` of materialized records, in :func:`with_monotonic_id` order per key."""

    def stream_ticks(self) -> DataFrame:
        """Decode the stream into ticks, including malformed records."""
        return decode_ticks(self.stream(), self.feed, self.field_prefix)

    def read_ticks(self) -> DataFrame:
        """Decode the current records into ticks, including malformed records."""
        return decode_ticks(self.read(), self.feed, self.field_prefix)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files. Supports one publisher at a time."""

    path: str

    def stream(self) -> DataFrame:
        return read_parquet_stream(self.spark, self.path, RECORD_SCHEMA)

    def read(self) -> DataFrame:
        if not files.matches(self.spark, self.path):
            return create_empty_df(self.spark, RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def publish(self, records: DataFrame) -> None:
        records.select(
            (F.col("place") + self._reserve(_get_next_offset(records, "place"))).alias(
                "record_id"
            ),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            "received_at",
        ).write.mode("append").options(**files.isolated_write_options()).parquet(
            self.path
        )

    def _reserve(self, count: int) -> int:
        """Reserve ``count`` offsets and return the first. The topic is scanned only if it has no end-offset marker."""
        offsets_dir = f"{self.path}/_offsets"
        marker_count = files.count_numbered_files(self.spark, offsets_dir)
        if marker_count:
            start_offset = int(
                files.read_text(self.spark, f"{offsets_dir}/{marker_count - 1}")
            )
        else:
            start_offset = _get_next_offset(self.read(), "record_id")
        files.write_once(
            self.spark, f"{offsets_dir}/{marker_count}", str(start_offset + count)
        )
        return start_offset


def with_monotonic_id(records: DataFrame) -> DataFrame:
    """Add ``place``, a monotonically increasing but non-consecutive ID that follows the current row order."""
    return records.withColumn("place", F.monotonically_increasing_id())


def _get_next_offset(df: DataFrame, offset_column: str) -> int:
    return df.agg(F.max(offset_column) + 1).first()[0] or 0


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    name: str
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source. ``startingOffsets`` applies only without a checkpoint.

        Every core reads a range of offsets, even if the topic has a single partition.
        """
        cores = str(self.spark.sparkContext.defaultParallelism)
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": cores,
            **self._connection(),
        }

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, records: DataFrame) -> None:
        to_kafka(records, "place").write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}


MAX_KAFKA_PARTITIONS = 2**16


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema.

    ``record_id`` is unique in the topic and increases within a partition. Deliveries of the same tick share
    a key, and therefore a partition, so the highest ``record_id`` is still the latest delivery.
    """
    return messages.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "record_id"
        ),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def to_kafka(records: DataFrame, order_by: str) -> DataFrame:
    """Map records to Kafka sink columns. A single task sends all records for a key, sorted by ``order_by``."""
    ordered = records.repartition("msg_key").sortWithinPartitions(order_by)
    return ordered.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
