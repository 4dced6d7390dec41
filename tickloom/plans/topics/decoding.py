"""Decode topic records and quarantine those that violate the declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import is_non_empty
from tickloom.functions.payloads import field_types, decode_utf8, with_tagged_fields
from tickloom.functions.times import utc_day
from tickloom.market import ASSET
from tickloom.operators.ticks import has_series_key
from tickloom.sources.day_table import DayTable
from tickloom.sources.records import NAME_FIELDS, NUMBER_FIELDS, TIME_FIELD, decode
from tickloom.sources.tables import union_feeds, read_records
from tickloom.workspace import new_unique_path

_RECORD_METADATA_SCHEMA = (
    "feed string, record_id bigint, received_at timestamp, day date"
)
_ACCEPTED_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, symbol string, base string, quote string, price double, market_cap double, ts timestamp"
_QUARANTINED_SCHEMA = (
    f"{_RECORD_METADATA_SCHEMA}, reason string, msg_key binary, msg_value binary"
)


@dataclass(frozen=True)
class ValidationResult:
    """The tables of accepted and quarantined records, each partitioned by arrival day."""

    accepted: DayTable
    quarantined: DayTable


def rejection_reason() -> Column:
    """Return the first validation rule a decoded record fails, or null if it is valid. Requires a ``feed`` column."""
    return (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(~F.col("is_object"), "not_json")
        .when(~(is_non_empty("symbol") & has_series_key()), "bad_name")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("price").isNull(), "bad_price")
        .when((F.col("feed") == ASSET) & F.col("market_cap").isNull(), "bad_market_cap")
    )


def validate_and_quarantine(decoded: DataFrame, folder: str) -> ValidationResult:
    """Write valid records as typed ticks, and quarantine the rest with their rejection reason and raw bytes.

    A single write populates both tables, so every record ends up in exactly one.
    """
    is_rejected = F.col("reason").isNotNull()
    decoded.withColumn("reason", rejection_reason()).withColumns(
        {
            "verdict": F.when(is_rejected, "quarantined").otherwise("accepted"),
            "day": utc_day("received_at"),
            "msg_key": F.when(is_rejected, F.col("msg_key")),
            "msg_value": F.when(is_rejected, F.col("msg_value")),
        }
    ).drop("is_object").write.partitionBy("verdict", "day").parquet(folder)
    spark = decoded.sparkSession
    return ValidationResult(
        DayTable(spark, f"{folder}/verdict=accepted", _ACCEPTED_SCHEMA),
        DayTable(spark, f"{folder}/verdict=quarantined", _QUARANTINED_SCHEMA),
    )


def profile_json_fields(records: DataFrame, feed: str) -> DataFrame:
    """Count records by top-level field and JSON type, with first-seen and last-seen times."""
    fields = with_tagged_fields(records, "tagged", "msg_value").select(
        "received_at", F.inline(field_types("tagged"))
    )
    field_name = F.col("field_name")
    json_type = F.col("json_type")
    is_declared = (
        field_name.isin(*NAME_FIELDS, TIME_FIELD) & (json_type == "string")
    ) | (field_name.isin(*NUMBER_FIELDS[feed]) & (json_type == "number"))
    field_stats = fields.groupBy(field_name, json_type).agg(
        F.count("*").alias("records"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return field_stats.withColumn("declared", is_declared)


def _read_decoded_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(lambda feed: decode(read_records(spark, data_dir, feed), feed))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of both topics into a typed tick, with nulls for unparseable fields.

    One row per record, including duplicates, with its key as text.
    """
    key_text = decode_utf8("msg_key").alias("key_text")
    return _read_decoded_topics(spark, data_dir).select(
        "feed",
        "record_id",
        key_text,
        *NAME_FIELDS,
        "price",
        "market_cap",
        "ts",
        "received_at",
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both topics into typed ticks and a quarantine table, and return the quarantined records.

    One row per invalid record, with the first validation rule it fails and the size of its value.
    """
    quarantined = validate_and_quarantine(
        _read_decoded_topics(spark, data_dir), new_unique_path(spark, "screened")
    ).quarantined.read()
    value_bytes = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    return quarantined.select("feed", "record_id", "received_at", "reason", value_bytes)


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields and JSON types that producers send and flagging undeclared ones.

    One row per feed, field and type, with its record count and first-seen and last-seen times.
    """
    return union_feeds(
        lambda feed: profile_json_fields(read_records(spark, data_dir, feed), feed)
    )
