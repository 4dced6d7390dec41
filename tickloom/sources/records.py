"""The wire format of the two topics: a JSON key and a JSON value for each tick."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once, finite_or_null
from tickloom.functions.payloads import (
    escape_json_ascii,
    to_json_object,
    string_value,
    with_json_object,
)
from tickloom.functions.times import parse_timestamp, format_timestamp_seconds
from tickloom.market import ASSET, RATE

# Fields of a tick's message value, grouped by JSON type.
NAME_FIELDS = ("symbol", "base", "quote")
TIME_FIELD = "last_updated"
NUMBER_FIELDS = {ASSET: ("price", "market_cap"), RATE: ("price",)}


def decode(
    records: DataFrame,
    feed: str,
    field_prefix: str = "",
    names: Sequence[str] = NAME_FIELDS,
) -> DataFrame:
    """Add typed columns parsed from each record's value, in batch or streaming mode. No records are dropped.

    Missing or malformed fields are null. ``is_object`` indicates whether the value was a single complete
    UTF-8 JSON object; if not, all fields are null. ``field_prefix`` supports producers that prefix
    every field with the vendor name. ``names`` selects which name fields to parse.
    """
    types = {name: "variant" for name in names} | {
        name: "double" for name in NUMBER_FIELDS[feed]
    }
    schema = ", ".join(
        f"`{field_prefix}{name}` {dtype}"
        for name, dtype in (types | {TIME_FIELD: "string"}).items()
    )
    value = F.col("_value")
    return with_json_object(records, "_value", "msg_value", schema).select(
        *records.columns,
        value.isNotNull().alias("is_object"),
        *(string_value(value[field_prefix + name]).alias(name) for name in names),
        *(
            finite_or_null(value[field_prefix + name]).alias(name)
            for name in NUMBER_FIELDS[feed]
        ),
        parse_timestamp(value[field_prefix + TIME_FIELD]).alias("ts"),
    )


def decode_ticks(records: DataFrame, feed: str, field_prefix: str = "") -> DataFrame:
    """Decode records into the tick archive schema, using the record offset as ``tick_id``."""
    names = ("base", "quote")
    tick = evaluate_once(F.struct(*names, *NUMBER_FIELDS[feed], "ts"))
    decoded = decode(records, feed, field_prefix, names).withColumn("tick", tick)
    return decoded.select(F.col("record_id").alias("tick_id"), "tick.*", "received_at")


def encode_assets(ticks: DataFrame, field_prefix: str = "") -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to asset ticks that have a timestamp string in ``last_updated``.

    Log compaction compares keys as bytes, so the key has a fixed format and no prefix: ``{"BASE_updated": "TIME"}``.
    """
    key = F.concat(
        F.lit('{"'),
        escape_json_ascii("base"),
        F.lit('_updated": "'),
        TIME_FIELD,
        F.lit('"}'),
    )
    value = _to_prefixed_json(
        field_prefix, *NAME_FIELDS, *NUMBER_FIELDS[ASSET], TIME_FIELD
    )
    return ticks.withColumn("symbol", F.concat("base", "quote")).withColumns(
        {"msg_key": key, "msg_value": value}
    )


def encode_rates(ticks: DataFrame, field_prefix: str = "") -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to rate ticks."""
    key = _to_prefixed_json(field_prefix, "symbol", TIME_FIELD)
    value = _to_prefixed_json(
        field_prefix, *NAME_FIELDS, *NUMBER_FIELDS[RATE], TIME_FIELD
    )
    formatted = ticks.withColumn(TIME_FIELD, format_timestamp_seconds("ts"))
    return formatted.withColumns({"msg_key": key, "msg_value": value}).drop(TIME_FIELD)


def _to_prefixed_json(prefix: str, *names: str) -> Column:
    return to_json_object(*(F.col(name).alias(prefix + name) for name in names))
