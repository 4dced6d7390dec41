"""Test JSON parsing and serialization against Python's ``json``. Payloads are synthetic, many deliberately malformed."""

import json
import math
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

from tests.building import (
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    at,
    collect_sorted,
    make_df,
    table,
)
from tests.comparing import run_sql
from tickloom.functions.payloads import escape_json_ascii
from tickloom.functions.times import (
    format_timestamp_millis,
    parse_timestamp,
    format_timestamp_seconds,
)
from tickloom.market import ASSET, RATE
from tickloom.plans.collection import publishing
from tickloom.plans.topics.decoding import profile_json_fields
from tickloom.sources.records import decode, decode_ticks
from tickloom.sources.tables import read_responses
from tickloom.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tickloom.streaming.collecting import run_collector


def records(spark, *payloads):
    rows = (
        (record_id, None, payload.encode(), at("00:00"))
        for record_id, payload in enumerate(payloads)
    )
    return spark.createDataFrame(table(rows, RECORD_SCHEMA))


def load_distinct_responses(data_dir, table_name):
    """Yield each response, deduplicated by ID, with its parsed body (None unless it is an HTTP 200 JSON object)."""
    for row in {
        row["response_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }.values():
        try:
            body = json.loads(row["body"]) if row["http_status"] == 200 else None
        except (TypeError, ValueError):
            body = None
        yield row, body if isinstance(body, dict) else None


def parse_number(value):
    return float(value) if type(value) in (int, float) else None


def parse_timestamp_or_none(text):
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def round_half_even(value):
    try:
        decimal_value = Decimal(str(value))
    except ArithmeticError:
        return None
    return (
        float(decimal_value.quantize(Decimal("0.001"), ROUND_HALF_EVEN))
        if decimal_value.is_finite()
        else None
    )


def test_decode_requires_single_well_formed_json_object(spark):
    valid = [
        ' {"price": 1} ',
        '{"price": 1, "_seal": "0"}',
        '{"price": 2, "price": 1}',
        '{"pr\\u0069ce": 1e0}',
    ]
    malformed = [
        '{"price": 1} x',
        '{"price": 1},{}',
        '{"price": 1}]',
        '[{"price": 1}]',
        '{"price": 1,}',
        '{"price": NaN}',
    ]
    decoded = collect_sorted(
        decode(records(spark, *valid, *malformed), ASSET),
        "record_id",
        "is_object",
        "price",
    )
    assert [row[1:] for row in decoded] == [(True, 1.0)] * len(valid) + [
        (False, None)
    ] * len(malformed)


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_fields = [
        '"price": "1"',
        '"price": "NaN"',
        '"price": [1]',
        '"price": {"a": 1}',
        '"base": 7',
        '"base": {"a": "b"}',
    ]
    payloads = (
        f'{{"symbol": "S", {field}, "quote": "Q", "market_cap": 2}}'
        for field in invalid_fields
    )
    decoded = collect_sorted(
        decode(records(spark, *payloads), ASSET),
        "symbol",
        "base",
        "price",
        "quote",
        "market_cap",
    )
    assert decoded == [("S", None, None, "Q", 2.0)] * len(invalid_fields)


def test_decode_supports_vendor_field_prefix(spark):
    payload = '{"x_base": "PEGX", "x_quote": "LCU", "x_price": 5, "x_last_updated": "2024-03-01 00:00:05+00:00"}'
    decoded = decode_ticks(records(spark, payload), RATE, field_prefix="x_")
    assert collect_sorted(decoded, "base", "quote", "price", "ts") == [
        ("PEGX", "LCU", 5.0, at("00:00:05"))
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    profile = profile_json_fields(
        records(spark, '{"price": 1, "price": "1", "a\\"b": [], "": null}'), RATE
    )
    expected = [
        ("", "null", False),
        ('a"b', "array", False),
        ("price", "string", False),
    ]
    assert collect_sorted(profile, "field_name", "json_type", "declared") == expected


def test_parse_timestamp_requires_valid_date_and_timezone(spark):
    texts = [
        "2024-03-01T08:00:05Z",
        "2024-03-01 08:00:05.25+05:30",
        "2024-02-29T23:59:59.123456789-08:00",
        "2023-02-29T08:00:05Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T08:00:60Z",
        "2024-03-01T08:00:05",
        "2024-03-01T08:00:05Z\n",
        "2024-03-01",
        "now",
    ]
    parsed = make_df(spark, text=texts).withColumn("ts", parse_timestamp("text"))
    assert dict(collect_sorted(parsed)) == {
        text: parse_timestamp_or_none(text.replace("T24", "T25")) for text in texts
    }


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        at("05:30:05.0789", 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_900, UTC),
    ]
    formatted = make_df(spark, ts=timestamps).select(
        "ts",
        format_timestamp_seconds("ts").alias("a"),
        format_timestamp_millis("ts").alias("b"),
    )
    expected = [
        (ts, ts.isoformat(" ", "seconds"), ts.isoformat("T", "milliseconds"))
        for ts in sorted(timestamps)
    ]
    assert collect_sorted(formatted) == expected


def test_json_escaping_matches_live_producer(spark):
    texts = [
        "plain",
        "a/b",
        'q"\\',
        "\b\t\n\f\r\x00\x1f",
        "\x7f",
        "Ünï",
        "\U0001d518",
        " ",
    ]
    escaped = make_df(spark, text=texts).withColumn(
        "escaped", escape_json_ascii("text")
    )
    assert dict(collect_sorted(escaped)) == {
        text: json.dumps(text)[1:-1] for text in texts
    }


def test_published_listings_match_python_reference(spark, data_dir):
    expected = []
    for row, body in load_distinct_responses(data_dir, "listing_responses"):
        for element_no, element in enumerate((body or {}).get("data") or [], 1):
            for quote, entry in ((element or {}).get("quote") or {}).items():
                base = element["symbol"]
                last_updated = (entry or {}).get("last_updated")
                if base and quote and parse_timestamp_or_none(last_updated):
                    numeric_fields = {
                        name: parse_number(entry.get(name))
                        for name in ("price", "market_cap")
                    }
                    value = {
                        "symbol": base + quote,
                        "base": base,
                        "quote": quote,
                        **numeric_fields,
                    }
                    ts_str = last_updated.replace("Z", "+00:00")
                    key_and_value = {f"{base}_updated": ts_str}, value | {
                        "last_updated": ts_str
                    }
                    expected.append(
                        (
                            row["response_id"],
                            element_no,
                            *value.values(),
                            parse_timestamp_or_none(last_updated),
                            *key_and_value,
                        )
                    )
    published = collect_sorted(publishing.publish_asset_feed(spark, data_dir))
    assert [(*row[:-2], *map(json.loads, row[-2:])) for row in published] == sorted(
        expected, key=lambda row: row[:3]
    )


def test_published_snapshots_match_python_reference(spark, data_dir):
    expected = []
    for row, body in load_distinct_responses(data_dir, "market_responses"):
        for pair_name, entry in (
            ((body or {}).get("result") or {}).get("symbols") or {}
        ).items():
            price = round_half_even((entry["stats"] or {}).get("lastPrice"))
            ts = row["fetched_at"].replace(microsecond=0)
            if entry["baseAsset"] and entry["quoteAsset"] and price is not None:
                key = {"symbol": entry["symbol"], "last_updated": str(ts)}
                tick = {
                    "base": entry["baseAsset"],
                    "quote": entry["quoteAsset"],
                    "price": price,
                }
                expected.append(
                    (
                        row["response_id"],
                        pair_name,
                        entry["symbol"],
                        *tick.values(),
                        ts,
                        key,
                        key | tick,
                    )
                )
    published = collect_sorted(publishing.publish_rate_feed(spark, data_dir))
    assert [(*row[:-2], *map(json.loads, row[-2:])) for row in published] == sorted(
        expected, key=lambda row: row[:2]
    )


def test_collector_matches_batch_publishers_except_for_field_prefixes(spark, odd_dir):
    collected = run_collector(spark, odd_dir)
    for feed, publish_feed in {
        ASSET: publishing.publish_asset_feed,
        RATE: publishing.publish_rate_feed,
    }.items():
        expected = publish_feed(spark, odd_dir).drop("element_no", "pair_name")
        actual = collect_sorted(collected.filter(f"feed = '{feed}'"), *expected.columns)
        assert all(
            name.startswith(f"{feed}_")
            for row in actual
            for name in json.loads(row[-1])
        )
        assert [
            (*row[:-2], *(text.replace(f'"{feed}_', '"') for text in row[-2:]))
            for row in actual
        ] == collect_sorted(expected)


def test_publishing_counts_skipped_records_and_appends_in_order(spark, tmp_path):
    def make_snapshot(**prices):
        symbols = {
            f"{base}LCU": {
                "baseAsset": base,
                "quoteAsset": "LCU",
                "stats": {"lastPrice": price},
            }
            for base, price in prices.items()
        }
        return json.dumps({"result": {"symbols": symbols}})

    http_responses = [
        (200, make_snapshot(PEGX="2", USX="-")),
        (200, "<html>"),
        (429, make_snapshot(PEGX="9")),
        (200, make_snapshot(PEGX="1")),
    ]
    rows = [
        (index, index, 1, at(f"00:0{index}"), *response)
        for index, response in enumerate(http_responses)
    ]
    responses = spark.createDataFrame(table(reversed(rows + rows), RESPONSE_SCHEMA))
    topic = FolderTopic(spark, RATE, str(tmp_path / "topic"))
    unfiltered = publishing.publish_snapshots(responses, topic)
    filtered = publishing.publish_snapshots(responses, topic, [("PEGX", "LCU")])
    assert (
        unfiltered.failed_responses,
        unfiltered.unusable_entries,
        filtered.unusable_entries,
    ) == (2, 1, 0)
    assert [
        price
        for _, price in collect_sorted(
            decode_ticks(topic.read(), RATE), "tick_id", "price"
        )
    ] == [2.0, 1.0, 2.0, 1.0]


def test_malformed_element_or_duplicate_key_does_not_drop_other_entries(
    spark, tmp_path
):
    entry = '{"price": 1, "price": 2, "last_updated": "2024-03-01T00:00:00Z"}'
    body = f'{{"data": [7, {{"symbol": "A", "quote": []}}, {{"symbol": "B", "quote": {{"PEGX": {entry}}}}}]}}'
    responses = spark.createDataFrame(
        table([(1, 1, 1, at("00:00"), 200, body)], RESPONSE_SCHEMA)
    )
    result = publishing.publish_listings(
        responses, FolderTopic(spark, ASSET, str(tmp_path / "topic"))
    )
    assert collect_sorted(result.records, "element_no", "base", "price") == [
        (3, "B", 2.0)
    ]


def test_published_ticks_round_trip_through_topic(spark, odd_dir, tmp_path):
    topic = FolderTopic(spark, ASSET, str(tmp_path / "topic"))
    result = publishing.publish_listings(read_responses(spark, odd_dir, ASSET), topic)
    columns = ("base", "quote", "ts", "price", "market_cap")
    assert collect_sorted(
        decode_ticks(topic.read(), ASSET), *columns
    ) == collect_sorted(result.records, *columns)


def test_replayed_records_use_live_key_format_and_exact_values(spark, data_dir):
    archive_sql = "SELECT * FROM asset_ticks WHERE base <> '' AND quote <> '' AND ts IS NOT NULL AND isfinite(price)"
    deliveries = run_sql(data_dir, f"{archive_sql} ORDER BY tick_id").to_pylist()
    latest_by_key = {(row["base"], row["quote"], row["ts"]): row for row in deliveries}
    expected = []
    for (base, quote, ts), row in latest_by_key.items():
        ts_str = ts.astimezone(UTC).isoformat("T", "milliseconds")
        market_cap = row["market_cap"]
        value = {
            "symbol": base + quote,
            "base": base,
            "quote": quote,
            "price": row["price"],
            "last_updated": ts_str,
        }
        value["market_cap"] = (
            market_cap if market_cap is not None and math.isfinite(market_cap) else None
        )
        expected.append(
            (row["tick_id"], json.dumps({f"{base}_updated": ts_str}), value)
        )
    replayed = collect_sorted(publishing.replay_asset_archive(spark, data_dir))
    assert [
        (tick_id, key, json.loads(value)) for tick_id, key, value in replayed
    ] == sorted(expected)


def test_kafka_messages_round_trip_through_records(spark):
    messages = make_df(
        spark,
        key=[b"a", b"a", b"b"],
        value=[b"1", b"2", b"3"],
        partition=[1, 1, 0],
        offset=[5, 6, 5],
        timestamp=[at("00:00")] * 3,
    )
    received = from_kafka(messages)
    assert [
        value for _, value in collect_sorted(received, "record_id", "msg_value")
    ] == [b"3", b"1", b"2"]
    assert collect_sorted(to_kafka(received, "record_id")) == collect_sorted(
        messages, "key", "value"
    )
    assert KafkaTopic(spark, RATE, "rates", "broker.invalid:9092").source_options() == {
        "subscribe": "rates",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
