"""Publishing ticks as keyed JSON records."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import finite_or_null
from tickloom.functions.times import format_timestamp_millis
from tickloom.market import ASSET, RATE
from tickloom.operators.ticks import deduplicate_ticks, priced
from tickloom.sources.records import TIME_FIELD, encode_assets, encode_rates
from tickloom.sources.responses import (
    BOOK_PRICES,
    FAILED_RESPONSE,
    UNUSABLE_ENTRY,
    parse_listing_entries,
    parse_market_entries,
    materialize_parsed,
)
from tickloom.sources.tables import read_responses, read_ticks
from tickloom.sources.topics import FolderTopic, Topic, with_monotonic_id
from tickloom.workspace import materialize, new_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published ticks with their keys and values, and counts of skipped responses and entries."""

    records: DataFrame
    failed_responses: int
    unusable_entries: int


def publish_listings(
    responses: DataFrame, topic: Topic, quotes: Collection[str] | None = None
) -> PublishResult:
    """Publish ticks from the listing vendor's responses, optionally filtered to the given quote currencies."""
    return _publish(
        parse_listing_entries(responses, quotes),
        encode_assets,
        topic,
        ["response_id", "element_no", "quote"],
    )


def publish_snapshots(
    responses: DataFrame, topic: Topic, pairs: Collection[tuple[str, str]] | None = None
) -> PublishResult:
    """Publish ticks from the exchange's snapshots, optionally filtered to the given ``(base, quote)`` pairs."""
    entries = parse_market_entries(responses, pairs).drop(*BOOK_PRICES)
    return _publish(entries, encode_rates, topic, ["response_id", "pair_name"])


def republish_assets(archive: DataFrame, topic: Topic) -> DataFrame:
    """Publish archived asset ticks with the same keys as the live feed, so that compaction deduplicates them."""
    ticks = materialize(with_monotonic_id(deduplicate_ticks(priced(archive))), "ticks")
    fields = {
        "market_cap": finite_or_null("market_cap"),
        TIME_FIELD: format_timestamp_millis("ts"),
    }
    records = encode_assets(ticks.withColumns(fields), topic.field_prefix)
    topic.publish(records)
    return records


def _publish(
    entries: DataFrame,
    encode: Callable[[DataFrame, str], DataFrame],
    topic: Topic,
    sort_cols: Sequence[str],
) -> PublishResult:
    """Publish the valid entries and count the rest, parsing the responses only once.

    Entries are range-partitioned by response, so sorting within partitions orders them globally by ``sort_cols``.
    """
    error_metrics = Observation()
    observed_entries = entries.observe(
        error_metrics,
        F.count_if(F.col("problem") == FAILED_RESPONSE).alias("failed_responses"),
        F.count_if(F.col("problem") == UNUSABLE_ENTRY).alias("unusable_entries"),
    )
    valid_entries = (
        observed_entries.filter(F.col("problem").isNull())
        .drop("problem")
        .sortWithinPartitions(*sort_cols)
    )
    records = materialize_parsed(
        encode(with_monotonic_id(valid_entries), topic.field_prefix)
    )
    log.info(
        "left out %(failed_responses)d failed responses and %(unusable_entries)d entries",
        error_metrics.get,
    )
    topic.publish(records)
    return PublishResult(records, **error_metrics.get)


def publish_asset_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed record for each coin and quote in the listing vendor's responses.

    Returns the published ticks with their keys and values, identified by response and position within it.
    Duplicates from the vendor's cache are kept, because topic compaction removes them.
    """
    topic = FolderTopic(spark, ASSET, new_unique_path(spark, "asset-topic"))
    return publish_listings(
        read_responses(spark, data_dir, ASSET), topic
    ).records.select(
        "response_id",
        "element_no",
        "symbol",
        "base",
        "quote",
        "price",
        "market_cap",
        "ts",
        "msg_key",
        "msg_value",
    )


def publish_rate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed record for each pair in the exchange's snapshots, timestamped with the fetch time.

    Returns the published ticks with their keys and values, identified by response and pair. Prices have three decimals.
    """
    topic = FolderTopic(spark, RATE, new_unique_path(spark, "rate-topic"))
    return publish_snapshots(
        read_responses(spark, data_dir, RATE), topic
    ).records.select(
        "response_id",
        "pair_name",
        "symbol",
        "base",
        "quote",
        "price",
        "ts",
        "msg_key",
        "msg_value",
    )


def replay_asset_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the asset archive to a topic, using the same keys as the live feed.

    Returns the key and value of each priced tick's latest delivery.
    """
    topic = FolderTopic(spark, ASSET, new_unique_path(spark, "asset-topic"))
    return republish_assets(read_ticks(spark, data_dir, ASSET), topic).select(
        "tick_id", "msg_key", "msg_value"
    )
