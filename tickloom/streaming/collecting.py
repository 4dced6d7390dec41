"""Collector that publishes vendor API responses to topics as they arrive."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import ASSET, RATE
from tickloom.plans.collection.publishing import (
    PublishResult,
    publish_listings,
    publish_snapshots,
)
from tickloom.settings import CollectorSettings
from tickloom.sources.records import NAME_FIELDS, NUMBER_FIELDS, decode
from tickloom.sources.table import create_empty_df
from tickloom.sources.tables import (
    RESPONSE_SCHEMA,
    union_feeds,
    responses_path,
    read_parquet_stream,
)
from tickloom.streaming.runtime import run_foreach_batch
from tickloom.workspace import new_unique_path


def publish_new_responses(
    spark: SparkSession,
    settings: CollectorSettings,
    quotes: Collection[str] | None = None,
    pairs: Collection[tuple[str, str]] | None = None,
) -> dict[str, list[PublishResult]]:
    """Publish response files added since the last run, optionally filtered by quotes and pairs.

    Returns the publish results for each feed. Delivery is at-least-once: an interrupted run republishes
    its responses on restart, and the duplicates are removed downstream.
    """

    def publish_feed(
        feed: str,
        source_path: str,
        publish_fn: Callable[..., PublishResult],
        allowlist: Collection | None,
    ) -> list[PublishResult]:
        topic = settings.topic(spark, feed)
        folder = settings.side_folder(f"{feed}_collector")
        feed_results = []
        responses = read_parquet_stream(spark, source_path, RESPONSE_SCHEMA)
        run_foreach_batch(
            responses,
            folder,
            lambda df, _: feed_results.append(publish_fn(df, topic, allowlist)),
        )
        return feed_results

    with settings.logging():
        return {
            ASSET: publish_feed(
                ASSET, settings.listing_source, publish_listings, quotes
            ),
            RATE: publish_feed(RATE, settings.market_source, publish_snapshots, pairs),
        }


def run_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both vendors' responses with fields prefixed by feed name, then read the topics back.

    Returns one row per record, with its source response ID and its decoded tick.
    """
    folder = new_unique_path(spark, "collector")
    settings = CollectorSettings(
        listing_source=responses_path(data_dir, ASSET),
        market_source=responses_path(data_dir, RATE),
        asset_topic=f"{folder}/asset-topic",
        rate_topic=f"{folder}/rate-topic",
        asset_field_prefix=f"{ASSET}_",
        rate_field_prefix=f"{RATE}_",
        destination=folder,
    )
    results_by_feed = publish_new_responses(spark, settings)

    def read_published_records(feed: str) -> DataFrame:
        # On a new topic, a record's offset equals its position in the published batch.
        positions = (
            result.records.select("place", "response_id")
            for result in results_by_feed[feed]
        )
        lineage = reduce(
            DataFrame.union,
            positions,
            create_empty_df(spark, "record_id bigint, response_id bigint"),
        )
        topic = settings.topic(spark, feed)
        ticks = decode(
            topic.read().join(lineage, "record_id"), feed, topic.field_prefix
        )
        message_cols = (F.col(name).cast("string") for name in ("msg_key", "msg_value"))
        return ticks.select(
            "response_id", *NAME_FIELDS, *NUMBER_FIELDS[feed], "ts", *message_cols
        )

    return union_feeds(read_published_records)
