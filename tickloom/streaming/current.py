"""Streams that incrementally maintain the distinct tick, market cap and price board tables."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_day
from tickloom.market import ASSET, FEEDS, HOME_CURRENCY, RATE
from tickloom.operators.candles import get_latest_ticks
from tickloom.operators.ticks import SERIES_KEY, is_on_time, deduplicate_ticks, priced
from tickloom.operators.totals import TOTAL_KEY, sum_market_caps
from tickloom.sources.day_table import DayTable
from tickloom.sources.lake import Lake
from tickloom.sources.table import ShardTable
from tickloom.sources.tables import union_feeds
from tickloom.sources.topics import Topic
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import (
    Batches,
    deduplicate_tick_versions,
    run_foreach_batch,
    run_append_stream,
)
from tickloom.streaming.sinks import CarryoverStore, UpsertSink, cached
from tickloom.workspace import ScratchTables, new_unique_path

log = logging.getLogger(__name__)

LATEST_PRICE_SHARDS = 32

_TICK_SCHEMA = "base string, quote string, ts timestamp"


def distinct_tick_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of distinct asset tick versions, partitioned by day."""
    return DayTable(
        spark,
        f"{folder}/distinct_ticks",
        f"{_TICK_SCHEMA}, price double, market_cap double, day date",
    )


def append_distinct_ticks(assets: Topic, folder: str) -> Batches:
    """Deduplicate and append on-time ticks. Each batch's ``untimely`` metric counts ticks dropped as not on time."""
    ticks = priced(assets.stream_ticks()).observe("untimely", F.count_if(~is_on_time()))
    distinct_ticks = deduplicate_tick_versions(ticks, "price", "market_cap").withColumn(
        "day", utc_day("ts")
    )
    batches = run_append_stream(
        distinct_ticks,
        folder,
        distinct_tick_table(assets.spark, folder),
        files_per_day=4096,
    )
    log.info(
        "left out %d untimely ticks",
        sum(batch.observedMetrics["untimely"][0] for batch in batches),
    )
    return batches


def update_market_cap(assets: Topic, folder: str) -> Batches:
    """Recompute and upsert the market cap totals affected by new ticks.

    Corrections can arrive at any time, so ticks are kept in a day-partitioned table rather than in
    unbounded streaming state. A retried batch only appends duplicates, which are removed before aggregation.
    """
    schema = f"{_TICK_SCHEMA}, tick_id bigint, market_cap double, day date"
    tick_history = DayTable(assets.spark, f"{folder}/ticks", schema, ["ts"])
    upsert_sink = UpsertSink(Lake(assets.spark, folder).market_cap, TOTAL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_ticks(batch_df)) as new_ticks:
            candidate_ticks = tick_history.read(tick_history.append(new_ticks)).filter(
                _build_time_range_filter(new_ticks)
            )
            affected_ticks = candidate_ticks.join(
                new_ticks.select(*TOTAL_KEY).distinct(), list(TOTAL_KEY), "left_semi"
            )
            upsert_sink(sum_market_caps(deduplicate_ticks(affected_ticks)), batch_id)

    ticks = priced(assets.stream_ticks()).withColumn("day", utc_day("ts"))
    return run_foreach_batch(tick_history.laid_out(ticks), folder, process_batch)


def _build_time_range_filter(ticks: DataFrame) -> Column:
    """Build a predicate on the ticks' time range for each day, so scans can skip files from other batches."""
    daily_ranges = (
        ticks.groupBy("day")
        .agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts")))
        .collect()
    )
    ts_bounds = (
        (F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
        for _, start, end in daily_ranges
    )
    return reduce(
        lambda acc, bounds: acc | F.col("ts").between(*bounds), ts_bounds, F.lit(False)
    )


def latest_price_table(spark: SparkSession, folder: str) -> ShardTable:
    """Return the table holding the latest price for each series. A series always maps to the same shard."""
    schema = f"{_TICK_SCHEMA}, price double, rate_ts timestamp, rate_price double, home_price double, shard int"
    return ShardTable(spark, f"{folder}/board", schema, SERIES_KEY)


def update_board(
    assets: Topic, rates: Topic, folder: str, currency: str = HOME_CURRENCY
) -> Batches:
    """Upsert series that have a newer tick, or whose quote has a newer rate. Only affected shards are rewritten."""
    price_table = latest_price_table(assets.spark, folder)
    rate_store = CarryoverStore(
        assets.spark, folder, "quote string, rate_ts timestamp, rate_price double"
    )
    shard = F.pmod(F.hash(*SERIES_KEY), F.lit(LATEST_PRICE_SHARDS))
    derived_cols = {"home_price": F.col("price") * F.col("rate_price"), "shard": shard}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        price_table.finish_change()
        with cached(batch_df), ScratchTables() as scratch:
            new_rates = batch_df.filter(F.col("feed") == RATE).select(
                "base", "ts", "price"
            )
            rate_store.leave(
                _upsert(rate_store.into(batch_id), new_rates, ["quote"]), batch_id
            )
            existing_df = price_table.read()
            new_prices = batch_df.filter(F.col("feed") == ASSET).select(
                *SERIES_KEY, "ts", "price"
            )
            prices = _upsert(
                existing_df.select(*new_prices.columns), new_prices, list(SERIES_KEY)
            )
            latest_df = price_table.laid_out(
                prices.join(rate_store.into(batch_id + 1), "quote", "left").withColumns(
                    derived_cols
                )
            )
            price_table.upsert(
                scratch.store(latest_df.subtract(existing_df), "board-changes"),
                SERIES_KEY,
            )

    ticks_by_feed = {
        ASSET: assets.stream_ticks(),
        RATE: rates.stream_ticks().filter(F.col("quote") == currency),
    }
    valid_ticks = union_feeds(lambda feed: priced(ticks_by_feed[feed])).filter(
        F.col("ts") <= F.col("received_at")
    )
    return run_foreach_batch(
        get_latest_ticks(valid_ticks, ["feed", *SERIES_KEY], "price"),
        folder,
        process_batch,
        mode="update",
    )


def _upsert(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    updates_df = updates_df.toDF(*existing_df.columns)
    return existing_df.join(updates_df, key_cols, "left_anti").unionByName(updates_df)


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset topic into a deduplicated table with one row per tick, plus one per correction.

    Returns that table. Ticks that are not on time are dropped, since their deduplication state may have been evicted.
    """
    folder = new_unique_path(spark, "distinct-ticks")
    replay(spark, data_dir, [ASSET], partial(append_distinct_ticks, folder=folder))
    return distinct_tick_table(spark, folder).read().drop("day")


def stream_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset topic into market cap totals, updating them for any late or corrected tick.

    Returns one row per timestamp and quote. Unlike the processor's totals, these do not require a matching rate.
    """
    folder = new_unique_path(spark, "market-cap")
    replay(spark, data_dir, [ASSET], partial(update_market_cap, folder=folder))
    return Lake(spark, folder).market_cap.read().drop("day")


def stream_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a table of latest prices, in each asset's quote currency and in the home currency.

    Returns one row per series. The home price is null until a rate arrives for the quote.
    """
    folder = new_unique_path(spark, "price-board")
    replay(spark, data_dir, FEEDS, partial(update_board, folder=folder))
    return latest_price_table(spark, folder).read().drop("shard")
