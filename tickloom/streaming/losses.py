"""Side outputs for ticks that the conversion stream cannot join: late ticks and ticks with no matching rate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import shift_timestamp, utc_day
from tickloom.market import ALLOWED_LATENESS, ASSET, FEEDS, RATE
from tickloom.operators.joins import SaltingConfig
from tickloom.operators.pairs import join_rates
from tickloom.operators.ticks import TICK_KEY, priced
from tickloom.sources.day_table import DayTable
from tickloom.sources.tables import union_feeds
from tickloom.sources.topics import Topic
from tickloom.streaming.converting import HOT_QUOTE_SALTING
from tickloom.streaming.replay import daily_run_number, daily_run_time, replay
from tickloom.streaming.runtime import (
    Batches,
    deduplicate_tick_versions,
    has_completed_batch,
    validate_salting_unchanged,
    read_state,
    run_foreach_batch,
    run_append_stream,
    stream_on_time_ticks,
)
from tickloom.streaming.sinks import IdempotentAppendSink, CarryoverStore, cached
from tickloom.workspace import new_unique_path


def late_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of late ticks, partitioned by the day of the run that read them."""
    schema = (
        "feed string, record_id bigint, base string, quote string, ts timestamp,"
        " run_at timestamp, threshold_ts timestamp, day date"
    )
    return DayTable(spark, f"{folder}/late_ticks", schema, ["ts"])


def set_aside_late(assets: Topic, rates: Topic, folder: str) -> Batches:
    """Append new ticks at or before their daily run's watermark to the late tick table.

    Spark drops late rows without exposing them, so this reproduces its watermark calculation:
    the slower feed's maximum event time across all previous runs, minus the allowed lateness.
    """
    topics = {ASSET: assets, RATE: rates}
    max_ts_store = CarryoverStore(
        assets.spark, folder, f"run_at timestamp, {ASSET} timestamp, {RATE} timestamp"
    )
    append_sink = IdempotentAppendSink(
        late_table(assets.spark, folder), ["feed", "record_id"], folder
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            event_times = batch_df.select(
                "run_at",
                *(
                    F.when(F.col("feed") == feed, F.col("ts")).alias(feed)
                    for feed in FEEDS
                ),
            )
            max_ts_cols = (F.max(feed).alias(feed) for feed in FEEDS)
            max_ts_store.leave(
                event_times.unionByName(max_ts_store.into(batch_id))
                .groupBy("run_at")
                .agg(*max_ts_cols),
                batch_id,
            )
            watermarks = _compute_watermarks(max_ts_store.into(batch_id + 1))
            late_ticks = batch_df.join(watermarks, "run_at").filter(
                F.col("ts") <= F.col("threshold_ts")
            )
            append_sink(late_ticks.withColumn("day", utc_day("run_at")), batch_id)

    ticks = union_feeds(lambda feed: priced(topics[feed].stream_ticks()))
    run_at = daily_run_time(daily_run_number()).alias("run_at")
    return run_foreach_batch(
        ticks.select("feed", F.col("tick_id").alias("record_id"), *TICK_KEY, run_at),
        folder,
        process_batch,
    )


def _compute_watermarks(max_ts_by_run: DataFrame) -> DataFrame:
    """Compute each run's watermark. The unpartitioned window is safe because there is only one row per day."""
    previous_runs = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    max_asset_ts, max_rate_ts = (F.max(feed).over(previous_runs) for feed in FEEDS)
    slower_feed_ts = F.when(
        max_asset_ts.isNotNull() & max_rate_ts.isNotNull(),
        F.least(max_asset_ts, max_rate_ts),
    )
    return max_ts_by_run.select(
        "run_at",
        shift_timestamp(slower_feed_ts, -ALLOWED_LATENESS).alias("threshold_ts"),
    )


def unconverted_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of asset ticks that can no longer match a rate, partitioned by day."""
    schema = "record_id bigint, base string, quote string, ts timestamp, price double, day date"
    return DayTable(spark, f"{folder}/unconverted", schema)


def set_aside_unconverted(
    assets: Topic, rates: Topic, folder: str, salting: SaltingConfig = HOT_QUOTE_SALTING
) -> Batches:
    """Append on-time asset ticks that still have no matching rate when the watermark passes them."""
    validate_salting_unchanged(assets.spark, folder, salting)
    rate_times = deduplicate_tick_versions(priced(rates.stream_ticks())).select(
        "base", "ts"
    )
    joined_df = join_rates(
        stream_on_time_ticks(assets), rate_times, "left", salting=salting
    )
    unmatched_df = _select_asset_columns(joined_df.filter(F.col("rate_base").isNull()))
    return run_append_stream(
        unmatched_df, folder, unconverted_table(assets.spark, folder)
    )


def read_unconverted_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unconverted table plus the unmatched ticks still in the stopped stream's join state."""
    finalized_df = unconverted_table(spark, folder).read()
    if not has_completed_batch(spark, folder):
        return finalized_df
    pending_df = read_state(spark, folder, storeName="left-keyWithIndexToValue").filter(
        ~F.col("matched")
    )
    return finalized_df.unionByName(_select_asset_columns(pending_df))


def _select_asset_columns(df: DataFrame) -> DataFrame:
    asset_cols = (F.col(f"asset_{name}").alias(name) for name in (*TICK_KEY, "price"))
    return df.select(
        F.col("asset_tick_id").alias("record_id"),
        *asset_cols,
        utc_day("asset_ts").alias("day"),
    )


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics in daily runs and capture ticks that arrive behind their run's watermark.

    Returns one row per late record, with its run's start time and watermark.
    """
    folder = new_unique_path(spark, "late-ticks")
    replay(
        spark,
        data_dir,
        FEEDS,
        partial(set_aside_late, folder=folder),
        dict.fromkeys(FEEDS, daily_run_number()),
    )
    return late_table(spark, folder).read().drop("day")


def stream_unconverted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and capture on-time asset ticks that have no on-time rate within 30 seconds.

    Returns one row per unmatched record, including those still in the join state when the input ended.
    """
    folder = new_unique_path(spark, "unconverted")
    replay(spark, data_dir, FEEDS, partial(set_aside_unconverted, folder=folder))
    return read_unconverted_ticks(spark, folder).drop("day")
