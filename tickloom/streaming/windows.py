"""Streaming window aggregations over ticks: candles, sliding averages and sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, format_interval, shift_timestamp, utc_day
from tickloom.market import (
    ASSET,
    CANDLE_WIDTH,
    FEEDS,
    HOT_QUOTE_SALT_BUCKETS,
    MAIN_STABLE_COIN,
    RATE,
)
from tickloom.operators.candles import (
    CANDLE_KEY,
    finalize_candles,
    merge_candles,
    build_partial_candles,
    build_partial_converted_candles,
)
from tickloom.operators.joins import SaltingConfig
from tickloom.operators.pairs import pair_ticks
from tickloom.operators.ticks import SERIES_KEY
from tickloom.sources.day_table import DayTable, collect_distinct_days
from tickloom.sources.lake import CANDLE_PRICE_SCHEMA, Lake
from tickloom.sources.topics import Topic
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import (
    Batches,
    stream_distinct_prices,
    has_completed_batch,
    validate_salting_unchanged,
    read_state,
    run_foreach_batch,
    run_append_stream,
    stream_on_time_ticks,
)
from tickloom.streaming.sinks import UpsertSink, cached
from tickloom.workspace import ScratchTables, new_unique_path

_WINDOW_SCHEMA = (
    "base string, quote string, window_start timestamp, window_end timestamp"
)
_DISTINCT_TICK_SALTING = SaltingConfig(
    hot_keys=[MAIN_STABLE_COIN],
    ways=HOT_QUOTE_SALT_BUCKETS,
    by=["asset_base", "asset_ts"],
)


def closed_candle_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of finalized candles in each asset's original quote currency, partitioned by day."""
    schema = f"{_WINDOW_SCHEMA}, {CANDLE_PRICE_SCHEMA}, ticks bigint, day date"
    return DayTable(spark, f"{folder}/closed_candles", schema)


def append_closed_candles(
    topic: Topic, folder: str, width: timedelta = CANDLE_WIDTH
) -> Batches:
    """Append each candle once the watermark passes its window end, and evict it from state."""
    candles = build_partial_candles(
        stream_distinct_prices(topic),
        [*SERIES_KEY, F.window("ts", format_interval(width))],
        "price",
        ["ts"],
    )
    return run_append_stream(
        _with_window_bounds(finalize_candles(candles)),
        folder,
        closed_candle_table(topic.spark, folder),
    )


def update_converted_candles(
    assets: Topic,
    rates: Topic,
    folder: str,
    salting: SaltingConfig = _DISTINCT_TICK_SALTING,
) -> Batches:
    """Incrementally update the local-currency candles in ``folder``, including open windows.

    Spark supports stream-stream joins only in append mode, where an aggregate is not emitted until its
    window closes. Instead, each micro-batch of joined ticks is aggregated into partial candles and merged
    by key into the stored ones. Stored candles record their last batch ID, so batch replays are idempotent.
    """
    spark, key_cols = assets.spark, list(CANDLE_KEY)
    validate_salting_unchanged(spark, folder, salting)

    def process_batch(pairs: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        updates = build_partial_converted_candles(
            pairs, order=["rate_ts", "asset_ts"]
        ).withColumn("batch_id", batch_id_col)
        partials_table = DayTable(
            spark,
            f"{folder}/partial_candles",
            ", ".join(map(" ".join, updates.dtypes)),
            key_cols,
        )
        with cached(updates), ScratchTables() as scratch:
            if not (days := collect_distinct_days(updates)):
                return
            existing = partials_table.read(days).join(updates, key_cols, "left_semi")
            unapplied = updates.join(
                existing.filter(F.col("batch_id") == batch_id_col),
                key_cols,
                "left_anti",
            )
            merged = merge_candles(
                existing.unionByName(unapplied), [*key_cols, "day"]
            ).withColumn("batch_id", batch_id_col)
            partials_table.upsert(scratch.store(merged, "merged-candles"), key_cols)
        candles = finalize_candles(partials_table.read(days)).withColumn(
            "window_end", shift_timestamp("window_start", CANDLE_WIDTH)
        )
        Lake(spark, folder).candles.replace_partitions(candles)

    return run_foreach_batch(
        pair_ticks(
            stream_distinct_prices(assets),
            stream_distinct_prices(rates),
            salting=salting,
        ),
        folder,
        process_batch,
    )


def sliding_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of average, min and max prices per series and sliding window, partitioned by day."""
    schema = f"{_WINDOW_SCHEMA}, avg_price double, min_price double, max_price double, ticks bigint, day date"
    return DayTable(spark, f"{folder}/sliding_windows", schema, CANDLE_KEY)


def update_sliding_windows(
    topic: Topic,
    folder: str,
    length: timedelta = 30 * MINUTE,
    step: timedelta = 10 * MINUTE,
) -> Batches:
    """Upsert the aggregates of sliding windows that receive new ticks."""
    windows = (
        stream_distinct_prices(topic)
        .groupBy(
            *SERIES_KEY, F.window("ts", format_interval(length), format_interval(step))
        )
        .agg(
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count("*").alias("ticks"),
        )
    )
    sink = UpsertSink(sliding_table(topic.spark, folder), CANDLE_KEY)
    return run_foreach_batch(_with_window_bounds(windows), folder, sink, mode="update")


def session_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of closed sessions, partitioned by the day of their last tick."""
    schema = "base string, quote string, first_ts timestamp, last_ts timestamp, deliveries bigint, day date"
    return DayTable(spark, f"{folder}/sessions", schema)


def append_sessions(
    topic: Topic, folder: str, longest_pause: timedelta = 5 * MINUTE
) -> Batches:
    """Sessionize ticks by series and append each session once no on-time tick can extend it.

    Sessions are merged within each partition before the shuffle, so a high-volume series shuffles few rows.
    """
    sessions = (
        stream_on_time_ticks(topic)
        .groupBy(*SERIES_KEY, F.session_window("ts", format_interval(longest_pause)))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("deliveries"),
        )
    )
    return run_append_stream(
        sessions.withColumn("day", utc_day("last_ts")),
        folder,
        session_table(topic.spark, folder),
    )


def read_all_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closed sessions plus the open sessions in the stopped stream's state store."""
    closed_sessions = session_table(spark, folder).read().drop("day")
    if not has_completed_batch(spark, folder):
        return closed_sessions
    return closed_sessions.union(
        read_state(spark, folder).select(*SERIES_KEY, "min", "max", "count")
    )


def _with_window_bounds(df: DataFrame) -> DataFrame:
    start = F.col("window.start")
    end = F.col("window.end")
    return df.withColumns(
        {"window_start": start, "window_end": end, "day": utc_day(start)}
    ).drop("window")


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset topic into append-only 10-minute candles.

    Returns one row per series and closed window, in the series' original quote currency.
    The latest windows are still open and are not included.
    """
    folder = new_unique_path(spark, "closed-candles")
    replay(spark, data_dir, [ASSET], partial(append_closed_candles, folder=folder))
    return closed_candle_table(spark, folder).read().drop("day")


def stream_converted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset and rate topics into local-currency candles, updated on each micro-batch.

    Returns one row per asset, local currency and window, including open windows. Late ticks are excluded.
    """
    folder = new_unique_path(spark, "converted-candles")
    replay(spark, data_dir, FEEDS, partial(update_converted_candles, folder=folder))
    return Lake(spark, folder).candles.read().drop("window_end", "day")


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate topic into average, min and max prices over 30-minute windows sliding every 10 minutes.

    Returns one row per pair and window, including open windows. Late ticks are excluded.
    """
    folder = new_unique_path(spark, "sliding-rates")
    replay(spark, data_dir, [RATE], partial(update_sliding_windows, folder=folder))
    return sliding_table(spark, folder).read().drop("day")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate topic into uptime sessions per pair, split on gaps longer than five minutes.

    Returns one row per session, including open sessions, with its first and last timestamps and delivery count.
    """
    folder = new_unique_path(spark, "sessions")
    replay(spark, data_dir, [RATE], partial(append_sessions, folder=folder))
    return read_all_sessions(spark, folder)
