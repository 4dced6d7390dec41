"""Streaming alerts for sudden price jumps and prices outside their historical range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import is_outside, is_positive
from tickloom.functions.times import window_index, utc_day
from tickloom.market import ASSET, RATE
from tickloom.operators.ordered import TIME_BLOCK, with_running_aggregates
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    has_series_key,
    positively_priced,
)
from tickloom.sources.day_table import DayTable
from tickloom.sources.tables import read_ticks
from tickloom.sources.topics import Topic
from tickloom.streaming.replay import replay
from tickloom.streaming.runtime import Batches, run_foreach_batch, run_append_stream
from tickloom.streaming.sinks import IdempotentAppendSink, CarryoverStore, cached
from tickloom.workspace import materialize, new_unique_path

_PRICE_SCHEMA = "base string, quote string, ts timestamp, price double"


def jump_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of price jump alerts, partitioned by day."""
    schema = f"record_id bigint, {_PRICE_SCHEMA}, previous_ts timestamp, previous_price double, change_ratio double"
    return DayTable(spark, f"{folder}/jumps", f"{schema}, day date", ["ts"])


def alert_on_jumps(
    topic: Topic, folder: str, steady: tuple[float, float] = (0.99, 1.01)
) -> Batches:
    """Append an alert for each tick whose price ratio to the last accepted tick is outside the ``steady`` range.

    A tick is accepted if its event time is later than that of all earlier arrivals, so the last accepted tick
    is a running maximum. This is computed in time blocks, because a stateful function per series would send
    a hot series through a single task. Only the latest tick of each series is carried over to the next batch.
    """
    state_store = CarryoverStore(topic.spark, folder, _PRICE_SCHEMA)
    append_alerts = IdempotentAppendSink(
        jump_table(topic.spark, folder), ["record_id"], folder
    )
    arrival_order = ["received_at", "tick_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Carried-over ticks have a null arrival time, so they sort before the current batch.
        ticks = (
            batch_df.unionByName(state_store.into(batch_id), allowMissingColumns=True)
            .groupBy(*TICK_KEY)
            .agg(F.min(F.struct(*arrival_order, "price")).alias("first"))
            .select(*TICK_KEY, "first.*")
        )
        with cached(ticks):
            aggregates = {"previous": (F.max, F.struct("ts", "price"))}
            with_previous = with_running_aggregates(
                ticks,
                SERIES_KEY,
                arrival_order,
                window_index("received_at", TIME_BLOCK),
                aggregates,
                inclusive=False,
            )
            append_alerts(_detect_jumps(with_previous, steady), batch_id)
            latest = ticks.groupBy(*SERIES_KEY).agg(
                F.max("ts").alias("ts"), F.max_by("price", "ts").alias("price")
            )
            state_store.leave(latest, batch_id)

    valid_ticks = positively_priced(topic.stream_ticks()).filter(
        F.col("ts") <= F.col("received_at")
    )
    return run_foreach_batch(valid_ticks, folder, process_batch)


def _detect_jumps(ticks: DataFrame, steady: tuple[float, float]) -> DataFrame:
    change_ratio = F.col("price") / F.col("previous.price")
    return ticks.filter(
        (F.col("ts") > F.col("previous.ts")) & is_outside(change_ratio, steady)
    ).withColumns(
        {
            "record_id": F.col("tick_id"),
            "previous_ts": F.col("previous.ts"),
            "previous_price": F.col("previous.price"),
            "change_ratio": change_ratio,
            "day": utc_day("ts"),
        }
    )


def breakout_table(spark: SparkSession, folder: str) -> DayTable:
    """Return the table of prices outside their historical range, partitioned by day."""
    schema = f"record_id bigint, {_PRICE_SCHEMA}, side string, bound double, day date"
    return DayTable(spark, f"{folder}/range_breaks", schema)


def compute_price_ranges(archive: DataFrame) -> DataFrame:
    """Return the all-time minimum and maximum positive price of each series."""
    prices = archive.filter(has_series_key() & is_positive("price"))
    return prices.groupBy(*SERIES_KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )


def alert_on_range_breaks(topic: Topic, ranges: DataFrame, folder: str) -> Batches:
    """Append an alert for each tick strictly outside its series' range. The stream-static join is stateless."""
    price = F.col("price")
    low = F.col("low")
    high = F.col("high")
    breakouts = (
        positively_priced(topic.stream_ticks())
        .join(ranges, list(SERIES_KEY))
        .filter((price < low) | (price > high))
    )
    alerts = breakouts.withColumns(
        {
            "record_id": F.col("tick_id"),
            "side": F.when(price > high, "high").otherwise("low"),
            "bound": F.when(price > high, high).otherwise(low),
            "day": utc_day("ts"),
        }
    )
    return run_append_stream(alerts, folder, breakout_table(topic.spark, folder))


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate topic and flag each rate that differs from the previous one by more than one percent.

    Returns the alerts, each with the rate it was compared to.
    """
    folder = new_unique_path(spark, "jump-alerts")
    replay(spark, data_dir, [RATE], partial(alert_on_jumps, folder=folder))
    return jump_table(spark, folder).read().drop("day")


def stream_range_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the asset topic and flag each price above the archive's high or below its low.

    Returns the flagged records, each with the bound it crossed. The stream does not update the bounds.
    """
    folder = new_unique_path(spark, "range-breaks")
    ranges = materialize(
        compute_price_ranges(read_ticks(spark, data_dir, ASSET)), "ranges"
    )
    replay(
        spark,
        data_dir,
        [ASSET],
        partial(alert_on_range_breaks, ranges=ranges, folder=folder),
    )
    return breakout_table(spark, folder).read().drop("day")
