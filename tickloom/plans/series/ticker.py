"""Ticker statistics: trailing highs, lows and price changes, and time-weighted average prices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    shift_timestamp,
    window_index,
    window_index_to_timestamp,
)
from tickloom.market import ASSET
from tickloom.operators.ordered import TIME_BLOCK
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    deduplicate_ticks,
    positively_priced,
    priced,
)
from tickloom.sources.tables import read_ticks

# Row roles within a time block. Their order breaks ties between rows with the same timestamp.
_BLOCKS_BETWEEN, _DAY_AGO, _HOUR_AGO, _TICK = range(4)


def with_trailing_24h_stats(
    ticks: DataFrame,
    max_age: timedelta = 10 * MINUTE,
    block_duration: timedelta = TIME_BLOCK,
) -> DataFrame:
    """Add the trailing 24-hour high and low, and the ratios to the prices as of 1 and 24 hours earlier.

    A price is forward-filled for at most ``max_age``. ``block_duration`` must divide a day evenly.

    A sliding window frame would rescan a day of ticks for every tick, in one task per series. Instead,
    each tick is copied one hour and one day forward, so every time block can be processed independently.
    A tick's 24-hour window combines its own block up to that tick, the preceding full blocks, and the
    day-shifted copies that follow it in its block.
    """
    deduplicated = deduplicate_ticks(positively_priced(ticks))
    block_rows = _add_time_shifted_copies(
        deduplicated, max_age, block_duration
    ).unionByName(
        _compute_trailing_block_extremes(deduplicated, block_duration),
        allowMissingColumns=True,
    )
    role, price = F.col("role"), F.col("price")
    block_window = Window.partitionBy(*SERIES_KEY, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = block_window.orderBy("ts", "role")
    following_window = block_window.orderBy(F.desc("ts"), F.desc("role"))
    recent_price = F.when(role.isin(_BLOCKS_BETWEEN, _TICK), price)
    day_ago_price = F.when(role == _DAY_AGO, price)

    def ratio_to_lagged_price(lag_role: int) -> Column:
        lagged_price, shifted_ts = (
            F.last(F.when(role == lag_role, F.col(name)), True).over(preceding_window)
            for name in ("price", "ts")
        )
        return F.when(
            F.col("ts") <= shift_timestamp(shifted_ts, max_age), price / lagged_price
        )

    stats = {
        "high_24h": F.greatest(
            F.max(recent_price).over(preceding_window),
            F.max(day_ago_price).over(following_window),
        ),
        "low_24h": F.least(
            F.min(recent_price).over(preceding_window),
            F.min(day_ago_price).over(following_window),
        ),
        "ratio_1h": ratio_to_lagged_price(_HOUR_AGO),
        "ratio_24h": ratio_to_lagged_price(_DAY_AGO),
    }
    return (
        block_rows.withColumns(stats)
        .filter(role == _TICK)
        .select("tick_id", *TICK_KEY, price, *stats)
    )


def _add_time_shifted_copies(
    ticks: DataFrame, max_age: timedelta, block_duration: timedelta
) -> DataFrame:
    """Return each tick plus copies shifted by an hour and a day, replicated to every block they reach within ``max_age``."""

    def build_copy(role: int, offset: timedelta, ttl: timedelta) -> Column:
        blocks = F.sequence(
            window_index(shift_timestamp("ts", offset), block_duration),
            window_index(shift_timestamp("ts", offset + ttl), block_duration),
        )
        return F.struct(
            F.lit(role).alias("role"),
            shift_timestamp("ts", offset).alias("ts"),
            blocks.alias("blocks"),
        )

    zero = timedelta(0)
    copies = F.array(
        build_copy(_TICK, zero, zero),
        build_copy(_HOUR_AGO, HOUR, max_age),
        build_copy(_DAY_AGO, DAY, max_age),
    )
    replicated = ticks.select(*SERIES_KEY, "tick_id", "price", F.inline(copies))
    return replicated.withColumn("block", F.explode("blocks")).drop("blocks")


def _compute_trailing_block_extremes(
    ticks: DataFrame, block_duration: timedelta
) -> DataFrame:
    """Return two rows at the start of each block: the high and low of the full blocks in its trailing day."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("block")
        .rangeBetween(1 - DAY // block_duration, -1)
    )
    return (
        ticks.groupBy(*SERIES_KEY, window_index("ts", block_duration).alias("block"))
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn(
            "extremes",
            F.array(
                F.max("high").over(trailing_window), F.min("low").over(trailing_window)
            ),
        )
        .select(
            *SERIES_KEY,
            "block",
            window_index_to_timestamp("block", block_duration).alias("ts"),
            F.lit(_BLOCKS_BETWEEN).alias("role"),
            F.explode("extremes").alias("price"),
        )
    )


def compute_hourly_twap(
    ticks: DataFrame, max_age: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute hourly average prices, weighted by the time until the next tick, capped at ``max_age``.

    Each tick is replicated to every hour in which it may still be valid, so hours are computed independently.
    """
    hours = F.sequence(
        window_index("ts", HOUR),
        window_index(shift_timestamp("ts", max_age - MICROSECOND), HOUR),
    )
    next_ts = F.lead("ts").over(
        Window.partitionBy(*SERIES_KEY, "hour_start").orderBy("ts")
    )
    valid_until = F.least(
        next_ts, shift_timestamp("ts", max_age), shift_timestamp("hour_start", HOUR)
    )
    return (
        deduplicate_ticks(priced(ticks))
        .withColumn("hour", F.explode(hours))
        .withColumn("hour_start", window_index_to_timestamp("hour", HOUR))
        .withColumn(
            "stood",
            F.unix_micros(valid_until) - F.unix_micros(F.greatest("ts", "hour_start")),
        )
        .filter(F.col("stood") > 0)
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            (F.sum(F.col("price") * F.col("stood")) / F.sum("stood")).alias(
                "weighted_price"
            ),
            (F.sum("stood") / to_micros(SECOND)).alias("covered_seconds"),
        )
    )


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset tick with its trailing 24-hour range and its 1-hour and 24-hour price ratios.

    One row per tick. A ratio is null if the series had no tick in the ten minutes up to the lookback time.
    """
    return with_trailing_24h_stats(read_ticks(spark, data_dir, ASSET))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted average prices (TWAP), which are not biased by bursts of ticks.

    One row per series and hour, with the number of seconds covered by a valid price.
    """
    return compute_hourly_twap(read_ticks(spark, data_dir, ASSET))
