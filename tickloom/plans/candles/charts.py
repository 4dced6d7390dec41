"""The candle table and its variants: rollups, gap-filled candles, and daily candles in home market time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MINUTE,
    floor_time,
    shift_timestamp,
    window_index,
    window_index_to_timestamp,
    utc_day,
)
from tickloom.market import ASSET, CANDLE_WIDTH, HOME_UTC_OFFSET, RATE
from tickloom.operators.candles import (
    CANDLE_KEY,
    CANDLE_PRICES,
    converted_candles,
    finalize_candles,
    merge_candles,
    build_partial_candles,
    build_partial_converted_candles,
)
from tickloom.operators.pairs import pair_ticks, prefilter_rates
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    deduplicate_ticks,
    positively_priced,
    priced,
)
from tickloom.plans.inputs import read_archive_pairs, read_archives
from tickloom.plans.quality.continuity import with_spike_flag
from tickloom.sources.lake import Lake
from tickloom.sources.tables import read_ticks
from tickloom.workspace import new_unique_path

CHART_MINUTES = (10, 60, 240, 1440)


def roll_up_candles(
    pairs: DataFrame, widths: Sequence[int] = CHART_MINUTES
) -> DataFrame:
    """Build candles at several widths, in minutes, by scanning the pairs once and merging the narrowest candles."""
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(f"every width must be a multiple of the narrowest: {widths}")
    windows = F.array(
        *(
            F.struct(
                F.lit(width).alias("width_minutes"),
                floor_time("start", width * MINUTE).alias("window_start"),
            )
            for width in widths
        )
    )
    partial_candles = build_partial_converted_candles(
        pairs, min_width * MINUTE
    ).withColumnRenamed("window_start", "start")
    candles = finalize_candles(
        merge_candles(
            partial_candles.select("*", F.inline(windows)),
            ["width_minutes", *CANDLE_KEY],
        )
    )
    return candles.select(
        "width_minutes", *CANDLE_KEY, *CANDLE_PRICES, F.col("ticks").alias("pairs")
    )


def build_gap_filled_candles(
    ticks: DataFrame, width: timedelta = CANDLE_WIDTH, max_fill_windows: int = 144
) -> DataFrame:
    """Build candles in each series' quote currency, forward-filling the close for up to ``max_fill_windows`` per gap."""
    keys = [*SERIES_KEY, window_index("ts", width).alias("slot")]
    candles = finalize_candles(
        build_partial_candles(deduplicate_ticks(priced(ticks)), keys, "price", ["ts"])
    )
    next_slot = F.lead("slot").over(Window.partitionBy(*SERIES_KEY).orderBy("slot"))
    fill_count = F.least(
        F.coalesce(next_slot - F.col("slot") - 1, F.lit(0)), F.lit(max_fill_windows)
    )
    grid = candles.withColumn("fills", fill_count).withColumn(
        "step", F.explode(F.sequence(F.lit(0), "fills"))
    )
    has_ticks = F.col("step") == 0
    return grid.select(
        *SERIES_KEY,
        window_index_to_timestamp(F.col("slot") + F.col("step"), width).alias(
            "window_start"
        ),
        *(
            F.when(has_ticks, F.col(name)).otherwise(F.col("close_price")).alias(name)
            for name in ("open_price", "close_price", "max_price", "min_price")
        ),
        F.when(has_ticks, F.col("ticks")).otherwise(0).alias("ticks"),
    )


def build_local_day_candles(
    ticks: DataFrame, utc_offset: timedelta = HOME_UTC_OFFSET
) -> DataFrame:
    """Build daily candles at a fixed UTC offset, with the ratio of each close to the previous day's close."""
    keys = [*SERIES_KEY, utc_day(shift_timestamp("ts", utc_offset)).alias("local_day")]
    candles = finalize_candles(
        build_partial_candles(
            deduplicate_ticks(positively_priced(ticks)), keys, "price", ["ts"]
        )
    )
    previous_day_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-1, -1)
    )
    change_ratio = F.col("close_price") / F.max("close_price").over(previous_day_window)
    return candles.select(
        *SERIES_KEY,
        "local_day",
        *CANDLE_PRICES,
        "ticks",
        change_ratio.alias("change_ratio"),
    )


def remove_spikes(ticks: DataFrame) -> DataFrame:
    """Return the latest positively priced delivery of each tick, dropping outliers relative to nearby ticks."""
    return (
        with_spike_flag(ticks)
        .filter(~F.col("is_spike"))
        .select("tick_id", *TICK_KEY, "price")
    )


def build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's converted prices, then build the 10-minute local-currency candle table from them.

    Returns the stored table: one row per asset, local currency and window that has pairs.
    """
    lake = Lake(spark, new_unique_path(spark, "lake"))
    lake.converted.overwrite(read_archive_pairs(spark, data_dir))
    lake.candles.overwrite(converted_candles(lake.converted.read()))
    return lake.candles.read()


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mutually consistent 10-minute, 1-hour, 4-hour and daily local-currency candles.

    One row per width, asset, local currency and window. Means are computed over pairs, not as means of means.
    """
    return roll_up_candles(read_archive_pairs(spark, data_dir))


def despiked_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 10-minute local-currency candles, removing spikes from both feeds so they cannot distort highs and lows.

    The schema matches the candle table. Spikes are the ticks that ``price_spikes`` would flag.
    """
    assets, rates = read_archives(spark, data_dir)
    return converted_candles(
        pair_ticks(remove_spikes(assets), remove_spikes(prefilter_rates(assets, rates)))
    )


def fill_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled 10-minute candles, forward-filling the last close for up to a day.

    One row per series and window, in the series' quote currency. Filled windows have a tick count of zero.
    """
    return build_gap_filled_candles(read_ticks(spark, data_dir, ASSET))


def local_day_rate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rate's daily candles and day-over-day change in home market time.

    One row per pair and local day. The change is null after a day without ticks.
    """
    return build_local_day_candles(read_ticks(spark, data_dir, RATE))
