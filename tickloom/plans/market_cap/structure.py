"""Market composition: per-asset market share, a cap-weighted index and implied supply."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import is_outside
from tickloom.functions.times import floor_time, utc_day
from tickloom.market import ASSET, CANDLE_WIDTH
from tickloom.operators.candles import get_latest_ticks, with_previous_window
from tickloom.operators.median import exact_median
from tickloom.operators.ordered import with_running_aggregates, with_range_blocks
from tickloom.operators.ticks import (
    SERIES_KEY,
    filter_valid_market_caps,
    deduplicate_ticks,
)
from tickloom.sources.tables import read_ticks


def compute_daily_market_shares(ticks: DataFrame) -> DataFrame:
    """Compute each asset's rank and market share within its quote currency from its last market cap of the day.

    The data is skewed towards one quote, so the ranking is partitioned by market cap range rather than by quote alone.
    """
    market_keys = ["day", "quote"]
    rank_order = [F.col("market_cap").desc(), F.col("base")]
    caps = get_latest_ticks(
        filter_valid_market_caps(ticks),
        [utc_day("ts").alias("day"), *SERIES_KEY],
        "market_cap",
    )
    caps = with_range_blocks(
        caps.select(*market_keys, "base", "market_cap"), [*market_keys, *rank_order]
    )
    running_aggs = {
        "place": (F.sum, F.lit(1)),
        "running_cap": (F.sum, F.col("market_cap")),
    }
    ranked = with_running_aggregates(
        caps, market_keys, rank_order, F.col("block"), running_aggs
    )
    market_totals = caps.groupBy(*market_keys).agg(F.sum("market_cap").alias("whole"))
    previous_day_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return ranked.join(market_totals, market_keys).select(
        *market_keys,
        "base",
        "market_cap",
        (F.col("market_cap") / F.col("whole")).alias("cap_share"),
        (F.col("running_cap") / F.col("whole")).alias("running_share"),
        F.col("place").cast("int"),
        F.max("place").over(previous_day_window).cast("int").alias("previous_place"),
    )


def compute_chained_index(
    ticks: DataFrame,
    base_level: float = 1000.0,
    ratio_bounds: tuple[float, float] = (0.8, 1.25),
) -> DataFrame:
    """Compute an index per quote as the cumulative product of each window's cap-weighted mean price ratio.

    Only assets priced in both consecutive windows are included, so listings and delistings do not move the index.
    Price ratios outside ``ratio_bounds`` are excluded to filter out bad ticks.
    """
    keys = [floor_time("ts", CANDLE_WIDTH).alias("window_start"), *SERIES_KEY]
    closes = with_previous_window(
        get_latest_ticks(filter_valid_market_caps(ticks), keys, "price", "market_cap"),
        "price",
        "market_cap",
    )
    ratio = F.col("price") / F.col("previous_price")
    weight = F.col("previous_market_cap")
    step_ratios = (
        closes.filter(ratio.between(*ratio_bounds))
        .groupBy("quote", "window_start")
        .agg(
            F.count("*").alias("members"),
            (F.sum(ratio * weight) / F.sum(weight)).alias("step_ratio"),
        )
    )
    cumulative_window = Window.partitionBy("quote").orderBy("window_start")
    return step_ratios.withColumn(
        "index_level", base_level * F.product("step_ratio").over(cumulative_window)
    )


def detect_supply_jumps(
    ticks: DataFrame, tolerance_band: tuple[float, float] = (0.995, 1.005)
) -> DataFrame:
    """Find days whose median supply (market cap / price) relative to the previous observed day is outside ``tolerance_band``."""
    implied_supply = deduplicate_ticks(filter_valid_market_caps(ticks)).select(
        *SERIES_KEY,
        "ts",
        utc_day("ts").alias("day"),
        (F.col("market_cap") / F.col("price")).alias("supply"),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    return (
        exact_median(implied_supply, [*SERIES_KEY, "day"], "supply")
        .withColumns(
            {
                "previous_day": F.lag("day").over(series_window),
                "previous_supply": F.lag("supply").over(series_window),
            }
        )
        .withColumn("supply_ratio", F.try_divide("supply", "previous_supply"))
        .filter(is_outside("supply_ratio", tolerance_band))
    )


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by daily market share, alongside their previous day's rank.

    Returns one row per day, quote and asset. The cumulative share measures market concentration.
    """
    return compute_daily_market_shares(read_ticks(spark, data_dir, ASSET))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted price index for each quote currency.

    Returns one row per quote and 10-minute window that has constituents. The base level is 1000.
    """
    return compute_chained_index(read_ticks(spark, data_dir, ASSET))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a coin's implied supply changed by more than 0.5%.

    Each row has the day's supply, the supply on the series' previous observed day, and their ratio.
    """
    return detect_supply_jumps(read_ticks(spark, data_dir, ASSET))
