"""Total market cap, per timestamp or resampled to a regular time grid."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import finite_or_null
from tickloom.functions.times import (
    HOUR,
    MICROSECOND,
    shift_timestamp,
    window_index,
    window_index_to_timestamp,
)
from tickloom.market import ASSET, CANDLE_WIDTH, HOME_CURRENCY
from tickloom.operators.candles import get_latest_ticks
from tickloom.operators.joins import JoinSide, as_of_join
from tickloom.operators.pairs import join_rates, prefix_columns, prefilter_rates
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    filter_valid_market_caps,
    identified,
    deduplicate_ticks,
    positively_priced,
    priced,
)
from tickloom.operators.totals import TOTAL_KEY, sum_market_caps, paired_market_cap
from tickloom.plans.inputs import read_archive_pairs, read_archives
from tickloom.sources.lake import Lake
from tickloom.sources.tables import read_ticks
from tickloom.workspace import new_unique_path


def compute_convertible_totals(assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum the market caps of asset ticks that have a matching rate, without building tick-level pairs.

    Ticks with the same timestamp and quote match the same rates, so they are aggregated before the join.
    """
    totals = sum_market_caps(deduplicate_ticks(priced(assets)))
    rate_times = priced(prefilter_rates(assets, rates)).select("base", "ts").distinct()
    return join_rates(totals, rate_times, "left_semi").toDF(*totals.columns)


def get_top_rows(
    df: DataFrame, order_cols: tuple[str, ...], limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_cols``, with a 1-based row number in ``place``."""
    row_struct = F.struct(
        *order_cols, *(name for name in df.columns if name not in order_cols)
    )
    collected = (
        df.orderBy(*order_cols)
        .limit(limit)
        .agg(F.array_sort(F.collect_list(row_struct)).alias("rows"))
    )
    indexed = collected.select(F.posexplode("rows").alias("index", "row"))
    return indexed.select(
        (F.col("index") + 1).alias("place"), *(f"row.{name}" for name in df.columns)
    )


def compare_raw_and_deduplicated_totals(
    assets: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare the market cap summed over the raw join with the deduplicated total.

    Duplicates on both sides can cause a join explosion, so each side is pre-aggregated and the counts multiplied.
    """
    cap = finite_or_null("market_cap")
    asset_totals = (
        identified(assets)
        .groupBy(*TICK_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.sum(cap).alias("delivered"),
            F.max_by(cap, "tick_id").alias("single"),
        )
        .groupBy(*TOTAL_KEY)
        .agg(
            F.count("*").alias("bases"),
            *(F.sum(name).alias(name) for name in ("copies", "delivered", "single")),
        )
    )
    rate_counts = (
        identified(prefilter_rates(assets, rates))
        .groupBy("base", "ts")
        .agg(F.count("*").alias("copies"))
    )
    return (
        join_rates(asset_totals, rate_counts)
        .groupBy(F.col("asset_ts").alias("ts"), F.col("asset_quote").alias("quote"))
        .agg(
            F.sum(F.col("asset_copies") * F.col("rate_copies")).alias("pairs"),
            F.max("asset_bases").alias("assets"),
            F.sum(F.col("asset_delivered") * F.col("rate_copies")).alias(
                "delivered_total"
            ),
            F.max("asset_single").alias("single_total"),
        )
    )


def resample_totals(
    ticks: DataFrame, interval: timedelta = CANDLE_WIDTH, max_age: timedelta = HOUR
) -> DataFrame:
    """Sum each series' latest market cap newer than ``max_age`` at every multiple of ``interval``.

    Only the last tick between two grid points can contribute, so the rest are dropped before the forward fill.
    """
    return _sum_contributions(
        _forward_fill_to_grid(
            _get_latest_per_grid_point(filter_valid_market_caps(ticks), interval),
            interval,
            max_age,
        ),
        interval,
    )


def resample_home_totals(
    assets: DataFrame,
    rates: DataFrame,
    home_currency: str = HOME_CURRENCY,
    interval: timedelta = CANDLE_WIDTH,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Like :func:`resample_totals`, but compute one total across all quotes, counting each coin once.

    Market caps are converted at the last positive rate at or before their tick. Each coin contributes its
    latest converted cap; coins with no convertible cap are counted in ``unvalued_assets``.
    """
    home_rates = deduplicate_ticks(
        positively_priced(prefilter_rates(assets, rates)).filter(
            F.col("quote") == home_currency
        )
    )
    converted = as_of_join(
        JoinSide(
            _get_latest_per_grid_point(filter_valid_market_caps(assets), interval),
            key="quote",
            ts="ts",
        ),
        JoinSide(
            prefix_columns(home_rates.select("base", "ts", "price"), "rate_"),
            key="rate_base",
            ts="rate_ts",
        ),
    ).withColumn("market_cap", F.col("market_cap") * F.col("rate_price"))
    preferred_tick = F.max(
        F.struct(
            F.col("market_cap").isNotNull().alias("is_valued"),
            "ts",
            "tick_id",
            "market_cap",
        )
    )
    coin_caps = (
        _forward_fill_to_grid(converted, interval, max_age)
        .groupBy("base", "mark_ts")
        .agg(preferred_tick.alias("best"))
    )
    unvalued_count = F.count_if(~F.col("is_valued")).alias("unvalued_assets")
    return _sum_contributions(
        coin_caps.select(F.lit(home_currency).alias("quote"), "mark_ts", "best.*"),
        interval,
        unvalued_count,
    )


def _get_latest_per_grid_point(ticks: DataFrame, interval: timedelta) -> DataFrame:
    first_grid_index = window_index(shift_timestamp("ts", -MICROSECOND), interval) + 1
    return get_latest_ticks(
        ticks, [first_grid_index.alias("first_mark"), *SERIES_KEY], "market_cap"
    )


def _forward_fill_to_grid(
    latest_ticks: DataFrame, interval: timedelta, max_age: timedelta
) -> DataFrame:
    next_tick_index = F.lead("first_mark").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_mark")
    )
    last_grid_index = F.least(
        next_tick_index - 1,
        window_index(shift_timestamp("ts", max_age - MICROSECOND), interval),
    )
    return (
        latest_ticks.withColumn("last_mark", last_grid_index)
        .filter(F.col("first_mark") <= F.col("last_mark"))
        .withColumn("mark", F.explode(F.sequence("first_mark", "last_mark")))
        .withColumn("mark_ts", window_index_to_timestamp("mark", interval))
    )


def _sum_contributions(
    contributions: DataFrame, interval: timedelta, *extra_aggs: Column
) -> DataFrame:
    return contributions.groupBy("quote", "mark_ts").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.count("market_cap").alias("assets"),
        F.count(
            F.when(
                shift_timestamp("ts", interval) <= F.col("mark_ts"), F.col("market_cap")
            )
        ).alias("stale_assets"),
        *extra_aggs,
    )


def build_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's converted prices, then build the table of market cap totals per timestamp from them.

    Returns the stored table: one row per timestamp and quote, covering asset ticks with a matching rate.
    """
    lake = Lake(spark, new_unique_path(spark, "lake"))
    lake.converted.overwrite(read_archive_pairs(spark, data_dir))
    lake.market_cap.overwrite(paired_market_cap(lake.converted.read()))
    return lake.market_cap.read()


def preview_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest market cap totals.

    These match the first rows of the market cap table, but are computed without writing any pairs.
    """
    return get_top_rows(
        compute_convertible_totals(*read_archives(spark, data_dir)).drop("assets"),
        TOTAL_KEY,
    )


def market_cap_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and multiple rate matches inflate a total summed over the raw join.

    Returns one row per matched timestamp and quote, with both the inflated and deduplicated totals.
    """
    return compare_raw_and_deduplicated_totals(*read_archives(spark, data_dir))


def aligned_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forward-filled market caps every ten minutes to remove reporting-time jitter.

    Returns one row per quote and grid point. A cap is stale after ten minutes and expires after an hour.
    """
    return resample_totals(read_ticks(spark, data_dir, ASSET))


def home_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total market cap in the home currency every ten minutes, across all quote currencies.

    Returns one row per grid point, as in :func:`aligned_market_cap`, plus the number of coins with no conversion rate.
    """
    return resample_home_totals(*read_archives(spark, data_dir))
