"""Three strategies for matching rates to an asset tick: all within tolerance, nearest, or as-of."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import seconds_between
from tickloom.market import HOME_CURRENCY
from tickloom.operators.joins import JoinSide, as_of_join
from tickloom.operators.pairs import (
    PAIR_KEY,
    PAIR_ORDER,
    to_local_price_series,
    prefix_columns,
    prefilter_rates,
)
from tickloom.operators.ticks import SERIES_KEY, TICK_KEY, deduplicate_ticks, priced
from tickloom.plans.inputs import read_archive_pairs, read_archives


def convert_at_latest_rate(
    assets: DataFrame, rates: DataFrame, currency: str = HOME_CURRENCY
) -> DataFrame:
    """Convert each asset tick to ``currency`` at the latest rate at or before it. Unmatched ticks get nulls."""
    asset_ticks = deduplicate_ticks(priced(assets))
    rate_ticks = prefix_columns(
        deduplicate_ticks(
            priced(prefilter_rates(assets, rates)).filter(F.col("quote") == currency)
        ),
        "rate_",
    )
    joined = as_of_join(
        JoinSide(asset_ticks, key="quote", ts="ts"),
        JoinSide(
            rate_ticks.select("rate_base", "rate_ts", "rate_price"),
            key="rate_base",
            ts="rate_ts",
        ),
    )
    return joined.select(
        "tick_id",
        *TICK_KEY,
        "price",
        "rate_ts",
        "rate_price",
        seconds_between("rate_ts", "ts").alias("rate_age_seconds"),
        (F.col("price") * F.col("rate_price")).alias("converted_price"),
    )


def get_nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pair nearest in time for each asset tick and local currency. Ties go to the earlier rate."""
    offset_micros = F.unix_micros("rate_ts") - F.unix_micros("asset_ts")
    # Encode distance and tie-breaker in one number so that Spark can use hash aggregation instead of sorting.
    distance_key = 2 * F.abs(offset_micros) + (offset_micros > 0).cast("bigint")
    nearest_cols = (
        F.min_by(name, distance_key).alias(name)
        for name in ("rate_tick_id", "rate_ts", "converted_price")
    )
    by_tick_and_currency = to_local_price_series(pairs).groupBy(
        "asset_tick_id", "quote", "base", "asset_ts"
    )
    return by_tick_and_currency.agg(*nearest_cols, F.count("*").alias("candidates"))


def get_latest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the latest pair by event time for each asset and local currency."""
    latest_pair = F.max(F.struct(*PAIR_ORDER, "via", "converted_price")).alias("last")
    latest_by_series = (
        to_local_price_series(pairs).groupBy(*SERIES_KEY).agg(latest_pair)
    )
    return latest_by_series.select(
        *SERIES_KEY, "last.via", "last.asset_ts", "last.rate_ts", "last.converted_price"
    )


def convert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every archived asset tick at each rate within 30 seconds of it.

    One row per pair, with the original values of both ticks. Ticks without a matching rate are dropped.
    """
    asset_cols = ("asset_base", "asset_quote", "asset_price", "asset_ts")
    rate_cols = ("rate_quote", "rate_price", "rate_ts")
    return read_archive_pairs(spark, data_dir).select(
        *PAIR_KEY, *asset_cols, *rate_cols, "converted_price", "day"
    )


def convert_at_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every asset tick at the last known home-currency rate, which covers rate feed outages.

    One row per asset tick, with the rate used and its age. A later rate is never used.
    """
    return convert_at_latest_rate(*read_archives(spark, data_dir))


def convert_at_nearest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each asset tick once per local currency, at the nearest rate within 30 seconds.

    One row per asset tick and local currency, with the number of candidate rates.
    """
    return get_nearest_pairs(read_archive_pairs(spark, data_dir))


def latest_converted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price in each local currency.

    One row per asset and local currency; ``via`` is the stablecoin used for the conversion.
    """
    return get_latest_pairs(read_archive_pairs(spark, data_dir))
