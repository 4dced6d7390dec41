"""Join asset ticks to rate ticks to convert their prices into a local currency."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_day
from tickloom.market import PAIR_TOLERANCE
from tickloom.operators.joins import SaltingConfig, JoinSide, interval_join
from tickloom.operators.ticks import deduplicate_ticks, priced
from tickloom.workspace import materialize

PAIR_KEY = ("asset_tick_id", "rate_tick_id")
# Sort order that determines the first and last pair.
PAIR_ORDER = ("rate_ts", "asset_ts", "asset_tick_id")


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``prefix`` to every column name."""
    return df.toDF(*(prefix + name for name in df.columns))


def join_rates(
    assets: DataFrame,
    rates: DataFrame,
    how: str = "inner",
    tolerance: timedelta = PAIR_TOLERANCE,
    salting: SaltingConfig | None = None,
) -> DataFrame:
    """Interval-join assets to rates, matching the asset's ``quote`` to the rate's ``base``.

    A rate matches if its ``ts`` is less than ``tolerance`` before the asset's or at most ``tolerance`` after.
    Output columns are named ``asset_*`` and ``rate_*``. Supports batch and streaming DataFrames.
    """
    return interval_join(
        JoinSide(prefix_columns(assets, "asset_"), key="asset_quote", ts="asset_ts"),
        JoinSide(prefix_columns(rates, "rate_"), key="rate_base", ts="rate_ts"),
        tolerance,
        how,
        salting,
    )


def with_conversion(pairs: DataFrame) -> DataFrame:
    """Add ``converted_price`` and the ``day`` partition column, which is the UTC date of the rate."""
    converted_price = F.col("asset_price") * F.col("rate_price")
    return pairs.withColumns(
        {"converted_price": converted_price, "day": utc_day("rate_ts")}
    )


def pair_ticks(
    assets: DataFrame,
    rates: DataFrame,
    tolerance: timedelta = PAIR_TOLERANCE,
    salting: SaltingConfig | None = None,
) -> DataFrame:
    """Return every matching pair of asset and rate ticks, with ``converted_price`` and the rate's ``day``."""
    return with_conversion(join_rates(assets, rates, "inner", tolerance, salting))


def pair_archived_ticks(
    assets: DataFrame,
    rates: DataFrame,
    filter_valid: Callable[[DataFrame], DataFrame] = priced,
) -> DataFrame:
    """Pair ticks from two raw archives, using each tick's latest delivery that passes ``filter_valid``."""
    return pair_ticks(
        deduplicate_ticks(filter_valid(assets)),
        deduplicate_ticks(filter_valid(prefilter_rates(assets, rates))),
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the latest delivery with a non-null price on each side."""
    return with_conversion(
        pairs.filter(F.col("converted_price").isNotNull())
        .groupBy("asset_base", "asset_quote", "asset_ts", "rate_quote", "rate_ts")
        .agg(
            F.max("asset_tick_id").alias("asset_tick_id"),
            F.max_by("asset_price", "asset_tick_id").alias("asset_price"),
            F.max_by("asset_market_cap", "asset_tick_id").alias("asset_market_cap"),
            F.max("rate_tick_id").alias("rate_tick_id"),
            F.max_by("rate_price", "rate_tick_id").alias("rate_price"),
        )
    )


def to_local_price_series(pairs: DataFrame) -> DataFrame:
    """Rename pair columns to the price series schema: ``base``, ``quote`` and the intermediate currency ``via``."""
    return pairs.withColumnsRenamed(
        {"asset_base": "base", "asset_quote": "via", "rate_quote": "quote"}
    )


def with_record_ids(pairs: DataFrame) -> DataFrame:
    """Rename ``*_tick_id`` to ``*_record_id`` for pairs read from topics, where the IDs are record offsets."""
    return pairs.withColumnsRenamed(
        {"asset_tick_id": "asset_record_id", "rate_tick_id": "rate_record_id"}
    )


def affected_day_aggregates() -> list[Column]:
    """Return aggregates that collect the days affected by pairs: rate days for candles, asset days for totals."""
    return [
        F.collect_set("day").alias("rate_days"),
        F.collect_set(utc_day("asset_ts")).alias("asset_days"),
    ]


def prefilter_rates(assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Filter out rates whose base is not the quote currency of any asset tick.

    Assets are quoted in only a few stablecoins, while the exchange lists every coin. The distinct quotes are
    materialised so that Spark has size statistics and can drop the other rates right after the scan.
    """
    quotes = materialize(
        assets.select(F.col("quote").alias("base")).distinct(), "quotes"
    )
    return rates.join(quotes, "base", "left_semi").select(*rates.columns)
