"""Local market reports based on converted prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.market import CANDLE_WIDTH, RATE
from tickloom.operators.candles import CANDLE_KEY
from tickloom.operators.pairs import PAIR_ORDER, to_local_price_series
from tickloom.operators.ticks import SERIES_KEY, deduplicate_ticks, positively_priced
from tickloom.plans.inputs import read_archive_pairs
from tickloom.sources.tables import read_ticks

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_premiums(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the ratio of each coin's mean local exchange price to its mean converted global price, per window."""

    def average_by_window(
        df: DataFrame, ts_col: str, price_col: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(
            *SERIES_KEY, floor_time(ts_col, CANDLE_WIDTH).alias("window_start")
        ).agg(F.avg(price_col).alias(output_col))

    global_prices = average_by_window(
        to_local_price_series(pairs), "rate_ts", "converted_price", "world_price"
    )
    local_prices = average_by_window(
        deduplicate_ticks(positively_priced(rates)), "ts", "price", "local_price"
    )
    return global_prices.join(local_prices, list(CANDLE_KEY)).withColumn(
        "premium_ratio", F.try_divide("local_price", "world_price")
    )


def compute_daily_attribution(pairs: DataFrame) -> DataFrame:
    """Compute the daily last-to-first ratio of the asset price, the rate and the converted price."""
    ratios = {
        "asset_ratio": "asset_price",
        "rate_ratio": "rate_price",
        "total_ratio": "converted_price",
    }
    by_day = to_local_price_series(pairs).groupBy("base", "via", "quote", "day")
    return by_day.agg(
        *(
            _last_to_first_ratio(price_col).alias(name)
            for name, price_col in ratios.items()
        )
    )


def rank_daily_movers(pairs: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers and losers per day and local currency.

    Spark pushes the rank filter down before the shuffle, so each task sends at most ``top_n``
    rows per ranking.
    """
    change_ratio = F.col("change_ratio")
    daily_changes = (
        to_local_price_series(pairs)
        .groupBy("day", "quote", "base")
        .agg(_last_to_first_ratio("converted_price").alias("change_ratio"))
        .filter(change_ratio != 1)
        .withColumn("side", F.when(change_ratio > 1, "gainer").otherwise("loser"))
    )
    sort_key = F.when(change_ratio > 1, -change_ratio).otherwise(change_ratio)
    rank = F.row_number().over(
        Window.partitionBy("day", "quote", "side").orderBy(sort_key, "base")
    )
    return daily_changes.select(
        "day", "quote", "side", rank.alias("place"), "base", change_ratio
    ).filter(F.col("place") <= top_n)


def estimate_daily_quantiles(pairs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate daily quantiles of converted prices, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "converted_price", list(QUANTILES.values()), accuracy
    )
    by_day = to_local_price_series(pairs).groupBy(*SERIES_KEY, "day")
    return by_day.agg(
        F.count("*").alias("pairs"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def _last_to_first_ratio(price_col: str) -> Column:
    pair = F.struct(*PAIR_ORDER, "asset_price", "rate_price", "converted_price")
    return F.try_divide(F.max(pair)[price_col], F.min(pair)[price_col])


def local_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's premium or discount on the local exchange relative to its converted global price.

    One row per coin, local currency and 10-minute window that has both prices.
    """
    return compute_premiums(
        read_archive_pairs(spark, data_dir, positively_priced),
        read_ticks(spark, data_dir, RATE),
    )


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each asset's daily local-currency return into asset price and exchange rate components.

    One row per asset, stablecoin, local currency and day. The total ratio is the product of the two component ratios.
    """
    return compute_daily_attribution(
        read_archive_pairs(spark, data_dir, positively_priced)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers and top ten losers per day and local currency.

    The change is the ratio of the day's last converted price to its first. Unchanged assets are excluded.
    """
    return rank_daily_movers(read_archive_pairs(spark, data_dir, positively_priced))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily 5th, 50th and 95th percentiles of each asset's local price, a range robust to bad prints.

    One row per asset, local currency and day. The pair count is exact.
    """
    return estimate_daily_quantiles(read_archive_pairs(spark, data_dir))
