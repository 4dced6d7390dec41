"""Monitor stablecoin pegs, since currency conversion assumes stablecoins have equal value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import is_outside
from tickloom.functions.times import MINUTE, utc_day
from tickloom.market import HOME_CURRENCY, MAIN_STABLE_COIN
from tickloom.operators.candles import get_close_prices
from tickloom.operators.pairs import prefilter_rates
from tickloom.plans.candles.charts import remove_spikes
from tickloom.plans.inputs import read_archives


def compute_daily_peg_ratios(
    assets: DataFrame,
    rates: DataFrame,
    anchor_coin: str = MAIN_STABLE_COIN,
    home_currency: str = HOME_CURRENCY,
    tolerance_band: tuple[float, float] = (0.995, 1.005),
    min_minutes: int = 30,
) -> DataFrame:
    """Summarise, per day, the ratio of each stablecoin's home rate to ``anchor_coin``'s over minutes with both rates.

    Any currency that assets are quoted in is treated as a stablecoin. Spikes are removed from both rates first.
    A coin may be pegged to a different currency than the anchor, so it is compared with its own ``usual_ratio``:
    the median over its full history, which is bounded at one row per minute. Coins with fewer than
    ``min_minutes`` observations, such as misspelt symbols, get a null ``usual_ratio`` and ``minutes_off_peg``.
    """
    home_rates = rates.filter(F.col("quote") == home_currency)
    is_anchor = F.col("base") == anchor_coin
    coin_closes, anchor_closes = (
        get_close_prices(remove_spikes(rate_ticks), MINUTE)
        for rate_ticks in (
            prefilter_rates(assets, home_rates.filter(~is_anchor)),
            home_rates.filter(is_anchor),
        )
    )
    ratio = F.col("ratio")
    baseline_ratio = F.col("usual_ratio")
    coin_window = Window.partitionBy("base")
    return (
        coin_closes.join(
            anchor_closes.select(
                "window_start", F.col("close_price").alias("anchor_price")
            ),
            "window_start",
        )
        .withColumn("ratio", F.col("close_price") / F.col("anchor_price"))
        .withColumn(
            "usual_ratio",
            F.when(
                F.count("*").over(coin_window) >= min_minutes,
                F.median(ratio).over(coin_window),
            ),
        )
        .groupBy(
            F.col("base").alias("coin"),
            utc_day("window_start").alias("day"),
            baseline_ratio,
        )
        .agg(
            baseline_ratio.isNull().alias("too_few_minutes"),
            F.count("*").alias("minutes"),
            F.sum(is_outside(ratio / baseline_ratio, tolerance_band).cast("int")).alias(
                "minutes_off_peg"
            ),
            F.median(ratio).alias("median_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def stable_coin_pegs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stablecoin's daily deviation from the main stablecoin on the local exchange.

    Returns one row per coin and day, with the number of minutes it was more than 0.5% off its baseline ratio.
    """
    return compute_daily_peg_ratios(*read_archives(spark, data_dir))
