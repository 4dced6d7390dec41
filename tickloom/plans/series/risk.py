"""Risk metrics: realized volatility and maximum drawdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import window_index, utc_day
from tickloom.market import ASSET
from tickloom.operators.candles import compute_log_returns
from tickloom.operators.ordered import TIME_BLOCK, with_running_aggregates
from tickloom.operators.ticks import SERIES_KEY, deduplicate_ticks, positively_priced
from tickloom.sources.tables import read_ticks


def compute_daily_volatility(returns: DataFrame) -> DataFrame:
    """Compute realized volatility (root sum of squared returns) and the min and max return per series and day."""
    log_return = F.col("log_return")
    return returns.groupBy(*SERIES_KEY, utc_day("window_start").alias("day")).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.min(log_return).alias("worst_return"),
        F.max(log_return).alias("best_return"),
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Find each series' lowest price relative to its running peak, and when the price recovered to that peak.

    A drawdown episode starts with a tick at the running peak and ends with the next tick that reaches
    it. Grouping by episode finds the trough and recovery in one pass. If an episode has no drawdown,
    its starting tick is used as the trough.
    """
    price, ts = F.col("price"), F.col("ts")
    last_at_peak = F.struct(price, ts)
    first_at_peak = F.struct(price, (-F.unix_micros(ts)).alias("earliness"), ts)
    with_peaks = with_running_aggregates(
        deduplicate_ticks(positively_priced(ticks)),
        SERIES_KEY,
        ["ts"],
        window_index(ts, TIME_BLOCK),
        {"start": (F.max, last_at_peak), "peak": (F.max, first_at_peak)},
        inclusive=False,
    ).withColumns(
        {
            "start": F.coalesce("start", last_at_peak),
            "peak": F.coalesce("peak", first_at_peak),
        }
    )

    peak_price = F.col("peak_price")
    start_ts = F.col("start_ts")
    drawdown = F.struct((price / peak_price).alias("ratio"), ts, price)
    no_drawdown = F.struct(
        F.lit(1.0).alias("ratio"), start_ts.alias("ts"), peak_price.alias("price")
    )
    episode_cols = {
        "start_ts": F.col("start.ts"),
        "peak_ts": F.col("peak.ts"),
        "peak_price": F.col("peak.price"),
    }
    episodes = (
        with_peaks.withColumns(episode_cols)
        .groupBy(*SERIES_KEY, *episode_cols)
        .agg(
            F.min(F.when(price < peak_price, drawdown).otherwise(no_drawdown)).alias(
                "trough"
            ),
            F.min(F.when((price >= peak_price) & (ts > start_ts), ts)).alias(
                "recovered_ts"
            ),
        )
    )
    worst_episode = F.min(F.struct("trough", "peak_ts", "peak_price", "recovered_ts"))
    return episodes.groupBy(*SERIES_KEY).agg(
        *(worst_episode[name].alias(name) for name in ("peak_ts", "peak_price")),
        *(
            worst_episode["trough"][name].alias(f"trough_{name}")
            for name in ("ts", "price", "ratio")
        ),
        worst_episode["recovered_ts"].alias("recovered_ts"),
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realized volatility and worst and best return from 10-minute returns.

    One row per series and day with returns. Returns are not computed across empty windows.
    """
    return compute_daily_volatility(
        compute_log_returns(positively_priced(read_ticks(spark, data_dir, ASSET)))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak, trough and recovery of each asset's maximum drawdown.

    One row per series. The recovery time is null if the price has not returned to the peak.
    """
    return compute_max_drawdowns(read_ticks(spark, data_dir, ASSET))
