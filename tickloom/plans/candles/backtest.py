"""Backtesting of a trading strategy on historical candles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.candles import CANDLE_KEY, series_window_spec, converted_candles
from tickloom.operators.ticks import SERIES_KEY, positively_priced
from tickloom.plans.inputs import read_archive_pairs


def simulate_breakout_trades(
    candles: DataFrame, lookback: int = 10, net_fee_factor: float = 0.998
) -> DataFrame:
    """Simulate buying after a close above the previous ``lookback`` closes and selling after one below them all.

    Orders are filled at the next close to avoid look-ahead bias.
    Buy signals while long and sell signals while flat have no effect, so the position depends only on
    the latest signal and can be computed without a loop.
    """
    close = F.col("close_price")
    series_window = series_window_spec()
    lookback_window = series_window.rowsBetween(-lookback, -1)
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    breakout_signal = F.when(close > F.max(close).over(lookback_window), True).when(
        close < F.min(close).over(lookback_window), False
    )
    fills = (
        candles.select(*CANDLE_KEY, close)
        .withColumn(
            "signal",
            F.when(F.row_number().over(series_window) > lookback, breakout_signal),
        )
        .withColumn(
            "holding",
            F.coalesce(
                F.last("signal", ignorenulls=True).over(history_window), F.lit(False)
            ),
        )
        .withColumn("held", F.lag("holding", default=False).over(series_window))
        .filter("holding != held")
    )
    return (
        fills.withColumns(
            {
                "exit_ts": F.lead("window_start").over(series_window),
                "exit_price": F.lead(close).over(series_window),
            }
        )
        .filter("holding")
        .withColumn(
            "net_ratio", F.try_divide(net_fee_factor * F.col("exit_price"), close)
        )
        .withColumn(
            "equity_ratio",
            F.when(
                F.col("exit_ts").isNotNull(), F.product("net_ratio").over(series_window)
            ),
        )
        .withColumnsRenamed({"window_start": "entry_ts", "close_price": "entry_price"})
        .select(
            *SERIES_KEY,
            "entry_ts",
            "entry_price",
            "exit_ts",
            "exit_price",
            "net_ratio",
            "equity_ratio"
        )
    )


def backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 10-candle breakout strategy on each asset's local-currency closes, net of fees.

    One row per trade, with its entry, exit and the series' cumulative return. The last trade may still be open.
    """
    return simulate_breakout_trades(
        converted_candles(read_archive_pairs(spark, data_dir, positively_priced))
    )
