"""Simple and exponential moving averages of close prices. Both skip windows without ticks."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import ASSET
from tickloom.operators.candles import CANDLE_KEY, series_window_spec, get_close_prices
from tickloom.operators.grouped import map_sorted_groups
from tickloom.operators.ticks import SERIES_KEY, positively_priced, priced
from tickloom.sources.tables import read_ticks

_TREND_SCHEMA = (
    "base string, quote string, window_start bigint, close_price double,"
    " fast_average double, slow_average double, trend_ratio double, signal_ratio double"
)


def with_bollinger_bands(
    close_prices: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Add the moving average of the last ``period`` closes, with bands ``num_stddevs`` standard deviations from it."""
    rolling_window = series_window_spec().rowsBetween(1 - period, 0)
    rolling_stats = close_prices.withColumns(
        {
            "closes": F.count("*").over(rolling_window),
            "mean_price": F.avg("close_price").over(rolling_window),
            "reach": num_stddevs * F.stddev_pop("close_price").over(rolling_window),
        }
    )
    mean = F.col("mean_price")
    band_offset = F.col("reach")
    return rolling_stats.where(F.col("closes") == period).select(
        *CANDLE_KEY,
        "close_price",
        mean,
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band")
    )


def with_ema_trend(
    close_prices: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    signal_span: int = 9,
) -> DataFrame:
    """Add fast and slow exponential moving averages (EMAs), their ratio, and the EMA of that ratio.

    Each value depends on the previous one, which window functions cannot express, so the recurrence
    runs in pandas. A series has one row per window, regardless of its tick count.
    """

    def add_ema_columns(pdf: pd.DataFrame, is_group_start: np.ndarray) -> pd.DataFrame:
        series_ids = np.cumsum(is_group_start)

        def compute_ema(values: pd.Series, span: int) -> np.ndarray:
            return (
                values.groupby(series_ids)
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
            )

        pdf["fast_average"] = compute_ema(pdf["close_price"], fast_span)
        pdf["slow_average"] = compute_ema(pdf["close_price"], slow_span)
        pdf["trend_ratio"] = pdf["fast_average"] / pdf["slow_average"]
        pdf["signal_ratio"] = compute_ema(pdf["trend_ratio"], signal_span)
        return pdf

    # Pass timestamps to pandas as epoch microseconds, because local times are ambiguous when daylight saving ends.
    epoch_closes = close_prices.withColumn(
        "window_start", F.unix_micros("window_start")
    )
    trends = map_sorted_groups(
        epoch_closes, SERIES_KEY, ["window_start"], add_ema_columns, _TREND_SCHEMA
    )
    return trends.withColumn("window_start", F.timestamp_micros("window_start"))


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' Bollinger Bands: the 20-candle moving average plus and minus two standard deviations.

    One row per series and window, starting at the series' twentieth close.
    """
    return with_bollinger_bands(
        get_close_prices(priced(read_ticks(spark, data_dir, ASSET)))
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast and a slow EMA for each series, and derive a trend signal.

    One row per series and window with a close. A trend ratio above its signal line indicates upward momentum.
    """
    return with_ema_trend(
        get_close_prices(positively_priced(read_ticks(spark, data_dir, ASSET)))
    )
