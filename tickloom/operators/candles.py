"""OHLC candles, close prices and log returns.

Candles are computed in a single aggregation. The open and close come from the min and max of a
struct that starts with the ordering columns. This allows map-side aggregation before the shuffle,
and lets partial candles be merged into wider or more complete ones.

Once ticks are aggregated into windows, a series' row count is bounded by its time range regardless
of tick frequency, so downstream window functions can safely run over a whole series.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.times import floor_time, shift_timestamp, utc_day
from tickloom.market import CANDLE_WIDTH
from tickloom.operators.pairs import PAIR_ORDER, to_local_price_series
from tickloom.operators.ticks import SERIES_KEY

CANDLE_KEY = (*SERIES_KEY, "window_start")
CANDLE_PRICES = ("open_price", "close_price", "max_price", "min_price", "avg_price")


def build_partial_candles(
    df: DataFrame, keys: Sequence[ColumnOrName], price_col: str, order: Sequence[str]
) -> DataFrame:
    """Aggregate rows into one mergeable partial candle per key. Rows are ordered by ``order``, then by price."""
    sort_key = F.struct(*order, F.col(price_col).alias("price"))
    return df.groupBy(*keys).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.max(price_col).alias("max_price"),
        F.min(price_col).alias("min_price"),
        F.sum(price_col).alias("price_sum"),
        F.count(price_col).alias("ticks"),
    )


def merge_candles(
    partial_candles: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Merge partial candles by key. They must have been built from disjoint sets of rows."""
    return partial_candles.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("ticks").alias("ticks"),
    )


def finalize_candles(partial_candles: DataFrame) -> DataFrame:
    """Add the open, close and average price to partial candles."""
    return partial_candles.withColumns(
        {
            "open_price": F.col("first.price"),
            "close_price": F.col("last.price"),
            "avg_price": F.col("price_sum") / F.col("ticks"),
        }
    )


def build_partial_converted_candles(
    pairs: DataFrame, width: timedelta = CANDLE_WIDTH, order: Sequence[str] = PAIR_ORDER
) -> DataFrame:
    """Build partial candles of the converted price per asset, local currency and ``rate_ts`` window."""
    keys = [*SERIES_KEY, floor_time("rate_ts", width).alias("window_start")]
    return build_partial_candles(
        to_local_price_series(pairs), keys, "converted_price", order
    ).withColumn("day", utc_day("window_start"))


def converted_candles(pairs: DataFrame, width: timedelta = CANDLE_WIDTH) -> DataFrame:
    """Build local-currency candles, taking the open and close from each window's earliest and latest pair."""
    candles = finalize_candles(build_partial_converted_candles(pairs, width))
    return candles.select(
        *CANDLE_KEY,
        shift_timestamp("window_start", width).alias("window_end"),
        *CANDLE_PRICES,
        "day",
    )


def get_latest_ticks(
    ticks: DataFrame, keys: Sequence[ColumnOrName], *value_cols: str
) -> DataFrame:
    """Return ``ts`` and ``value_cols`` from the latest tick's last delivery per key. No prior deduplication is needed.

    Spark sorts by ``keys`` for this aggregation. Ticks are roughly time-ordered, so put a time key first.
    """
    latest_df = ticks.groupBy(*keys).agg(
        F.max(F.struct("ts", "tick_id", *value_cols)).alias("_latest")
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def get_close_prices(ticks: DataFrame, width: timedelta = CANDLE_WIDTH) -> DataFrame:
    """Return the latest price of each series in each non-empty window."""
    latest_df = get_latest_ticks(
        ticks, [floor_time("ts", width).alias("window_start"), *SERIES_KEY], "price"
    )
    return latest_df.select(*CANDLE_KEY, F.col("price").alias("close_price"))


def series_window_spec() -> WindowSpec:
    """Return a window spec partitioned by series and ordered by ``window_start``."""
    return Window.partitionBy(*SERIES_KEY).orderBy("window_start")


def with_previous_window(
    df: DataFrame, *value_cols: str, width: timedelta = CANDLE_WIDTH
) -> DataFrame:
    """Add ``previous_<name>`` columns from the series' immediately preceding window, or null if that window is empty."""
    is_adjacent = F.lag("window_start").over(series_window_spec()) == shift_timestamp(
        "window_start", -width
    )
    return df.withColumns(
        {
            f"previous_{name}": F.when(
                is_adjacent, F.lag(name).over(series_window_spec())
            )
            for name in value_cols
        }
    )


def compute_log_returns(ticks: DataFrame, width: timedelta = CANDLE_WIDTH) -> DataFrame:
    """Compute ``ln(close / previous close)`` for adjacent windows that both have ticks. Prices must be positive."""
    close_prices = with_previous_window(
        get_close_prices(ticks, width), "close_price", width=width
    )
    return close_prices.filter(F.col("previous_close_price").isNotNull()).select(
        *CANDLE_KEY,
        F.log(F.col("close_price") / F.col("previous_close_price")).alias("log_return"),
    )
