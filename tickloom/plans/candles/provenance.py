"""Candle lineage: the source ticks of each price, and when the candle became final."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time, seconds_between, shift_timestamp
from tickloom.market import CANDLE_WIDTH
from tickloom.operators.pairs import PAIR_KEY, PAIR_ORDER, to_local_price_series
from tickloom.operators.ticks import SERIES_KEY
from tickloom.plans.inputs import read_archive_pairs


def trace_candle_lineage(
    pairs: DataFrame, width: timedelta = CANDLE_WIDTH
) -> DataFrame:
    """Return the asset and rate tick ids behind each candle's OHLC prices. Price ties go to the earliest pair.

    ``settled_at`` is the arrival time of the last delivery included in the candle. ``settle_seconds`` is
    its delay after the window end, and is negative if the candle was complete before then.
    """
    price = F.col("converted_price")
    sort_cols = (*PAIR_ORDER, "rate_tick_id")
    source_pairs = {
        "open": F.min(F.struct(*sort_cols)),
        "close": F.max(F.struct(*sort_cols)),
        "max": F.min(F.struct(-price, *sort_cols)),
        "min": F.min(F.struct(price, *sort_cols)),
    }
    return (
        to_local_price_series(pairs)
        .groupBy(*SERIES_KEY, floor_time("rate_ts", width).alias("window_start"))
        .agg(
            *(
                pair[id_col].alias(f"{name}_{id_col}")
                for name, pair in source_pairs.items()
                for id_col in PAIR_KEY
            ),
            F.max(F.greatest("asset_received_at", "rate_received_at")).alias(
                "settled_at"
            ),
        )
        .withColumn(
            "settle_seconds",
            seconds_between(shift_timestamp("window_start", width), "settled_at"),
        )
    )


def candle_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each candle's open, high, low and close to their source ticks, and report when the candle became final.

    One row per candle, with the ids of the asset tick and the rate tick that set each price.
    """
    return trace_candle_lineage(read_archive_pairs(spark, data_dir))
