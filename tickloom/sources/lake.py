"""The processor's three output tables, stored under one root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom.sources.day_table import DayTable
from tickloom.sources.journal import Journal

PAIR_SCHEMA = (
    "asset_tick_id bigint, rate_tick_id bigint, asset_base string, asset_quote string, asset_price double,"
    " asset_market_cap double, asset_ts timestamp, rate_base string, rate_quote string, rate_price double,"
    " rate_ts timestamp, converted_price double, asset_received_at timestamp, rate_received_at timestamp, day date"
)
CANDLE_PRICE_SCHEMA = "open_price double, close_price double, max_price double, min_price double, avg_price double"
CANDLE_SCHEMA = f"base string, quote string, window_start timestamp, window_end timestamp, {CANDLE_PRICE_SCHEMA}, day date"
MARKET_CAP_SCHEMA = (
    "ts timestamp, quote string, total_market_cap double, assets bigint, day date"
)


@dataclass(frozen=True)
class Lake:
    """Paths and layouts of the tables under ``root``."""

    spark: SparkSession
    root: str

    @property
    def converted(self) -> DayTable:
        """Joined pairs of asset and rate ticks, partitioned by day and asset."""
        return DayTable(
            self.spark, f"{self.root}/converted", PAIR_SCHEMA, ["rate_ts"], "asset_base"
        )

    @property
    def additions(self) -> Journal:
        """Journal of the days for which the stream and the backfill added pairs to the converted table."""
        return Journal(self.spark, f"{self.root}/converted.additions")

    @property
    def candles(self) -> DayTable:
        """Local-currency candles, partitioned by day."""
        return DayTable(
            self.spark,
            f"{self.root}/candles",
            CANDLE_SCHEMA,
            ["base", "quote", "window_start"],
        )

    @property
    def market_cap(self) -> DayTable:
        """Market cap totals, partitioned by day and sorted by timestamp."""
        return DayTable(
            self.spark, f"{self.root}/market_cap", MARKET_CAP_SCHEMA, ["ts", "quote"]
        )
