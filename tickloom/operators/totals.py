"""Total market capitalisation per timestamp and quote currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import finite_or_null
from tickloom.functions.times import utc_day
from tickloom.operators.ticks import TICK_KEY, deduplicate_ticks

TOTAL_KEY = ("ts", "quote")


def sum_market_caps(ticks: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum finite market caps per timestamp, separately for each quote currency. Ticks must already be deduplicated."""
    return (
        ticks.groupBy(*TOTAL_KEY)
        .agg(
            F.sum(finite_or_null("market_cap")).alias("total_market_cap"),
            F.count("*").alias("assets"),
            *extra_aggregates,
        )
        .withColumn("day", utc_day("ts"))
    )


def paired_market_cap(pairs: DataFrame) -> DataFrame:
    """Sum the market caps of the asset ticks in ``pairs``, counting each tick once even if it is in several pairs."""
    asset_ticks = pairs.filter(F.col("converted_price").isNotNull()).select(
        *(
            F.col(f"asset_{name}").alias(name)
            for name in (*TICK_KEY, "tick_id", "market_cap")
        )
    )
    return sum_market_caps(deduplicate_ticks(asset_ticks))
