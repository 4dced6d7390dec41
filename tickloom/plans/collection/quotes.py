"""Quote quality metrics from vendor responses: price freshness and bid-ask spreads."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_timestamp,
)
from tickloom.market import ASSET, RATE
from tickloom.operators.ticks import SERIES_KEY
from tickloom.sources.responses import (
    parse_listing_entries,
    parse_market_entries,
    materialize_parsed,
)
from tickloom.sources.tables import read_responses


def compute_hourly_freshness(
    entries: DataFrame,
    poll_interval: timedelta = MINUTE,
    cache_ttl: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count listed prices by their age at fetch time, per quote and fetch hour.

    A price is ``fresh`` if its age is below ``poll_interval``, ``cached`` if the excess is within the
    vendor's ``cache_ttl``, and ``stuck`` otherwise.
    """

    def is_newer_than(max_age: timedelta) -> Column:
        return F.col("received_at") < shift_timestamp("ts", max_age)

    is_fresh = is_newer_than(poll_interval)
    is_within_ttl = is_newer_than(poll_interval + cache_ttl)
    age = seconds_between("ts", "received_at")
    return (
        entries.filter(F.col("problem").isNull())
        .groupBy("quote", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(is_fresh).alias("fresh"),
            F.count_if(~is_fresh & is_within_ttl).alias("cached"),
            F.count_if(~is_within_ttl).alias("stuck"),
            F.avg(age).alias("avg_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def compute_hourly_spreads(entries: DataFrame) -> DataFrame:
    """Compute the bid-ask spread relative to the mid price, per pair and hour.

    ``quoted`` counts only snapshots with a positive bid and an ask at or above it. Of those, ``off_market``
    counts the ones whose last price (the published rate) is outside the bid-ask range.
    """
    bid, ask = F.col("bid"), F.col("ask")
    is_quoted = (bid > 0) & (ask >= bid)
    spread = F.when(is_quoted, 2 * (ask - bid) / (ask + bid))
    return (
        entries.filter(F.col("problem").isNull())
        .groupBy(*SERIES_KEY, floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.count(spread).alias("quoted"),
            F.count_if(is_quoted & ~F.col("last").between(bid, ask)).alias(
                "off_market"
            ),
            F.avg(spread).alias("avg_spread"),
            F.max(spread).alias("max_spread"),
        )
    )


def vendor_cache_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing vendor's fresh, cached and stuck prices per hour.

    One row per quote and fetch hour. Many stuck prices indicate a stale vendor feed rather than a quiet market.
    """
    return materialize_parsed(
        compute_hourly_freshness(
            parse_listing_entries(read_responses(spark, data_dir, ASSET))
        )
    )


def quoted_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange pair's hourly bid-ask spread, a cost that converting at the last price ignores.

    One row per pair and hour with usable snapshots. Spreads are null if no snapshot had a valid bid and ask.
    """
    return materialize_parsed(
        compute_hourly_spreads(
            parse_market_entries(read_responses(spark, data_dir, RATE))
        )
    )
