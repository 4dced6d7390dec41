"""Tick validation, filtering and deduplication.

A tick is keyed by base, quote and ts. It may be delivered multiple times, each time with a higher
``tick_id`` and possibly a corrected price.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import is_non_empty, is_finite, is_positive
from tickloom.functions.times import DAY, shift_timestamp, utc_day
from tickloom.market import ALLOWED_LATENESS

SERIES_KEY = ("base", "quote")
TICK_KEY = (*SERIES_KEY, "ts")


def has_series_key() -> Column:
    """Return true if ``base`` and ``quote`` are both non-empty."""
    return is_non_empty("base") & is_non_empty("quote")


def has_tick_key() -> Column:
    """Return true if ``base``, ``quote`` and ``ts`` are all present."""
    return has_series_key() & F.col("ts").isNotNull()


def is_on_time(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return true if the tick arrived at or after its event time, with a delay of less than ``allowed_lateness``.

    When a stream reads on-time ticks in arrival order, none falls behind the watermark, so the
    result does not depend on micro-batch boundaries.
    """
    return (F.col("received_at") >= F.col("ts")) & (
        F.col("received_at") < shift_timestamp("ts", allowed_lateness)
    )


def identified(ticks: DataFrame) -> DataFrame:
    """Keep rows with a complete tick key, regardless of price."""
    return ticks.filter(has_tick_key())


def priced(ticks: DataFrame) -> DataFrame:
    """Keep rows with a complete tick key and a finite price."""
    return ticks.filter(has_tick_key() & is_finite("price"))


def positively_priced(ticks: DataFrame) -> DataFrame:
    """Keep rows with a complete tick key and a positive price, which is safe for division and logarithms."""
    return ticks.filter(has_tick_key() & is_positive("price"))


def filter_valid_market_caps(ticks: DataFrame) -> DataFrame:
    """Keep rows with a complete tick key, a positive price and a positive market cap."""
    return positively_priced(ticks).filter(is_positive("market_cap"))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate by tick key, keeping the row with the highest ``tick_id``.

    Uses an aggregation instead of a ranking window, so duplicates are reduced map-side and a
    vendor that keeps resending the same tick cannot skew the shuffle.
    """
    value_cols = [name for name in ticks.columns if name not in (*TICK_KEY, "tick_id")]
    return ticks.groupBy(*TICK_KEY).agg(
        F.max("tick_id").alias("tick_id"),
        *(F.max_by(name, "tick_id").alias(name) for name in value_cols)
    )


def filter_by_days(
    ticks: DataFrame,
    days: Collection[date],
    margin: timedelta = timedelta(0),
    ts: str = "ts",
) -> DataFrame:
    """Keep rows whose ``ts`` is on or within ``margin`` of the given UTC days. The outer bounds are pushed down to the scan."""
    if not days:
        return ticks.limit(0)
    first_day, last_day = (
        F.lit(datetime.combine(day, time(), UTC)) for day in (min(days), max(days))
    )
    within_bounds = F.col(ts).between(
        shift_timestamp(first_day, -margin), shift_timestamp(last_day, DAY + margin)
    )
    within_margin = utc_day(shift_timestamp(ts, -margin)).isin(*days) | utc_day(
        shift_timestamp(ts, margin)
    ).isin(*days)
    return ticks.filter(within_bounds & within_margin)
