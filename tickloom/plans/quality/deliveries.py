"""Delivery quality checks: invalid, duplicate and late-arriving ticks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import is_positive
from tickloom.functions.times import MINUTE, shift_timestamp, utc_day
from tickloom.market import ALLOWED_LATENESS, ASSET
from tickloom.operators.ordered import (
    with_running_aggregates,
    with_bounded_window_columns,
    with_quantile_blocks,
)
from tickloom.operators.ticks import (
    TICK_KEY,
    identified,
    has_tick_key,
    has_series_key,
    priced,
)
from tickloom.session import scoped_settings, get_shuffle_configs
from tickloom.sources.tables import union_feeds, read_ticks
from tickloom.workspace import materialize

LATENESS_CHOICES = (1, 5, 10, 30, 60)


def build_delivery_histories(deliveries: DataFrame) -> DataFrame:
    """Return each priced asset tick's latest version, delivery count, distinct price count and first arrival time."""

    def merge_versions(
        versions: GroupedData, delivery_count: Column, *extra_aggs: Column
    ) -> DataFrame:
        return versions.agg(
            F.max("tick_id").alias("tick_id"),
            F.max_by("market_cap", "tick_id").alias("market_cap"),
            F.sum(delivery_count).alias("deliveries"),
            F.min("received_at").alias("received_at"),
            *extra_aggs,
        )

    per_price = merge_versions(priced(deliveries).groupBy(*TICK_KEY, "price"), F.lit(1))
    price_aggs = F.max_by("price", "tick_id").alias("price"), F.count("*").alias(
        "distinct_prices"
    )
    first_received_at = F.col("received_at").alias("first_received_at")
    return merge_versions(
        per_price.groupBy(*TICK_KEY), F.col("deliveries"), *price_aggs
    ).select(
        *TICK_KEY,
        "tick_id",
        "price",
        "market_cap",
        "deliveries",
        "distinct_prices",
        first_received_at,
    )


def count_daily_quality_issues(
    deliveries: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count deliveries by quality issue, per feed and arrival day. A delivery may have several issues.

    Duplicates are counted as the deliveries with a valid key minus each tick's first delivery, so
    sorting is only needed for the few ticks that were delivered with more than one price.
    """
    ts = F.col("ts")
    received_at = F.col("received_at")
    key = ["feed", *TICK_KEY]
    deliveries = deliveries.withColumn("day", utc_day(received_at))
    checks = {
        "deliveries": F.lit(True),
        "bad_name": ~has_series_key(),
        "no_time": ts.isNull(),
        "bad_price": F.col("price").isNull() | ~is_positive("price"),
        "late": received_at >= shift_timestamp(ts, lateness),
        "early": received_at < ts,
        "repeats": has_tick_key(),
    }
    prices_differ = (F.min("price") != F.max("price")) | (
        F.count("price") < F.count("*")
    )
    by_tick = identified(deliveries).groupBy(*key)
    first_seen = by_tick.agg(
        F.min_by("day", "tick_id").alias("day"), prices_differ.alias("prices_differ")
    )
    # A single pass yields both the daily count of first deliveries and the keys of ticks with conflicting prices.
    conflict_key = F.when(F.col("prices_differ"), F.struct(*TICK_KEY)).alias("disputed")
    first_seen = materialize(
        first_seen.groupBy("feed", "day", conflict_key).agg(
            (-F.count("*")).alias("repeats")
        ),
        "firsts",
    )
    conflicts = first_seen.filter(F.col("disputed").isNotNull()).select(
        "feed", "disputed.*"
    )
    corrections = _find_corrections(
        identified(with_quantile_blocks(deliveries, "tick_id")).join(
            conflicts, key, "left_semi"
        )
    )
    return (
        deliveries.select(
            "feed",
            "day",
            *(check.cast("bigint").alias(name) for name, check in checks.items()),
        )
        .unionByName(first_seen.drop("disputed"), allowMissingColumns=True)
        .unionByName(
            corrections.select("feed", "day", F.lit(1).alias("corrections")),
            allowMissingColumns=True,
        )
        .groupBy("feed", "day")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*checks, "corrections")
            )
        )
    )


def _find_corrections(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose price differs from the previous delivery of the same tick."""
    with_previous = with_bounded_window_columns(
        deliveries,
        ["feed", *TICK_KEY],
        "tick_id",
        F.col("block"),
        lambda window: {"previous": F.lag(F.struct("price")).over(window)},
    )
    return with_previous.filter(
        F.col("previous").isNotNull()
        & ~F.col("price").eqNullSafe(F.col("previous.price"))
    )


def count_daily_late_deliveries(
    deliveries: DataFrame, delay_minutes: Sequence[int] = LATENESS_CHOICES
) -> DataFrame:
    """Per feed, day and watermark delay, count deliveries more than that delay behind the max event time so far.

    This is an upper bound on what a watermark drops, since a watermark advances per batch rather than per row.
    Every delivery is sorted and grouped by tick, so the number of shuffle partitions scales with the row count.
    """
    spark = deliveries.sparkSession
    with scoped_settings(spark, get_shuffle_configs(spark, deliveries.count())):
        return materialize(_count_late_deliveries(deliveries, delay_minutes), "losses")


def _count_late_deliveries(
    deliveries: DataFrame, delay_minutes: Sequence[int]
) -> DataFrame:
    valid_deliveries = identified(with_quantile_blocks(deliveries, "tick_id")).filter(
        F.col("ts") <= F.col("received_at")
    )
    with_max_ts = with_running_aggregates(
        valid_deliveries,
        ["feed"],
        ["tick_id"],
        F.col("block"),
        {"newest": (F.max, F.col("ts"))},
    )
    exceeded_delays = (
        F.when(F.col("newest") > shift_timestamp("ts", minutes * MINUTE), minutes)
        for minutes in delay_minutes
    )
    bucket_cols = {
        "day": utc_day("received_at"),
        "longest_exceeded": F.greatest(F.lit(-1), *exceeded_delays),
    }
    # One aggregation yields a row per tick (first deliveries) and a row per day and lateness bucket (all deliveries).
    bucket_counts = (
        with_max_ts.withColumns(bucket_cols)
        .groupingSets(
            [["feed", *TICK_KEY], ["feed", *bucket_cols]],
            "feed",
            *TICK_KEY,
            *bucket_cols,
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.min_by(name, "tick_id").alias(f"first_{name}") for name in bucket_cols),
        )
        .groupBy("feed", F.col("first_day").alias("day"), "first_longest_exceeded")
        .agg(
            F.sum(F.when(F.col("ts").isNull(), F.col("rows"))).alias("rows"),
            F.count("ts").alias("firsts"),
        )
    )
    is_dropped = (F.col("allowed_minutes") <= F.col("first_longest_exceeded")).cast(
        "bigint"
    )
    return (
        bucket_counts.withColumn(
            "allowed_minutes", F.explode(F.lit(list(delay_minutes)))
        )
        .groupBy("feed", "day", "allowed_minutes")
        .agg(
            F.sum("rows").alias("deliveries"),
            F.sum(is_dropped * F.col("rows")).alias("dropped"),
            F.sum(is_dropped * F.col("firsts")).alias("dropped_firsts"),
        )
    )


def dedup_asset_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the asset archive to each tick's latest delivery, and count its duplicates and corrections.

    One row per priced tick. A ``distinct_prices`` value above one means that the tick was corrected.
    """
    return build_delivery_histories(read_ticks(spark, data_dir, ASSET))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid names and prices, missing timestamps, late rows, duplicates and corrections.

    One row per feed and arrival day.
    """
    return count_daily_quality_issues(
        union_feeds(lambda feed: read_ticks(spark, data_dir, feed))
    )


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that watermarks of 1 to 60 minutes could drop, to validate the configured delay.

    One row per feed, arrival day and watermark. Only ``dropped_firsts`` are data loss; the rest are duplicates.
    """
    return count_daily_late_deliveries(
        union_feeds(lambda feed: read_ticks(spark, data_dir, feed))
    )
