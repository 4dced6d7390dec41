"""Incrementally update the candle and market cap tables with ticks received since the last write.

Both updates read only the days that the new ticks can affect, and rewrite only those that change.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import shift_timestamp, utc_day
from tickloom.market import PAIR_TOLERANCE
from tickloom.operators.candles import converted_candles
from tickloom.operators.pairs import (
    PAIR_ORDER,
    join_rates,
    pair_archived_ticks,
    prefilter_rates,
)
from tickloom.operators.ticks import filter_by_days, deduplicate_ticks, priced
from tickloom.operators.totals import TOTAL_KEY, sum_market_caps
from tickloom.plans.inputs import read_archives
from tickloom.plans.market_cap.totals import compute_convertible_totals
from tickloom.sources.day_table import DayTable, collect_distinct_days
from tickloom.sources.lake import Lake
from tickloom.workspace import materialize, new_unique_path

# The jobs below run an initial load of the ticks received before this time, then apply the rest incrementally.
LAST_UPDATE = datetime(2024, 3, 1, tzinfo=UTC)


def refresh_candles(
    table: DayTable, assets: DataFrame, rates: DataFrame, since: datetime
) -> list[date]:
    """Overwrite the day partitions where a pair has a tick received at or after ``since``, and return those days."""
    candidate_days = collect_distinct_days(
        _get_affected_days(rates, since).union(
            _get_affected_days(assets, since, PAIR_TOLERANCE)
        )
    )
    is_new = F.greatest("asset_received_at", "rate_received_at") >= since
    pairs = pair_archived_ticks(
        filter_by_days(assets, candidate_days, PAIR_TOLERANCE),
        filter_by_days(rates, candidate_days),
    )
    pairs = materialize(
        pairs.select(
            "asset_base",
            "rate_quote",
            *PAIR_ORDER,
            "converted_price",
            "day",
            is_new.alias("is_new"),
        ),
        "pairs",
    )
    changed_days = collect_distinct_days(pairs.filter("is_new"))
    return table.replace_partitions(
        converted_candles(pairs.filter(F.col("day").isin(changed_days)))
    )


def revise_totals(
    table: DayTable, assets: DataFrame, rates: DataFrame, since: datetime
) -> DataFrame:
    """Upsert the totals whose input deliveries changed at or after ``since``, and return their old and new values.

    A total is revised if any delivery it includes is new, or if the first rate matching its timestamp is new.
    """
    table.finish_change()
    candidate_days = collect_distinct_days(
        _get_affected_days(assets, since).union(
            _get_affected_days(rates, since, PAIR_TOLERANCE)
        )
    )
    assets = filter_by_days(assets, candidate_days)
    totals = sum_market_caps(
        deduplicate_ticks(priced(assets)), F.max("received_at").alias("received_at")
    )
    rate_times = (
        priced(
            filter_by_days(
                prefilter_rates(assets, rates), candidate_days, PAIR_TOLERANCE
            )
        )
        .groupBy("base", "ts")
        .agg(F.min("received_at").alias("received_at"))
    )
    revised_totals = (
        join_rates(totals, rate_times)
        .groupBy(F.col("asset_ts").alias("ts"), F.col("asset_quote").alias("quote"))
        .agg(
            F.max("asset_total_market_cap").alias("new_total"),
            F.max("asset_assets").alias("new_assets"),
            F.min(F.greatest("asset_received_at", "rate_received_at")).alias(
                "complete_at"
            ),
        )
        .filter(F.col("complete_at") >= since)
    )
    revisions = materialize(
        revised_totals.join(table.read(candidate_days), list(TOTAL_KEY), "left").select(
            *TOTAL_KEY,
            F.col("total_market_cap").alias("old_total"),
            "new_total",
            F.coalesce("assets", F.lit(0)).alias("old_assets"),
            "new_assets",
        ),
        "revisions",
    )
    updates = revisions.withColumnsRenamed(
        {"new_total": "total_market_cap", "new_assets": "assets"}
    )
    table.upsert(updates.withColumn("day", utc_day("ts")), TOTAL_KEY)
    return revisions


def _get_affected_days(
    ticks: DataFrame, since: datetime, tolerance: timedelta = timedelta(0)
) -> DataFrame:
    days = F.array(
        utc_day(shift_timestamp("ts", -tolerance)),
        utc_day(shift_timestamp("ts", tolerance)),
    )
    return (
        priced(ticks)
        .filter(F.col("received_at") >= since)
        .select(F.explode(days).alias("day"))
    )


def _filter_received_before(cutoff: datetime, *tables: DataFrame) -> list[DataFrame]:
    return [ticks.filter(F.col("received_at") < cutoff) for ticks in tables]


def refresh_touched_days(
    spark: SparkSession, data_dir: str, since: datetime = LAST_UPDATE
) -> DataFrame:
    """Incrementally update a stored candle table with new ticks, and flag the rewritten days.

    Returns the whole table, which matches the result of a full rebuild.
    """
    assets, rates = read_archives(spark, data_dir)
    table = Lake(spark, new_unique_path(spark, "lake")).candles
    table.overwrite(
        converted_candles(
            pair_archived_ticks(*_filter_received_before(since, assets, rates))
        )
    )
    refreshed_days = refresh_candles(table, assets, rates, since)
    return (
        table.read()
        .drop("window_end")
        .withColumn("refreshed", F.col("day").isin(refreshed_days))
    )


def merge_market_cap_updates(
    spark: SparkSession, data_dir: str, since: datetime = LAST_UPDATE
) -> DataFrame:
    """Incrementally update a stored market cap table, and return each revised total's old and new values.

    One row per timestamp and quote whose input deliveries changed. The old total is null for inserts.
    """
    assets, rates = read_archives(spark, data_dir)
    table = Lake(spark, new_unique_path(spark, "lake")).market_cap
    table.overwrite(
        compute_convertible_totals(*_filter_received_before(since, assets, rates))
    )
    return revise_totals(table, assets, rates, since)
