"""Join coverage: how many asset ticks match a rate, at the current tolerance and at alternatives.

Ticks with the same quote and timestamp match the same rates, so they are aggregated to counts before the join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, SECOND, floor_time, shift_timestamp, utc_day
from tickloom.market import PAIR_TOLERANCE
from tickloom.operators.pairs import join_rates, prefilter_rates
from tickloom.operators.ticks import TICK_KEY, priced
from tickloom.plans.inputs import read_archives

TOLERANCE_CHOICES = (5, 15, 30, 60, 120)


def count_rate_matches(
    assets: DataFrame, rates: DataFrame, tolerances: Sequence[timedelta]
) -> DataFrame:
    """Count asset ``ticks`` per quote and timestamp. ``partners`` lists each tick's rate match count per tolerance."""

    def count_ticks_by_ts(ticks: DataFrame, currency_col: str) -> DataFrame:
        return (
            priced(ticks)
            .select(*TICK_KEY)
            .distinct()
            .groupBy(currency_col, "ts")
            .agg(F.count("*").alias("ticks"))
        )

    tick_counts = count_ticks_by_ts(assets, "quote"), count_ticks_by_ts(
        prefilter_rates(assets, rates), "base"
    )
    rate_ts = F.col("rate_ts")
    match_conditions = (
        (rate_ts > shift_timestamp("asset_ts", -tolerance))
        & (rate_ts <= shift_timestamp("asset_ts", tolerance))
        for tolerance in tolerances
    )
    match_counts = F.array(
        *(
            F.sum(F.when(is_match, F.col("rate_ticks")).otherwise(0))
            for is_match in match_conditions
        )
    )
    by_timestamp = join_rates(*tick_counts, "left", max(tolerances)).groupBy(
        "asset_quote", "asset_ts", "asset_ticks"
    )
    return by_timestamp.agg(match_counts).toDF("quote", "ts", "ticks", "partners")


def compute_hourly_coverage(
    assets: DataFrame, rates: DataFrame, tolerance: timedelta = PAIR_TOLERANCE
) -> DataFrame:
    """Count the asset ticks with zero, one or multiple rate matches, per quote and hour."""
    tick_count = F.col("ticks")
    match_count = F.col("partners")[0]
    categories = {
        "unpaired": match_count == 0,
        "paired_once": match_count == 1,
        "paired_often": match_count > 1,
    }
    return (
        count_rate_matches(assets, rates, [tolerance])
        .groupBy("quote", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum(tick_count).alias("ticks"),
            *(
                F.sum(F.when(condition, tick_count).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
            F.sum(tick_count * match_count).alias("pairs"),
        )
    )


def compute_coverage_by_tolerance(
    assets: DataFrame,
    rates: DataFrame,
    tolerance_seconds: Sequence[int] = TOLERANCE_CHOICES,
) -> DataFrame:
    """Count the asset ticks with at least one match (``paired``) and their ``pairs``, per quote, day and tolerance."""
    tick_count = F.col("ticks")
    match_counts = F.col("partners")
    return (
        count_rate_matches(
            assets, rates, [seconds * SECOND for seconds in tolerance_seconds]
        )
        .select(
            "quote",
            utc_day("ts").alias("day"),
            tick_count,
            F.posexplode(match_counts).alias("choice", "partners"),
        )
        .groupBy(
            "quote",
            "day",
            F.lit(list(tolerance_seconds))[F.col("choice")].alias("tolerance_seconds"),
        )
        .agg(
            F.sum(tick_count).alias("ticks"),
            F.sum(F.when(match_counts > 0, tick_count).otherwise(0)).alias("paired"),
            F.sum(tick_count * match_counts).alias("pairs"),
        )
    )


def conversion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the asset ticks that match zero, one or multiple rates per hour.

    One row per asset quote and hour, including quotes that have no rates.
    """
    return compute_hourly_coverage(*read_archives(spark, data_dir))


def tolerance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the converted ticks and resulting pairs at join tolerances from 5 to 120 seconds.

    One row per asset quote, day and tolerance. A wider tolerance drops fewer ticks but increases join fan-out.
    """
    return compute_coverage_by_tolerance(*read_archives(spark, data_dir))
