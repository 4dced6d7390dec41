"""Feed volume and key skew profiling. Both jobs shuffle sketches instead of rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_day
from tickloom.market import ASSET
from tickloom.operators.ticks import SERIES_KEY, identified
from tickloom.sources.tables import read_ticks


def estimate_distinct_counts(ticks: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct assets and ticks per quote with HyperLogLog, for each arrival day and for ``all``.

    The standard error is about ``2 ** (-precision / 2)``. Daily sketches are merged for the overall estimate.
    """
    key_hashes = {"assets": F.xxhash64("base"), "ticks": F.xxhash64("base", "ts")}
    sketches = (
        F.hll_sketch_agg(value, precision).alias(name)
        for name, value in key_hashes.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_hashes
    )
    return (
        identified(ticks)
        .groupBy("quote", utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("deliveries"), *sketches)
        .withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("quote", "period")
        .agg(F.sum("deliveries").alias("deliveries"), *estimates)
    )


def find_heavy_hitters(
    ticks: DataFrame, min_share: float = 0.02, max_error: float = 0.001
) -> DataFrame:
    """Find bases and quotes that occur in at least ``min_share`` of a day's rows, using frequent-item sketches.

    Counts are accurate to within ``max_error`` of the day's rows. No heavy hitter is missed, and no value below
    ``min_share - 2 * max_error`` is reported.
    """
    # The sketch's error is at most 3.5 divided by the number of items tracked.
    k = math.ceil(1 / (min_share - 2 * max_error))
    max_items_tracked = math.ceil(3.5 / max_error)
    sketches = (
        F.struct(
            F.lit(name).alias("key_column"),
            F.call_function(
                "approx_top_k", F.col(name), F.lit(k), F.lit(max_items_tracked)
            ).alias("frequent"),
        )
        for name in SERIES_KEY
    )
    return (
        ticks.groupBy(utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("day_rows"), F.array(*sketches).alias("sketches"))
        .select("day", "day_rows", F.inline("sketches"))
        .select(
            "day",
            "key_column",
            F.inline("frequent").alias("key_value", "deliveries"),
            "day_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("deliveries") >= (min_share - max_error) * F.col("day_rows"))
        )
    )


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ticks in the asset feed, which is what compaction would keep.

    One row per quote and arrival day, and one per quote for the period ``all``. Delivery counts are exact.
    """
    return estimate_distinct_counts(read_ticks(spark, data_dir, ASSET))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that cause skew: bases and quotes in 2% or more of a day's asset feed.

    One row per arrival day, column and hot key. These are the candidates for salting.
    """
    return find_heavy_hitters(read_ticks(spark, data_dir, ASSET))
