"""Time series quality checks: gaps, stale prices and price spikes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import array_median, floor_div, is_outside
from tickloom.functions.times import (
    DAY,
    MINUTE,
    seconds_between,
    shift_timestamp,
    window_index,
)
from tickloom.market import ASSET
from tickloom.operators.ordered import (
    TIME_BLOCK,
    with_running_aggregates,
    with_bounded_window_columns,
)
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    identified,
    deduplicate_ticks,
    positively_priced,
    priced,
)
from tickloom.sources.tables import union_feeds, read_ticks


def detect_gaps(ticks: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Find gaps longer than ``max_gap`` in each series, and count the minutes the rest of the feed was active.

    Such a gap cannot fit inside a window of that length, so only each window's first and last ticks are compared.
    """
    valid_ticks = identified(ticks)
    bounds = F.min("ts").alias("gap_end"), F.max("ts").alias("last")
    windows = valid_ticks.groupBy(*SERIES_KEY, window_index("ts", max_gap)).agg(*bounds)
    gaps = windows.withColumn(
        "gap_start",
        F.lag("last").over(Window.partitionBy(*SERIES_KEY).orderBy("gap_end")),
    ).filter(F.col("gap_end") > shift_timestamp("gap_start", max_gap))
    # Number the feed's active minutes so that the count between any two is a subtraction.
    minutes = valid_ticks.select(window_index("ts", MINUTE).alias("minute")).distinct()
    numbered = with_running_aggregates(
        minutes,
        [],
        ["minute"],
        floor_div("minute", DAY // MINUTE),
        {"number": (F.sum, F.lit(1))},
    )
    for bound in ("gap_start", "gap_end"):
        gaps = gaps.withColumn("minute", window_index(bound, MINUTE)).join(
            numbered.toDF("minute", f"{bound}_number"), "minute"
        )
    return gaps.select(
        *SERIES_KEY,
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        F.greatest(
            F.col("gap_end_number") - F.col("gap_start_number") - 1, F.lit(0)
        ).alias("active_minutes"),
    )


def detect_stale_price_runs(
    ticks: DataFrame, min_ticks: int = 3, min_duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find maximal runs of an unchanged price that span at least ``min_ticks`` and ``min_duration``.

    Runs are first detected within each time block. Only those at a block boundary, at most two per block,
    can continue in another block. These and the few runs that already qualify are then merged per series.
    """
    is_stale = (F.col("ticks") >= min_ticks) & (
        F.col("run_end") >= shift_timestamp("run_start", min_duration)
    )
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("ts")
    price = F.col("price")
    prev_price = F.lag("price").over(block_window)
    next_price = F.lead("price").over(block_window)
    block_runs = (
        deduplicate_ticks(priced(ticks))
        .withColumn("block", window_index("ts", TIME_BLOCK))
        .withColumns(
            {
                "changed": price != prev_price,
                "opens": prev_price.isNull(),
                "closes": next_price.isNull(),
            }
        )
        .withColumn("piece", F.count_if("changed").over(block_window))
        .groupBy(*SERIES_KEY, "block", "piece")
        .agg(
            *_price_run_aggregates("ts", "ts", F.lit(1)),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .filter(F.col("opens") | F.col("closes") | is_stale)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("run_start")
    is_continuation = F.col("opens") & price.eqNullSafe(
        F.lag(price).over(series_window)
    )
    return (
        block_runs.withColumn("starts", ~is_continuation)
        .withColumn("run", F.count_if("starts").over(series_window))
        .groupBy(*SERIES_KEY, "run")
        .agg(*_price_run_aggregates("run_start", "run_end", F.col("ticks")))
        .filter(is_stale)
        .drop("run")
    )


def _price_run_aggregates(
    start_col: str, end_col: str, tick_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("run_start"),
        F.max(end_col).alias("run_end"),
        F.min("price").alias("price"),
        F.sum(tick_count).alias("ticks"),
    ]


def with_spike_flag(
    ticks: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    ratio_bounds: tuple[float, float] = (0.8, 1.25),
) -> DataFrame:
    """Return each positively priced tick with an ``is_spike`` flag.

    A spike is a price whose ratio to the median of up to ``radius`` ticks on either side is outside ``ratio_bounds``.
    """
    offsets = {
        f"neighbour_{radius + offset}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead("price", offset).over(window)
            for name, offset in offsets.items()
        }

    clean_ticks = deduplicate_ticks(positively_priced(ticks))
    price = F.col("price")
    # The median lies between the min and max, so most ticks can be ruled out without sorting their neighbours.
    is_candidate = is_outside(price / F.least(*offsets), ratio_bounds) | is_outside(
        price / F.greatest(*offsets), ratio_bounds
    )
    is_spike = (F.array_size("around") >= min_neighbours) & is_outside(
        "spike_ratio", ratio_bounds
    )
    return (
        with_bounded_window_columns(
            clean_ticks,
            SERIES_KEY,
            "ts",
            window_index("ts", TIME_BLOCK),
            build_neighbour_columns,
            radius,
        )
        .withColumn("around", F.when(is_candidate, F.array_compact(F.array(*offsets))))
        .withColumn("median_price", array_median("around"))
        .withColumn("spike_ratio", price / F.col("median_price"))
        .select(
            "tick_id",
            *TICK_KEY,
            price,
            "median_price",
            "spike_ratio",
            is_spike.eqNullSafe(True).alias("is_spike"),
        )
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes in any series, and whether each was a feed-wide outage.

    One row per gap. Zero ``active_minutes`` means that no other series in the feed had ticks either.
    """
    return union_feeds(lambda feed: detect_gaps(read_ticks(spark, data_dir, feed)))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that stayed unchanged for ten minutes or more while their timestamps advanced.

    One row per run of at least three ticks, in either feed.
    """
    return union_feeds(
        lambda feed: detect_stale_price_runs(read_ticks(spark, data_dir, feed))
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset ticks whose price is an outlier relative to the median of the surrounding ticks.

    One row per flagged tick, with that median and the price-to-median ratio.
    """
    return (
        with_spike_flag(read_ticks(spark, data_dir, ASSET))
        .filter("is_spike")
        .drop("is_spike")
    )
