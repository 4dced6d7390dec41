"""Anomaly scores for raw tick records, relative to each feed's baseline."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import array_median, is_positive
from tickloom.functions.times import HOUR, seconds_between, window_index
from tickloom.market import ASSET, RATE
from tickloom.operators.ticks import SERIES_KEY, TICK_KEY, has_tick_key
from tickloom.sources.tables import union_feeds, read_ticks
from tickloom.workspace import materialize

# Minimum scale for each signal. Supply, for example, is constant apart from rounding,
# so without a floor, noise in the last digit would be scored as anomalous.
_MIN_SPREADS = {
    "price_gap": 1e-3,
    "supply_gap": 1e-3,
    "other_feed_gap": 1e-3,
    "log_delay": 0.1,
}
_SKETCH_ACCURACY = 1000


def compute_anomaly_signals(raw_ticks: DataFrame) -> DataFrame:
    """Compute anomaly signals for each record in both feeds. Signals that cannot be computed are null.

    The gaps are log ratios to the series' hourly medians of its own price, its implied supply
    (market cap / price), and the other feed's price for the same pair. ``is_broken`` flags
    records that lack a symbol, a timestamp or a positive price.
    """
    is_asset = F.col("feed") == ASSET
    log_price = F.when(is_positive("price"), F.log("price"))
    log_supply = F.when(is_positive("market_cap"), F.log("market_cap")) - log_price
    flagged_ticks = raw_ticks.withColumns(
        {
            "hour": window_index("ts", HOUR),
            "is_broken": ~has_tick_key() | log_price.isNull(),
        }
    )
    metrics = {
        ASSET: F.when(is_asset, log_price),
        RATE: F.when(~is_asset, log_price),
        "supply": log_supply,
    }
    valid_ticks = flagged_ticks.filter(~F.col("is_broken"))
    return (
        valid_ticks.join(
            materialize(_compute_hourly_medians(valid_ticks, metrics), "medians"),
            [*SERIES_KEY, "hour"],
        )
        .unionByName(flagged_ticks.filter("is_broken"), allowMissingColumns=True)
        .select(
            "feed",
            "tick_id",
            *TICK_KEY,
            "price",
            "is_broken",
            (log_price - F.when(is_asset, F.col(ASSET)).otherwise(F.col(RATE))).alias(
                "price_gap"
            ),
            (log_supply - F.col("supply")).alias("supply_gap"),
            (log_price - F.when(is_asset, F.col(RATE)).otherwise(F.col(ASSET))).alias(
                "other_feed_gap"
            ),
            F.asinh(seconds_between("ts", "received_at")).alias("log_delay"),
        )
    )


def _compute_hourly_medians(
    ticks: DataFrame, metrics: Mapping[str, Column], min_rows: int = 3
) -> DataFrame:
    """Compute the approximate median of each metric per series and hour.

    In a sparse hour an outlier would be its own baseline, so a centred rolling median of the hourly medians is used.
    """
    hourly_stats = ticks.groupBy(*SERIES_KEY, "hour").agg(
        *(
            F.percentile_approx(value, 0.5, _SKETCH_ACCURACY).alias(name)
            for name, value in metrics.items()
        ),
        *(F.count(value).alias(f"{name}_rows") for name, value in metrics.items()),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")

    def smooth_if_sparse(name: str) -> Column:
        nearby_medians = F.array_compact(
            F.array(
                *(F.lead(name, offset).over(series_window) for offset in range(-2, 3))
            )
        )
        is_sparse = F.col(f"{name}_rows").between(1, min_rows - 1)
        return (
            F.when(is_sparse, array_median(nearby_medians))
            .otherwise(F.col(name))
            .alias(name)
        )

    return hourly_stats.select(*SERIES_KEY, "hour", *map(smooth_if_sparse, metrics))


def with_anomaly_scores(signals: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` (near 0 for a typical record) and ``cause``, its largest contributor.

    Each feed's signals are modelled as independent Cauchy distributions, fitted from quartiles for
    robustness to outliers. The score is a record's negative log-likelihood relative to
    the mode. ``signals`` is read twice.
    """
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], _SKETCH_ACCURACY).alias(name)
        for name in _MIN_SPREADS
    )
    feed_stats = (
        signals.groupBy("feed")
        .agg(F.avg(F.col("is_broken").cast("int")).alias("broken"), *quartiles)
        .collect()
    )
    surprisals = {name: F.lit(0.0) for name in ("is_broken", *_MIN_SPREADS)}
    for stats in feed_stats:
        for name, surprisal in _compute_surprisals(stats).items():
            surprisals[name] = F.coalesce(
                F.when(F.col("feed") == stats.feed, surprisal), surprisals[name]
            )
    max_surprisal = F.greatest(*surprisals.values())
    cause = F.coalesce(
        *(
            F.when((surprisal == max_surprisal) & (max_surprisal > 0), name)
            for name, surprisal in surprisals.items()
        )
    )
    return signals.withColumns({"score": sum(surprisals.values()), "cause": cause})


def _compute_surprisals(stats: Row) -> dict[str, Column]:
    # Score an invalid record like a signal whose tail probability matches the feed's invalid-record rate.
    surprisals = (
        {"is_broken": F.when(F.col("is_broken"), -2 * math.log(stats.broken))}
        if stats.broken
        else {}
    )
    for name, min_spread in _MIN_SPREADS.items():
        if stats[name]:
            q1, median, q3 = stats[name]
            deviation = (F.col(name) - median) / max((q3 - q1) / 2, min_spread)
            surprisals[name] = F.log1p(deviation * deviation)
    return surprisals


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record in both feeds for anomalies in price, supply, latency and cross-feed deviation.

    Returns one row per raw record, with its signals, its score and the top contributing signal.
    """
    return with_anomaly_scores(
        materialize(
            compute_anomaly_signals(
                union_feeds(lambda feed: read_ticks(spark, data_dir, feed))
            ),
            "signals",
        )
    )
