"""Detect arbitrage between exchange rates quoted in the same minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import is_outside
from tickloom.functions.times import MINUTE, utc_day
from tickloom.market import HOME_CURRENCY, RATE
from tickloom.operators.candles import get_close_prices
from tickloom.operators.cycles import find_max_mean_cycles
from tickloom.operators.routes import to_bidirectional_edges, find_shortest_routes
from tickloom.operators.ticks import SERIES_KEY, positively_priced
from tickloom.sources.tables import read_ticks
from tickloom.workspace import materialize


def build_minute_edges(rates: DataFrame) -> DataFrame:
    """Return the closing rate per minute for every pair of distinct currencies."""
    minute_closes = get_close_prices(
        positively_priced(rates).filter(F.col("base") != F.col("quote")), MINUTE
    )
    return materialize(
        minute_closes.toDF(*SERIES_KEY, "minute_start", "price"), "links"
    )


def find_triangular_arbitrage(
    edges: DataFrame, tolerance_band: tuple[float, float] = (0.995, 1.005)
) -> DataFrame:
    """Find minutes where the ratio of a direct rate to its two-leg cross rate is outside ``tolerance_band``.

    Triangles are enumerated once per day from the listed pairs, and only those are joined to the per-minute rates.
    """
    edges = edges.withColumn("day", utc_day("minute_start"))

    def select_leg(base_col: str, quote_col: str, price_col: str) -> DataFrame:
        return edges.select(*SERIES_KEY, "minute_start", "price").toDF(
            base_col, quote_col, "minute_start", price_col
        )

    prices = F.col("price").alias("direct_price"), (
        F.col("first_leg") * F.col("second_leg")
    ).alias("implied_price")
    return (
        edges.join(
            _find_triangles(edges.select("day", *SERIES_KEY).distinct()),
            ["day", *SERIES_KEY],
        )
        .join(select_leg("base", "via", "first_leg"), ["base", "via", "minute_start"])
        .join(
            select_leg("via", "quote", "second_leg"), ["via", "quote", "minute_start"]
        )
        .select("base", "via", "quote", "minute_start", *prices)
        .withColumn("gap_ratio", F.try_divide("direct_price", "implied_price"))
        .filter(is_outside("gap_ratio", tolerance_band))
    )


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Return each day's ``base, via, quote`` triples where base/via, base/quote and via/quote are all listed.

    Each pair is expanded from its endpoint with fewer quotes, then semi-joined against the other endpoint.
    This avoids a quadratic join explosion on hub currencies (Chiba and Nishizeki, 1985).
    """
    out_degrees = pairs.groupBy("day", "base").count()
    base_has_lower_degree = F.col("base_quotes") <= F.col("via_quotes")
    return (
        pairs.toDF("day", "base", "via")
        .join(out_degrees.toDF("day", "base", "base_quotes"), ["day", "base"])
        .join(out_degrees.toDF("day", "via", "via_quotes"), ["day", "via"])
        .withColumn(
            "lesser",
            F.when(base_has_lower_degree, F.col("base")).otherwise(F.col("via")),
        )
        .withColumn(
            "greater",
            F.when(base_has_lower_degree, F.col("via")).otherwise(F.col("base")),
        )
        .join(pairs.toDF("day", "lesser", "quote"), ["day", "lesser"])
        .join(
            pairs.toDF("day", "greater", "quote"),
            ["day", "greater", "quote"],
            "left_semi",
        )
        .select("day", "base", "via", "quote")
    )


def find_arbitrage_cycles(
    edges: DataFrame, min_gain: float = 1e-9, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Find trade cycles whose gain ratio at one minute's rates exceeds ``1 + min_gain`` before fees.

    A graph has exponentially many cycles, so only two kinds are reported: the cycle with the minute's
    highest gain per leg, flagged ``is_best``, and the fundamental cycles of a spanning tree, which form a
    cycle basis. Each route starts at ``home_currency`` if present, otherwise at its alphabetically first currency.
    """
    cycles = (
        _find_fundamental_cycles(edges, home_currency)
        .withColumn("is_best", F.lit(False))
        .unionByName(_find_best_cycles(edges))
    )
    route = F.col("route")
    num_legs = F.size("route") - 1
    start_currency = F.when(
        F.array_contains(route, home_currency), home_currency
    ).otherwise(F.array_min(route))
    start_pos = F.array_position(route, start_currency).cast("int")
    return (
        cycles.filter(F.col("gain_ratio") > 1 + min_gain)
        .withColumn(
            "route",
            F.concat(
                F.slice(route, start_pos, num_legs - start_pos + 1),
                F.slice(route, 1, start_pos),
            ),
        )
        .groupBy("minute_start", "route", num_legs.alias("legs"))
        .agg(F.max("gain_ratio").alias("gain_ratio"), F.max("is_best").alias("is_best"))
    )


def _find_best_cycles(edges: DataFrame) -> DataFrame:
    """Find each minute's maximum mean cycle. Graph size is bounded by the number of listed pairs, not by tick volume."""
    directed_edges = to_bidirectional_edges(edges, ["minute_start"])
    weighted_edges = directed_edges.select(
        F.unix_seconds("minute_start"), "currency", "next_currency", F.log("rate")
    )
    return find_max_mean_cycles(
        weighted_edges.toDF("graph", "start", "end", "weight")
    ).select(
        F.timestamp_seconds("graph").alias("minute_start"),
        "route",
        F.exp("weight").alias("gain_ratio"),
        F.lit(True).alias("is_best"),
    )


def _find_fundamental_cycles(edges: DataFrame, home_currency: str) -> DataFrame:
    """Return the cycle each edge forms with a shortest-path tree, oriented in the profitable direction."""
    roots = edges.select("minute_start", F.col("quote").alias("currency")).distinct()
    routes = find_shortest_routes(edges, roots, home_currency, ["minute_start"]).select(
        "minute_start", "currency", F.concat(F.array("currency"), "path"), "value"
    )
    for endpoint in SERIES_KEY:
        edges = edges.join(
            routes.toDF(
                "minute_start", endpoint, f"{endpoint}_path", f"{endpoint}_value"
            ),
            ["minute_start", endpoint],
        )

    # Traverse from the lowest common ancestor down to the base, across the edge, and back up from the quote.
    common_ancestor = F.slice(F.array_intersect("base_path", "quote_path"), 1, 1)
    down_path = F.reverse(F.array_except("base_path", "quote_path"))
    up_path = F.array_except("quote_path", "base_path")
    cycle = F.concat(common_ancestor, down_path, up_path, common_ancestor)
    gain = F.try_divide(F.col("price") * F.col("quote_value"), "base_value")
    return edges.select(
        "minute_start",
        F.when(gain > 1, cycle).otherwise(F.reverse(cycle)).alias("route"),
        F.greatest(gain, F.try_divide(F.lit(1), gain)).alias("gain_ratio"),
    )


def triangular_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minutes where a direct rate deviates by more than 0.5% from the cross rate via a third currency.

    Returns one row per minute and currency triple. Rates are used only in their listed direction.
    """
    return find_triangular_arbitrage(
        build_minute_edges(read_ticks(spark, data_dir, RATE))
    )


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each minute's best arbitrage cycle of any length, plus its profitable fundamental cycles.

    Returns one row per minute and cycle, with its route, number of legs, gain before fees, and whether it has
    the highest gain per leg.
    """
    cycles = find_arbitrage_cycles(
        build_minute_edges(read_ticks(spark, data_dir, RATE))
    )
    return cycles.withColumn("route", F.array_join("route", " > "))
