"""Value currencies in the home currency, to which most have no direct rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_day
from tickloom.market import HOME_CURRENCY, RATE
from tickloom.operators.candles import get_latest_ticks
from tickloom.operators.laplacian import fit_levels
from tickloom.operators.routes import to_bidirectional_edges, find_shortest_routes
from tickloom.operators.ticks import SERIES_KEY, positively_priced
from tickloom.sources.tables import read_ticks
from tickloom.workspace import materialize


def find_daily_routes(
    rates: DataFrame, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Find each currency's shortest route to ``home_currency`` at daily closing rates, with nulls if unreachable."""
    edges = materialize(
        get_latest_ticks(
            positively_priced(rates), [utc_day("ts").alias("day"), *SERIES_KEY], "price"
        ),
        "links",
    )
    currencies = (
        to_bidirectional_edges(edges, ["day"]).select("day", "currency").distinct()
    )
    routes = find_shortest_routes(
        edges,
        currencies.filter(F.col("currency") == home_currency),
        home_currency,
        ["day"],
    )
    return currencies.join(routes, ["day", "currency"], "left").select(
        "day",
        "currency",
        "hops",
        F.get("path", 0).alias("next_currency"),
        F.col("value").alias("home_value"),
    )


def fit_currency_values(
    rates: DataFrame, home_currency: str = HOME_CURRENCY, block_size: int = 1000
) -> DataFrame:
    """Fit home-currency values to all the latest rates by least squares in log space.

    The shortest routes identify the connected currencies, supply initial values, and provide
    a sort key that co-locates currencies on the same route.
    """
    latest_rates = get_latest_ticks(
        positively_priced(rates).filter(F.col("base") != F.col("quote")),
        SERIES_KEY,
        "price",
    )
    edges = materialize(latest_rates, "links")
    directed_edges = to_bidirectional_edges(edges)
    anchor = (
        directed_edges.filter(F.col("currency") == home_currency)
        .groupBy("currency")
        .agg(F.count("*").alias("links"))
    )
    routes = find_shortest_routes(edges, anchor.select("currency"), home_currency)
    nodes = routes.filter(F.col("hops") > 0).select(
        F.col("currency").alias("node"),
        F.log("value").alias("level"),
        F.array_append(F.reverse("path"), F.col("currency")).alias("locality"),
    )
    weighted_edges = directed_edges.select(
        "currency", "next_currency", F.log("rate")
    ).toDF("node", "other", "gap")
    fitted_values = fit_levels(nodes, weighted_edges, block_size).select(
        "node", F.exp("level"), "degree"
    )
    return anchor.select("currency", F.lit(1.0).alias("home_value"), "links").union(
        fitted_values
    )


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily home-currency value along its shortest conversion route.

    Returns one row per day and currency, with the hop count and the next currency on the route.
    """
    return find_daily_routes(read_ticks(spark, data_dir, RATE))


def consistent_currency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the home-currency value of each currency that best fits all of the exchange's latest rates.

    Returns one row per currency connected to the home currency, with its edge count in ``links``.
    """
    return fit_currency_values(read_ticks(spark, data_dir, RATE))
