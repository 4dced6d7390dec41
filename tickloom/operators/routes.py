"""Shortest conversion routes between currencies, using breadth-first search with iterative joins.

A link is a row with ``base``, ``quote`` and ``price``. The ``graph_keys`` columns, such as a day,
identify independent graphs, which are all searched at once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.workspace import ScratchTables

# Pruning shuffles the edges, so defer it until final routes make up this fraction of the active routes.
_MIN_PRUNE_FRACTION = 0.2


def to_bidirectional_edges(
    links: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Expand each link into a forward and an inverse edge from ``currency`` to ``next_currency``, with its ``rate``."""

    def build_edge(
        source_col: str, target_col: str, rate: Column, inverted: bool
    ) -> Column:
        endpoints = F.col(source_col).alias("currency"), F.col(target_col).alias(
            "next_currency"
        )
        return F.struct(
            *endpoints, rate.alias("rate"), F.lit(inverted).alias("inverted")
        )

    edges = F.array(
        build_edge("base", "quote", F.col("price"), False),
        build_edge("quote", "base", 1 / F.col("price"), True),
    )
    return links.select(*graph_keys, F.inline(edges))


def find_shortest_routes(
    links: DataFrame,
    roots: DataFrame,
    home_currency: str,
    graph_keys: Sequence[str] = (),
) -> DataFrame:
    """Find the route with the fewest hops from each currency to its highest-priority reachable root.

    Among ``roots``, ``home_currency`` has the highest priority and the rest rank by name. The result has
    one row per reachable currency: ``path`` lists the subsequent currencies up to the root, and ``value``
    is the cumulative conversion rate. Ties are broken by neighbour name, then by preferring the forward
    edge over the inverse one.

    Each iteration extends the frontier to its neighbours and selects the best route per currency by
    aggregation, so a hub's many candidates are reduced before the shuffle. The number of iterations is the
    longest route's hop count plus one. Routes to the home currency are final, so they are pruned from the
    search along with their currencies' outgoing edges, and later iterations process only the remaining graph.
    """
    edges = to_bidirectional_edges(links, graph_keys)
    currency = F.col("currency")
    age = F.col("age")
    initial_columns = {
        "root": F.when(currency == home_currency, "").otherwise(currency),
        "hops": F.lit(0),
        "path": F.array().cast("array<string>"),
        "inverted": F.lit(False),
        "value": F.lit(1.0),
        "age": F.lit(0),
    }
    next_hop_columns = {
        "hops": F.col("hops") + 1,
        "path": F.concat(F.array("next_currency"), "path"),
        "value": F.col("rate") * F.col("value"),
    }
    has_home_root = F.col("root") == ""
    progress = F.struct(
        F.bool_or(age == 0),
        F.count_if(has_home_root) >= _MIN_PRUNE_FRACTION * F.count("*"),
    )
    routes = roots.withColumns(initial_columns)
    final_route_dfs = []
    has_updates = True
    should_prune = False
    with ScratchTables() as scratch:
        while has_updates:
            frontier = (
                routes.filter(age == 0)
                .drop("inverted")
                .withColumnRenamed("currency", "next_currency")
            )
            if should_prune:
                final_route_dfs.append(routes.filter(has_home_root))
                routes = routes.filter(~has_home_root)
                edges = scratch.store(
                    edges.join(
                        final_route_dfs[-1], [*graph_keys, "currency"], "left_anti"
                    ),
                    "open-steps",
                )
            candidates = edges.join(
                frontier, [*graph_keys, "next_currency"]
            ).withColumns(next_hop_columns)
            best_routes = (
                routes.withColumn("age", age + 1)
                .unionByName(candidates.select(*routes.columns))
                .groupBy(*graph_keys, "currency")
                .agg(F.min(F.struct(*initial_columns)).alias("route"))
                .select(*graph_keys, "currency", "route.*")
            )
            routes, (has_updates, should_prune) = scratch.store_measuring(
                best_routes, "routes", progress
            )
        all_routes = reduce(DataFrame.union, final_route_dfs, routes).select(
            *graph_keys, "currency", "hops", "path", "value"
        )
        return scratch.keep(scratch.store(all_routes, "routes"))
