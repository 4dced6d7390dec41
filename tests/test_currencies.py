"""Test fitted currency values against a dense least-squares solution, and arbitrage cycles against their input rates."""

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import Tick, at, collect_sorted, make_df, make_ticks_df
from tests.comparing import select, to_pandas
from tickloom.operators.cycles import find_optimal_policy
from tickloom.operators.routes import find_shortest_routes
from tickloom.plans.currencies.arbitrage import (
    arbitrage_cycles,
    find_arbitrage_cycles,
    build_minute_edges,
)
from tickloom.plans.currencies.values import (
    consistent_currency_values,
    fit_currency_values,
)
from tickloom.workspace import ScratchTables, materialize

RATE_EDGES_SQL = """SELECT base, quote, {} arg_max(price, ts) AS price
           FROM positive_ticks WHERE feed = 'rate' AND base <> quote GROUP BY ALL"""


def make_rates_df(spark, edges):
    return make_ticks_df(
        spark, [Tick(base, quote, at("00:00"), price) for base, quote, price in edges]
    )


def reference_dense_fit(edges):
    connected = {"LCU"}
    for _ in edges:
        connected.update(
            *(edge[:2] for edge in edges if connected.intersection(edge[:2]))
        )
    edges, unknowns = [edge for edge in edges if edge[0] in connected], sorted(
        connected - {"LCU"}
    )
    matrix = np.array(
        [
            [(name == base) - (name == quote) for name in unknowns]
            for base, quote, _ in edges
        ],
        dtype=float,
    )
    log_values = np.linalg.lstsq(matrix, np.log([price for _, _, price in edges]))[0]
    values = {"LCU": 1.0} | dict(zip(unknowns, np.exp(log_values), strict=True))
    return [
        (
            name,
            pytest.approx(values[name], rel=1e-9),
            sum(name in edge for edge in edges),
        )
        for name in sorted(values)
    ]


def test_values_match_dense_least_squares_fit(spark, data_dir):
    edges = list(select(data_dir, RATE_EDGES_SQL.format("")).itertuples(index=False))
    assert collect_sorted(
        consistent_currency_values(spark, data_dir)
    ) == reference_dense_fit(edges)


def test_values_converge_when_graph_spans_multiple_blocks(spark):
    rng = random.Random(3)
    pairs = rng.sample(list(itertools.permutations(["LCU", *"ABCDEFG"], 2)), 16)
    edges = [(*pair, rng.uniform(0.1, 10)) for pair in pairs]
    assert collect_sorted(
        fit_currency_values(make_rates_df(spark, edges), block_size=3)
    ) == reference_dense_fit(edges)


def test_values_are_empty_without_edge_to_home_currency(spark):
    assert fit_currency_values(
        make_rates_df(spark, [("A", "B", 2.0), ("LCU", "LCU", 1.0)])
    ).isEmpty()


def test_long_chain_does_not_rescan_all_edges_every_iteration(spark, monkeypatch):
    star = [(f"COIN{i}", "LCU", 1.0) for i in range(50)]
    chain = [
        (base, quote, 2.0) for quote, base in itertools.pairwise(["LCU", *"ABCDE"])
    ]
    edges = materialize(
        make_rates_df(spark, [*star, *chain, ("X", "Y", 3.0), ("Y", "Z", 2.0)]), "links"
    )
    input_files = []
    original_store = ScratchTables.store
    monkeypatch.setattr(
        ScratchTables,
        "store",
        lambda self, df, label: input_files.append(df.inputFiles())
        or original_store(self, df, label),
    )
    routes = find_shortest_routes(
        edges, make_df(spark, currency=["LCU", "B", "Y", "Z"]), "LCU"
    )
    assert collect_sorted(routes.where("currency IN ('E', 'X', 'Z')")) == [
        ("E", 5, [*"DCBA", "LCU"], 32.0),
        ("X", 1, ["Y"], 3.0),
        ("Z", 1, ["Y"], 0.5),
    ]
    assert routes.count() == 59
    assert (
        sum(not set(files).isdisjoint(edges.inputFiles()) for files in input_files) == 2
    )


def test_finds_long_cycle_in_profitable_direction_and_ignores_break_even_cycle(spark):
    profitable = [
        ("A", "B", 2.0),
        ("B", "C", 2.0),
        ("D", "C", 4.0),
        ("D", "E", 0.5),
        ("E", "A", 2.2),
    ]
    break_even = [("X", "LCU", 6.0), ("X", "Y", 2.0), ("Y", "LCU", 3.0)]
    cycles = find_arbitrage_cycles(
        build_minute_edges(make_rates_df(spark, profitable + break_even))
    )
    [(route, legs, gain)] = collect_sorted(cycles, "route", "legs", "gain_ratio")
    assert "".join(route) in "ABCDEABCDE"
    assert (legs, gain) == (5, pytest.approx(1.1))


def test_finds_best_cycle_when_no_single_edge_closes_it(spark):
    edges = [
        ("A", "LCU", 1.0),
        ("B", "LCU", 1.0),
        ("C", "LCU", 1.0),
        ("A", "B", 1.02),
        ("B", "C", 1.02),
    ]
    assert collect_sorted(
        find_arbitrage_cycles(build_minute_edges(make_rates_df(spark, edges))),
        "route",
        "gain_ratio",
        "is_best",
    ) == [
        (["LCU", "A", "B", "C", "LCU"], pytest.approx(1.0404), True),
        (["LCU", "A", "B", "LCU"], pytest.approx(1.02), False),
        (["LCU", "B", "C", "LCU"], pytest.approx(1.02), False),
    ]


@given(
    st.dictionaries(st.tuples(st.integers(0, 5), st.integers(0, 5)), st.integers(-4, 4))
)
def test_policy_iteration_finds_maximum_cycle_mean(edge_weights):
    edges = dict(
        sorted(({(node, node ^ 1): -5 for node in range(6)} | edge_weights).items())
    )
    cycles = (
        cycle
        for size in range(1, 7)
        for cycle in itertools.permutations(range(6), size)
    )
    means = (
        sum(
            edges.get(edge, -math.inf) for edge in itertools.pairwise(cycle + cycle[:1])
        )
        / len(cycle)
        for cycle in cycles
    )
    assert find_optimal_policy(
        *np.array(list(edges)).T, np.array(list(edges.values()), float)
    )[2].max() == pytest.approx(max(means))


def test_cycle_gains_match_rates_and_all_arbitrage_minutes_are_reported(
    spark, data_dir
):
    edges = select(
        data_dir, RATE_EDGES_SQL.format("time_bucket(INTERVAL 1 MINUTE, ts) AS minute,")
    )
    prices = {
        (edge.minute, edge.base, edge.quote): edge.price for edge in edges.itertuples()
    }

    def get_leg_rates(minute, source, target):
        direct = prices.get((minute, source, target))
        inverse = prices.get((minute, target, source))
        return [rate for rate in (direct, inverse and 1 / inverse) if rate]

    cycles = to_pandas(arbitrage_cycles(spark, data_dir))
    for cycle in cycles.itertuples():
        route = cycle.route.split(" > ")
        leg_rates = [
            get_leg_rates(cycle.minute_start, *leg) for leg in itertools.pairwise(route)
        ]
        assert route[0] == route[-1] and len(set(route)) == cycle.legs == len(leg_rates)
        assert cycle.gain_ratio > 1
        assert pytest.approx(cycle.gain_ratio) in [
            math.prod(rates) for rates in itertools.product(*leg_rates)
        ]

    def has_inconsistent_rates(minute_edges):
        currencies = np.union1d(minute_edges["base"], minute_edges["quote"])
        matrix = 1.0 * (minute_edges[["base"]].to_numpy() == currencies) - (
            minute_edges[["quote"]].to_numpy() == currencies
        )
        log_prices = np.log(minute_edges["price"].to_numpy())
        return (
            np.abs(matrix @ np.linalg.lstsq(matrix, log_prices)[0] - log_prices).max()
            > 1e-8
        )

    assert {
        start
        for start, group in edges.groupby("minute")
        if has_inconsistent_rates(group)
    } <= set(cycles["minute_start"])
    log_gain_per_leg = np.log(cycles["gain_ratio"]) / cycles["legs"]
    assert log_gain_per_leg[cycles["is_best"]].tolist() == pytest.approx(
        log_gain_per_leg.groupby(cycles["minute_start"]).max().tolist()
    )
    assert len(cycles) > 0
