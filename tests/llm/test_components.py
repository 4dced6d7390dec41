"""Test distributed and in-memory union-find against known and brute-force connected components."""

from pathlib import Path
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.building import collect_sorted, make_df
from tests.llm.building import brute_force_components
from tickloom.llm.components import UnionFind, union_find
from tickloom.workspace import shared_folder


def test_chains_stars_and_self_loops_resolve_to_min_node_and_leave_one_table(spark):
    chain = Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (500, 100),
    ]
    src, dst = zip(*edges, strict=True)
    tables_before = set(Path(shared_folder(spark)).glob("*/*/*"))
    roots = dict(collect_sorted(union_find(make_df(spark, one=src, other=dst))))
    assert roots == dict.fromkeys(range(-29, 30), -30) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
    assert len(set(Path(shared_folder(spark)).glob("*/*/*")) - tables_before) == 1


def test_self_loop_only_returns_no_rows(spark):
    assert union_find(make_df(spark, one=[1], other=[1])).isEmpty()


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_in_memory_union_find_matches_brute_force(edges):
    forest = UnionFind(20)
    for batch in (edges[::2], edges[1::2]):
        forest.unite(*np.array(batch, dtype=int).reshape(-1, 2).T)
    expected = brute_force_components(
        20, lambda src, dst: (src, dst) in edges or (dst, src) in edges
    )
    assert dict(zip(*forest.links(), strict=True)) == {
        node: root for node, root in enumerate(expected) if node != root
    }
