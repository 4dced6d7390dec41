"""Maximum mean cycle search over many graphs, using policy iteration (Howard, 1960).

A policy selects one outgoing edge per node, so every node leads to a cycle. Each iteration switches nodes
to edges that reach a higher cycle mean, or the same mean with a higher bias, until no node can improve.
An iteration is linear in the number of edges and is vectorised across all graphs in a batch.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.operators.grouped import map_sorted_groups

_EPSILON = 1e-11


def find_max_mean_cycles(edges: DataFrame) -> DataFrame:
    """Return the maximum mean cycle of each ``graph`` as a closed ``route`` with its total ``weight``.

    ``edges`` has columns ``graph``, ``start``, ``end`` and ``weight``. Every node must have an outgoing edge,
    and each graph's edges must fit in a single task's memory.
    """
    schema = "graph bigint, route array<string>, weight double"
    return map_sorted_groups(
        edges, ["graph"], ["start", "end", "weight"], _solve_max_mean_cycles, schema
    )


def _solve_max_mean_cycles(edges: pd.DataFrame, _: np.ndarray) -> pd.DataFrame:
    sources, nodes = pd.MultiIndex.from_frame(edges[["graph", "start"]]).factorize()
    targets = nodes.get_indexer(pd.MultiIndex.from_frame(edges[["graph", "end"]]))
    weights = edges["weight"].to_numpy()
    policy, roots, means = find_optimal_policy(sources, targets, weights)
    node_names, cycles = nodes.get_level_values(1), []
    for graph, node in (
        pd.Series(means).groupby(nodes.get_level_values(0)).idxmax().items()
    ):
        route = [roots[node]]
        while (next_node := targets[policy[route[-1]]]) != route[0]:
            route.append(next_node)
        cycles.append(
            (graph, list(node_names[[*route, route[0]]]), weights[policy[route]].sum())
        )
    return pd.DataFrame(cycles)


def find_optimal_policy(
    sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's selected edge, and the root and mean weight of its best reachable cycle.

    Edges must be sorted by source node.
    """
    policy = edge_offsets = np.flatnonzero(np.diff(sources, prepend=-1))
    while True:
        roots, means, biases = _evaluate_policy(targets[policy], weights[policy])
        best_means = np.maximum.reduceat(means[targets], edge_offsets)
        mean_improves = best_means > means + _EPSILON
        is_eligible = (
            means[targets] >= np.where(mean_improves, best_means, means)[sources]
        )
        candidate_biases = np.where(
            is_eligible, weights - means[targets] + biases[targets], -np.inf
        )
        best_edges = np.lexsort((-candidate_biases, sources))[edge_offsets]
        should_switch = mean_improves | (
            candidate_biases[best_edges] > biases + _EPSILON
        )
        if (best_edges == policy)[should_switch].all():
            return policy, roots, means
        policy = np.where(should_switch, best_edges, policy)


def _evaluate_policy(
    successors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each node's cycle root, cycle mean and bias by pointer jumping.

    The root is the cycle's lowest-numbered node. The bias is the sum of ``weight - mean`` along the path to it.
    """
    nodes = np.arange(len(successors))
    num_doublings = len(successors).bit_length()
    jump, min_node = successors, nodes
    for _ in range(num_doublings):
        jump, min_node = jump[jump], np.minimum(min_node, min_node[jump])
    roots = min_node[jump]
    is_non_root = roots != nodes
    jump = np.where(is_non_root, successors, nodes)
    path_weight = weights * is_non_root
    path_length = is_non_root.astype(np.int64)
    for _ in range(num_doublings):
        jump, path_weight, path_length = (
            jump[jump],
            path_weight + path_weight[jump],
            path_length + path_length[jump],
        )
    means = ((weights + path_weight[successors]) / (1 + path_length[successors]))[roots]
    return roots, means, path_weight - means * path_length
