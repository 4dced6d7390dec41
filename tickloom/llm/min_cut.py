"""Minimum-cost binary labeling of a small graph using max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of the minimum cut, choosing the smallest set if cuts tie.

    A positive terminal capacity is an edge from the source to that node, and a negative one from the node
    to the sink. An edge ``(u, v, capacity)`` gives the cost of separating its nodes. Capacities are integers.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side: set[int] = set()
    for start in range(len(terminal_residual)):
        while terminal_residual[start] > 0 and start not in source_side:
            _augment_flow(start, terminal_residual, residual, source_side)
    return source_side


def _augment_flow(
    start: int,
    terminal_residual: list[int],
    residual: list[dict[int, int]],
    source_side: set[int],
) -> None:
    """Push flow along a shortest augmenting path to the sink.

    If there is no such path, the visited nodes can never reach the sink and are added to ``source_side``.
    """
    parent, queue = {start: start}, [start]
    for end in queue:
        if terminal_residual[end] < 0:
            break
        for neighbour, capacity in residual[end].items():
            if capacity and neighbour not in parent and neighbour not in source_side:
                parent[neighbour] = end
                queue.append(neighbour)
    else:
        source_side.update(queue)
        return
    path, node = [], end
    while node != start:
        path.append((parent[node], node))
        node = parent[node]
    flow = min(
        terminal_residual[start],
        -terminal_residual[end],
        *(residual[u][v] for u, v in path)
    )
    terminal_residual[start] -= flow
    terminal_residual[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
