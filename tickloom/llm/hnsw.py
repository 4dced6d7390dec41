"""Batched hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Vectors must be L2-normalised and randomly ordered, so each layer can simply be a prefix of the
nodes. Unused neighbour slots are padded with self-loops, which searches skip as already visited.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_VISITED_FLAGS = 2**25
_ROW_BATCH_SIZE = 512
_FRONTIER_BATCH_SIZE = 8192
_EDGE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: float32 vectors and one adjacency array per layer (a row per node), base layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph in growing batches. Nodes have ``degree`` neighbour slots, doubled in the base layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.repeat(
                np.arange(size, dtype=np.int32)[:, None],
                degree if level else 2 * degree,
                axis=1,
            )
            for level, size in enumerate(layer_sizes)
        ]
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            end = min(
                len(vectors), start + min(max(degree, start // 4), graph.batch_rows)
            )
            graph._insert(np.arange(start, end), degree, beam_width)
            start = end
        return graph

    @property
    def batch_rows(self) -> int:
        """Maximum queries per batch, limited by the memory needed for their visited masks."""
        return max(1, min(_ROW_BATCH_SIZE, _MAX_VISITED_FLAGS // len(self.vectors)))

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of distinct (query index, node) pairs with similarity of at least ``threshold``.

        A beam search finds the nearest nodes. Matches are then expanded along edges in both directions until
        no new node meets the threshold, so ``beam_width`` does not limit the number of results.
        """
        for start in range(0, len(queries), self.batch_rows):
            batch = queries[start : start + self.batch_rows]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, scores = self._search(
                    level, batch, nodes[:, 0], 1 if level else beam_width
                )
            query_ids, ranks = np.nonzero(scores >= threshold)
            for matched_queries, matched_nodes in self._spread(
                batch, query_ids, nodes[query_ids, ranks], threshold
            ):
                yield start + matched_queries, matched_nodes

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer and return each query's top ``beam_width`` nodes and their similarities, nearest first."""
        adjacency = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.repeat(entry_points[:, None], beam_width, axis=1)
        scores = np.full((len(queries), beam_width), -np.inf, np.float32)
        scores[:, 0] = np.vecdot(queries, self.vectors[entry_points])
        visited = np.zeros((len(queries), len(adjacency)), bool)
        pending = np.isfinite(scores)
        visited[active, entry_points] = True
        while len(active):
            best = pending[active].argmax(axis=1)
            pending[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [
                    scores[active],
                    np.where(
                        unvisited,
                        self._similarities(queries[active], neighbours),
                        -np.inf,
                    ),
                ]
            )
            top_indices = (
                np.arange(len(active))[:, None],
                np.argsort(-merged, axis=1)[:, :beam_width],
            )
            scores[active] = merged[top_indices]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_indices]
            pending[active] = np.hstack([pending[active], unvisited])[top_indices]
            active = active[pending[active].any(axis=1)]
        return nodes, scores

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """CSR offsets and targets of the base layer, symmetrised as nodes in dense clusters may lack in-edges."""
        n_nodes, degree = self.layers[0].shape
        nodes = np.repeat(np.arange(n_nodes), degree)
        neighbours = self.layers[0].ravel().astype(np.int64)
        sources, targets = np.divmod(
            np.sort(
                np.concatenate(
                    [nodes * n_nodes + neighbours, neighbours * n_nodes + nodes]
                )
            ),
            n_nodes,
        )
        is_first = np.diff(sources * n_nodes + targets, prepend=-1) > 0
        return (
            np.searchsorted(sources[is_first], np.arange(n_nodes + 1)),
            targets[is_first],
        )

    def _spread(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_nodes, (offsets, neighbours) = len(self.vectors), self._undirected
        visited = np.zeros(len(queries) * n_nodes, bool)
        frontier = [query_ids * n_nodes + nodes]
        visited[frontier[0]] = True
        while frontier:
            query_ids, nodes = np.divmod(pairs := frontier.pop(), n_nodes)
            degrees = offsets[nodes + 1] - offsets[nodes]
            if len(pairs) > 1 and degrees.sum() > _EDGE_BATCH_SIZE:
                frontier += np.array_split(pairs, 2)
                continue
            yield query_ids, nodes
            edge_indices = np.arange(degrees.sum()) + np.repeat(
                offsets[nodes + 1] - np.cumsum(degrees), degrees
            )
            pairs = np.repeat(query_ids * n_nodes, degrees) + neighbours[edge_indices]
            pairs = np.sort(pairs[~visited[pairs]])
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            visited[pairs] = True
            for start in range(0, len(pairs), _FRONTIER_BATCH_SIZE):
                batch = pairs[start : start + _FRONTIER_BATCH_SIZE]
                frontier.append(
                    batch[
                        np.vecdot(
                            queries[batch // n_nodes], self.vectors[batch % n_nodes]
                        )
                        >= threshold
                    ]
                )

    def _insert(self, new_nodes: np.ndarray, degree: int, beam_width: int) -> None:
        """Connect new nodes to their nearest existing and in-batch neighbours on every layer they belong to."""
        entry_points = np.zeros(len(new_nodes), np.int32)
        for level in reversed(range(len(self.layers))):
            members = new_nodes[new_nodes < len(self.layers[level])]
            nodes, scores = self._search(
                level, self.vectors[members], entry_points[: len(members)], beam_width
            )
            if level:
                entry_points = self._search(
                    level, self.vectors[new_nodes], entry_points, 1
                )[0][:, 0]
            if len(members):
                batch_neighbours = members[
                    np.argsort(
                        -self.vectors[members] @ self.vectors[members].T, axis=1
                    )[:, : degree // 2]
                ]
                graph_neighbours = np.where(scores > -np.inf, nodes, members[:, None])
                selected = self._select(
                    members, np.hstack([graph_neighbours, batch_neighbours]), degree
                )
                self.layers[level][members, :degree] = selected
                self._link_back(
                    self.layers[level], np.repeat(members, degree), selected.ravel()
                )

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, a few per target per round, and prune any neighbour list that overflows."""
        is_new_edge = (sources != targets) & (
            adjacency[targets] != sources[:, None]
        ).all(axis=1)
        order = np.argsort(targets[is_new_edge], kind="stable")
        sources = sources[is_new_edge][order]
        targets = targets[is_new_edge][order]
        max_degree = adjacency.shape[1]
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets),
            max_degree // 4 + 1,
        )
        for in_round in (rounds == round_id for round_id in np.unique(rounds)):
            nodes, target_rows = np.unique(targets[in_round], return_inverse=True)
            candidates = np.hstack(
                [
                    adjacency[nodes],
                    np.repeat(nodes[:, None], max_degree // 4 + 1, axis=1),
                ]
            )
            candidates[target_rows, max_degree + slots[in_round]] = sources[in_round]
            candidates = np.take_along_axis(
                candidates,
                np.argsort(candidates == nodes[:, None], axis=1, kind="stable"),
                axis=1,
            )
            adjacency[nodes] = candidates[:, :max_degree]
            overflow_rows = np.flatnonzero(candidates[:, max_degree] != nodes)
            for start in range(0, len(overflow_rows), _ROW_BATCH_SIZE):
                rows = overflow_rows[start : start + _ROW_BATCH_SIZE]
                adjacency[nodes[rows]] = self._select(
                    nodes[rows], candidates[rows], max_degree
                )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any already selected, then backfill with the nearest others."""
        scores = np.where(
            candidates == nodes[:, None],
            -np.inf,
            self._similarities(self.vectors[nodes], candidates),
        )
        order = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
        candidates = candidates[order]
        scores = scores[order]
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = scores == -np.inf
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
