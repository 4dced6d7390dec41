"""Near-duplicate vector detection by cosine similarity, using one HNSW graph per shard.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into shards, which also
spreads out large near-duplicate clusters, and each shard's graph is built once and materialized. Shard ``i``
is then queried with the vectors of shards ``0..i``. Similarity is symmetric, so this covers each pair once.
Tasks emit match counts and a spanning forest, never the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import UnionFind, union_find, with_root
from tickloom.llm.hnsw import Graph
from tickloom.llm.vectors import (
    group_by_tile,
    is_finite_vector,
    to_padded_matrix,
    deduplicate_vectors,
    compute_shard_count,
)
from tickloom.workspace import ScratchTables

_COSINE_BATCH_SIZE = 2**21

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and approximate nearest neighbour search parameters.

    Before a shard is queried, recall is checked against brute force on ``audit_rows`` sampled queries and as many
    synthetic probes just above ``threshold``. The ``beam`` width doubles until both samples reach the target
    ``recall``. If ``max_beam`` is not enough, the search falls back to an exact scan of the shard.
    """

    threshold: float = 0.95
    recall: float = 0.99
    audit_rows: int = 200
    beam: int = 16
    max_beam: int = 512
    degree: int = 16
    build_beam: int = 48
    shard_rows: int = 65_536

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or not 2 <= self.degree <= self.build_beam
            or self.beam < 1
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and the degree between 2 and the build beam"
            )


def find_near_duplicate_groups(
    df: DataFrame,
    config: SearchConfig | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each id.

    Every match is verified in double precision. Each component is identified by its smallest id, which is the one
    kept. Vectors that are null, empty or all zeros, or contain a null or non-finite element, never match.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and ids are deduplicated. Other columns
    are ignored.
    """
    config = config or SearchConfig()
    is_valid = is_finite_vector("vector") & F.exists("vector", lambda x: x != 0)
    with ScratchTables() as scratch:
        vectors = scratch.store(deduplicate_vectors(df, id_col, vector_col), "vectors")
        distinct_vectors = (
            vectors.filter(is_valid)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        distinct_vectors, num_distinct = scratch.store_measuring(
            distinct_vectors, "distinct-vectors", F.count("*")
        )
        num_shards = compute_shard_count(
            distinct_vectors, num_distinct, config.shard_rows
        )
        graphs = scratch.store(
            _build_graphs(distinct_vectors, num_shards, config), "graphs"
        )
        matches = scratch.store(
            _query_graphs(graphs, num_shards, config), "found-links"
        )

        roots = union_find(matches.select("node", "parent"))
        degrees = scratch.store(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "link-counts"
        )
        nodes = with_root(
            distinct_vectors.join(degrees, "node", "left"), "node", roots, "root"
        )
        groups = vectors.join(nodes, "vector", "left").select(
            "vec_id",
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
        groups = scratch.keep(scratch.store(groups, "vector-groups"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _build_graphs(
    distinct_vectors: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    """Build the HNSW graphs, adding each vector's ``shard``, graph index (``place``) and per-layer ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("node", "ascending")])
        graph = Graph.build(
            _directions(shard).astype(np.float32), config.degree, config.build_beam
        )
        neighbours = [
            [layer[index] for layer in graph.layers if index < len(layer)]
            for index in range(len(shard))
        ]
        return (
            shard.select(["shard", "node", "copies", "vector"])
            .append_column("place", pa.array(np.arange(len(shard))))
            .append_column(
                "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
            )
        )

    sharded = distinct_vectors.withColumns(
        {
            "draw": F.xxhash64("node"),
            "shard": F.pmod(F.xxhash64("node"), F.lit(num_shards)),
        }
    )
    vector_type = distinct_vectors.schema["vector"].dataType.simpleString()
    base_schema = f"shard bigint, node bigint, copies bigint, vector {vector_type}"
    return group_by_tile(sharded, "shard", num_shards).applyInArrow(
        build_shard_graph, f"{base_schema}, place bigint, neighbours array<array<int>>"
    )


def _query_graphs(
    graphs: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    """Return the match count (``links``) and spanning forest ``parent`` of each matched ``node`` per shard pair."""
    shard = F.col("shard")
    other_shard = F.col("other")
    indexed_shard = F.greatest(shard, other_shard)
    tiled = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    ).withColumns(
        {
            "tile": F.shiftright(indexed_shard * (indexed_shard + 1), 1)
            + F.least(shard, other_shard),
            "neighbours": F.when(shard == indexed_shard, F.col("neighbours")),
        }
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_shard_pair(
            tile.sort_by([("shard", "descending"), ("place", "ascending")]), config
        )

    return group_by_tile(
        tiled, "tile", num_shards * (num_shards + 1) // 2
    ).applyInArrow(search_tile, "node bigint, links bigint, parent bigint")


def _search_shard_pair(tile: pa.Table, config: SearchConfig) -> pa.Table:
    """Find matches in a shard pair. ``tile`` holds the indexed shard first, then the query shard if it differs."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _directions(tile)
    num_indexed = len(tile) - tile["neighbours"].null_count
    query_offset = (
        0 if tile["shard"][0].as_py() == tile["other"][0].as_py() else num_indexed
    )
    match_counts = np.zeros(len(tile), np.int64)
    forest = UnionFind(len(tile))
    if num_indexed and query_offset < len(tile):
        shard = Shard(
            unit_vectors[:num_indexed],
            _unpack_layers(tile["neighbours"][:num_indexed]),
            config,
        )
        queries = unit_vectors[query_offset:]
        for query_indices, match_indices in shard.links(
            queries, shard.audited_beam(queries)
        ):
            is_canonical_pair = query_offset + query_indices > match_indices
            query_indices = query_offset + query_indices[is_canonical_pair]
            match_indices = match_indices[is_canonical_pair]
            np.add.at(match_counts, query_indices, copies[match_indices])
            np.add.at(match_counts, match_indices, copies[query_indices])
            forest.unite(query_indices, match_indices)
    parents = nodes.copy()
    children, roots = forest.links()
    parents[children] = nodes[roots]
    return pa.table({"node": nodes, "links": match_counts, "parent": parents}).filter(
        match_counts > 0
    )


class Shard:
    """A shard's HNSW graph and its double-precision unit vectors."""

    def __init__(
        self, unit_vectors: np.ndarray, layers: list[np.ndarray], config: SearchConfig
    ) -> None:
        self._directions = unit_vectors
        self._search = config
        self._graph = Graph(unit_vectors.astype(np.float32), layers)

    def links(self, queries: np.ndarray, beam_width: int | None) -> Pairs:
        """Yield verified (query, node) index pairs by graph search, or by exact scan if ``beam_width`` is None."""
        threshold = self._search.threshold
        if beam_width is None:
            batch_size = max(1, _COSINE_BATCH_SIZE // len(self._directions))
            for start in range(0, len(queries), batch_size):
                query_indices, match_indices = np.nonzero(
                    queries[start : start + batch_size] @ self._directions.T
                    >= threshold
                )
                yield start + query_indices, match_indices
            return
        # Relax the threshold during traversal, since some matches are only reachable through nodes just below it.
        for query_indices, match_indices in self._graph.within(
            queries.astype(np.float32), 1.4 * threshold - 0.4 - 1e-5, beam_width
        ):
            verified = (
                np.vecdot(queries[query_indices], self._directions[match_indices])
                >= threshold
            )
            yield query_indices[verified], match_indices[verified]

    def audited_beam(self, queries: np.ndarray) -> int | None:
        """Return the first beam width that meets the recall target on both probes and sampled queries, or None."""
        config = self._search
        rng = np.random.default_rng(len(queries))
        beam_width = config.beam
        for sample in (
            self._probes(rng),
            queries[rng.permutation(len(queries))[: config.audit_rows]],
        ):
            min_matches = config.recall * _count(self.links(sample, None))
            while (
                beam_width <= config.max_beam
                and _count(self.links(sample, beam_width)) < min_matches
            ):
                beam_width *= 2
        return beam_width if beam_width <= config.max_beam else None

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        """Generate worst-case queries that match an indexed vector just above the threshold.

        Real matches may be too rare for a query sample to reveal low recall.
        """
        anchors = self._directions[
            rng.permutation(len(self._directions))[: self._search.audit_rows]
        ]
        noise = rng.normal(size=anchors.shape)
        noise -= np.vecdot(noise, anchors)[:, None] * anchors
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        cosine = self._search.threshold + (1 - self._search.threshold) / 100
        return cosine * anchors + np.sqrt(1 - cosine**2) * noise


def _count(pairs: Pairs) -> int:
    return sum(len(match_indices) for _, match_indices in pairs)


def _directions(table: pa.Table) -> np.ndarray:
    vectors = to_padded_matrix(table["vector"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpack_layers(neighbours: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(neighbours).to_numpy()
    return [
        to_padded_matrix(
            pc.list_element(neighbours[: np.sum(layer_counts > level)], level)
        )
        for level in range(layer_counts[0])
    ]
