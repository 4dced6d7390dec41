"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are split into blocks of adjacent ids. A term is a signed dimension, and each block stores
its maximum per term, so the query-weighted sum of these maxima is an upper bound on the block's scores.
Each query scores blocks in descending order of upper bound and stops at the first bound below its
k-th score. Nothing is broadcast: each pair of query group and candidate shard is processed as a tile.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.vectors import (
    group_by_tile,
    is_finite_vector,
    to_padded_matrix,
    deduplicate_vectors,
    compute_shard_count,
)
from tickloom.workspace import materialize_with_metric

_NO_SCORE = np.iinfo(np.int64).min


def quantise(df: DataFrame, scale: int, vector_col: str = "embedding") -> DataFrame:
    """Keep rows with a finite vector and quantise each component x to the integer floor(scale * x)."""
    quantised = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return df.filter(is_finite_vector(vector_col)).withColumn(vector_col, quantised)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 32,
    shard_rows: int = 65_536,
    group_rows: int = 65_536,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding its own id, as ``query_id, rank, vec_id, score``.

    Both inputs must hold integer vectors. Ranks start at 1 and ties go to the smaller id. If there are fewer
    than ``k`` candidates, all are returned. Rows with a null id, vector or component are dropped, ids are
    deduplicated, and shorter vectors are zero-padded. Other columns are ignored. The search fails if a score
    could overflow a bigint. A task holds about ``shard_rows`` candidates and ``group_rows`` queries.
    """
    if min(k, block_rows, shard_rows, group_rows) < 1:
        raise ValueError("k and the numbers of rows must be positive")

    def materialize_vectors(df: DataFrame, label: str) -> tuple[DataFrame, int]:
        valid_vectors = deduplicate_vectors(
            df.filter(is_finite_vector(vector_col)), id_col, vector_col
        )
        int_vectors = valid_vectors.withColumn(
            "vector", F.col("vector").cast("array<bigint>")
        )
        return materialize_with_metric(int_vectors, label, F.count("*"))

    queries, num_queries = materialize_vectors(queries, "query-vectors")
    candidates, num_candidates = materialize_vectors(candidates, "candidate-vectors")
    num_groups = max(1, math.ceil(num_queries / group_rows))
    num_shards = compute_shard_count(candidates, num_candidates, shard_rows)
    group_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_groups))
    shard_id = F.pmod(
        F.xxhash64(F.floor(F.col("vec_id") / block_rows)), F.lit(num_shards)
    )
    group_tiles = F.sequence(
        group_id * num_shards, group_id * num_shards + num_shards - 1
    )
    shard_tiles = F.sequence(
        shard_id, F.lit(num_groups * num_shards - 1), F.lit(num_shards)
    )
    tiled = queries.select(
        "*", F.lit(True).alias("asks"), F.explode(group_tiles).alias("tile")
    ).union(candidates.select("*", F.lit(False), F.explode(shard_tiles)))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        vectors = to_padded_matrix(tile["vector"])
        is_query = tile["asks"].to_numpy()
        vectors = vectors.astype(
            _select_exact_dtype(vectors[is_query], vectors[~is_query])
        )
        results = BlockIndex(ids[~is_query], vectors[~is_query], block_rows).top(
            ids[is_query], vectors[is_query], k
        )
        return pa.table(list(results), names=["query_id", "vec_id", "score"])

    tile_results = group_by_tile(tiled, "tile", num_groups * num_shards).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Prefer float64 if it represents every partial sum exactly, since it multiplies much faster than int64."""
    score_bound = np.abs(queries, dtype=float).sum(axis=1).max(initial=0) * np.abs(
        candidates, dtype=float
    ).max(initial=0)
    if score_bound >= 2**63:
        raise OverflowError(
            "these vectors' inner products may not fit a bigint; quantise with a smaller scale"
        )
    return np.float64 if score_bound < 2**53 else np.int64


class BlockIndex:
    """Block-max index of one shard sorted by id, with each block's forward index and per-dimension extrema."""

    _BOUNDS_AT_ONCE = 2**21

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        self._ids = ids
        self._vectors = vectors
        self._block_rows = block_rows
        block_starts = np.arange(0, len(ids), block_rows)
        self._term_maxima = np.hstack(
            [
                np.maximum.reduceat(vectors, block_starts),
                np.maximum.reduceat(-vectors, block_starts),
            ]
        )
        self.blocks_scored = 0

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as an array with three rows: query id, candidate id and score."""
        batch_size = max(1, self._BOUNDS_AT_ONCE // max(1, len(self._term_maxima)))
        batch_results = (
            self._top(query_ids[i : i + batch_size], queries[i : i + batch_size], k)
            for i in range(0, len(queries), batch_size)
        )
        return np.hstack([np.empty((3, 0), np.int64), *batch_results])

    def _top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Visit blocks in rounds, so that one matrix product scores a block for all queries that need it next."""
        bounds = (
            np.maximum(np.hstack([queries, -queries]), 0) @ self._term_maxima.T
        ).astype(np.int64)
        block_ranks = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        top_scores, top_ids = np.full((2, len(queries), k), _NO_SCORE)
        next_rank = 0
        while (
            pending := (block_ranks >= next_rank)
            & (block_ranks <= 8 * next_rank)
            & (bounds >= top_scores[:, -1:])
        ).any():
            for block in np.flatnonzero(pending.any(axis=0)):
                query_indices = np.flatnonzero(
                    pending[:, block] & (bounds[:, block] >= top_scores[:, -1])
                )
                rows = slice(block * self._block_rows, (block + 1) * self._block_rows)
                block_scores = (queries[query_indices] @ self._vectors[rows].T).astype(
                    np.int64
                )
                block_scores[query_ids[query_indices, None] == self._ids[rows]] = (
                    _NO_SCORE
                )
                self.blocks_scored += len(query_indices)
                if (
                    can_improve := block_scores.max(axis=1)
                    >= top_scores[query_indices, -1]
                ).any():
                    _update_top_k(
                        top_scores,
                        top_ids,
                        query_indices[can_improve],
                        block_scores[can_improve],
                        self._ids[rows],
                    )
            next_rank = 8 * next_rank + 1
        query_idx, rank_idx = np.nonzero(top_scores != _NO_SCORE)
        return np.array(
            [
                query_ids[query_idx],
                top_ids[query_idx, rank_idx],
                top_scores[query_idx, rank_idx],
            ]
        )


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_indices: np.ndarray,
    block_scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    all_scores = np.hstack([top_scores[query_indices], block_scores])
    all_ids = np.hstack(
        [top_ids[query_indices], np.broadcast_to(ids, block_scores.shape)]
    )
    top_indices = (
        np.arange(len(query_indices))[:, None],
        np.lexsort((all_ids, ~all_scores))[:, : top_scores.shape[1]],
    )
    top_scores[query_indices], top_ids[query_indices] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )
