"""Approximate nearest neighbour search over return vectors, avoiding an all-pairs comparison."""

import logging
import math
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.market import ASSET
from tickloom.operators.ticks import SERIES_KEY
from tickloom.operators.vectors import (
    VECTOR_SCHEMA,
    SparseVectors,
    compute_centroid_scores,
    to_dense_matrix,
    fit_k_means,
    build_return_vectors,
)
from tickloom.sources.tables import read_ticks
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "base string, quote string, other_base string, other_quote string, similarity double, other_cell int"
_RECALL_SAMPLE_SIZE = 256
_SKETCH_WIDTH = 512


class NeighbourSearchResult(NamedTuple):
    """The result ``rows`` of a search and the number of pairwise dot products it requires."""

    rows: DataFrame
    compared_pairs: int


def find_nearest_series(
    vectors: SparseVectors, k: int = 5, recall: float = 0.9
) -> NeighbourSearchResult:
    """Find each vector's ``k`` approximate nearest neighbours by dot product. Reported similarities are exact.

    K-means clusters sketches of the n vectors into 3 * sqrt(n) cells, and each vector probes only its
    highest-scoring cells. The required probe count depends on the data, so it is calibrated with an exact
    search on a sample: enough cells are probed to cover the fraction ``recall`` of the sample's true
    neighbours. When series cluster into sectors, a few probes suffice and the cost is O(n^1.5).
    """
    sketches = replace(vectors, folded_to=_SKETCH_WIDTH)
    seeds = sketches.gather(
        vectors.rows.orderBy(F.hash(*SERIES_KEY)),
        math.ceil(3 * math.sqrt(vectors.count)),
    )
    centres, means, cell_sizes = fit_k_means(sketches, seeds, max_passes=3)

    def assign_cells(
        chunk: pa.Table, matrix: np.ndarray, centroids: np.ndarray
    ) -> pa.Table:
        return chunk.append_column(
            "home",
            pa.array(
                compute_centroid_scores(matrix, centroids).argmax(axis=1), pa.int32()
            ),
        )

    candidates = materialize(
        sketches.apply(assign_cells, centres, f"{VECTOR_SCHEMA}, home int"),
        "placed-vectors",
    )
    num_probes = _estimate_probe_count(sketches, candidates, means, k, recall)

    def select_probe_cells(
        chunk: pa.Table, matrix: np.ndarray, centroids: np.ndarray
    ) -> pa.Table:
        ranked_cells = np.argsort(-matrix @ centroids.T, axis=1, kind="stable")
        # If the top cells are small, probe more until they contain enough candidates.
        depths = np.maximum(
            num_probes, (cell_sizes[ranked_cells].cumsum(axis=1) <= k).sum(axis=1) + 1
        )
        probe_cells = [
            cells[:depth] for cells, depth in zip(ranked_cells, depths, strict=True)
        ]
        return chunk.append_column("cell", pa.array(probe_cells, pa.list_(pa.int32())))

    routed = materialize(
        sketches.apply(select_probe_cells, means, f"{VECTOR_SCHEMA}, cell array<int>"),
        "routed-vectors",
    )
    queries = routed.withColumn("cell", F.explode("cell"))
    query_counts = np.zeros(len(cell_sizes))
    for cell, num_queries in queries.groupBy("cell").count().collect():
        query_counts[cell] = num_queries
    compared_pairs = (
        int(query_counts @ cell_sizes)
        + min(_RECALL_SAMPLE_SIZE, vectors.count) * vectors.count
    )
    log.info(
        "searching %d of %d cells per series, %d pairs in all",
        num_probes,
        len(cell_sizes),
        compared_pairs,
    )
    neighbours = _search(
        vectors,
        queries,
        query_counts,
        candidates.withColumn("cell", F.col("home")),
        cell_sizes,
        k,
    )
    return NeighbourSearchResult(neighbours.drop("other_cell"), compared_pairs)


def _estimate_probe_count(
    sketches: SparseVectors,
    candidates: DataFrame,
    means: np.ndarray,
    k: int,
    recall: float,
) -> int:
    sample = sketches.rows.orderBy(F.xxhash64(*SERIES_KEY)).limit(_RECALL_SAMPLE_SIZE)
    queries, corpus = (df.withColumn("cell", F.lit(0)) for df in (sample, candidates))
    ground_truth = _search(
        replace(sketches, folded_to=None),
        queries,
        [_RECALL_SAMPLE_SIZE],
        corpus,
        [sketches.count],
        k,
    )

    def compute_depths(
        chunk: pa.Table, matrix: np.ndarray, centroids: np.ndarray
    ) -> pa.Table:
        cell_scores = matrix @ centroids.T
        target_scores = cell_scores[
            np.arange(len(chunk)), chunk["other_cell"].to_numpy()
        ]
        return pa.table({"depth": (cell_scores >= target_scores[:, None]).sum(axis=1)})

    depths = replace(sketches, rows=ground_truth.join(sample, list(SERIES_KEY))).apply(
        compute_depths, means, "depth bigint"
    )
    return math.ceil(depths.agg(F.percentile("depth", recall)).first()[0] or 1)


def _search(
    vectors: SparseVectors,
    queries: DataFrame,
    query_counts: ArrayLike,
    candidates: DataFrame,
    cell_sizes: ArrayLike,
    k: int,
) -> DataFrame:
    """Find each query's top ``k`` matches in its cells. Large or hot cells are split into tiles that fit in a task."""
    query_parts, candidate_parts = (
        F.get(
            F.lit(
                np.ceil(np.divide(row_counts, vectors.chunk_rows))
                .clip(1)
                .astype(np.int32)
            ),
            "cell",
        )
        for row_counts in (query_counts, cell_sizes)
    )
    tile_key = ("cell", "seeker_part", "member_part")
    axes = vectors.axes
    queries = _replicate_to_tiles(
        queries, "seeker_part", query_parts, "member_part", candidate_parts
    )
    candidates = _replicate_to_tiles(
        candidates, "member_part", candidate_parts, "seeker_part", query_parts
    )
    matches = (
        queries.groupBy(*tile_key)
        .cogroup(candidates.groupBy(*tile_key))
        .applyInArrow(
            lambda left, right: _find_top_k_in_tile(left, right, axes, k), _MATCH_SCHEMA
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(
            F.desc("similarity"), "other_base", "other_quote"
        )
    )
    return matches.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def _replicate_to_tiles(
    df: DataFrame,
    salt_col: str,
    num_salts: Column,
    replica_col: str,
    num_replicas: Column,
) -> DataFrame:
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(*SERIES_KEY), num_salts).cast("int")
    )
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )


def _find_top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, axes: np.ndarray, k: int
) -> pa.Table:
    similarities = (
        to_dense_matrix(queries, axes, len(axes))
        @ to_dense_matrix(candidates, axes, len(axes)).T
    )
    query_idx, match_idx = _top_k_indices(similarities, k + 1)
    query_keys = {name: queries[name].take(query_idx) for name in SERIES_KEY}
    match_keys = {
        f"other_{name}": candidates[name].take(match_idx) for name in SERIES_KEY
    }
    is_other_series = (pc.field("base") != pc.field("other_base")) | (
        pc.field("quote") != pc.field("other_quote")
    )
    match_cols = {
        "similarity": similarities[query_idx, match_idx],
        "other_cell": candidates["home"].take(match_idx),
    }
    return pa.table(query_keys | match_keys | match_cols).filter(is_other_series)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` highest scores in each row."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(scores)), k), columns.ravel()


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each price series by return similarity.

    One row per series and neighbour. The similarity is exact; a few of the true neighbours may be missed.
    """
    return find_nearest_series(
        build_return_vectors(read_ticks(spark, data_dir, ASSET))
    ).rows
