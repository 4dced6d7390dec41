"""Sector clustering and factor decomposition of return vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import ASSET
from tickloom.operators.laplacian import ConvergenceError
from tickloom.operators.ticks import SERIES_KEY
from tickloom.operators.vectors import (
    SparseVectors,
    compute_centroid_scores,
    fit_k_means,
    build_return_vectors,
)
from tickloom.sources.tables import read_ticks

TRIAL_DIRECTIONS = 32


def sectors(vectors: SparseVectors, count: int = 5, max_passes: int = 20) -> DataFrame:
    """Return each vector's k-means cluster and its squared distance to the cluster mean.

    Centroids are seeded from the series with the most return windows, so the result is deterministic.
    """
    seeds = vectors.gather(
        vectors.rows.orderBy(F.size("windows").desc(), *SERIES_KEY), count
    )
    schema = "base string, quote string, cluster_no int, distance double"
    clustering = fit_k_means(vectors, seeds, max_passes)
    return vectors.apply(
        _assign_clusters, np.stack([clustering.centres, clustering.means]), schema
    )


def _assign_clusters(
    chunk: pa.Table, matrix: np.ndarray, clustering: np.ndarray
) -> pa.Table:
    centres, means = clustering
    cluster = compute_centroid_scores(matrix, centres).argmax(axis=1).astype(np.int32)
    distance = ((matrix - means[cluster]) ** 2).sum(axis=1)
    return pa.table(
        {
            "base": chunk["base"],
            "quote": chunk["quote"],
            "cluster_no": cluster,
            "distance": distance,
        }
    )


def compute_principal_directions(
    vectors: SparseVectors,
    count: int,
    width: int = TRIAL_DIRECTIONS,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` leading uncentred principal directions, as columns, and their eigenvalues.

    Uses restarted block Lanczos iteration. Each pass over the vectors multiplies ``width`` trial directions
    by the Gram matrix X^T X, and the residuals of the best directions so far become the next trials. The
    Gram matrix is never materialized: only a small multiple of ``width`` directions is held in memory.
    """
    basis = image = np.empty((len(vectors.axes), 0))
    residuals = np.random.default_rng(0).normal(size=(len(vectors.axes), width))
    for _ in range(max_passes):
        trials = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        products = vectors.total(
            lambda matrix, directions: matrix.T @ (matrix @ directions),
            trials,
            trials.shape,
        )
        basis, image = np.hstack([basis, trials]), np.hstack([image, products])
        eigenvalues, rotation = (
            part[..., ::-1][..., : 3 * width]
            for part in np.linalg.eigh(basis.T @ image)
        )
        basis, image = basis @ rotation, image @ rotation
        residuals = (image - basis * eigenvalues)[:, :width]
        threshold = tolerance * eigenvalues.max(initial=0)
        if np.linalg.norm(residuals[:, :count]) <= threshold:
            leading = np.flatnonzero(eigenvalues[:count] > threshold)
            return (
                basis[:, leading] * np.where(basis[:, leading].sum(axis=0) < 0, -1, 1),
                eigenvalues[leading],
            )
    raise ConvergenceError(
        f"the principal directions still move after {max_passes} passes"
    )


def factor_loadings(
    vectors: SparseVectors, count: int = 3, width: int = TRIAL_DIRECTIONS
) -> DataFrame:
    """Project each vector onto the leading principal directions and report each direction's explained share."""
    directions, eigenvalues = compute_principal_directions(vectors, count, width)
    shares = eigenvalues / max(vectors.count, 1)

    def compute_loadings(
        chunk: pa.Table, matrix: np.ndarray, factors: np.ndarray
    ) -> pa.Table:
        row, factor = np.indices((len(chunk), len(shares)), dtype=np.int32).reshape(
            2, -1
        )
        keys = {name: chunk[name].take(row) for name in SERIES_KEY}
        return pa.table(
            {
                **keys,
                "factor_no": factor + 1,
                "loading": (matrix @ factors).ravel(),
                "explained_share": shares[factor],
            }
        )

    schema = "base string, quote string, factor_no int, loading double, explained_share double"
    return vectors.apply(compute_loadings, directions, schema)


def cluster_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the price series into five sectors by return similarity.

    One row per series with enough returns. A small distance indicates a typical member of its sector.
    """
    return sectors(build_return_vectors(read_ticks(spark, data_dir, ASSET)))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three factors of market returns and each series' loadings on them.

    One row per factor for each series with enough returns. Factors are numbered by descending explained share.
    """
    return factor_loadings(build_return_vectors(read_ticks(spark, data_dir, ASSET)))
