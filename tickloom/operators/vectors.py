"""Unit-length return vectors per series, and distributed linear algebra over them.

The vectors stay distributed. Only a small matrix (a few directions by the number of time windows) is
collected or broadcast. Its size is independent of the number of series and is checked against a limit.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import clip
from tickloom.functions.times import window_index
from tickloom.market import CANDLE_WIDTH
from tickloom.operators.candles import compute_log_returns
from tickloom.operators.ticks import SERIES_KEY, positively_priced
from tickloom.workspace import materialize_with_metric

# Maximum number of cells in a matrix that is broadcast, collected, or built by a task (32 MB).
MAX_MATRIX_CELLS = 4_000_000

VECTOR_SCHEMA = (
    "base string, quote string, windows array<bigint>, weights array<double>"
)


@dataclass(frozen=True)
class SparseVectors:
    """Sparse unit vectors (``rows``), their ``count``, and their sorted distinct window indices (``axes``).

    If ``folded_to`` is set, vectors are processed as sketches of that dimension, regardless of the window count.
    """

    rows: DataFrame
    count: int
    axes: np.ndarray
    folded_to: int | None = None

    @property
    def width(self) -> int:
        """The dimension of a dense vector."""
        return self.folded_to or len(self.axes)

    @property
    def chunk_rows(self) -> int:
        """The number of dense vectors a task holds in memory at once. Does not affect results."""
        return max(MAX_MATRIX_CELLS // max(self.width, 2000), 1)

    def gather(self, ordered_vectors: DataFrame, count: int) -> np.ndarray:
        """Collect the first ``count`` vectors as a dense matrix. Raise ``ValueError`` if it could be too large."""
        _check_matrix_size(count * self.width)
        return to_dense_matrix(
            ordered_vectors.limit(count).toArrow(), self.axes, self.width
        )

    def apply(
        self,
        func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        operand: np.ndarray,
        schema: str,
    ) -> DataFrame:
        """Apply ``func(chunk, dense_matrix, operand)`` to each chunk of vectors and return the resulting rows."""
        axes = self.axes
        width = self.width
        chunk_size = self.chunk_rows
        broadcast_operand = self._broadcast(operand)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches, chunk_size):
                yield from func(
                    chunk, to_dense_matrix(chunk, axes, width), broadcast_operand.value
                ).to_batches()

        return self.rows.mapInArrow(map_partition, schema)

    def total(
        self,
        func: Callable[[np.ndarray, np.ndarray], np.ndarray],
        operand: np.ndarray,
        shape: Sequence[int],
    ) -> np.ndarray:
        """Sum ``func(dense_matrix, operand)`` over all chunks, pre-aggregating within each partition."""
        axes = self.axes
        width = self.width
        chunk_size = self.chunk_rows
        broadcast_operand = self._broadcast(operand)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = np.zeros(shape)
            for chunk in _iter_chunks(batches, chunk_size):
                partial_sum += func(
                    to_dense_matrix(chunk, axes, width), broadcast_operand.value
                )
            nonzero_indices = np.flatnonzero(partial_sum)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": partial_sum.ravel()[nonzero_indices]}
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "cell bigint, value double")
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        broadcast_operand.destroy()
        result = np.zeros(shape)
        result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return result

    def _broadcast(self, operand: np.ndarray):
        _check_matrix_size(operand.size)
        return self.rows.sparkSession.sparkContext.broadcast(operand)


def _check_matrix_size(num_cells: int) -> None:
    if num_cells > MAX_MATRIX_CELLS:
        raise ValueError(
            f"a matrix of {num_cells} numbers is too large to gather or broadcast; use a shorter period"
        )


def build_return_vectors(
    ticks: DataFrame, max_abs_return: float = 0.05, min_returns: int = 10
) -> SparseVectors:
    """Build an L2-normalized vector of log returns per series, clipped so that a bad print cannot dominate."""
    entries = compute_log_returns(positively_priced(ticks)).select(
        *SERIES_KEY,
        window_index("window_start", CANDLE_WIDTH).alias("window"),
        clip("log_return", -max_abs_return, max_abs_return).alias("weight"),
    )
    vectors = (
        entries.groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("window", "weight")).alias("entries"),
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        )
        .filter((F.size("entries") >= min_returns) & (F.col("length") > 0))
        .select(
            *SERIES_KEY,
            F.col("entries.window").alias("windows"),
            F.transform(
                "entries.weight", lambda weight: weight / F.col("length")
            ).alias("weights"),
        )
    )
    vectors, count = materialize_with_metric(vectors, "vectors", F.count("*"))
    axes = (
        vectors.select(F.explode("windows").alias("window"))
        .distinct()
        .toArrow()["window"]
        .to_numpy()
    )
    return SparseVectors(vectors, count, np.sort(axes))


def to_dense_matrix(vectors: pa.Table, axes: np.ndarray, width: int) -> np.ndarray:
    """Convert sparse vectors to matrix rows. Axes beyond ``width`` wrap around with random signs to form a sketch."""
    windows, weights = (
        vectors[name].combine_chunks() for name in ("windows", "weights")
    )
    row_indices = np.repeat(np.arange(len(vectors)), windows.value_lengths().to_numpy())
    axis_indices = np.searchsorted(axes, windows.flatten().to_numpy())
    signs = np.where(
        np.arange(len(axes)) < width,
        1,
        np.random.default_rng(0).choice([-1, 1], len(axes)),
    )
    matrix = np.zeros((len(vectors), width))
    np.add.at(
        matrix.ravel(),
        row_indices * width + axis_indices % max(width, 1),
        signs[axis_indices] * weights.flatten().to_numpy(),
    )
    return matrix


def compute_centroid_scores(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each vector against each centroid. A higher score means a smaller Euclidean distance."""
    return matrix @ centres.T - (centres**2).sum(axis=1) / 2


class Clustering(NamedTuple):
    """K-means centroids (``centres``), with the ``means`` and ``sizes`` of the clusters assigned to them."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def fit_k_means(
    vectors: SparseVectors,
    centres: np.ndarray,
    max_passes: int,
    tolerance: float = 1e-3,
) -> Clustering:
    """Run Lloyd's algorithm until the relative decrease in inertia is below ``tolerance``, up to ``max_passes``."""
    means, inertia = centres, np.inf
    for _ in range(max_passes):
        centres = means
        totals = vectors.total(
            _compute_cluster_totals, centres, (len(centres), centres.shape[1] + 1)
        )
        sums, sizes = totals[:, :-1], totals[:, -1:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        previous_inertia = inertia
        inertia = vectors.count - (sizes * means**2).sum()
        if inertia >= (1 - tolerance) * previous_inertia or np.allclose(
            means, centres, rtol=0, atol=1e-12
        ):
            break
    return Clustering(centres, means, sizes.ravel())


def _compute_cluster_totals(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    membership = (
        compute_centroid_scores(matrix, centres).argmax(axis=1)
        == np.arange(len(centres))[:, None]
    )
    return np.column_stack([membership @ matrix, membership.sum(axis=1)])


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield pa.Table.from_batches([batch.slice(start, chunk_size)])
