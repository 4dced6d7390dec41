"""Shared helpers for the embedding searches: row validation, matrix conversion and balanced tile partitioning."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.functions.columns import is_finite


def is_finite_vector(vector_col: str) -> Column:
    """Return true if every component of the vector is finite, and false otherwise (never null)."""
    return F.coalesce(F.forall(vector_col, is_finite), F.lit(False))


def deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one ``vec_id, vector`` row per non-null ID, keeping the lexicographically greatest vector."""
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    return (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def compute_shard_count(df: DataFrame, row_count: int, max_rows: int) -> int:
    """Return a shard count that limits shards to about ``max_rows`` rows and, given enough rows, uses every core."""
    return max(
        math.ceil(row_count / max_rows),
        min(row_count, df.sparkSession.sparkContext.defaultParallelism),
        1,
    )


def group_by_tile(df: DataFrame, tile_col: str, num_tiles: int) -> GroupedData:
    """Group by zero-based tile ID, partitioning round-robin because hashing a few large tiles would leave cores idle."""
    num_partitions = min(
        num_tiles, 64 * df.sparkSession.sparkContext.defaultParallelism
    )
    assigned_df = df.withColumn(
        "partition", F.pmod(tile_col, F.lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "partition").groupBy(
        "partition", tile_col
    )


def to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter vectors with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
