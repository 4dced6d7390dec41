"""Least squares on a graph: fit node levels whose differences best match the gaps on the edges.

The normal equations form a graph Laplacian system, solved by preconditioned conjugate gradients with
all vectors held in DataFrames. The block Jacobi preconditioner solves blocks of neighbouring nodes
exactly, one block per task. Long chains, which would otherwise slow convergence, mostly fall within a block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import floor_div
from tickloom.operators.ordered import with_running_aggregates, with_range_blocks
from tickloom.workspace import ScratchTables


class ConvergenceError(RuntimeError):
    """Raised when the solver does not reach the requested tolerance within the iteration limit."""


def fit_levels(
    nodes: DataFrame,
    edges: DataFrame,
    block_size: int = 1000,
    tolerance: float = 1e-11,
    max_iterations: int = 1000,
) -> DataFrame:
    """Minimise the sum over the edges of ``(level of node - level of other - gap) ** 2``.

    ``edges`` has ``node``, ``other`` and ``gap``, and lists each edge in both directions. ``nodes`` holds
    the free nodes: ``node``, an initial ``level``, and a ``locality`` sort key that keeps neighbours close
    together. All other nodes are fixed at 0, and each free node must be connected to a fixed node. Returns
    ``node``, ``level`` and ``degree``.
    """
    residual = F.col("residual")
    correction = F.col("correction")
    direction = F.col("direction")
    with ScratchTables() as scratch:
        state, residual_norm_sq = _apply_preconditioner(
            _build_initial_state(nodes, edges, block_size), scratch
        )
        beta = 0.0
        for _ in range(max_iterations):
            scratch.release_all_but(state)
            if residual_norm_sq <= tolerance**2:
                return scratch.keep(state).select("node", "level", "degree")
            state = _with_laplacian_product(
                state.withColumn("direction", correction + beta * direction), edges
            )
            state, curvature = scratch.store_measuring(
                state, "levels", F.sum(direction * F.col("image"))
            )
            step_size = residual_norm_sq / curvature
            updates = {
                "level": F.col("level") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
            state, new_residual_norm_sq = _apply_preconditioner(
                state.withColumns(updates).drop("image"), scratch
            )
            beta, residual_norm_sq = (
                new_residual_norm_sq / residual_norm_sq,
                new_residual_norm_sq,
            )
    raise ConvergenceError(
        f"the levels are still off by about {residual_norm_sq**0.5:.1e} after {max_iterations} steps"
    )


def _build_initial_state(
    nodes: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    partitioned_nodes = with_range_blocks(nodes, ["locality"])
    numbered_nodes = with_running_aggregates(
        partitioned_nodes,
        [],
        ["locality"],
        F.col("block"),
        {"number": (F.sum, F.lit(1))},
    )
    node_blocks = numbered_nodes.select(
        "node", "level", floor_div(F.col("number") - 1, block_size).alias("block")
    )
    edge_residual = (
        F.col("gap") - F.col("level") + F.coalesce("other_level", F.lit(0.0))
    )
    return (
        edges.join(
            node_blocks.toDF("other", "other_level", "other_block"), "other", "left"
        )
        .join(node_blocks, "node")
        .groupBy("node", "level", "block")
        .agg(
            F.count("*").alias("degree"),
            F.sum(edge_residual).alias("residual"),
            F.collect_list(
                F.when(F.col("other_block") == F.col("block"), F.col("other"))
            ).alias("block_neighbours"),
        )
        .withColumns({"direction": F.lit(0.0), "correction": F.lit(0.0)})
    )


def _with_laplacian_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``image``, the product of the Laplacian and the search direction."""
    neighbour_sums = (
        edges.join(state.select(F.col("node").alias("other"), "direction"), "other")
        .groupBy("node")
        .agg(F.sum("direction").alias("pull"))
    )
    product = F.col("degree") * F.col("direction") - F.coalesce("pull", F.lit(0.0))
    return (
        state.join(neighbour_sums, "node", "left")
        .withColumn("image", product)
        .drop("pull")
    )


def _apply_preconditioner(
    state: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, float]:
    preconditioned_df = state.groupBy("block").applyInPandas(_solve_block, state.schema)
    state, residual_norm_sq = scratch.store_measuring(
        preconditioned_df, "levels", F.sum(F.col("residual") * F.col("correction"))
    )
    return state, residual_norm_sq or 0.0


def _solve_block(block: pd.DataFrame) -> pd.DataFrame:
    laplacian = np.diag(block["degree"].to_numpy(float))
    row_indices = np.repeat(np.arange(len(block)), block["block_neighbours"].map(len))
    col_indices = pd.Index(block["node"]).get_indexer(
        np.concatenate(block["block_neighbours"].to_list())
    )
    np.subtract.at(laplacian, (row_indices, col_indices), 1.0)
    return block.assign(
        correction=np.linalg.solve(laplacian, block["residual"].to_numpy())
    )
