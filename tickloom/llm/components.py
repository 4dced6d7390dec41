"""Connected components via union-find, either distributed over an edge table or in memory within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.workspace import ScratchTables


def union_find(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component, as ``node, root``. Root nodes are omitted.

    ``edges`` must have two non-null node columns. The state is a table of parent pointers to smaller nodes.
    Each iteration unions the parents of any node that has several and moves every pointer to the
    grandparent, halving path lengths. Both sides of each join are materialized, which lets Spark split the
    skewed partition when a large share of the nodes point to the same root.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    endpoints = F.array(
        F.struct(node, parent),
        F.struct(parent.alias("node"), F.lit(None).alias("parent")),
    )
    with ScratchTables() as scratch:
        while True:
            pointers = scratch.store(_parent_pointers(edges), "pointers")
            scratch.release_all_but(pointers)
            # Converged once every non-root node has exactly one parent and no children.
            endpoints_by_node = pointers.select(F.inline(endpoints)).groupBy("node")
            min_parents, num_unconverged = scratch.store_measuring(
                endpoints_by_node.agg(
                    F.min(parent).alias("least"), F.count("*").alias("pointers")
                ).filter(min_parent.isNotNull()),
                "least-parents",
                F.count_if(F.col("pointers") > 1),
            )
            if not num_unconverged:
                return scratch.keep(min_parents).select(
                    "node", min_parent.alias("root")
                )
            grandparents = min_parents.select(
                node.alias("parent"), min_parent.alias("grandparent")
            )
            joined = pointers.join(min_parents, "node").join(
                grandparents, "parent", "left"
            )
            edges = joined.select(
                F.when(parent == min_parent, node).otherwise(min_parent),
                F.coalesce("grandparent", parent),
            )


def _parent_pointers(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return non_loop_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    ).distinct()


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``, using the ``roots`` from :func:`union_find`."""
    joined = df.join(roots.toDF(node_col, "found_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("found_root", node_col)).drop(
        "found_root"
    )


class UnionFind:
    """In-memory union-find over a task's rows, so the task emits at most one edge per row."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        roots = self._roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
        self._roots = roots

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-root rows and their roots."""
        children = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return children, self._roots[children]
