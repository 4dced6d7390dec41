"""Window functions over groups that are too large for one task.

A standard window sorts a whole group in one task, and one price series may hold a third of all rows.
These operators produce the same results by splitting each group into blocks of consecutive rows.
Blocks are processed in parallel, and only a few rows per block are shuffled to a common task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.times import HOUR
from tickloom.workspace import materialize

# A series has at most one tick per millisecond, so after deduplication a block of this duration holds
# at most 3.6 million rows, and a year has fewer than 9,000 blocks.
TIME_BLOCK = HOUR

# Blocks are hash-partitioned, so the load is balanced only if each task gets several.
_BLOCKS_PER_TASK = 8

AggregateFunction = Callable[[ColumnOrName], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block_id: Column,
    aggregates: Mapping[str, tuple[AggregateFunction, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over the group's preceding rows, including the current row if ``inclusive``.

    ``aggregates`` maps each output column name to a function (``F.sum``, ``F.min`` or ``F.max``) and its
    input expression. ``block_id`` must be non-decreasing when rows are sorted by ``order``. Each block is
    prefixed with a summary row holding the aggregates of all preceding blocks.
    """

    def accumulate(
        input_df: DataFrame, window: WindowSpec, include_current: bool
    ) -> DataFrame:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return input_df.withColumns(
            {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in aggregates.items()
            }
        )

    values_df = df.withColumns(
        {"_block": block_id, **{name: value for name, (_, value) in aggregates.items()}}
    )
    block_aggregates = values_df.groupBy(*keys, "_block").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    prefix_aggregates = accumulate(
        block_aggregates,
        Window.partitionBy(*keys).orderBy("_block"),
        include_current=False,
    )
    combined_df = values_df.withColumn("_own", F.lit(True)).unionByName(
        prefix_aggregates.withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_own", *order)
    return (
        accumulate(combined_df, block_window, inclusive)
        .filter("_own")
        .drop("_own", "_block")
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block_id: Column,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    max_offset: int = 1,
) -> DataFrame:
    """Add window columns from ``build_columns`` that look at most ``max_offset`` rows back or ahead in the group.

    ``order`` must be unique within a group, and ``block_id`` must be non-decreasing in that order. Interior
    rows are computed within their block. Boundary rows use a group-wide window over the first and last
    ``2 * max_offset`` rows of each block, which include every row they can reference.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    row_number = F.row_number().over(block_window)
    block_size = F.count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Force a shuffle: input already partitioned by key would satisfy the window and leave a hot key in one task.
    partitioned_df = df.withColumn("_block", block_id).repartition(*keys, "_block")
    depth_df = partitioned_df.withColumn(
        "_depth", F.least(row_number - 1, block_size - row_number)
    )
    depth = F.col("_depth")
    interior_df = depth_df.withColumns(dict(build_columns(block_window))).filter(
        depth >= max_offset
    )
    group_window = Window.partitionBy(*keys).orderBy(order)
    boundary_df = (
        depth_df.filter(depth < 2 * max_offset)
        .withColumns(dict(build_columns(group_window)))
        .filter(depth < max_offset)
    )
    return interior_df.unionByName(boundary_df).drop("_block", "_depth")


def with_range_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``block`` column by range partitioning, for sort keys with no natural block boundaries.

    The result is materialised because the boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id()),
        "ranges",
    )


def with_quantile_blocks(df: DataFrame, numeric_col: str) -> DataFrame:
    """Add a ``block`` column that splits a nearly unique, possibly sparse ``numeric_col`` into similarly sized buckets.

    The boundaries come from a quantile sketch of that column, so the rows do not need to be materialised.
    """
    num_blocks = _BLOCKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = F.lit(np.arange(1, num_blocks) / num_blocks)
    quantiles = df.agg(
        F.percentile_approx(
            F.col(numeric_col).cast("double"), probabilities, 4 * num_blocks
        )
    ).first()[0]
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=numeric_col, outputCol="block").transform(
        df
    )
