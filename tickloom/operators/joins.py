"""Interval and as-of joins.

Most rows share one key, so both joins add a short time bucket to the join key. This spreads the
hot key over as many tasks as there are buckets, and rows are only compared within a bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, MINUTE, shift_timestamp, window_index


@dataclass(frozen=True)
class JoinSide:
    """A join input with its key and timestamp column names. The two sides must not share any column names."""

    rows: DataFrame
    key: str
    ts: str


@dataclass(frozen=True)
class SaltingConfig:
    """Settings for salting hot keys into ``ways`` salt buckets per time bucket, by hashing the left columns ``by``.

    Batch jobs do not need salting, because adaptive query execution (AQE) splits skewed partitions
    automatically. AQE is not available for stateful streaming queries.
    """

    hot_keys: Sequence[str]
    ways: int
    by: Sequence[str]

    def ways_of(self, key_col: str) -> Column:
        """Return the number of salt buckets for the row's key."""
        return F.when(F.col(key_col).isin(*self.hot_keys), self.ways).otherwise(1)


def interval_join(
    left: JoinSide,
    right: JoinSide,
    tolerance: timedelta,
    how: str = "inner",
    salting: SaltingConfig | None = None,
) -> DataFrame:
    """Join rows with equal keys where ``left.ts - tolerance < right.ts <= left.ts + tolerance``.

    Each left row is assigned to one bucket and each right row is replicated to the two buckets it can
    match, so every match is emitted once and ``how`` may be any inner or left join type. On watermarked
    streams, the time bounds let Spark evict state.
    """
    bucket_width = 2 * tolerance
    first_bucket, last_bucket = (
        window_index(shift_timestamp(right.ts, offset), bucket_width)
        for offset in (-tolerance, tolerance - MICROSECOND)
    )
    left_df = left.rows.withColumn("_left_bucket", window_index(left.ts, bucket_width))
    right_df = right.rows.withColumn(
        "_right_bucket", F.explode(F.sequence(first_bucket, last_bucket))
    )
    condition = (
        (F.col(left.key) == F.col(right.key))
        & (F.col("_left_bucket") == F.col("_right_bucket"))
        & (F.col(right.ts) > F.col(left.ts) - F.lit(tolerance))
        & (F.col(right.ts) <= F.col(left.ts) + F.lit(tolerance))
    )
    if salting:
        left_df = left_df.withColumn(
            "_left_salt", F.pmod(F.hash(*salting.by), salting.ways_of(left.key)) + 1
        )
        right_df = right_df.withColumn(
            "_right_salt", F.explode(F.sequence(F.lit(1), salting.ways_of(right.key)))
        )
        condition &= F.col("_left_salt") == F.col("_right_salt")
    joined_df = left_df.join(right_df, condition, how)
    return joined_df.drop("_left_bucket", "_right_bucket", "_left_salt", "_right_salt")


def as_of_join(
    left: JoinSide, right: JoinSide, bucket_width: timedelta = MINUTE
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp, however old.

    Right rows must be unique by key and timestamp. Unmatched left rows get nulls. Each right row
    is valid until the next one, and the last row before each bucket is carried forward into it.
    Only this forward fill is partitioned by key alone, and it processes one row per bucket.
    """
    value_cols = [name for name in right.rows.columns if name != right.ts]
    right_df = right.rows.filter(F.col(right.ts).isNotNull()).select(
        F.col(right.key).alias("_key"),
        window_index(right.ts, bucket_width).alias("_bucket"),
        F.struct(right.ts, *value_cols).alias("_row"),
    )
    left_buckets = left.rows.select(
        F.col(left.key).alias("_key"),
        window_index(left.ts, bucket_width).alias("_bucket"),
    ).distinct()
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled_df = (
        right_df.unionByName(left_buckets, allowMissingColumns=True)
        .groupBy("_key", "_bucket")
        .agg(F.max("_row").alias("_row"))
        .withColumn("_row", F.max("_row").over(preceding_window))
        .filter(F.col("_row").isNotNull())
    )
    validity_intervals = (
        right_df.unionByName(forward_filled_df)
        .select("_key", "_bucket", "_row.*")
        .withColumn(
            "_until",
            F.lead(right.ts).over(
                Window.partitionBy("_key", "_bucket").orderBy(right.ts)
            ),
        )
    )
    condition = (
        (F.col(left.key) == F.col(right.key))
        & (window_index(left.ts, bucket_width) == F.col("_bucket"))
        & (F.col(right.ts) <= F.col(left.ts))
        & (F.col("_until").isNull() | (F.col(left.ts) < F.col("_until")))
    )
    return left.rows.join(validity_intervals, condition, "left").drop(
        "_key", "_bucket", "_until"
    )
