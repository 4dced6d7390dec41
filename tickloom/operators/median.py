"""Exact medians of groups that do not fit in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import floor_div


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    accuracy: int = 2000,
    salt_buckets: int = 32,
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, averaging the middle two values for even row counts.

    Spark's ``median`` collects all values of a group in one buffer. Here, a quantile sketch first bounds
    the median. A second pass salts each group into ``salt_buckets`` buckets and reduces values outside
    the bounds to counts. Only the fraction within the bounds, about ``4 / accuracy``, is sorted. Keys and
    values must not be null.
    """
    # Filter up front: Spark would otherwise infer this filter on one join side only and compute the input twice.
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    margin = min(2 / accuracy, 0.5)
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    # In small groups the margin covers fewer than two rows, so skip the bounds and keep all values.
    bounds_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"), bounds.alias("_bracket"))
        .filter(F.col("_size") > 2 * accuracy)
        .select(
            *keys,
            "_bracket",
            F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt")
        )
    )
    binned_value = (
        F.when(F.col(value_col) < F.col("_bracket")[0], float("-inf"))
        .when(F.col(value_col) > F.col("_bracket")[1], float("inf"))
        .otherwise(F.col(value_col))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), salt_buckets))
    value_counts = (
        salted_df.join(bounds_df, [*keys, "_salt"], "left")
        .groupBy(*keys, binned_value.alias(value_col))
        .count()
    )
    group_window = Window.partitionBy(*keys)
    ranked_df = value_counts.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy(value_col)),
            "_size": F.sum("count").over(group_window),
        }
    )
    lower_median, upper_median = (
        F.min(
            F.when(
                F.col("_through") >= floor_div(F.col("_size") + offset, 2),
                F.col(value_col),
            )
        )
        for offset in (1, 2)
    )
    return ranked_df.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias(value_col)
    )
