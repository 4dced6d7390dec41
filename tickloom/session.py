"""Helpers to build a Spark session and temporarily override its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS_PER_TASK = 400_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the CLI. The master, resource sizing and shared directory come from spark-submit."""
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return (
        SparkSession.builder.appName("tickloom")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def filter_unset_configs(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def get_shuffle_configs(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return configs that scale the shuffle partition count with ``rows`` to bound task size, assuming narrow rows.

    Adaptive query execution coalesces the partitions of a window or an aggregation, but never splits them.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows // _ROWS_PER_TASK + 1
    )
    advisory_size_config = filter_unset_configs(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions), **advisory_size_config}
