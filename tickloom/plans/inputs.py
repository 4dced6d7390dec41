"""Input readers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import ASSET, RATE
from tickloom.operators.pairs import pair_archived_ticks
from tickloom.operators.ticks import priced
from tickloom.sources.records import decode_ticks
from tickloom.sources.tables import read_records, read_ticks


def read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw asset and rate archives."""
    return read_ticks(spark, data_dir, ASSET), read_ticks(spark, data_dir, RATE)


def read_archive_pairs(
    spark: SparkSession,
    data_dir: str,
    tick_filter: Callable[[DataFrame], DataFrame] = priced,
) -> DataFrame:
    """Read both archives and join the asset ticks to their matching rates."""
    return pair_archived_ticks(*read_archives(spark, data_dir), tick_filter)


def read_topic_ticks(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Decode a feed's stored topic records and return the priced ticks."""
    return priced(decode_ticks(read_records(spark, data_dir, feed), feed))
