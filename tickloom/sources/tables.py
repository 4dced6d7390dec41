"""Readers for the six input tables in a data directory. Each is a Parquet file or directory named ``NAME.parquet``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import ASSET, FEEDS, RATE

TICK_SCHEMAS = {
    ASSET: "tick_id bigint, base string, quote string, price double, market_cap double,"
    " ts timestamp, received_at timestamp",
    RATE: "tick_id bigint, base string, quote string, price double, ts timestamp, received_at timestamp",
}
RECORD_SCHEMA = (
    "record_id bigint, msg_key binary, msg_value binary, received_at timestamp"
)
RESPONSE_SCHEMA = "response_id bigint, poll_id bigint, attempt int, fetched_at timestamp, http_status int, body string"

_RESPONSE_TABLES = {ASSET: "listing_responses", RATE: "market_responses"}


def ticks_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed's tick archive."""
    return f"{data_dir}/{feed}_ticks.parquet"


def read_ticks(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's tick archive: one typed but uncleaned row per tick delivery."""
    return spark.read.schema(TICK_SCHEMAS[feed]).parquet(ticks_path(data_dir, feed))


def records_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed's stored topic records."""
    return f"{data_dir}/{feed}_records.parquet"


def read_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's stored topic: one row per raw record, as delivered by the broker."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_path(data_dir, feed))


def responses_path(data_dir: str, feed: str) -> str:
    """Return the landing path for HTTP responses from a feed's vendor."""
    return f"{data_dir}/{_RESPONSE_TABLES[feed]}.parquet"


def read_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw HTTP responses from a feed's vendor."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path(data_dir, feed))


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream."""
    # The braces turn the path into a glob, so it can also be a single file or not exist yet.
    return spark.readStream.schema(schema).parquet(path.rstrip("/") + "{}")


def union_feeds(get_feed_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the rows of both feeds, adding a leading ``feed`` column to identify the source."""
    feed_dfs = [
        get_feed_df(feed).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feed_dfs
    )
