"""Reconcile a topic against the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import RATE
from tickloom.operators.ticks import TICK_KEY, deduplicate_ticks, priced
from tickloom.sources.records import decode_ticks
from tickloom.sources.tables import read_records, read_ticks


def find_mismatches(records: DataFrame, archive: DataFrame, feed: str) -> DataFrame:
    """Return ticks that are missing on one side or differ in price, from the topic's start to the archive's end."""
    in_overlap = F.col("ts").between(
        records.agg(F.min("received_at")).scalar(),
        archive.agg(F.max("received_at")).scalar(),
    )

    def select_prices(ticks: DataFrame, price_alias: str) -> DataFrame:
        return deduplicate_ticks(priced(ticks).filter(in_overlap)).select(
            *TICK_KEY, F.col("price").alias(price_alias)
        )

    topic_price = F.col("topic_price")
    archive_price = F.col("archive_price")
    mismatch_type = (
        F.when(archive_price.isNull(), "topic_only")
        .when(topic_price.isNull(), "archive_only")
        .otherwise("price_differs")
    )
    return (
        select_prices(decode_ticks(records, feed), "topic_price")
        .join(select_prices(archive, "archive_price"), list(TICK_KEY), "full")
        .filter(~topic_price.eqNullSafe(archive_price))
        .select(*TICK_KEY, mismatch_type.alias("finding"), topic_price, archive_price)
    )


def reconcile_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rate ticks that differ between the topic and the archive in their overlapping time range.

    One row per mismatched tick, with the mismatch type and each side's price where present.
    """
    return find_mismatches(
        read_records(spark, data_dir, RATE), read_ticks(spark, data_dir, RATE), RATE
    )
