"""Tick archive maintenance: upsert a topic into the stored table and read its latest day partitions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import finite_or_null, is_non_empty
from tickloom.functions.times import DAY, utc_day
from tickloom.market import ASSET
from tickloom.operators.ticks import TICK_KEY, deduplicate_ticks, priced
from tickloom.plans.inputs import read_topic_ticks
from tickloom.sources.day_table import DayTable, collect_distinct_days
from tickloom.sources.tables import read_ticks
from tickloom.workspace import materialize, new_unique_path

log = logging.getLogger(__name__)


def tick_table(spark: SparkSession, path: str) -> DayTable:
    """Return a table with one row per tick, partitioned by day. ``outcome`` marks rows a merge inserted or updated."""
    schema = "base string, quote string, ts timestamp, price double, market_cap double, outcome string, day date"
    return DayTable(spark, path, schema, TICK_KEY)


def delivery_table(spark: SparkSession, path: str) -> DayTable:
    """Return a table with one raw row per delivery, partitioned by day and asset."""
    schema = "tick_id bigint, day date, base string, quote string, price double, market_cap double, ts timestamp"
    return DayTable(spark, path, schema, ["ts"], asset_column="base")


def to_archive_rows(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the priced deliveries and convert them to the :func:`tick_table` schema."""
    return deduplicate_ticks(priced(deliveries)).select(
        *TICK_KEY,
        "price",
        finite_or_null("market_cap").alias("market_cap"),
        F.lit("kept").alias("outcome"),
        utc_day("ts").alias("day"),
    )


def upsert_ticks(table: DayTable, deliveries: DataFrame) -> list[date]:
    """Insert new ticks and apply corrections. Only days with changed data are rewritten and returned."""
    table.finish_change()
    incoming = materialize(to_archive_rows(deliveries), "incoming")
    values = F.struct("price", "market_cap")
    existing = table.read(collect_distinct_days(incoming)).select(
        *TICK_KEY, values.alias("stored")
    )
    changes = (
        incoming.join(existing, list(TICK_KEY), "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .withColumn(
            "outcome", F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        )
        .drop("stored")
    )
    return table.upsert(materialize(changes, "changes"), TICK_KEY)


def append_deliveries(table: DayTable, deliveries: DataFrame) -> int:
    """Append the deliveries that have both partition keys (day and base), and return the number skipped."""
    has_partition_keys = F.col("ts").isNotNull() & is_non_empty("base")
    table.append(deliveries.filter(has_partition_keys).withColumn("day", utc_day("ts")))
    return deliveries.filter(~has_partition_keys).count()


def read_latest_days(table: DayTable, num_days: int = 2) -> DataFrame:
    """Read the ``num_days`` calendar days ending at the latest partition. No other day's files are listed or opened."""
    stored_days = table.days()
    return table.read(
        [day for day in stored_days if stored_days[-1] - day < num_days * DAY]
    )


def upsert_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the asset topic's new and corrected ticks into the stored archive before they expire.

    Returns the merged table: one row per tick, marked as inserted, updated or kept.
    """
    table = tick_table(spark, new_unique_path(spark, "tick-archive"))
    table.overwrite(to_archive_rows(read_ticks(spark, data_dir, ASSET)))
    upsert_ticks(table, read_topic_ticks(spark, data_dir, ASSET))
    return table.read().drop("day")


def read_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw asset deliveries partitioned by day and asset, and read back only the last two days.

    Returns those days' deliveries unchanged, including duplicates and invalid prices.
    """
    table = delivery_table(spark, new_unique_path(spark, "deliveries"))
    log.info(
        "%d deliveries have no day or base",
        append_deliveries(table, read_ticks(spark, data_dir, ASSET)),
    )
    return read_latest_days(table)
