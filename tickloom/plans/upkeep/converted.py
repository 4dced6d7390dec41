"""Converted table maintenance: backfill pairs the stream dropped or never received, and compact small files."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, window_index, utc_day
from tickloom.market import ASSET, FEEDS, RATE
from tickloom.operators.pairs import (
    PAIR_KEY,
    affected_day_aggregates,
    to_local_price_series,
    pair_ticks,
    with_conversion,
    with_record_ids,
)
from tickloom.operators.ticks import SERIES_KEY, is_on_time
from tickloom.plans.inputs import read_archive_pairs, read_topic_ticks
from tickloom.session import scoped_settings
from tickloom.sources.compaction import compact
from tickloom.sources.day_table import collect_distinct_days
from tickloom.sources.lake import Lake
from tickloom.sources.records import NUMBER_FIELDS, TIME_FIELD
from tickloom.sources.table import small_file_read_config
from tickloom.workspace import ScratchTables, materialize, new_unique_path

RUNS_PER_DAY = 3


def backfill(
    lake: Lake,
    assets: DataFrame,
    rates: DataFrame,
    write_fn: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Append the pairs of these ticks that are missing from the converted table, and return them with their ``cause``.

    The cause is the side that was not on time. On-time pairs can also be dropped when future-dated ticks
    advance the ``watermark`` past them. Pass ``write_fn`` to override the default append.

    Nearly all pairs already exist, so only keys are compared, and full rows are built only for the missing ones.
    """
    assets, rates = (
        ticks.withColumn("untimely", ~is_on_time()) for ticks in (assets, rates)
    )
    asset_untimely = F.col("asset_untimely")
    rate_untimely = F.col("rate_untimely")
    cause = (
        F.when(asset_untimely & rate_untimely, "both")
        .when(asset_untimely, ASSET)
        .when(rate_untimely, RATE)
        .otherwise("watermark")
    )
    pair_keys = pair_ticks(assets, rates).select(*PAIR_KEY)
    days = collect_distinct_days(rates.select(utc_day("ts").alias("day")))
    with small_file_read_config(lake.spark), ScratchTables() as scratch:
        missing_keys = scratch.store(
            lake.converted.missing(pair_keys, PAIR_KEY, days), "lacking-keys"
        )
        affected_assets = assets.join(
            missing_keys.select(F.col("asset_tick_id").alias("tick_id")),
            "tick_id",
            "left_semi",
        )
        pairs = pair_ticks(affected_assets, rates).withColumn("cause", cause)
        new_pairs = materialize(
            pairs.join(missing_keys, list(PAIR_KEY), "left_semi"), "added-pairs"
        )
    return _add(lake, new_pairs, write_fn or lake.converted.append)


def import_external_pairs(
    lake: Lake, path: str, field_prefixes: Mapping[str, str]
) -> DataFrame:
    """Append and return the pairs another job wrote to ``path`` that are not yet in the converted table.

    The input columns are the JSON fields of both ticks, prefixed by feed. There are no offsets, so each
    delivery id is a hash of its values. The id is negative, so any live delivery takes precedence.
    """
    if field_prefixes[ASSET] == field_prefixes[RATE]:
        raise ValueError("the two feeds need different field prefixes")
    # Disable partition type inference so that a base such as 007 is not read as a number.
    with scoped_settings(
        lake.spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        external_pairs = lake.spark.read.parquet(path)

    def build_feed_columns(feed: str) -> list[Column]:
        prefix = field_prefixes[feed]
        tick_columns = {name: F.col(prefix + name) for name in SERIES_KEY} | {
            "ts": F.col(prefix + TIME_FIELD)
        }
        tick_columns |= {
            name: F.col(prefix + name).cast("double") for name in NUMBER_FIELDS[feed]
        }
        delivery_columns = {
            "tick_id": F.xxhash64(*tick_columns.values()).bitwiseOR(-(2**63)),
            "received_at": tick_columns["ts"],
        }
        return [
            column.alias(f"{feed}_{name}")
            for name, column in (tick_columns | delivery_columns).items()
        ]

    return _append_missing(
        lake,
        with_conversion(
            external_pairs.select(
                *build_feed_columns(ASSET), *build_feed_columns(RATE)
            ).distinct()
        ),
    )


def _append_missing(lake: Lake, pairs: DataFrame) -> DataFrame:
    with ScratchTables() as scratch:
        new_pairs = materialize(
            lake.converted.missing(scratch.store(pairs, "candidates"), PAIR_KEY),
            "added-pairs",
        )
    return _add(lake, new_pairs, lake.converted.append)


def _add(
    lake: Lake, new_pairs: DataFrame, write_fn: Callable[[DataFrame], object]
) -> DataFrame:
    """Record the affected days before writing, since a retry after a crash would not see written pairs as missing."""
    lake.additions.note(new_pairs.agg(*affected_day_aggregates()).first().asDict())
    write_fn(new_pairs)
    return new_pairs


def partition_audit_aggregates() -> list[Column]:
    """Return aggregates for a completeness check on pairs: the first and last timestamp, and a price checksum."""
    first_ts = F.min("rate_ts").alias("first_ts")
    last_ts = F.max("rate_ts").alias("last_ts")
    return [first_ts, last_ts, F.sum("converted_price").alias("price_sum")]


def backfill_late_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a converted table that contains only pairs of on-time ticks, and return the added pairs.

    One row per added pair of records; ``cause`` identifies the side that was not on time.
    """
    assets, rates = (
        materialize(read_topic_ticks(spark, data_dir, feed), f"{feed}-ticks")
        for feed in FEEDS
    )
    lake = Lake(spark, new_unique_path(spark, "lake"))
    lake.converted.append(
        pair_ticks(assets.filter(is_on_time()), rates.filter(is_on_time()))
    )
    return with_record_ids(to_local_price_series(backfill(lake, assets, rates))).select(
        "asset_record_id",
        "rate_record_id",
        "base",
        "quote",
        "asset_ts",
        "rate_ts",
        "converted_price",
        "day",
        "cause",
    )


def compact_converted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the converted table in three runs per day, compact each partition, and return the compaction report.

    One row per day and asset, with audit metrics for the new files and the file counts before and after.
    """
    lake = Lake(spark, new_unique_path(spark, "lake"))
    pairs = read_archive_pairs(spark, data_dir).withColumn(
        "run", F.pmod(window_index("rate_ts", DAY / RUNS_PER_DAY), RUNS_PER_DAY)
    )
    pairs = materialize(pairs, "pairs", partition_by=["run"])
    for run in range(RUNS_PER_DAY):
        lake.converted.append(pairs.filter(F.col("run") == run))
    report = compact(lake.converted, measures=partition_audit_aggregates())
    return report.withColumnsRenamed({"asset_base": "base", "rows": "pairs"})
