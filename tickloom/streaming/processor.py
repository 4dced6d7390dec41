"""Processor that builds the converted, candle and market cap tables from the asset and rate topics."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY
from tickloom.market import ASSET, FEEDS, HOME_CURRENCY, MAIN_STABLE_COIN, RATE
from tickloom.operators.candles import CANDLE_PRICES, converted_candles
from tickloom.operators.joins import SaltingConfig
from tickloom.operators.pairs import deduplicate_pairs
from tickloom.operators.ticks import filter_by_days, deduplicate_ticks, priced
from tickloom.operators.totals import paired_market_cap
from tickloom.plans.collection.publishing import publish_listings, publish_snapshots
from tickloom.plans.upkeep.converted import backfill, partition_audit_aggregates
from tickloom.session import scoped_settings, filter_unset_configs
from tickloom.settings import Settings
from tickloom.sources.compaction import compact
from tickloom.sources.lake import PAIR_SCHEMA, Lake
from tickloom.sources.table import create_empty_df, small_file_read_config
from tickloom.sources.tables import read_responses, records_path
from tickloom.streaming.converting import convert_topics
from tickloom.streaming.replay import daily_run_number, daily_run_time, stage_runs
from tickloom.streaming.runtime import STATE_CHANGELOG_KEY
from tickloom.workspace import ScratchTables, materialize, new_unique_path

PREVIEW_ROWS = 5


def process(spark: SparkSession, settings: Settings) -> Lake:
    """Convert new topic records, then overwrite the affected candle and market cap partitions.

    The converted table retains records from every run, so a correction in a later run still takes
    precedence. An interrupted run is completed by the next one, because pairs are marked as summarised
    only after both tables are written.
    """
    lake = _convert(spark, settings)
    refresh_summaries(lake)
    return lake


def process_with_backfill(spark: SparkSession, settings: Settings) -> DataFrame:
    """Like :func:`process`, but also backfill missing pairs from retained ticks. Returns the backfilled pairs."""
    backfilled_pairs = _convert_and_backfill(spark, settings)
    refresh_summaries(Lake(spark, settings.destination))
    return backfilled_pairs


def daily_cycle(spark: SparkSession, settings: Settings) -> Lake:
    """Convert new records, backfill pairs the stream missed, and compact partitions with new data.

    The converted table needs no other maintenance. The next :func:`process` call refreshes the summaries.
    Nearly every partition has a few missing pairs, so they are written as part of the compaction.
    """
    lake = Lake(spark, settings.destination)

    def compact_with_backfill(missing_pairs: DataFrame) -> None:
        with lake.additions.unseen_by("compaction") as affected_days:
            if affected_days:
                compact(
                    lake.converted,
                    days=affected_days["rate_days"],
                    adding=missing_pairs,
                )

    # Default to no changelog checkpointing: a full day of data passes through the state store but only
    # minutes of it are retained, and every restart would replay the entire changelog.
    with scoped_settings(
        spark, filter_unset_configs(spark, {STATE_CHANGELOG_KEY: "false"})
    ):
        _convert_and_backfill(spark, settings, compact_with_backfill)
    return lake


def _convert(spark: SparkSession, settings: Settings) -> Lake:
    lake = Lake(spark, settings.destination)
    topics = (settings.topic(spark, feed) for feed in FEEDS)
    salting = SaltingConfig(
        settings.hot_quotes.split(","), settings.hot_quote_parts, by=["asset_tick_id"]
    )
    lake.converted.finish_change()
    convert_topics(
        *topics, lake, settings.stream_folder, priced, salting, settings.keep_repeats
    )
    return lake


def _convert_and_backfill(
    spark: SparkSession,
    settings: Settings,
    write: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Snapshot the topics before converting, so the backfill only sees ticks that the stream has already read."""
    with ScratchTables() as scratch:
        retained_ticks = (
            priced(settings.topic(spark, feed).read_ticks()) for feed in FEEDS
        )
        snapshots = [
            scratch.store(
                df if settings.keep_repeats else deduplicate_ticks(df), "ticks"
            )
            for df in retained_ticks
        ]
        return backfill(_convert(spark, settings), *snapshots, write)


def refresh_summaries(lake: Lake) -> None:
    """Update candles and market cap totals with all pairs added since the last refresh."""
    with lake.additions.unseen_by("summaries") as affected_days:
        rebuild_summaries(lake, **affected_days)


def rebuild_summaries(
    lake: Lake, rate_days: Collection[date] = (), asset_days: Collection[date] = ()
) -> None:
    """Overwrite the candles for ``rate_days`` and the totals for ``asset_days`` from the converted table.

    Pairs are partitioned by the rate's day, so an asset tick near midnight may have pairs in an adjacent
    partition. In those partitions, the scan reads only the row groups that overlap the tick's day.
    """
    if rate_days:
        lake.candles.replace_partitions(
            converted_candles(deduplicate_pairs(lake.converted.read(rate_days)))
        )
    if asset_days:
        pairs = filter_by_days(
            lake.converted.read(_include_adjacent_days(asset_days)),
            asset_days,
            ts="asset_ts",
        )
        lake.market_cap.replace_partitions(paired_market_cap(pairs))


def _include_adjacent_days(days: Collection[date]) -> set[date]:
    return {day + offset * DAY for day in days for offset in (-1, 0, 1)}


def show_previews(lake: Lake) -> None:
    """Print the first rows of the market cap and candle tables, reading only their earliest partitions."""
    for table in (lake.market_cap, lake.candles):
        table.read(table.days()[:PREVIEW_ROWS]).orderBy("day", *table.order).show(
            PREVIEW_ROWS, truncate=False
        )


def run_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the stored topics and return the union of its candles and market cap totals.

    ``kind`` identifies the row type. Totals cover all assets, so their base is ``*``.
    """
    topic_paths = records_path(data_dir, ASSET), records_path(data_dir, RATE)
    lake = process(
        spark, Settings(*topic_paths, destination=new_unique_path(spark, "lake"))
    )
    show_previews(lake)
    candles = lake.candles.read().select(
        F.lit("candle").alias("kind"),
        F.col("window_start").alias("ts"),
        "base",
        "quote",
        *CANDLE_PRICES,
    )
    totals = lake.market_cap.read().select(
        F.lit("market_cap").alias("kind"),
        "ts",
        F.lit("*").alias("base"),
        "quote",
        "total_market_cap",
    )
    return candles.unionByName(totals, allowMissingColumns=True)


def responses_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish vendor responses for the main stablecoin and process them into home-currency candles.

    Runs the pipeline end to end, from collector to tables. Returns one row per asset and 10-minute window.
    """
    folder = new_unique_path(spark, "end-to-end")
    settings = Settings(
        f"{folder}/asset-topic", f"{folder}/rate-topic", destination=f"{folder}/lake"
    )
    publish_listings(
        read_responses(spark, data_dir, ASSET),
        settings.topic(spark, ASSET),
        [MAIN_STABLE_COIN],
    )
    publish_snapshots(
        read_responses(spark, data_dir, RATE),
        settings.topic(spark, RATE),
        [(MAIN_STABLE_COIN, HOME_CURRENCY)],
    )
    return process(spark, settings).candles.read().drop("window_end", "day")


def run_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, backfill and compact the stored topics day by day, auditing each run as an external reader.

    Returns one row per run, day and asset. Metrics are cumulative, since the table holds every record pair so far.
    """

    def compute_audit_metrics(pairs: DataFrame, run_number: int) -> DataFrame:
        group_cols = (
            daily_run_time(F.lit(run_number)).alias("run_at"),
            "day",
            F.col("asset_base").alias("base"),
        )
        return pairs.groupBy(*group_cols).agg(
            F.count("*").alias("pairs"), *partition_audit_aggregates()
        )

    destination = new_unique_path(spark, "lake")
    audit_df = compute_audit_metrics(create_empty_df(spark, PAIR_SCHEMA), 0)
    for run_number, (assets, rates) in stage_runs(
        spark, data_dir, dict.fromkeys(FEEDS, daily_run_number())
    ).items():
        lake = daily_cycle(
            spark, Settings(assets.path, rates.path, destination, keep_repeats=True)
        )
        with small_file_read_config(spark):
            parquet_df = spark.read.schema(PAIR_SCHEMA).parquet(lake.converted.path)
            audit_df = audit_df.union(
                materialize(
                    compute_audit_metrics(parquet_df, run_number), "run-figures"
                )
            )
    return audit_df
