"""Conversion stream that joins asset and rate ticks within 30 seconds and appends them to the converted table."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.market import ASSET, FEEDS, HOT_QUOTE_SALT_BUCKETS, MAIN_STABLE_COIN, RATE
from tickloom.operators.joins import SaltingConfig
from tickloom.operators.pairs import (
    PAIR_KEY,
    affected_day_aggregates,
    to_local_price_series,
    pair_ticks,
    with_record_ids,
)
from tickloom.operators.ticks import identified, priced
from tickloom.sources import files
from tickloom.sources.lake import Lake
from tickloom.sources.table import create_empty_df
from tickloom.sources.topics import Topic
from tickloom.streaming.replay import SINGLE_RUN, daily_run_number, replay
from tickloom.streaming.runtime import (
    Batches,
    validate_salting_unchanged,
    deduplicate_ticks_per_batch,
    run_foreach_batch,
    with_watermark,
)
from tickloom.streaming.sinks import IdempotentAppendSink
from tickloom.workspace import new_unique_path

log = logging.getLogger(__name__)

# Salt the join to avoid skew: frequent runs span few time buckets, and most ticks share one quote.
HOT_QUOTE_SALTING = SaltingConfig(
    hot_keys=[MAIN_STABLE_COIN], ways=HOT_QUOTE_SALT_BUCKETS, by=["asset_tick_id"]
)

# Per-topic arrival time at which `resume_stream_after_stop` interrupts its first run.
STOPPED_AT = {
    ASSET: datetime(2024, 3, 3, 0, 5, tzinfo=UTC),
    RATE: datetime(2024, 3, 3, tzinfo=UTC),
}

_METRICS_SCHEMA = (
    "batch_id bigint, watermark timestamp, asset_records bigint, rate_records bigint, late_asset_ticks bigint,"
    " late_rate_ticks bigint, pairs_written bigint, state_rows bigint, state_rows_released bigint"
)


def convert_topics(
    assets: Topic,
    rates: Topic,
    lake: Lake,
    folder: str,
    tick_filter: Callable[[DataFrame], DataFrame] = identified,
    salting: SaltingConfig = HOT_QUOTE_SALTING,
    keep_duplicates: bool = True,
) -> Batches:
    """Run the stream once, joining new ticks that pass ``tick_filter`` with each other and with buffered ticks.

    Each run reads its input in one micro-batch, so ticks in the same run cannot make each other late.
    Ticks at or before the watermark from previous runs are dropped and counted. ``folder`` holds the
    checkpoint and the metrics log read by :func:`read_batch_metrics`. If ``keep_duplicates`` is false,
    only the latest record for each tick in the run is joined.
    """
    spark = lake.spark
    append_sink = IdempotentAppendSink(lake.converted, PAIR_KEY, folder)
    validate_salting_unchanged(spark, folder, salting)
    watermark = _read_last_watermark(spark, folder)

    def read_tick_stream(topic: Topic) -> DataFrame:
        # Count late rows here, because Spark's built-in metric is taken after rates are replicated across buckets.
        records = topic.stream_ticks().observe(f"{topic.feed}_records", F.count("*"))
        valid_ticks = tick_filter(records).observe(
            f"late_{topic.feed}_ticks", F.count_if(F.col("ts") <= watermark)
        )
        return with_watermark(
            valid_ticks if keep_duplicates else deduplicate_ticks_per_batch(valid_ticks)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = Observation()
        if append_sink(
            batch_df.observe(affected_days, *affected_day_aggregates()), batch_id
        ):
            lake.additions.note(affected_days.get)

    pairs = pair_ticks(
        read_tick_stream(assets), read_tick_stream(rates), salting=salting
    ).observe("pairs_written", F.count("*"))
    batches = run_foreach_batch(pairs, folder, write_batch)
    if batches:
        metrics_jsonl = "\n".join(
            json.dumps(_extract_metrics(batch)) for batch in batches
        )
        files.write_once(
            spark,
            f"{folder}/runs/{files.count_numbered_files(spark, f'{folder}/runs')}",
            metrics_jsonl,
        )
        log.info("batches of the converting stream:\n%s", metrics_jsonl)
    return batches


def read_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of metrics per micro-batch for the completed runs in ``folder``."""
    if not files.exists(spark, f"{folder}/runs"):
        return create_empty_df(spark, _METRICS_SCHEMA)
    return spark.read.schema(_METRICS_SCHEMA).json(f"{folder}/runs").fillna(0)


def _extract_metrics(progress: StreamingQueryProgress) -> dict:
    return {
        "batch_id": progress.batchId,
        "watermark": progress.eventTime["watermark"],
        **{name: row[0] for name, row in progress.observedMetrics.items()},
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "state_rows_released": sum(
            operator.numRowsRemoved for operator in progress.stateOperators
        ),
    }


def _read_last_watermark(spark: SparkSession, folder: str) -> datetime:
    run_count = files.count_numbered_files(spark, f"{folder}/runs")
    if not run_count:
        return datetime.fromtimestamp(0, UTC)
    last_batch = files.read_text(spark, f"{folder}/runs/{run_count - 1}").splitlines()[
        -1
    ]
    return datetime.fromisoformat(json.loads(last_batch)["watermark"])


def _convert_stored_topics(
    spark: SparkSession,
    data_dir: str,
    tick_filter: Callable[[DataFrame], DataFrame],
    run_numbers: Mapping[str, Column] | None = None,
) -> Lake:
    lake = Lake(spark, new_unique_path(spark, "lake"))
    replay(
        spark,
        data_dir,
        FEEDS,
        lambda *topics: convert_topics(*topics, lake, lake.root, tick_filter),
        run_numbers,
    )
    return lake


def stream_convert_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into the converted table in a single run, keeping duplicates and ticks without a price.

    Returns the converted table: one row per joined pair of records, with the original values from both sides.
    """
    lake = _convert_stored_topics(spark, data_dir, identified, SINGLE_RUN)
    return with_record_ids(lake.converted.read()).drop(
        "asset_received_at", "rate_received_at"
    )


def resume_stream_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: Mapping[str, datetime] = STOPPED_AT
) -> DataFrame:
    """Stop the conversion stream, resume it from its checkpoint, and flag pairs that span the restart.

    Returns the stored pairs. Ticks that are behind the watermark in the second run are dropped.
    """
    run_numbers = {
        feed: (F.col("received_at") >= stopped_at[feed]).cast("int") for feed in FEEDS
    }
    pairs = with_record_ids(
        to_local_price_series(
            _convert_stored_topics(
                spark, data_dir, priced, run_numbers
            ).converted.read()
        )
    )
    asset_after_stop, rate_after_stop = (
        F.col(f"{feed}_received_at") >= stopped_at[feed] for feed in FEEDS
    )
    spans_stop = (asset_after_stop != rate_after_stop).alias("spans_stop")
    return pairs.select(
        "asset_record_id",
        "rate_record_id",
        "base",
        "quote",
        "asset_ts",
        "rate_ts",
        "converted_price",
        spans_stop,
    )


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion stream daily and return per-batch counts of records, late ticks, pairs and state rows.

    Each run produces two rows: one for its data batch and one for the no-data batch that evicts expired state.
    """
    return read_batch_metrics(
        spark,
        _convert_stored_topics(
            spark, data_dir, priced, dict.fromkeys(FEEDS, daily_run_number())
        ).root,
    )
