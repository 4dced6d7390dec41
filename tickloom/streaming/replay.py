"""Replay stored topics into a stream in arrival order."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, SparkSession

from tickloom.functions.times import (
    DAY,
    HOUR,
    shift_timestamp,
    window_index,
    window_index_to_timestamp,
)
from tickloom.sources import files
from tickloom.sources.tables import read_records, records_path
from tickloom.sources.topics import FolderTopic
from tickloom.workspace import new_unique_path

HOURS_PER_RUN_SETTING = "spark.tickloom.replay.hoursPerRun"
DAILY_RUN_TIME = timedelta(minutes=15)
SINGLE_RUN: Mapping[str, Column] = {}


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    run_stream: Callable[..., object],
    run_numbers: Mapping[str, Column] | None = None,
) -> None:
    """Replay stored records incrementally, calling ``run_stream`` once per run with one topic per feed.

    ``run_numbers`` maps each feed to an expression that assigns records to runs. ``SINGLE_RUN`` reads
    all records in one run, without staging them. This is also the default, unless the session sets
    ``HOURS_PER_RUN_SETTING`` to split runs into arrival-time windows of that many hours.
    """
    if run_numbers is None and (
        hours_per_run := spark.conf.get(HOURS_PER_RUN_SETTING, None)
    ):
        run_numbers = dict.fromkeys(
            feeds, window_index("received_at", float(hours_per_run) * HOUR)
        )
    if not run_numbers:
        run_stream(
            *(FolderTopic(spark, feed, records_path(data_dir, feed)) for feed in feeds)
        )
        return
    for topics in stage_runs(
        spark, data_dir, {feed: run_numbers[feed] for feed in feeds}
    ).values():
        run_stream(*topics)


def daily_run_number() -> Column:
    """Return the number of the first daily run strictly after a record's arrival."""
    return window_index(shift_timestamp("received_at", -DAILY_RUN_TIME), DAY) + 1


def daily_run_time(run_number: Column) -> Column:
    """Return the start time of the given daily run."""
    return shift_timestamp(window_index_to_timestamp(run_number, DAY), DAILY_RUN_TIME)


def stage_runs(
    spark: SparkSession, data_dir: str, run_numbers: Mapping[str, Column]
) -> dict[int, list[FolderTopic]]:
    """Stage the records once, partitioned by run. Each run's topics cover its own and all earlier partitions."""
    staging_dir = new_unique_path(spark, "replay")
    staged_runs: set[int] = set()
    for feed, run_col in run_numbers.items():
        records = read_records(spark, data_dir, feed).withColumn("run", run_col)
        records.write.partitionBy("run").parquet(f"{staging_dir}/{feed}")
        child_names = files.list_child_names(spark, f"{staging_dir}/{feed}")
        staged_runs.update(
            int(name.removeprefix("run="))
            for name in child_names
            if name.startswith("run=")
        )

    def get_topics_through(last_run: int) -> list[FolderTopic]:
        included_runs = ",".join(
            str(run_number)
            for run_number in sorted(staged_runs)
            if run_number <= last_run
        )
        return [
            FolderTopic(spark, feed, f"{staging_dir}/{feed}/run={{{included_runs}}}")
            for feed in run_numbers
        ]

    return {
        run_number: get_topics_through(run_number) for run_number in sorted(staged_runs)
    }
