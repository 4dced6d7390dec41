"""Helpers for building small synthetic inputs and collecting results as Python values."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.topics import FolderTopic

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TICK_SCHEMA = pa.schema(
    {
        "tick_id": pa.int64(),
        "base": pa.string(),
        "quote": pa.string(),
        "ts": TIMESTAMP_TYPE,
        "price": pa.float64(),
        "market_cap": pa.float64(),
        "received_at": TIMESTAMP_TYPE,
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "received_at": TIMESTAMP_TYPE,
    }
)
RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "poll_id": pa.int64(),
        "attempt": pa.int32(),
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class Tick(NamedTuple):
    """A single tick message. Its arrival time defaults to one second after its event time."""

    base: str | None
    quote: str | None
    ts: datetime | None
    price: float | None
    market_cap: float | None = None
    received_at: datetime | None = None

    @property
    def arrival(self) -> datetime:
        return self.received_at or self.ts + timedelta(seconds=1)

    @property
    def fields(self) -> dict:
        """The message payload a producer would write for this tick."""
        pair_fields = {
            "symbol": f"{self.base}{self.quote}",
            "base": self.base,
            "quote": self.quote,
        }
        event_time = self.ts and self.ts.isoformat()
        return {
            **pair_fields,
            "price": self.price,
            "market_cap": self.market_cap,
            "last_updated": event_time,
        }


def create_local_session(checkpoint_dir: str) -> SparkSession:
    """Create a local session. Its time zone has a half-hour offset and DST, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        # Disable the JVM's optimizing JIT compiler: its overhead doesn't pay off for many short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC timestamp on the given day of March 2024. Day 0 is the last day of February."""
    return datetime.fromisoformat(f"2024-03-01T{time_of_day}").replace(
        tzinfo=UTC
    ) + timedelta(days=day - 1)


def table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_tick_table(
    ticks: Iterable[Tick], first_id: int = 1, id_step: int = 1
) -> pa.Table:
    """Build an Arrow table of ticks, assigning IDs in input order."""
    rows = (
        (first_id + index * id_step, *tick[:5], tick.arrival)
        for index, tick in enumerate(ticks)
    )
    return table(rows, TICK_SCHEMA)


def make_ticks_df(spark: SparkSession, ticks: Iterable[Tick]) -> DataFrame:
    return spark.createDataFrame(make_tick_table(ticks))


def make_archive_table(
    ticks: Iterable[Tick], first_id: int = 1, id_step: int = 1
) -> pa.Table:
    """Build a table with :func:`make_tick_table` and add the ``symbol`` column found in stored archives."""
    tick_table = make_tick_table(ticks, first_id, id_step)
    return tick_table.append_column(
        "symbol",
        pc.binary_join_element_wise(tick_table["base"], tick_table["quote"], ""),
    )


def write_archives(
    folder: Path, asset_ticks: Iterable[Tick], rate_ticks: Iterable[Tick]
) -> str:
    """Write only the asset and rate tick archives to ``folder`` and return its path."""
    pq.write_table(make_archive_table(asset_ticks), folder / "asset_ticks.parquet")
    pq.write_table(make_archive_table(rate_ticks), folder / "rate_ticks.parquet")
    return str(folder)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def append_to_topic(topic: FolderTopic, ticks: Iterable[Tick]) -> None:
    """Append ticks to a topic, continuing its sequence of record IDs."""
    topic_dir = Path(topic.path)
    topic_dir.mkdir(parents=True, exist_ok=True)
    first_id = 1 + sum(pq.read_metadata(file).num_rows for file in topic_dir.iterdir())
    records = (
        (record_id, None, json.dumps(tick.fields).encode(), tick.arrival)
        for record_id, tick in enumerate(ticks, first_id)
    )
    pq.write_table(
        table(records, RECORD_SCHEMA), topic_dir / f"{uuid.uuid4().hex}.parquet"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("*.parquet")}
