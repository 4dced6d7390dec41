"""Tests for streams across restarts: buffering, late data, state eviction and idempotent batch replay."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    Tick,
    at,
    list_parquet_files,
    append_to_topic,
    collect_sorted,
    make_ticks_df,
)
from tests.comparing import select, to_pandas
from tickloom.market import ASSET, RATE
from tickloom.sources.compaction import compact
from tickloom.sources.day_table import DayTable
from tickloom.sources.lake import Lake
from tickloom.sources.table import ShardTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import alerts, converting, current, losses, windows
from tickloom.streaming.replay import HOURS_PER_RUN_SETTING, replay
from tickloom.streaming.runtime import STATE_STORE_PROVIDER_KEY


def make_asset_tick(time_str, price=1.0, base="A", **kwargs):
    return Tick(base, "PEGX", at(time_str), price, **kwargs)


def make_rate_tick(time_str, price=2.0):
    return Tick("PEGX", "LCU", at(time_str), price)


def count_state_rows(batches):
    return sum(operator.numRowsTotal for operator in batches[-1].stateOperators)


def delete_last_commit(folder):
    """Delete the checkpoint's latest commit to simulate a crash just before the last batch commits."""
    commits_dir = Path(folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def assets(spark, tmp_path):
    return FolderTopic(spark, ASSET, str(tmp_path / "assets"))


@pytest.fixture
def rates(spark, tmp_path):
    return FolderTopic(spark, RATE, str(tmp_path / "rates"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


def test_conversion_stream_resumes_drops_late_ticks_and_evicts_state(
    spark, assets, rates, folder
):
    lake = Lake(spark, folder)

    def append_and_convert(new_assets, new_rates):
        append_to_topic(assets, new_assets)
        append_to_topic(rates, new_rates)
        return converting.convert_topics(assets, rates, lake, folder)

    append_and_convert(
        [make_asset_tick("10:00"), make_asset_tick("11:00", 3.0)],
        [make_rate_tick("10:00"), make_rate_tick("10:59")],
    )
    compact(lake.converted)
    append_and_convert(
        [
            make_asset_tick("10:00:05", 9.0),
            make_asset_tick("10:49", 9.0),
            make_asset_tick("10:59:10", 5.0),
        ],
        [make_rate_tick("11:00:20", 10.0)],
    )
    last_batches = append_and_convert(
        [make_asset_tick("13:00", base="B")], [make_rate_tick("13:05")]
    )
    assert collect_sorted(lake.converted.read(), "converted_price") == [
        (2.0,),
        (10.0,),
        (30.0,),
    ]
    assert converting.convert_topics(assets, rates, lake, folder) == []

    metrics = to_pandas(converting.read_batch_metrics(spark, folder))
    count_columns = [
        "asset_records",
        "rate_records",
        "late_asset_ticks",
        "late_rate_ticks",
        "pairs_written",
    ]
    assert metrics[count_columns].sum().tolist() == [6, 4, 2, 0, 3]
    # State retains the last asset tick, plus the last rate once per salt in each of its two buckets.
    assert count_state_rows(last_batches) == 1 + 2 * converting.HOT_QUOTE_SALTING.ways
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_batch_retry_after_partial_write_creates_no_duplicates(
    spark, assets, rates, folder, monkeypatch
):
    table = Lake(spark, folder).converted
    original_append = DayTable.append
    append_to_topic(
        assets, [make_asset_tick("10:00"), make_asset_tick("10:00", base="B")]
    )
    append_to_topic(rates, [make_rate_tick("10:00")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            DayTable,
            "append",
            lambda self, rows: (
                original_append(self, rows.where("asset_base = 'A'")),
                1 / 0,
            ),
        )
        converting.convert_topics(assets, rates, Lake(spark, folder), folder)
    assert collect_sorted(table.read(), "asset_base") == [("A",)]
    converting.convert_topics(assets, rates, Lake(spark, folder), folder)
    assert collect_sorted(table.read(), "asset_base") == [("A",), ("B",)]


def test_existing_checkpoint_rejects_salting_change(spark, assets, rates, folder):
    lake = Lake(spark, folder)
    converting.convert_topics(assets, rates, lake, folder)
    with pytest.raises(ValueError, match="cannot change"):
        converting.convert_topics(
            assets,
            rates,
            lake,
            folder,
            salting=replace(converting.HOT_QUOTE_SALTING, ways=3),
        )


def test_duplicates_are_dropped_before_reaching_state_store(spark, assets, folder):
    append_to_topic(assets, [make_asset_tick("10:00")] * 5000)
    [state_operator] = current.append_distinct_ticks(assets, folder)[0].stateOperators
    assert state_operator.numRowsUpdated == 1
    assert (
        state_operator.customMetrics["numDroppedDuplicateRows"]
        < spark.sparkContext.defaultParallelism
    )


def test_batch_writes_one_file_per_day_and_asset(spark, assets, rates, folder):
    table = Lake(spark, folder).converted
    append_to_topic(
        assets,
        [
            make_asset_tick(f"10:{minute:02}", base=base)
            for base in "AB"
            for minute in range(30)
        ],
    )
    append_to_topic(rates, [make_rate_tick(f"10:{minute:02}") for minute in range(30)])
    converting.convert_topics(assets, rates, Lake(spark, folder), folder)
    assert (table.read().count(), len(list_parquet_files(table.path))) == (60, 2)


def test_daily_run_metrics_match_record_counts(spark, odd_dir):
    totals = to_pandas(converting.stream_run_metrics(spark, odd_dir)).sum(
        numeric_only=True
    )
    late_ticks = to_pandas(losses.stream_late_ticks(spark, odd_dir))
    pairs = select(odd_dir, "SELECT * FROM record_pairs")
    record_counts = select(odd_dir, "SELECT feed FROM decoded_records")[
        "feed"
    ].value_counts()
    for feed in (ASSET, RATE):
        dropped_ids = late_ticks.loc[late_ticks["feed"] == feed, "record_id"]
        pairs = pairs[~pairs[f"{feed}_record_id"].isin(dropped_ids)]
        assert (totals[f"{feed}_records"], totals[f"late_{feed}_ticks"]) == (
            record_counts[feed],
            len(dropped_ids),
        )
    assert totals["pairs_written"] == len(pairs)


def test_candle_is_appended_and_evicted_after_window_closes(spark, assets, folder):
    table = windows.closed_candle_table(spark, folder)
    append_to_topic(
        assets, [make_asset_tick("10:01", 4.0), make_asset_tick("10:19:59")]
    )
    windows.append_closed_candles(assets, folder)
    assert table.read().isEmpty()
    append_to_topic(assets, [make_asset_tick("10:20")])
    windows.append_closed_candles(assets, folder)
    assert collect_sorted(table.read(), "window_start", "close_price") == [
        (at("10:00"), 4.0)
    ]
    append_to_topic(assets, [make_asset_tick("12:00")])
    assert count_state_rows(windows.append_closed_candles(assets, folder)) == 2
    assert table.read().count() == 3


def test_deduplicates_across_runs_and_counts_late_ticks(spark, assets, folder):
    append_to_topic(assets, [make_asset_tick("10:00"), make_asset_tick("10:00")])
    current.append_distinct_ticks(assets, folder)
    append_to_topic(
        assets,
        [
            make_asset_tick("10:00"),
            make_asset_tick("10:00", 2.0),
            make_asset_tick("10:01", received_at=at("10:11")),
            make_asset_tick("12:00", 3.0),
        ],
    )
    batches = current.append_distinct_ticks(assets, folder)
    assert collect_sorted(
        current.distinct_tick_table(spark, folder).read(), "price"
    ) == [(1.0,), (2.0,), (3.0,)]
    assert (batches[0].observedMetrics["untimely"][0], count_state_rows(batches)) == (
        1,
        1,
    )


def test_out_of_order_tick_merges_two_sessions(spark, rates, folder):
    append_to_topic(rates, [make_rate_tick("10:00"), make_rate_tick("10:08")])
    windows.append_sessions(rates, folder)
    assert windows.read_all_sessions(spark, folder).count() == 2
    append_to_topic(rates, [make_rate_tick("10:05"), make_rate_tick("12:00")])
    assert count_state_rows(windows.append_sessions(rates, folder)) == 1
    closed_sessions = windows.session_table(spark, folder).read()
    assert collect_sorted(closed_sessions, "first_ts", "last_ts", "deliveries") == [
        (at("10:00"), at("10:08"), 3)
    ]


def test_tick_is_written_as_unconverted_only_once_no_rate_can_match(
    spark, assets, rates, folder
):
    append_to_topic(
        assets, [make_asset_tick("10:00", 1.0), make_asset_tick("10:05", 2.0)]
    )
    append_to_topic(rates, [make_rate_tick("10:03")])
    losses.set_aside_unconverted(assets, rates, folder)
    assert losses.unconverted_table(spark, folder).read().isEmpty()
    append_to_topic(assets, [make_asset_tick("12:00", 3.0)])
    append_to_topic(rates, [make_rate_tick("10:05:30"), make_rate_tick("12:05")])
    losses.set_aside_unconverted(assets, rates, folder)
    assert collect_sorted(losses.unconverted_table(spark, folder).read(), "price") == [
        (1.0,)
    ]
    assert collect_sorted(losses.read_unconverted_ticks(spark, folder), "price") == [
        (1.0,),
        (3.0,),
    ]


def test_correction_updates_only_affected_total_and_replay_is_idempotent(
    spark, assets, folder
):
    totals = Lake(spark, folder).market_cap
    append_to_topic(
        assets,
        [
            make_asset_tick("10:00", market_cap=5.0),
            make_asset_tick("10:00", base="B", market_cap=7.0),
        ],
    )
    append_to_topic(assets, [Tick("A", "PEGX", at("10:00", 3), 1.0, 4.0)])
    current.update_market_cap(assets, folder)
    unaffected_files = list_parquet_files(f"{totals.path}/day=2024-03-03")
    append_to_topic(
        assets, [make_asset_tick("10:00", market_cap=6.0, received_at=at("10:00", 4))]
    )
    for _ in range(2):
        assert len(current.update_market_cap(assets, folder)) == 1
        assert collect_sorted(totals.read(), "day", "total_market_cap") == [
            (date(2024, 3, 1), 13.0),
            (date(2024, 3, 3), 4.0),
        ]
        delete_last_commit(folder)
    assert list_parquet_files(f"{totals.path}/day=2024-03-03") == unaffected_files


def test_price_jump_across_runs_alerts_once(spark, rates, folder):
    append_to_topic(rates, [make_rate_tick("10:00", 100.0)])
    alerts.alert_on_jumps(rates, folder)
    out_of_order_tick = make_rate_tick("10:01:30", 50.0)._replace(
        received_at=at("10:03")
    )
    append_to_topic(
        rates,
        [
            make_rate_tick("10:01", 101.0),
            make_rate_tick("10:02", 103.0),
            out_of_order_tick,
        ],
    )
    for _ in range(2):
        alerts.alert_on_jumps(rates, folder)
        assert collect_sorted(
            alerts.jump_table(spark, folder).read(), "previous_price", "price"
        ) == [(101.0, 103.0)]
        delete_last_commit(folder)


def test_new_rate_updates_price_board(spark, assets, rates, folder):
    append_to_topic(
        assets, [make_asset_tick("10:00", 3.0), make_asset_tick("10:00", 5.0, base="B")]
    )
    append_to_topic(rates, [make_rate_tick("10:00")])
    current.update_board(assets, rates, folder)
    append_to_topic(assets, [make_asset_tick("09:00", 99.0, received_at=at("11:00"))])
    append_to_topic(rates, [make_rate_tick("11:00", 10.0)])
    current.update_board(assets, rates, folder)
    assert collect_sorted(
        current.latest_price_table(spark, folder).read(), "base", "home_price"
    ) == [("A", 30.0), ("B", 50.0)]


def test_price_board_preserves_unaffected_files_and_stays_readable_after_failed_write(
    spark, assets, rates, folder, monkeypatch
):
    price_table = current.latest_price_table(spark, folder)
    original_write = ShardTable.write_arranged
    append_to_topic(assets, [make_asset_tick("10:00", base=base) for base in "ABC"])
    append_to_topic(rates, [make_rate_tick("10:00")])
    current.update_board(assets, rates, folder)
    files_before = list_parquet_files(price_table.path)
    append_to_topic(assets, [make_asset_tick("10:01", 4.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ShardTable,
            "write_arranged",
            lambda self, *args: (
                1 / 0 if self == price_table else original_write(self, *args)
            ),
        )
        current.update_board(assets, rates, folder)
    assert (
        price_table.read().count() == spark.read.parquet(price_table.path).count() == 3
    )
    current.update_board(assets, rates, folder)
    assert collect_sorted(
        spark.read.parquet(price_table.path), "base", "home_price"
    ) == [("A", 8.0), ("B", 2.0), ("C", 2.0)]
    assert (
        len(files_before),
        len(files_before & list_parquet_files(price_table.path)),
    ) == (3, 2)


def test_converted_candles_count_replayed_batch_once_and_evict_state(
    spark, assets, rates, folder, monkeypatch
):
    append_to_topic(assets, [make_asset_tick("10:00", 1.0)])
    append_to_topic(rates, [make_rate_tick("10:00")])
    windows.update_converted_candles(assets, rates, folder)
    append_to_topic(assets, [make_asset_tick("10:05", 4.0), make_asset_tick("12:00")])
    append_to_topic(rates, [make_rate_tick("10:05"), make_rate_tick("12:05")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayTable, "replace_partitions", lambda *_: 1 / 0)
        windows.update_converted_candles(assets, rates, folder)
    batches = windows.update_converted_candles(assets, rates, folder)
    assert collect_sorted(
        Lake(spark, folder).candles.read(), "open_price", "close_price", "avg_price"
    ) == [(2, 8, 5)]
    # The last two ticks remain in both deduplication and join state; the join holds the rate per salt in two buckets.
    assert count_state_rows(batches) == 2 + 1 + 2 * converting.HOT_QUOTE_SALTING.ways


def test_sliding_windows_count_replayed_batch_once_and_evict_state(
    spark, rates, folder, monkeypatch
):
    original_upsert = DayTable.upsert
    append_to_topic(rates, [make_rate_tick("10:00", 1.0)])
    windows.update_sliding_windows(rates, folder)
    append_to_topic(rates, [make_rate_tick("10:10", 3.0), make_rate_tick("12:00", 9.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayTable, "upsert", lambda *args: (original_upsert(*args), 1 / 0))
        windows.update_sliding_windows(rates, folder)
    assert count_state_rows(windows.update_sliding_windows(rates, folder)) == 1 + 3
    actual = collect_sorted(
        windows.sliding_table(spark, folder).read(),
        "window_start",
        "avg_price",
        "ticks",
    )
    assert [row[1:] for row in actual] == [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 1),
        (9, 1),
        (9, 1),
        (9, 1),
    ]


def test_range_breakout_excludes_bounds_and_alerts_once(spark, assets, folder):
    ranges = alerts.compute_price_ranges(
        make_ticks_df(
            spark, [make_asset_tick("08:00", 2.0), make_asset_tick("09:00", 4.0)]
        )
    )
    append_to_topic(
        assets,
        [make_asset_tick("10:00", price) for price in (1.0, 2.0, 4.0, 5.0)]
        + [make_asset_tick("10:00", 9.0, base="NEW")],
    )
    for _ in range(2):
        assert len(alerts.alert_on_range_breaks(assets, ranges, folder)) == 1
        assert collect_sorted(
            alerts.breakout_table(spark, folder).read(), "price", "side", "bound"
        ) == [(1, "low", 2), (5, "high", 4)]
        delete_last_commit(folder)


def test_replay_uses_session_shuffle_partitions_and_splits_runs_only_when_configured(
    spark, odd_dir, folder
):
    session = spark.newSession()
    batches = []
    runs = []
    session.conf.set("spark.sql.shuffle.partitions", 3)
    replay(
        session,
        odd_dir,
        [ASSET],
        lambda topic: batches.append(current.append_distinct_ticks(topic, folder)[0]),
    )
    [[state_operator]] = (batch.stateOperators for batch in batches)
    assert state_operator.numShufflePartitions == 3 and any(
        name.startswith("rocksdb") for name in state_operator.customMetrics
    )
    session.conf.set(HOURS_PER_RUN_SETTING, 24)
    replay(session, odd_dir, [ASSET], runs.append)
    assert len(runs) == len(
        select(
            odd_dir,
            "SELECT DISTINCT received_at::DATE FROM decoded_records WHERE feed = 'asset'",
        )
    )
