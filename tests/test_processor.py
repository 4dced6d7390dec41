"""Test the processor and its CLI on a small set of ticks with hand-computed expected results."""

import logging
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.building import (
    Tick,
    at,
    list_parquet_files,
    append_to_topic,
    collect_sorted,
    make_df,
)
from tickloom import cli
from tickloom.catalog import JOBS
from tickloom.market import ASSET, RATE
from tickloom.operators.candles import CANDLE_PRICES
from tickloom.operators.pairs import PAIR_KEY
from tickloom.session import scoped_settings
from tickloom.settings import CollectorSettings, MissingSettingsError, Settings
from tickloom.sources import files
from tickloom.sources.lake import Lake
from tickloom.sources.topics import KafkaTopic
from tickloom.streaming import processor
from tickloom.streaming.alerts import jump_table
from tickloom.workspace import shared_folder

RATE_TICKS = [
    Tick("PEGX", "LCU", at(time_str), price)
    for time_str, price in {
        "10:00:05": 50.0,
        "10:04:05": 52.0,
        "10:09:55": 48.0,
        "10:10:05": 51.0,
    }.items()
]
ASSET_TICKS = [
    Tick("A", "PEGX", at("10:00:00"), 2.0, 1000.0),
    Tick("A", "PEGX", at("10:00:00"), 2.0, 1000.0),
    Tick("B", "PEGX", at("10:00:00"), 0.5, 400.0),
    Tick("A", "PEGX", at("10:03:35"), 4.0, 1300.0),
    Tick("A", "PEGX", at("10:04:00"), 2.5, 1100.0),
    Tick("B", "PEGX", at("10:04:00"), 0.25, 300.0),
    Tick("B", "PEGX", at("10:04:35"), 0.75, 310.0),
    Tick("A", "PEGX", at("10:10:00"), 3.0, 1200.0),
    Tick("B", "PEGX", at("10:10:00"), 0.5, 500.0),
    Tick("A", "PEGX", at("10:20:00"), 9.0, 9.0),
    Tick("A", "USX", at("10:00:00"), 7.0, 7.0),
]


@pytest.fixture
def settings(tmp_path):
    return Settings(
        str(tmp_path / "assets"), str(tmp_path / "rates"), str(tmp_path / "lake")
    )


@pytest.fixture
def run(spark, settings):
    def publish_and_process(assets, rates):
        append_to_topic(settings.topic(spark, ASSET), assets)
        append_to_topic(settings.topic(spark, RATE), rates)
        return processor.process(spark, settings)

    return publish_and_process


@pytest.fixture
def command(spark, settings, monkeypatch):
    for name in ("asset_topic", "rate_topic", "destination"):
        monkeypatch.setenv(f"TICKLOOM_{name.upper()}", getattr(settings, name))
    with scoped_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda *args: cli.main(args)


def test_process_computes_candles_and_market_cap_and_is_idempotent(
    spark, settings, run
):
    lake = run(ASSET_TICKS, RATE_TICKS)
    assert collect_sorted(
        lake.candles.read(), "base", "window_start", *CANDLE_PRICES
    ) == [
        ("A", at("10:00"), 100, 144, 208, 100, 145.5),
        ("A", at("10:10"), 153, 153, 153, 153, 153),
        ("B", at("10:00"), 25, 24, 25, 13, pytest.approx(62 / 3)),
        ("B", at("10:10"), 25.5, 25.5, 25.5, 25.5, 25.5),
    ]
    totals = {"10:00:00": 1400, "10:03:35": 1300, "10:04:00": 1400, "10:10:00": 1700}
    expected = [(at(time_str), market_cap) for time_str, market_cap in totals.items()]
    assert collect_sorted(lake.market_cap.read(), "ts", "total_market_cap") == expected
    files_before = list_parquet_files(lake.root)
    processor.process(spark, settings)
    assert list_parquet_files(lake.root) == files_before


def test_incremental_run_applies_corrections_across_midnight_and_preserves_other_partitions(
    run,
):
    end_of_day_tick = Tick("A", "PEGX", at("23:59:50", 5), 1.0, 10.0)
    rates = [Tick("PEGX", "LCU", ts, 2.0) for ts in (at("10:00"), at("23:59:40", 5))]
    lake = run([ASSET_TICKS[0], end_of_day_tick], rates)
    unaffected_files = {
        name for name in list_parquet_files(lake.root) if "day=2024-03-01" in name
    }
    run(
        [end_of_day_tick._replace(price=3.0, market_cap=30.0)],
        [Tick("PEGX", "LCU", at("00:00:10", 6), 4.0)],
    )
    candles_df = lake.candles.read()
    totals_df = lake.market_cap.read()
    assert collect_sorted(candles_df, "window_start", "avg_price")[1:] == [
        (at("23:50", 5), 6.0),
        (at("00:00", 6), 12.0),
    ]
    assert collect_sorted(totals_df, "day", "total_market_cap") == [
        (date(2024, 3, 1), 1000),
        (date(2024, 3, 5), 30),
    ]
    assert len(unaffected_files) == 3 and unaffected_files <= list_parquet_files(
        lake.root
    )


def test_run_deduplicates_pairs_and_keeps_latest_price(run):
    tick, rate = ASSET_TICKS[0], RATE_TICKS[0]
    lake = run(
        [tick._replace(price=price) for price in [1.0] * 1000 + [2.0] + [1.0] * 1000],
        [rate] * 200,
    )
    assert collect_sorted(
        lake.converted.read(), "asset_tick_id", "rate_tick_id", "asset_price"
    ) == [(2001, 200, 1.0)]
    assert collect_sorted(
        run([tick._replace(price=3.0)], []).candles.read(), "avg_price"
    ) == [(150,)]


def test_run_rewrites_only_changed_day_partitions(run):
    lake = run([ASSET_TICKS[0]], [RATE_TICKS[0]])
    files_before = list_parquet_files(lake.root)
    run(
        [ASSET_TICKS[0]._replace(ts=at("10:00", 2))],
        [RATE_TICKS[0]._replace(ts=at("10:00", 2))],
    )
    assert (
        files_before < list_parquet_files(lake.root)
        and lake.market_cap.read().count() == 2
    )


def test_backfill_recovers_on_time_pair_after_future_dated_ticks_advance_watermark(
    spark, settings, run
):
    run(
        *(
            [tick._replace(ts=at("11:00"), received_at=at("10:20"))]
            for tick in (ASSET_TICKS[0], RATE_TICKS[0])
        )
    )
    lake = run(
        [ASSET_TICKS[2]._replace(ts=at("10:30"))],
        [RATE_TICKS[0]._replace(ts=at("10:30"))],
    )
    assert collect_sorted(lake.candles.read(), "base") == [("A",)]
    assert collect_sorted(
        processor.process_with_backfill(spark, settings), "asset_base", "cause"
    ) == [("B", "watermark")]
    assert collect_sorted(lake.candles.read(), "base") == [("A",), ("B",)]


def test_daily_cycle_recovers_from_interrupted_compaction_without_loss_or_duplicates(
    run, command, monkeypatch
):
    run(ASSET_TICKS[:3], RATE_TICKS[:1])
    path = run(ASSET_TICKS[3:6], RATE_TICKS[1:2]).converted.path
    remaining_moves = [files.move]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        command("cycle")
    assert command("cycle") == 0
    assert sorted(pq.read_table(path)["asset_tick_id"].to_pylist()) == [2, 3, 4, 5, 6]
    assert len(list_parquet_files(path)) == 2


def test_daily_cycle_writes_backfilled_pairs_only_to_compacted_files(
    spark, settings, run, monkeypatch
):
    lake = run(
        [ASSET_TICKS[0], ASSET_TICKS[0]._replace(ts=at("12:00"))],
        [RATE_TICKS[0], RATE_TICKS[0]._replace(ts=at("12:05"))],
    )
    late_ticks = [ASSET_TICKS[2], ASSET_TICKS[2]._replace(ts=at("10:00", 0))]
    append_to_topic(
        settings.topic(spark, ASSET),
        [tick._replace(received_at=at("13:00")) for tick in late_ticks],
    )
    append_to_topic(
        settings.topic(spark, RATE),
        [RATE_TICKS[0]._replace(ts=at("10:00", 0), received_at=at("13:00"))],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(processor, "compact", lambda *_, **__: 1 / 0)
        processor.daily_cycle(spark, settings)
    for _ in range(2):
        processor.daily_cycle(spark, settings)
        assert sorted(
            pq.read_table(lake.converted.path)["asset_tick_id"].to_pylist()
        ) == [1, 3, 4]
    assert len(list_parquet_files(f"{lake.converted.path}.changes")) == 1


def test_daily_cycle_keeps_unmatched_ticks_in_state_without_changelog_files(
    spark, settings, run, tmp_path
):
    append_to_topic(settings.topic(spark, ASSET), ASSET_TICKS[:1])
    processor.daily_cycle(spark, settings)
    assert not list(tmp_path.rglob("*.changelog"))
    assert collect_sorted(
        run([], RATE_TICKS[:1]).converted.read(), "converted_price"
    ) == [(100,)]


def test_prefixed_and_unprefixed_fields_produce_same_pairs(
    spark, command, odd_dir, tmp_path, monkeypatch
):
    def process_with_prefix(prefix):
        for name in ("asset_topic", "rate_topic", "destination"):
            monkeypatch.setenv(f"TICKLOOM_{name.upper()}", f"{tmp_path}/{prefix}{name}")
        for feed in (ASSET, RATE):
            monkeypatch.setenv(f"TICKLOOM_{feed.upper()}_FIELD_PREFIX", prefix)
        assert command("publish", odd_dir, "--quote", "USX") == command("process") == 0
        return collect_sorted(
            Lake(spark, f"{tmp_path}/{prefix}destination")
            .converted.read()
            .drop(*PAIR_KEY)
        )

    assert process_with_prefix("vendor_") == process_with_prefix("") != []


def test_next_run_recovers_from_failure_after_streaming_stage(
    spark, settings, run, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(processor, "paired_market_cap", lambda _: 1 / 0)
        run(ASSET_TICKS, RATE_TICKS)
    assert processor.process(spark, settings).market_cap.read().count() == 4


def test_backfill_adds_dropped_tick_to_candles_exactly_once(run, command):
    run(
        [ASSET_TICKS[0], ASSET_TICKS[0]._replace(ts=at("12:00"))],
        [RATE_TICKS[0], RATE_TICKS[0]._replace(ts=at("12:05"))],
    )
    lake = run([ASSET_TICKS[2]._replace(received_at=at("13:00"))], [])
    assert collect_sorted(lake.candles.read(), "base") == [("A",)]
    for _ in range(2):
        assert command("backfill") == 0
        assert lake.converted.read().count() == 2
        assert collect_sorted(lake.candles.read(), "base", "close_price") == [
            ("A", 100),
            ("B", 25),
        ]
        assert collect_sorted(lake.market_cap.read(), "total_market_cap") == [(1400,)]


def test_adopt_command_imports_externally_joined_pairs_exactly_once(
    spark, settings, command, tmp_path, monkeypatch
):
    asset = {
        "a_base": "007",
        "a_quote": "PEGX",
        "a_price": 2.0,
        "a_market_cap": 9.0,
        "a_last_updated": at("10:00"),
    }
    rate = {
        "r_base": "PEGX",
        "r_quote": "LCU",
        "r_price": 50.0,
        "r_last_updated": at("10:00:05"),
    }
    joined_df = make_df(
        spark, **{name: [value, value] for name, value in (asset | rate).items()}
    )
    joined_df.write.partitionBy("a_base").parquet(str(tmp_path / "joined"))
    monkeypatch.setenv("TICKLOOM_ASSET_FIELD_PREFIX", "a_")
    monkeypatch.setenv("TICKLOOM_RATE_FIELD_PREFIX", "r_")
    lake = Lake(spark, settings.destination)
    for _ in range(2):
        assert command("adopt", str(tmp_path / "joined")) == 0
        assert (
            lake.converted.read()
            .filter("asset_tick_id < 0 and rate_tick_id < 0")
            .count()
            == 1
        )
    assert collect_sorted(lake.candles.read(), "base", "quote", "close_price") == [
        ("007", "LCU", 100)
    ]
    assert collect_sorted(lake.market_cap.read(), "total_market_cap") == [(9,)]


def test_stream_command_resumes_from_checkpoint(spark, settings, command):
    for tick in RATE_TICKS[:2]:
        append_to_topic(settings.topic(spark, RATE), [tick])
        assert command("stream", "jump_alerts") == 0
    alerts_df = jump_table(spark, f"{settings.destination}/streams/jump_alerts").read()
    assert collect_sorted(alerts_df, "previous_price", "price") == [(50, 52)]


def test_all_missing_settings_are_reported_in_one_error():
    with pytest.raises(MissingSettingsError) as exc_info:
        Settings.from_environment(
            {
                "TICKLOOM_RATE_TOPIC": "rates",
                "TICKLOOM_STORE_ENDPOINT": "https://store.invalid",
            }
        )
    missing = ["ASSET_TOPIC", "DESTINATION", "STORE_ACCESS_KEY", "STORE_SECRET_KEY"]
    assert exc_info.value.names == [f"TICKLOOM_{name}" for name in missing]


def test_settings_configure_kafka_and_s3_and_omit_credentials_from_repr(spark):
    # The endpoints and credentials are dummy test values.
    credentials = {"store_access_key": "made-up-id", "store_secret_key": "made-up-key"}
    store_settings = {"store_endpoint": "http://store.invalid", **credentials}
    settings = Settings(
        "assets",
        "rates",
        "s3a://bucket/lake",
        brokers="broker.invalid:9092",
        **store_settings,
    )
    assert settings.topic(spark, RATE) == KafkaTopic(
        spark, RATE, "rates", "broker.invalid:9092"
    )
    assert settings.spark_settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-key"
    assert (
        settings.spark_settings()["spark.hadoop.fs.s3a.connection.ssl.enabled"]
        == "false"
    )
    assert "made-up" not in repr(settings)


def test_kafka_options_timeouts_and_log_level_are_read_from_environment(spark):
    # The endpoints and credentials are dummy test values.
    env_values = dict.fromkeys(
        [
            "asset_topic",
            "rate_topic",
            "destination",
            "store_access_key",
            "store_secret_key",
        ],
        "x",
    ) | {
        "brokers": "broker.invalid:9092",
        "kafka_options": '{"failOnDataLoss": "false", "kafka.sasl.jaas.config": "made-up"}',
        "store_endpoint": "https://store.invalid",
        "store_attempts": "1",
        "store_connect_timeout_ms": "5000",
        "store_timeout_ms": "10000",
        "keep_repeats": "false",
        "log_level": "debug",
    }
    settings = Settings.from_environment(
        {f"TICKLOOM_{name.upper()}": value for name, value in env_values.items()}
    )
    s3a_config = {
        name.removeprefix("spark.hadoop.fs.s3a."): value
        for name, value in settings.spark_settings().items()
    }
    assert (
        s3a_config.items()
        >= {
            "attempts.maximum": "1",
            "connection.establish.timeout": "5000",
            "connection.timeout": "10000",
        }.items()
    )
    assert settings.topic(spark, RATE).source_options()["failOnDataLoss"] == "false"
    assert "made-up" not in repr(settings) and settings.keep_repeats is False
    with settings.logging():
        assert logging.getLogger("tickloom.streaming").isEnabledFor(logging.DEBUG)


def test_collector_settings_require_sources():
    with pytest.raises(MissingSettingsError) as exc_info:
        CollectorSettings(rate_topic="rates", destination="lake")
    assert exc_info.value.names == [
        "TICKLOOM_LISTING_SOURCE",
        "TICKLOOM_MARKET_SOURCE",
        "TICKLOOM_ASSET_TOPIC",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_cli_publishes_processes_and_compacts_end_to_end(
    spark, settings, command, odd_dir, capsys
):
    assert command("publish", odd_dir, "--quote", "PEGX", "--pair", "PEGX", "LCU") == 0
    published_files = list_parquet_files(settings.asset_topic)
    assert command("publish", odd_dir) == 0
    assert list_parquet_files(settings.asset_topic) == published_files
    assert command("process") == 0
    preview_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(preview_lines) == 2 * (1 + processor.PREVIEW_ROWS)
    lake = Lake(spark, settings.destination)
    pairs = collect_sorted(lake.converted.read())
    for args in (["--day", "2024-03-04"], []):
        assert command("compact", *args) == 0
        assert collect_sorted(lake.converted.read()) == pairs


def test_cli_lists_and_runs_jobs(spark, command, odd_dir, tmp_path, capsys):
    assert command("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert (
        command(
            "run", "preview_market_cap", odd_dir, "--output", str(tmp_path / "result")
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_process_command_fails_when_required_setting_is_missing(
    command, monkeypatch, capsys
):
    monkeypatch.delenv("TICKLOOM_DESTINATION")
    assert command("process") == 2
    assert "TICKLOOM_DESTINATION" in capsys.readouterr().err
