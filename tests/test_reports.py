"""Test report boundary conditions on small sets of synthetic ticks with hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.building import Tick, write_archives, at, collect_sorted
from tickloom import session
from tickloom.catalog import JOBS
from tickloom.functions.times import MINUTE, SECOND


def make_series(prices, base="A", quote="PEGX", day=1):
    return [
        Tick(base, quote, at(time_str, day), price)
        for time_str, price in prices.items()
    ]


def make_regular_series(interval, prices, base="A", quote="PEGX"):
    return [
        Tick(base, quote, at("00:00") + i * interval, price)
        for i, price in enumerate(prices)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, assets=(), rates=(), columns=""):
        return collect_sorted(
            JOBS[job_name](spark, write_archives(tmp_path, assets, rates)),
            *columns.split(),
        )

    return run_report


def test_trailing_day_excludes_window_start_and_prices_expire_after_ten_minutes(report):
    assets = make_series({"10:00": 8.0, "10:00:01": 1.0}) + make_series(
        {"10:00": 2.0, "11:10": 4.0, "11:10:01": 3.0}, day=2
    )
    assert report(
        "trailing_day_stats",
        assets,
        columns="tick_id high_24h low_24h ratio_1h ratio_24h",
    ) == [
        (1, 8, 8, None, None),
        (2, 8, 1, None, None),
        (3, 2, 1, None, 0.25),
        (4, 4, 2, 2, None),
        (5, 4, 2, None, None),
    ]


def test_max_drawdown_uses_earliest_peak_and_trough_and_recovers_at_peak_price(report):
    assets = make_series(
        {
            "01:00": 8.0,
            "02:00": 8.0,
            "03:00": 4.0,
            "04:00": 7.9,
            "05:00": 8.0,
            "06:00": 10.0,
            "07:00": 5.0,
        }
    )
    assets += make_series({"01:00": 1.0, "02:00": 2.0}, "B") + make_series(
        {"01:00": 4.0, "02:00": 1.0}, "C"
    )
    assert report(
        "max_drawdown",
        assets,
        columns="base peak_ts trough_ts trough_ratio recovered_ts",
    ) == [
        ("A", at("01:00"), at("03:00"), 0.5, at("05:00")),
        ("B", at("01:00"), at("01:00"), 1, at("02:00")),
        ("C", at("01:00"), at("02:00"), 0.25, None),
    ]


def test_time_weights_are_split_across_hours_and_capped_at_ten_minutes(report):
    assets = make_series({"10:00": 1.0, "10:50": 2.0, "10:55": 6.0, "11:50": 3.0})
    actual = report(
        "time_weighted_prices",
        assets,
        columns="hour_start weighted_price covered_seconds",
    )
    assert actual == [(at("10:00"), 2.5, 1200), (at("11:00"), 4, 900)]


def test_stale_price_run_requires_three_ticks_and_ten_minutes(report):
    assets = make_series(
        {
            "10:55": 1.0,
            "11:00": 1.0,
            "11:05": 1.0,
            "11:06": 2.0,
            "11:07": 2.0,
            "11:15:59": 2.0,
        }
    )
    assets += make_series({"12:00": 1.0, "15:00": 1.0}) * 2
    assert report(
        "stale_price_runs", assets, columns="run_start run_end price ticks"
    ) == [(at("10:55"), at("11:05"), 1, 3)]


def test_feed_gaps_exceed_ten_minutes_and_count_only_interior_active_minutes(report):
    assets = make_series({"10:00": 1.0, "10:10": None, "10:20:00.5": 1.0})
    assets += make_series(
        {"10:10:30": 1.0, "10:15": 1.0, "10:15:30": 1.0, "10:20": 1.0}, "B"
    )
    rates = make_series({"10:00": 1.0, "10:30": 1.0}, "PEGX", "LCU")
    actual = report(
        "feed_gaps", assets, rates, "feed gap_start gap_seconds active_minutes"
    )
    assert actual == [("asset", at("10:10"), 600.5, 1), ("rate", at("10:00"), 1800, 0)]


def test_ticks_are_dropped_only_beyond_allowed_lateness_and_duplicates_are_not_data_loss(
    report,
):
    times = "11:00", "10:55", "10:55", "10:29:59", "13:00", "11:00"
    assets = [
        Tick("A", "PEGX", at(time_str), 1.0, received_at=at("12:00"))
        for time_str in times
    ]
    actual = report(
        "lateness_audit",
        assets,
        columns="allowed_minutes deliveries dropped dropped_firsts",
    )
    assert actual == [
        (1, 5, 3, 2),
        (5, 5, 1, 1),
        (10, 5, 1, 1),
        (30, 5, 1, 1),
        (60, 5, 0, 0),
    ]


def test_lateness_audit_parallelism_scales_with_input_size(spark, report, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10, raising=False)
    assets = [
        Tick("A", "PEGX", at("11:00") - i * MINUTE, 1.0, received_at=at("12:00"))
        for i in range(120)
    ]
    sc = spark.sparkContext
    job_group = "audit-of-many-deliveries"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with session.scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = report(
            "lateness_audit", assets, columns="allowed_minutes dropped dropped_firsts"
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [
        (minutes, 119 - minutes, 119 - minutes) for minutes in (1, 5, 10, 30, 60)
    ]
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= 12
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_feed_quality_report_counts_each_issue_independently(report):
    tick = Tick("A", "PEGX", at("10:00"), math.nan, received_at=at("10:00"))
    assets = [
        tick,
        tick._replace(received_at=at("10:09:59")),
        tick._replace(price=1.0, received_at=at("10:10")),
        tick._replace(base="", price=0.0, received_at=at("09:59:59")),
        tick._replace(ts=None, price=1.0),
        tick._replace(price=1.0, received_at=at("00:00", 2)),
    ]
    count_columns = (
        "deliveries bad_name no_time bad_price late early repeats corrections"
    )
    actual = report("feed_quality_report", assets, columns=f"day {count_columns}")
    assert actual == [
        (date(2024, 3, 1), 5, 1, 1, 3, 1, 1, 2, 1),
        (date(2024, 3, 2), 1, 0, 0, 0, 1, 0, 1, 0),
    ]


def test_market_cap_becomes_stale_at_ten_minutes_and_expires_at_sixty(report):
    assets = [
        Tick("A", "PEGX", at("10:00"), 1.0, 100.0),
        Tick("B", "PEGX", at("10:00:01"), 1.0, 5.0),
    ]
    assert report(
        "aligned_market_cap",
        assets,
        columns="mark_ts total_market_cap assets stale_assets",
    ) == [
        (at("10:00"), 100, 1, 0),
        (at("10:10"), 105, 2, 1),
        *((at(f"10:{minute}"), 105, 2, 2) for minute in (20, 30, 40, 50)),
        (at("11:00"), 5, 1, 1),
    ]


def test_conversion_routes_break_ties_by_name_and_prefer_direct_over_inverse_rates(
    report,
):
    edges = [
        ("A", "LCU", 2.0),
        ("LCU", "A", 9.0),
        ("LCU", "B", 0.25),
        ("C", "B", 7.0),
        ("C", "A", 3.0),
        ("X", "Y", 1.0),
    ]
    rates = [Tick(base, quote, at("10:00"), price) for base, quote, price in edges]
    assert report(
        "conversion_routes",
        rates=rates,
        columns="currency hops next_currency home_value",
    ) == [
        ("A", 1, "LCU", 2),
        ("B", 1, "LCU", 4),
        ("C", 2, "A", 6),
        ("LCU", 0, None, 1),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]


def test_stable_coin_pegs_flags_depeg_but_not_outliers_other_peg_levels_or_misspellings(
    report,
):
    prices_by_coin = {
        "PEGX": [100.0] * 20 + [0.1] + [100.0] * 19,
        "SPIKED": [100.0] * 10 + [100_000.0] + [100.0] * 29,
        "STEADY": [127.0] * 40,
        "LOST": [100.0] * 32 + [90.0] * 8,
        "lost": [100.0] * 2,
    }
    rates = [
        tick
        for coin, prices in prices_by_coin.items()
        for tick in make_regular_series(MINUTE, prices, coin, "LCU")
    ]
    assets = [Tick("A", coin, at("00:00"), 1.0) for coin in prices_by_coin]
    columns = (
        "coin usual_ratio too_few_minutes minutes minutes_off_peg min_ratio max_ratio"
    )
    assert report("stable_coin_pegs", assets, rates, columns) == [
        ("LOST", 1, False, 39, 8, 0.9, 1),
        ("SPIKED", 1, False, 38, 0, 1, 1),
        ("STEADY", 1.27, False, 39, 0, 1.27, 1.27),
        ("lost", None, True, 2, None, 1, 1),
    ]


def test_candle_provenance_traces_high_to_outlier_rate(report):
    assets = make_regular_series(MINUTE, [1.0] * 3)
    rates = make_regular_series(MINUTE, [50.0, 5000.0, 49.0], "PEGX", "LCU")[::-1]
    columns = " ".join(
        f"{price}_{feed}_tick_id"
        for price in ("open", "max", "min")
        for feed in ("asset", "rate")
    )
    assert report("candle_provenance", assets, rates * 2, columns) == [
        (1, 6, 2, 5, 3, 4)
    ]


def test_asset_without_home_currency_rate_is_counted_as_unvalued(report):
    assets = [
        Tick(base, quote, at("10:00"), 1.0, 10.0)
        for base, quote in (("A", "PEGX"), ("A", "ODD"), ("B", "ODD"))
    ]
    rates = make_series({"09:00": 3.0}, "PEGX", "LCU")
    assert (
        report(
            "home_market_cap", assets, rates, "total_market_cap assets unvalued_assets"
        )
        == [(30, 1, 1)] * 6
    )


def test_steadily_rising_price_produces_equal_length_bars_across_blocks(report):
    # 1.003 ** 4 and 1.0001 ** 100 are the first powers above 1.01. Bars in the SLOW series span entire blocks.
    assets = make_regular_series(MINUTE, [1.003**step for step in range(250)], "FAST")
    assets += make_regular_series(
        90 * SECOND, [1.0001**step for step in range(350)], "SLOW"
    )
    assert report("threshold_moves", assets, columns="base bar_no close_ts ticks") == [
        *(("FAST", bar, at("00:00") + 4 * bar * MINUTE, 4) for bar in range(1, 63)),
        *(("SLOW", bar, at("00:00") + 150 * bar * MINUTE, 100) for bar in range(1, 4)),
    ]


def test_backtest_trades_breakout_at_next_close(report):
    closes = [
        *[10.0] * 8,
        11.0,
        10.0,
        11.0,
        12.0,
        20.0,
        10.0,
        9.0,
        25.0,
        5.0,
        10.0,
        30.0,
        31.0,
        1.0,
    ]
    assets = make_regular_series(10 * MINUTE, closes)
    rates = make_regular_series(10 * MINUTE, [1.0] * len(closes), "PEGX", "LCU")
    assert report(
        "backtest_breakouts",
        assets,
        rates,
        "entry_ts entry_price exit_price net_ratio equity_ratio",
    ) == [
        (at("02:00"), 20, 25, pytest.approx(1.2475), pytest.approx(1.2475)),
        (at("02:40"), 5, 10, pytest.approx(1.996), pytest.approx(2.49001)),
        (at("03:10"), 31, None, None, None),
    ]


def test_symbol_names_are_normalized_to_most_frequent_spelling(report):
    names = [
        ("orbx", "PEGX"),
        ("orbx", "PEGX"),
        ("ORBX ", " pegx"),
        ("ab", None),
        ("Ab", " "),
        ("é", ""),
        ("É", "  "),
    ]
    assets = [Tick(base, quote, at("10:00"), None) for base, quote in names]
    assert report(
        "repair_symbol_names",
        assets,
        [Tick("Orbx", "LCU", at("10:00"), 1.0)],
        "feed tick_id base quote symbol",
    ) == [
        ("asset", 3, "orbx", "PEGX", "orbxPEGX"),
        ("asset", 4, "Ab", None, None),
        ("rate", 1, "orbx", "LCU", "orbxLCU"),
    ]
