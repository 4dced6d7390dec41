"""Test the skew-resistant operators against the naive implementations they replace."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import Tick, at, collect_sorted, make_df, make_ticks_df
from tickloom.functions.columns import floor_div
from tickloom.functions.times import SECOND
from tickloom.operators.candles import CANDLE_KEY, converted_candles
from tickloom.operators.grouped import map_sorted_groups
from tickloom.operators.joins import SaltingConfig, JoinSide, as_of_join, interval_join
from tickloom.operators.median import exact_median
from tickloom.operators.ordered import (
    with_running_aggregates,
    with_bounded_window_columns,
    with_quantile_blocks,
)
from tickloom.operators.pairs import (
    PAIR_ORDER,
    to_local_price_series,
    pair_ticks,
    prefilter_rates,
)
from tickloom.operators.ticks import deduplicate_ticks, priced
from tickloom.plans.inputs import read_archive_pairs
from tickloom.plans.series.bars import find_next_breakouts
from tickloom.session import scoped_settings

TOLERANCE = timedelta(seconds=30)


def make_timestamped_rows(spark, side, num_rows, unique=False):
    """Build a skewed join input with timestamps on both sides of the epoch and a few null keys or timestamps."""
    rng = random.Random(side)
    epoch = at("00:00").replace(year=1970, month=1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["cold", side, None]),
            epoch + rng.randrange(-60, 60) * 10 * SECOND,
        )
        for _ in range(num_rows)
    ]
    keys, timestamps = zip(
        *(dict.fromkeys(rows) if unique else rows), ("hot", None), strict=True
    )
    columns = {
        f"{side}_id": list(range(len(keys))),
        f"{side}_key": keys,
        f"{side}_ts": timestamps,
    }
    return JoinSide(make_df(spark, **columns), f"{side}_key", f"{side}_ts")


@pytest.fixture(scope="module")
def groups(spark):
    """Return a DataFrame with skewed group sizes, gaps in the ordering column and some null values."""
    rng = random.Random(1)
    sizes = {"hot": 400, "mid": 30, "pair": 2, "single": 1}
    rows = [
        (key, position)
        for key, size in sizes.items()
        for position in rng.sample(range(-500, 500), size)
    ]
    values = [None if rng.random() < 0.1 else rng.randrange(1000) for _ in rows]
    return make_df(
        spark,
        key=[key for key, _ in rows],
        place=[position for _, position in rows],
        value=values,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "salting", [None, SaltingConfig(["hot"], 3, ["left_id"])], ids=["plain", "salted"]
)
def test_interval_join_matches_unbucketed_join(spark, how, salting):
    left = make_timestamped_rows(spark, "left", 150)
    right = make_timestamped_rows(spark, "right", 40)
    time_diff = F.unix_seconds("right_ts") - F.unix_seconds("left_ts")
    expected_df = left.rows.join(
        right.rows,
        (F.col("left_key") == F.col("right_key"))
        & (time_diff > -30)
        & (time_diff <= 30),
        how,
    )
    assert collect_sorted(
        interval_join(left, right, TOLERANCE, how, salting)
    ) == collect_sorted(expected_df)


def test_pair_ticks_tolerance_excludes_lower_bound_and_includes_upper_bound(spark):
    times = ["00:00:30", "00:00:30.000001", "00:01:30", "00:01:30.000001"]
    rates_df = make_ticks_df(
        spark, [Tick("PEGX", "LCU", at(time_str), 2.0) for time_str in times]
    )
    pairs_df = pair_ticks(
        make_ticks_df(spark, [Tick("ORBX", "PEGX", at("00:01"), 3.0)]), rates_df
    )
    assert collect_sorted(pairs_df, "rate_ts", "converted_price") == [
        (at(times[1]), 6.0),
        (at(times[2]), 6.0),
    ]


def test_as_of_join_matches_brute_force_search(spark):
    left = make_timestamped_rows(spark, "left", 150)
    right = make_timestamped_rows(spark, "right", 25, unique=True)
    right_rows = collect_sorted(right.rows, "right_ts", "right_id", "right_key")

    def find_latest_match(key, ts):
        candidates = (
            row[:2]
            for row in right_rows
            if key and ts and row[0] and row[2] == key and row[0] <= ts
        )
        return max(candidates, default=None)

    expected = [
        (left_id, *(find_latest_match(key, ts) or (None, None)))
        for left_id, key, ts in collect_sorted(left.rows)
    ]
    assert (
        collect_sorted(as_of_join(left, right), "left_id", "right_ts", "right_id")
        == expected
    )


def test_prefilter_rates_keeps_only_asset_quote_currencies(spark):
    assets_df = make_ticks_df(
        spark,
        [Tick("ORBX", quote, at("00:00"), 1.0) for quote in ("PEGX", "USX", None)],
    )
    rates_df = make_ticks_df(
        spark, [Tick(base, "LCU", at("00:00"), 1.0) for base in ("ORBX", "PEGX", "USX")]
    )
    assert collect_sorted(prefilter_rates(assets_df, rates_df), "base") == [
        ("PEGX",),
        ("USX",),
    ]
    assert prefilter_rates(assets_df, rates_df).columns == rates_df.columns


def test_deduplicate_ticks_keeps_all_values_of_latest_valid_record(spark):
    tick = Tick("ORBX", "PEGX", at("00:00"), 1.0, 5.0)
    duplicates = [
        tick,
        tick._replace(price=2.0, market_cap=None),
        tick._replace(price=float("nan")),
    ]
    deduplicated_df = deduplicate_ticks(
        priced(make_ticks_df(spark, [*duplicates, tick._replace(quote="USX")]))
    )
    assert collect_sorted(deduplicated_df, "tick_id", "price", "market_cap") == [
        (2, 2.0, None),
        (4, 1.0, 5.0),
    ]
    assert collect_sorted(deduplicate_ticks(deduplicated_df)) == collect_sorted(
        deduplicated_df
    )


def test_candle_aggregation_matches_rank_and_join_implementation(spark, odd_dir):
    pairs_df = read_archive_pairs(spark, odd_dir)
    group_keys = ["base", "quote", "window"]
    price = F.col("converted_price")
    windowed_df = to_local_price_series(pairs_df).withColumn(
        "window", F.window("rate_ts", "10 minutes")
    )

    def select_first_price(sort_fn, alias):
        rank = F.row_number().over(
            Window.partitionBy(group_keys).orderBy(*map(sort_fn, PAIR_ORDER))
        )
        return (
            windowed_df.withColumn("rank", rank)
            .where("rank = 1")
            .select(*group_keys, price.alias(alias))
        )

    min_max_df = windowed_df.groupBy(group_keys).agg(
        F.max(price).alias("max_price"), F.min(price).alias("min_price")
    )
    candles_df = (
        select_first_price(F.asc, "open_price")
        .join(select_first_price(F.desc, "close_price"), group_keys)
        .join(min_max_df, group_keys)
    )
    columns = (*CANDLE_KEY, "open_price", "close_price", "max_price", "min_price")
    expected = collect_sorted(
        candles_df.withColumn("window_start", F.col("window.start")), *columns
    )
    assert collect_sorted(converted_candles(pairs_df), *columns) == expected


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("width", [1, 7, 100])
def test_running_aggregates_match_full_group_window(groups, width, inclusive):
    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected_df = groups.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert collect_sorted(
        with_running_aggregates(
            groups, ["key"], ["place"], floor_div("place", width), aggregates, inclusive
        )
    ) == collect_sorted(expected_df)


def test_quantile_blocks_are_balanced_and_ordered_for_skewed_values(spark):
    numbers = [number**5 for number in range(-2000, 4400)]
    blocks = [
        block
        for _, block in collect_sorted(
            with_quantile_blocks(make_df(spark, number=numbers), "number")
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) <= len(numbers) / 16


@pytest.mark.parametrize(("width", "reach"), [(1, 1), (9, 3), (60, 3)])
def test_bounded_window_columns_match_full_group_window(groups, width, reach):
    def build_columns(window):
        return {
            "behind": F.lag("value", reach).over(window),
            "ahead": F.lead("value", reach).over(window),
        }

    expected_df = groups.withColumns(
        build_columns(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_sorted(
        with_bounded_window_columns(
            groups, ["key"], "place", floor_div("place", width), build_columns, reach
        )
    ) == collect_sorted(expected_df)


def test_exact_median_is_exact_even_with_a_coarse_sketch(spark):
    rng = random.Random(2)
    values = {
        "even": [rng.random() for _ in range(3000)],
        "odd": [rng.expovariate(1) for _ in range(2001)],
        "ties": [1.0] * 500 + [2.0] * 500,
        "single": [4.0],
    }
    df = make_df(
        spark,
        key=[key for key in values for _ in values[key]],
        value=sum(values.values(), []),
    )
    expected = sorted((key, statistics.median(group)) for key, group in values.items())
    assert collect_sorted(exact_median(df, ["key"], "value", accuracy=20)) == expected


def test_map_sorted_groups_keeps_groups_intact_across_arrow_batches(spark, groups):
    def summarize_groups(pdf, is_group_start):
        grouped = pdf.groupby(np.cumsum(is_group_start))
        is_sorted = grouped["place"].is_monotonic_increasing
        return pd.DataFrame(
            {
                "key": grouped["key"].first(),
                "size": grouped.size(),
                "is_sorted": is_sorted,
            }
        )

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        summary_df = map_sorted_groups(
            groups,
            ["key"],
            ["place"],
            summarize_groups,
            "key string, size long, is_sorted boolean",
        )
        assert collect_sorted(summary_df) == [
            ("hot", 400, True),
            ("mid", 30, True),
            ("pair", 2, True),
            ("single", 1, True),
        ]


@given(
    st.lists(
        st.sampled_from([98.0, 99.0, 99.5, 100.0, 100.5, 101.0, 102.0]),
        min_size=1,
        max_size=70,
    )
)
def test_find_next_breakouts_matches_brute_force_search(prices):
    def linear_search(start):
        later_indices = range(start + 1, len(prices))
        return next(
            (i for i in later_indices if not 0.99 <= prices[i] / prices[start] <= 1.01),
            len(prices),
        )

    assert find_next_breakouts(np.array(prices), (0.99, 1.01)).tolist() == [
        linear_search(start) for start in range(len(prices))
    ]
