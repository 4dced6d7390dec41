"""Event-based sampling of a series, driven by price moves rather than time intervals."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import window_index
from tickloom.market import ASSET
from tickloom.operators.grouped import map_sorted_groups
from tickloom.operators.ordered import TIME_BLOCK, with_bounded_window_columns
from tickloom.operators.ticks import (
    SERIES_KEY,
    TICK_KEY,
    deduplicate_ticks,
    positively_priced,
)
from tickloom.sources.tables import read_ticks

Band = tuple[float, float]

_BLOCK_KEY = (*SERIES_KEY, "block")
_TICK_SCHEMA = "base string, quote string, block bigint, time bigint, price double"
_ENTRY_SCHEMA = f"{_TICK_SCHEMA}, block_ticks bigint, exit_time bigint, exit_price double, bars bigint, ticks bigint"
_ANCHOR_SCHEMA = f"{_TICK_SCHEMA}, bars bigint, ticks bigint"
_BAR_SCHEMA = (
    "base string, quote string, bar_no bigint, open_ts bigint, open_price double,"
    " close_ts bigint, close_price double, ticks bigint"
)


def downsample_ticks(ticks: DataFrame, step: float = 1.005) -> DataFrame:
    """Keep each series' first and last ticks and every tick that moves to another log-scale price bucket.

    A dropped tick is in the same bucket as the last retained tick, so they differ by a ratio below ``step``.
    """
    bucket = F.floor(F.log("price") / math.log(step))
    flagged = with_bounded_window_columns(
        deduplicate_ticks(positively_priced(ticks)),
        SERIES_KEY,
        "ts",
        window_index("ts", TIME_BLOCK),
        lambda window: {
            "kept": ~bucket.eqNullSafe(F.lag(bucket).over(window))
            | F.lead("ts").over(window).isNull()
        },
    )
    return flagged.where("kept").select("tick_id", *TICK_KEY, "price")


def build_threshold_bars(ticks: DataFrame, band: Band = (0.99, 1.01)) -> DataFrame:
    """Build bars that close at the first breakout: a tick whose price ratio to the anchor is outside ``band``.

    Each closing tick anchors the next bar, but no single task has to scan all ticks of a series:

    1. For any incoming anchor, a time block's first breakout is a new high or low of the block, and
       occurs before the block's range exceeds the band. For each of these candidate entries, compute
       the block's final anchor.
    2. Scan the blocks in order, one step per block, to select the entry that the actual anchor triggers.
    3. Split the blocks into bars in parallel.
    """
    clean_ticks = deduplicate_ticks(positively_priced(ticks)).select(
        *SERIES_KEY,
        window_index("ts", TIME_BLOCK).alias("block"),
        F.unix_micros("ts").alias("time"),
        "price",
    )
    entries = map_sorted_groups(
        clean_ticks,
        _BLOCK_KEY,
        ["time"],
        partial(_compute_block_entries, band=band),
        _ENTRY_SCHEMA,
    )
    sorted_entries = entries.repartition(*SERIES_KEY).sortWithinPartitions(
        *SERIES_KEY, "time"
    )
    anchors = sorted_entries.mapInPandas(
        partial(_resolve_starting_anchors, band=band), _ANCHOR_SCHEMA
    )
    with_anchors = clean_ticks.withColumns(
        {"bars": F.lit(0), "ticks": F.lit(0)}
    ).unionByName(anchors)
    bars = map_sorted_groups(
        with_anchors,
        _BLOCK_KEY,
        ["time"],
        partial(_split_into_bars, band=band),
        _BAR_SCHEMA,
    )
    return bars.withColumns(
        {name: F.timestamp_micros(name) for name in ("open_ts", "close_ts")}
    )


def _compute_block_entries(
    ticks: pd.DataFrame, starts: np.ndarray, band: Band
) -> pd.DataFrame:
    prices = ticks["price"].to_numpy()
    row_idx = np.arange(len(ticks))
    block = np.cumsum(starts) - 1
    block_sizes = np.bincount(block)
    block_end = np.cumsum(block_sizes)[block]

    # Use pointer jumping to follow each tick's chain of breakouts to its end.
    exit_idx = _find_breakouts_in_block(prices, starts, band)
    bar_counts = (exit_idx > row_idx).astype(np.int64)
    while (exit_idx[exit_idx] != exit_idx).any():
        exit_idx, bar_counts = exit_idx[exit_idx], bar_counts + bar_counts[exit_idx]

    block_prices = ticks["price"].groupby(block)
    high = block_prices.cummax().shift()
    low = block_prices.cummin().shift()
    is_entry = starts | ((prices > high) | (prices < low)) & (
        high / low <= band[1] / band[0] * (1 + 1e-9)
    )
    return ticks.assign(
        block_ticks=block_sizes[block],
        exit_time=ticks["time"].to_numpy()[exit_idx],
        exit_price=prices[exit_idx],
        bars=bar_counts,
        ticks=block_end - 1 - exit_idx,
    )[is_entry]


def _find_breakouts_in_block(
    prices: np.ndarray, starts: np.ndarray, band: Band
) -> np.ndarray:
    """Return the index of each tick's next breakout, or its own index if there is none in its block."""
    breakout_idx = find_next_breakouts(prices, band)
    block = np.cumsum(np.append(starts, True))
    return np.where(
        block[breakout_idx] == block[:-1], breakout_idx, np.arange(len(prices))
    )


def find_next_breakouts(prices: np.ndarray, band: Band) -> np.ndarray:
    """For each price, return the index of the next price outside its band, or ``len(prices)`` if there is none.

    The search is vectorized over all positions, ascending and then descending a min/max segment tree.
    """
    levels = len(prices).bit_length()
    highs = [np.append(prices, np.full(2**levels - len(prices), np.inf))]
    lows = [highs[0]]
    for _ in range(levels - 1):
        highs.append(np.maximum(highs[-1][::2], highs[-1][1::2]))
        lows.append(np.minimum(lows[-1][::2], lows[-1][1::2]))

    position = np.arange(1, len(prices) + 1)

    def is_segment_in_band(level: int) -> np.ndarray:
        segment = position >> level
        return (lows[level][segment] / prices >= band[0]) & (
            highs[level][segment] / prices <= band[1]
        )

    breakout_level = np.full(len(prices), -1)
    for level in range(levels):
        starts_segment = (breakout_level < 0) & (position >> level & 1 == 1)
        in_band = is_segment_in_band(level)
        breakout_level[starts_segment & ~in_band] = level
        position[starts_segment & in_band] += 2**level
    for level in reversed(range(levels)):
        position[(breakout_level > level) & is_segment_in_band(level)] += 2**level
    return position


def _resolve_starting_anchors(
    batches: Iterator[pd.DataFrame], band: Band
) -> Iterator[pd.DataFrame]:
    series = block = anchor_time = anchor_price = None
    bar_count, tick_count, is_resolved = 0, 0, False
    for batch in batches:
        anchors, prices = [], batch["price"].to_numpy()
        exit_cols = [
            batch[name].to_numpy()
            for name in ("exit_time", "exit_price", "bars", "ticks")
        ]
        starts = np.flatnonzero(~batch.duplicated(list(_BLOCK_KEY)))
        for head, start, end in zip(
            batch.iloc[starts].itertuples(),
            starts,
            [*starts[1:], len(batch)],
            strict=True,
        ):
            if (head.base, head.quote) != series:
                # Every price is outside the band of an infinite anchor, so the series' first tick becomes the anchor.
                series = (head.base, head.quote)
                block = head.block
                anchor_price = math.inf
                bar_count = -1
                is_resolved = False
            elif head.block != block:
                anchors.append(
                    (
                        *series,
                        head.block,
                        anchor_time,
                        anchor_price,
                        bar_count,
                        tick_count,
                    )
                )
                block = head.block
                tick_count = tick_count + head.block_ticks
                is_resolved = False
            ratios = prices[start:end] / anchor_price
            if (
                not is_resolved
                and (is_breakout := (ratios < band[0]) | (ratios > band[1])).any()
            ):
                anchor_time, anchor_price, later_bars, tick_count = (
                    column[start + is_breakout.argmax()] for column in exit_cols
                )
                bar_count = bar_count + 1 + later_bars
                is_resolved = True
        yield pd.DataFrame(anchors)


def _split_into_bars(
    ticks: pd.DataFrame, starts: np.ndarray, band: Band
) -> pd.DataFrame:
    breakout_idx = _find_breakouts_in_block(ticks["price"].to_numpy(), starts, band)
    # Anchors are the chain of breakouts from each block's first row. Each pass doubles the number marked.
    is_anchor, jump_idx = starts.copy(), breakout_idx
    while not is_anchor[reached := jump_idx[is_anchor]].all():
        is_anchor[reached], jump_idx = True, jump_idx[jump_idx]
    open_idx = np.flatnonzero(is_anchor & (breakout_idx > np.arange(len(ticks))))
    close_idx = breakout_idx[open_idx]
    open_ticks, close_ticks = (
        ticks.iloc[idx].reset_index(drop=True) for idx in (open_idx, close_idx)
    )
    # Only a block's prepended anchor row carries counts from earlier blocks; they are zero on real ticks.
    return open_ticks[list(SERIES_KEY)].assign(
        bar_no=(open_ticks["bars"] + 1).groupby(np.cumsum(starts)[open_idx]).cumsum(),
        open_ts=open_ticks["time"],
        open_price=open_ticks["price"],
        close_ts=close_ticks["time"],
        close_price=close_ticks["price"],
        ticks=open_ticks["ticks"] + close_idx - open_idx,
    )


def threshold_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into bars that close once the price has moved by more than one percent.

    One row per completed bar, numbered within its series. Each bar opens at the previous bar's closing tick.
    """
    return build_threshold_bars(read_ticks(spark, data_dir, ASSET))


def thin_price_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks for charting, dropping only ticks within half a percent of the last one retained.

    Returns the retained ticks unchanged, always including the first and last of each series.
    """
    return downsample_ticks(read_ticks(spark, data_dir, ASSET))
