"""Test that approximate jobs match the exact results within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import at, collect_sorted
from tests.comparing import select, to_pandas
from tickloom.plans.conversion.reports import QUANTILES, approx_price_quantiles
from tickloom.plans.quality.volumes import (
    approx_distinct_ticks,
    approx_heavy_keys,
    estimate_distinct_counts,
    find_heavy_hitters,
)
from tickloom.plans.series.bars import thin_price_charts


@pytest.fixture(scope="module")
def crowd(spark):
    """Build skewed data whose cardinality exceeds sketch capacity: base "hot" has a third of the rows, "heavy" 2%, "light" less."""
    row_id = F.col("id")
    base = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 150 < 5, "heavy")
        .when(row_id % 240 >= 235, "light")
        .otherwise(row_id.cast("string"))
    )
    timestamp_cols = {
        "ts": F.timestamp_millis(row_id),
        "received_at": F.lit(at("00:00")),
    }
    return spark.range(300_000).withColumns(
        {"base": base, "quote": F.lit("PEGX"), **timestamp_cols}
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = select(
        data_dir,
        "SELECT base, quote, day, list(converted_price) AS prices FROM priced_pairs GROUP BY ALL",
    )
    merged = groups.merge(
        to_pandas(approx_price_quantiles(spark, data_dir)), how="outer", validate="1:1"
    )
    assert len(merged) == len(groups)
    for row in merged.itertuples():
        assert row.pairs == len(row.prices)
        assert row.prices.min() <= row.p05 <= row.p50 <= row.p95 <= row.prices.max()
        for name, quantile in QUANTILES.items():
            assert (row.prices < getattr(row, name)).sum() <= (
                quantile + 0.01
            ) * row.pairs + 1
            assert (row.prices <= getattr(row, name)).sum() >= (
                quantile - 0.01
            ) * row.pairs - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT quote, coalesce(received_at::DATE::VARCHAR, 'all') AS period, count(*) AS deliveries,
                  count(DISTINCT base) AS assets, count(DISTINCT (base, ts)) AS ticks
           FROM identified WHERE feed = 'asset' GROUP BY quote, ROLLUP (received_at::DATE) ORDER BY ALL""",
    )
    estimated = to_pandas(approx_distinct_ticks(spark, data_dir))
    assert estimated.iloc[:, :3].equals(exact.iloc[:, :3])
    for name in ("assets", "ticks"):
        assert (
            (estimated[name] - exact[name]).abs() <= np.maximum(0.05 * exact[name], 2)
        ).all()


def test_distinct_counts_stay_accurate_beyond_sketch_capacity(crowd):
    exact = crowd.agg(F.count_distinct("base"), F.count("*")).first()
    assert (
        collect_sorted(estimate_distinct_counts(crowd), "assets", "ticks")
        == [pytest.approx(tuple(exact), rel=0.05)] * 2
    )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT day, key_column, key_value, count(*) AS copies, any_value(day_size) AS day_size FROM (
               SELECT received_at::DATE AS day, base, quote, count(*) OVER (PARTITION BY received_at::DATE) AS day_size
               FROM deliveries WHERE feed = 'asset'
           ) UNPIVOT (key_value FOR key_column IN (base, quote)) GROUP BY ALL""",
    )
    merged = exact.merge(
        to_pandas(approx_heavy_keys(spark, data_dir)), how="outer", validate="1:1"
    )
    is_reported = merged["deliveries"].notna()
    frequency = merged["copies"] / merged["day_size"]
    assert is_reported[frequency >= 0.02].all()
    assert (frequency[is_reported] >= 0.015).all()
    assert (merged["day_rows"] == merged["day_size"])[is_reported].all()
    assert (
        (merged["deliveries"] - merged["copies"]).abs() <= 0.005 * merged["day_size"]
    )[is_reported].all()


def test_heavy_hitters_stay_accurate_beyond_sketch_capacity(crowd):
    actual = dict(collect_sorted(find_heavy_hitters(crowd), "key_value", "deliveries"))
    assert actual == pytest.approx(
        {"PEGX": 300_000, "hot": 100_000, "heavy": 6000}, abs=0.005 * 300_000
    )


def test_downsampling_stays_within_half_a_percent_with_bounded_tick_count(
    spark, data_dir
):
    all_ticks = select(
        data_dir,
        "SELECT tick_id, base, quote, ts, price FROM positive_ticks WHERE feed = 'asset'",
    )
    merged = all_ticks.merge(
        to_pandas(thin_price_charts(spark, data_dir)), how="outer", indicator="source"
    )
    assert len(merged) == len(all_ticks)
    for _, series in merged.sort_values("ts").groupby(["base", "quote"]):
        is_retained = series["source"] == "both"
        prices = series["price"]
        forward_filled = prices.where(is_retained).ffill()
        price_buckets = np.floor(np.log(prices) / math.log(1.005))
        assert is_retained.iloc[0] and is_retained.iloc[-1]
        assert (
            np.maximum(forward_filled, prices)
            <= 1.005 * np.minimum(forward_filled, prices)
        ).all()
        assert is_retained.sum() <= np.count_nonzero(np.diff(price_buckets)) + 2
