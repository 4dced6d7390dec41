"""Test model outputs against brute-force results on the same data, or by their accuracy on held-out rows."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import Tick, at, collect_sorted, make_df, make_ticks_df
from tests.comparing import select, to_pandas
from tickloom.functions.times import HOUR
from tickloom.market import ASSET, RATE
from tickloom.operators.vectors import (
    MAX_MATRIX_CELLS,
    SparseVectors,
    build_return_vectors,
)
from tickloom.plans.models import anomalies, forecasts, garch, neighbours, sectors
from tickloom.sources.tables import union_feeds, read_ticks
from tickloom.workspace import materialize

SERIES_KEYS = ["base", "quote"]
LOG_RETURNS_SQL = """SELECT now.*, before.close_price AS close_before, ln(now.close_price / before.close_price) AS move
           FROM window_closes now JOIN window_closes before
             ON (now.base, now.quote) = (before.base, before.quote)
            AND now.window_start = before.window_start + INTERVAL 10 MINUTES
           ORDER BY now.base, now.quote, now.window_start"""


def load_unit_vectors(data_dir):
    returns = (
        select(data_dir, LOG_RETURNS_SQL)
        .pivot(index=SERIES_KEYS, columns="window_start", values="move")
        .clip(-0.05, 0.05)
    )
    returns = returns[
        (returns.count(axis=1) >= 10) & (returns.abs().max(axis=1) > 0)
    ].fillna(0)
    return returns.div(np.linalg.norm(returns, axis=1), axis=0)


def assert_neighbour_recall(actual, vectors):
    similarities = vectors @ vectors.T
    assert (actual.groupby(SERIES_KEYS).size().reindex(vectors.index) == 5).all()
    assert not actual.duplicated([*SERIES_KEYS, "other_base", "other_quote"]).any()
    hits = 0
    for base, quote, other_base, other_quote, similarity in actual.itertuples(
        index=False
    ):
        exact_similarities = similarities[base, quote].drop((base, quote))
        assert similarity == pytest.approx(
            exact_similarities[other_base, other_quote], abs=1e-12
        )
        hits += similarity >= exact_similarities.nlargest(5).min() - 1e-12
    assert hits >= 0.8 * len(actual)


def assert_equals_svd(actual, vectors):
    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    loadings = (
        actual.pivot(index=SERIES_KEYS, columns="factor_no", values="loading")
        .loc[vectors.index]
        .to_numpy()
    )
    expected = left_vectors[:, :3] * singular_values[:3]
    assert loadings == pytest.approx(
        expected * np.sign((loadings * expected).sum(axis=0)), abs=1e-6
    )
    assert actual.groupby("factor_no")[
        "explained_share"
    ].first().tolist() == pytest.approx((expected**2).mean(axis=0))


def test_approx_similar_assets_meets_recall_threshold(spark, data_dir):
    assert_neighbour_recall(
        to_pandas(neighbours.approx_similar_assets(spark, data_dir)),
        load_unit_vectors(data_dir),
    )


def make_sector_vectors(spark, num_series, num_windows):
    """Generate synthetic return vectors in sectors of 20 series, with a 1:1 signal-to-noise ratio."""
    rng = np.random.default_rng(num_series)
    returns = np.repeat(
        rng.normal(size=(num_series // 20, num_windows)), 20, axis=0
    ) + rng.normal(size=(num_series, num_windows))
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    key_columns = {
        "base": list(map(str, range(num_series))),
        "quote": ["PEGX"] * num_series,
    }
    df = make_df(
        spark,
        **key_columns,
        windows=[np.arange(num_windows)] * num_series,
        weights=list(returns),
    )
    return (
        SparseVectors(materialize(df, "vectors"), num_series, np.arange(num_windows)),
        returns,
    )


def evaluate_search(spark, num_series, num_windows):
    """Run a nearest-neighbour search on synthetic series and return its recall and the number of pairs compared."""
    vectors, returns = make_sector_vectors(spark, num_series, num_windows)
    neighbours_df, num_comparisons = neighbours.find_nearest_series(vectors)
    sample = to_pandas(neighbours_df.where("int(base) % 4 = 0"))
    fifth_best = np.partition(returns[::4] @ returns.T, -6, axis=1)[:, -6]
    assert len(sample) == 5 * len(fifth_best)
    return (
        np.mean(
            sample["similarity"] >= fifth_best[sample["base"].astype(int) // 4] - 1e-12
        ),
        num_comparisons,
    )


def test_neighbour_search_scales_subquadratically(spark):
    (small_recall, small_pairs), (large_recall, large_pairs) = evaluate_search(
        spark, 1000, 32
    ), evaluate_search(spark, 9000, 32)
    assert min(small_recall, large_recall) >= 0.8
    assert math.log(large_pairs / small_pairs, 9) < 1.7 and large_pairs < 9000**2 / 5


def test_neighbour_search_maintains_recall_for_series_longer_than_sketch(spark):
    assert evaluate_search(spark, 200, 3000)[0] >= 0.8


def test_oversized_matrix_raises_instead_of_truncating(spark):
    vectors, _ = make_sector_vectors(spark, 20, 10)
    with pytest.raises(ValueError, match="too large"):
        vectors.gather(vectors.rows, MAX_MATRIX_CELLS)


@pytest.mark.parametrize(
    "model",
    [
        lambda vectors: neighbours.find_nearest_series(vectors).rows,
        sectors.sectors,
        sectors.factor_loadings,
    ],
)
def test_model_output_is_empty_when_input_has_no_returns(spark, model):
    assert model(
        build_return_vectors(
            make_ticks_df(spark, [Tick("A", "PEGX", at("00:00"), 1.0)])
        )
    ).isEmpty()


def test_market_factors_match_dense_svd(spark, data_dir):
    assert_equals_svd(
        to_pandas(sectors.market_factors(spark, data_dir)), load_unit_vectors(data_dir)
    )


def test_factor_loadings_converge_with_subspace_smaller_than_window_count(
    spark, odd_dir
):
    loadings_df = sectors.factor_loadings(
        build_return_vectors(read_ticks(spark, odd_dir, ASSET)), width=4
    )
    assert_equals_svd(to_pandas(loadings_df), load_unit_vectors(odd_dir))


def test_clustering_is_no_worse_than_using_highest_coverage_series_as_centroids(
    spark, data_dir
):
    vectors = load_unit_vectors(data_dir)
    actual = (
        to_pandas(sectors.cluster_assets(spark, data_dir))
        .set_index(SERIES_KEYS)
        .sort_index()
    )
    assert (
        actual.index.equals(vectors.index) and actual["cluster_no"].between(0, 4).all()
    )

    def compute_squared_distances(labels):
        return (
            ((vectors - vectors.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    coverage = (
        select(data_dir, LOG_RETURNS_SQL).groupby(SERIES_KEYS).size().loc[vectors.index]
    )
    seeds = vectors.loc[coverage.sort_values(ascending=False, kind="stable").index[:5]]
    assert actual["distance"].to_numpy() == pytest.approx(
        compute_squared_distances(actual["cluster_no"].to_numpy()), abs=1e-9
    )
    assert (
        actual["distance"].sum()
        <= 1.01
        * compute_squared_distances((vectors @ seeds.T).to_numpy().argmax(axis=1)).sum()
    )


def test_garch_fit_is_no_worse_than_grid_search(spark, data_dir):
    def compute_loss(squared_returns, alpha, beta):
        total, variance = 0.0, squared_returns.mean()
        for squared_return in squared_returns:
            total += math.log(variance) + squared_return / variance
            variance = (
                (1 - alpha - beta) * squared_returns.mean()
                + alpha * squared_return
                + beta * variance
            )
        return total

    squares_by_series = {
        key: group["move"].to_numpy() ** 2
        for key, group in select(data_dir, LOG_RETURNS_SQL).groupby(SERIES_KEYS)
    }
    fits = collect_sorted(garch.fit_volatility_models(spark, data_dir))
    assert [fit[:2] for fit in fits] == [
        key
        for key, squares in squares_by_series.items()
        if len(squares) >= 10 and squares.any()
    ]
    grid = [
        (alpha / 20, beta / 20)
        for alpha, beta in itertools.product(range(20), repeat=2)
        if alpha + beta < 20
    ]
    for base, quote, count, mean_square, alpha, beta, fitted_loss in fits:
        squares = squares_by_series[base, quote]
        assert (count, mean_square, fitted_loss) == pytest.approx(
            (len(squares), squares.mean(), compute_loss(squares, alpha, beta))
        )
        assert min(alpha, beta) >= 0 and alpha + beta < 1
        assert (
            fitted_loss <= min(compute_loss(squares, *params) for params in grid) + 1e-9
        )


def test_range_forecasts_cover_every_holdout_candle(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT *, lag(actual_range) OVER (PARTITION BY base, quote ORDER BY window_start) AS previous_range FROM (
               SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start,
                      least(ln(max(price) / min(price)), 0.05) AS actual_range
               FROM positive_ticks WHERE feed = 'asset' GROUP BY ALL HAVING count(*) >= 2
           ) QUALIFY previous_range IS NOT NULL AND window_start >= '2024-02-29' ORDER BY ALL""",
    )
    actual = to_pandas(forecasts.forecast_price_range(spark, data_dir))
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    assert actual["forecast_range"].between(0, 0.05).all()


def test_direction_forecasts_cover_every_holdout_price_change(spark, data_dir):
    returns = select(data_dir, LOG_RETURNS_SQL).query(
        "close_price != close_before and window_start >= '2024-02-29'"
    )
    expected = returns.assign(went_up=returns["move"] > 0)[
        [*SERIES_KEYS, "window_start", "went_up"]
    ].reset_index(drop=True)
    actual = to_pandas(forecasts.predict_direction(spark, data_dir))
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    assert actual["up_probability"].between(0, 1).all()


@pytest.mark.parametrize(
    ("learn", "share"),
    [(forecasts.range_forecast, 0.95), (forecasts.direction_forecast, 1.0)],
)
def test_forecasts_beat_baseline_on_holdout_days(spark, large_dir, learn, share):
    forecast = learn(read_ticks(spark, large_dir, ASSET))
    assert forecast.model_error < share * forecast.baseline_error


@pytest.mark.parametrize(
    "learn", [forecasts.range_forecast, forecasts.direction_forecast]
)
def test_forecasts_have_no_lookahead_bias(spark, odd_dir, learn):
    ticks_df = read_ticks(spark, odd_dir, ASSET)
    cutoff_ts = at("00:10")
    perturbed_price = F.when(
        F.col("ts") >= cutoff_ts, F.col("price") * (1 + F.col("tick_id") % 7 / 100)
    ).otherwise(F.col("price"))
    before, after = (
        to_pandas(learn(df).rows.where(F.col("window_start") == cutoff_ts))
        .set_index(SERIES_KEYS)
        .iloc[:, -1]
        for df in (ticks_df, ticks_df.withColumn("price", perturbed_price))
    )
    assert (before - after).count() >= 5
    assert (before - after).abs().max() < 1e-9


@pytest.mark.parametrize(
    "learn", [forecasts.range_forecast, forecasts.direction_forecast]
)
def test_forecasts_handle_empty_training_set(spark, odd_dir, learn):
    assert (
        learn(
            read_ticks(spark, odd_dir, ASSET), train_until=at("00:00", -30)
        ).model_error
        > 0
    )


def test_injected_anomalies_score_highest_and_report_their_cause(spark):
    rng = random.Random(5)

    def make_normal_tick(base, offset_seconds):
        ts = at("00:00") + timedelta(seconds=offset_seconds)
        price = 10 * math.exp(rng.gauss(0, 0.002))
        return Tick(
            base,
            "PEGX",
            ts,
            price,
            1000 * price,
            ts + timedelta(seconds=rng.uniform(1, 5)),
        )

    normal_ticks = [
        make_normal_tick(base, second) for base in "AB" for second in range(0, 3000, 10)
    ]
    tick = make_normal_tick("A", 5)
    anomalous_ticks = {
        "price_gap": tick._replace(base="B", price=30.0, market_cap=30_000.0),
        "supply_gap": tick._replace(market_cap=1.0),
        "log_delay": tick._replace(received_at=at("00:00", 3)),
        "is_broken": tick._replace(price=math.nan),
    }
    feeds = {
        ASSET: make_ticks_df(spark, [*anomalous_ticks.values(), *normal_ticks]),
        RATE: make_ticks_df(spark, normal_ticks[:300]),
    }
    scored_df = anomalies.with_anomaly_scores(
        anomalies.compute_anomaly_signals(union_feeds(feeds.get))
    )
    assert collect_sorted(
        scored_df.orderBy(F.desc("score")).limit(4), "tick_id", "cause"
    ) == list(enumerate(anomalous_ticks, 1))


def test_outlier_in_single_tick_hour_is_compared_with_adjacent_hours(spark):
    sparse_ticks = [
        Tick("A", "PEGX", at("00:00") + hour * HOUR, 30.0 if hour == 3 else 10.0)
        for hour in range(7)
    ]
    feeds = {ASSET: make_ticks_df(spark, sparse_ticks), RATE: make_ticks_df(spark, [])}
    gaps = [
        gap
        for _, gap in collect_sorted(
            anomalies.compute_anomaly_signals(union_feeds(feeds.get)), "ts", "price_gap"
        )
    ]
    assert gaps == pytest.approx([0, 0, 0, math.log(3), 0, 0, 0])


def test_every_input_tick_gets_one_finite_anomaly_score(spark, data_dir):
    actual = to_pandas(anomalies.tick_anomaly_scores(spark, data_dir))
    assert actual[["feed", "tick_id"]].equals(
        select(data_dir, "SELECT feed, tick_id FROM deliveries ORDER BY ALL")
    )
    assert (np.isfinite(actual["score"]) & (actual["score"] >= 0)).all()
