"""Asset betas against the lead coin and pairwise return correlations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, window_index
from tickloom.market import ASSET, LEAD_COIN, MAIN_STABLE_COIN
from tickloom.operators.candles import get_latest_ticks, compute_log_returns
from tickloom.operators.ticks import (
    SERIES_KEY,
    filter_valid_market_caps,
    positively_priced,
)
from tickloom.sources.tables import read_ticks


def compute_lagged_betas(
    ticks: DataFrame,
    benchmark: tuple[str, str] = (LEAD_COIN, MAIN_STABLE_COIN),
    max_lag: int = 3,
    min_samples: int = 20,
) -> DataFrame:
    """Regress each series' one-minute returns on the ``benchmark`` returns lagged by 0 to ``max_lag`` minutes."""
    returns = compute_log_returns(positively_priced(ticks), MINUTE).withColumn(
        "minute", window_index("window_start", MINUTE)
    )
    benchmark_returns = (
        returns.filter(
            (F.col("base") == benchmark[0]) & (F.col("quote") == benchmark[1])
        )
        .withColumn("lag_minutes", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("minute", F.col("minute") + F.col("lag_minutes"))
        .select("minute", "lag_minutes", F.col("log_return").alias("lead"))
    )
    slope, correlation = _slope_and_correlation("log_return", "lead")
    return (
        returns.join(benchmark_returns, "minute")
        .groupBy(*SERIES_KEY, "lag_minutes")
        .agg(
            F.count("*").alias("matches"),
            slope.alias("beta"),
            correlation.alias("correlation"),
        )
        .filter(F.col("matches") >= min_samples)
    )


def compute_correlation_matrix(
    ticks: DataFrame,
    quote: str = MAIN_STABLE_COIN,
    top_n: int = 100,
    min_windows: int = 10,
) -> DataFrame:
    """Compute the upper triangle of the return correlation matrix for a quote's ``top_n`` assets by market cap.

    The selected assets are pushed down as a scan filter. Each window then has at most ``top_n`` returns,
    so the join is bounded by the matrix size and the time range, regardless of the number of ticks.
    """
    quote_ticks = filter_valid_market_caps(ticks).filter(F.col("quote") == quote)
    top_assets = (
        get_latest_ticks(quote_ticks, ["base"], "market_cap")
        .orderBy(F.desc("market_cap"), "base")
        .limit(top_n)
    )
    returns = compute_log_returns(
        quote_ticks.filter(
            F.col("base").isin([row.base for row in top_assets.collect()])
        )
    )
    returns_a, returns_b = (
        returns.select(
            "window_start",
            F.col("base").alias(f"base_{side}"),
            F.col("log_return").alias(side),
        )
        for side in "ab"
    )
    _, correlation = _slope_and_correlation("a", "b")
    return (
        returns_a.join(returns_b, "window_start")
        .filter(F.col("base_a") < F.col("base_b"))
        .groupBy("base_a", "base_b")
        .agg(F.count("*").alias("common_windows"), correlation.alias("correlation"))
        .filter(F.col("common_windows") >= min_windows)
    )


def _slope_and_correlation(y: str, x: str) -> tuple[Column, Column]:
    """Return the least-squares slope of y on x and their correlation, both null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = F.when(both_vary, F.covar_pop(x, y))
    return F.try_divide(covariance, F.var_pop(x)), F.try_divide(
        covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))
    )


def lead_asset_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta and correlation to the lead coin at lags of zero to three minutes.

    One row per series and lag with at least 20 paired one-minute returns.
    """
    return compute_lagged_betas(read_ticks(spark, data_dir, ASSET))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the 10-minute returns of the top 100 assets by market cap.

    One row per asset pair with at least ten common windows, using prices in the main stable coin.
    """
    return compute_correlation_matrix(read_ticks(spark, data_dir, ASSET))
