"""GARCH(1,1) with variance targeting (Bollerslev, 1986), one model per series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import ASSET
from tickloom.operators.candles import compute_log_returns
from tickloom.operators.grouped import map_sorted_groups
from tickloom.operators.ticks import SERIES_KEY, positively_priced
from tickloom.sources.tables import read_ticks

# The grid search stores alpha and beta as integer thousandths so that the alpha + beta < 1 check is exact. The
# first step size covers the whole feasible region; the remaining ones refine around the best point.
_GRID_SCALE = 1000
_GRID_STEPS = (50, 10, 2)
_SCHEMA = "base string, quote string, return_count bigint, mean_square double, alpha double, beta double, loss double"


def fit_garch_models(returns: DataFrame, min_returns: int = 10) -> DataFrame:
    """Fit each series with at least ``min_returns`` returns, not all zero. A series has at most one return per window."""

    def fit_batch(pdf: pd.DataFrame, is_group_start: np.ndarray) -> pd.DataFrame:
        series_keys = pdf.loc[is_group_start, list(SERIES_KEY)].itertuples(index=False)
        squared_returns_by_series = np.split(
            pdf["log_return"].to_numpy() ** 2, np.flatnonzero(is_group_start)[1:]
        )
        return pd.DataFrame(
            (
                *key,
                len(squared_returns),
                squared_returns.mean(),
                *_fit_parameters(squared_returns),
            )
            for key, squared_returns in zip(
                series_keys, squared_returns_by_series, strict=True
            )
            if len(squared_returns) >= min_returns and squared_returns.mean() > 0
        )

    epoch_returns = returns.withColumn("window_start", F.unix_micros("window_start"))
    return map_sorted_groups(
        epoch_returns, SERIES_KEY, ["window_start"], fit_batch, _SCHEMA
    )


def _fit_parameters(squared_returns: np.ndarray) -> tuple[float, float, float]:
    best_params = np.zeros(2, dtype=int)
    radius = _GRID_SCALE
    for step in _GRID_STEPS:
        candidates = best_params[:, None] + np.mgrid[
            -radius : radius + 1 : step, -radius : radius + 1 : step
        ].reshape(2, -1)
        candidates = candidates[
            :, (candidates >= 0).all(axis=0) & (candidates.sum(axis=0) < _GRID_SCALE)
        ]
        losses = _compute_losses(squared_returns, *(candidates / _GRID_SCALE))
        best_params = candidates[:, losses.argmin()]
        radius = step
    return *(best_params / _GRID_SCALE), losses.min()


def _compute_losses(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute twice the negative Gaussian log-likelihood, up to a constant, vectorised over parameter pairs."""
    # The conditional variance is the long-run variance plus alpha times a decayed sum of past deviations that depends only on beta.
    long_run_variance = squared_returns.mean()
    unique_betas, beta_indices = np.unique(betas, return_inverse=True)
    decayed_sums = np.zeros((len(squared_returns), len(unique_betas)))
    decayed_sums[1:] = (squared_returns[:-1] - long_run_variance)[:, None]
    lag = 1
    while lag < len(squared_returns):
        decayed_sums[lag:] += decayed_sums[:-lag] * unique_betas**lag
        lag *= 2
    variances = long_run_variance + alphas * decayed_sums[:, beta_indices]
    return (np.log(variances) + squared_returns[:, None] / variances).sum(axis=0)


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model to each series.

    Returns one row per series with at least ten returns: ``alpha`` is the sensitivity to shocks, ``beta`` the persistence.
    """
    return fit_garch_models(
        compute_log_returns(positively_priced(read_ticks(spark, data_dir, ASSET)))
    )
