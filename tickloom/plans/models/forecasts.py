"""Next-window forecasts for each series, trained on data before a cutoff and evaluated after it.

Features use only earlier windows, to avoid look-ahead bias.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import clip
from tickloom.functions.times import MINUTE, floor_time, shift_timestamp
from tickloom.market import ASSET, CANDLE_WIDTH, LEAD_COIN, MAIN_STABLE_COIN
from tickloom.operators.candles import (
    CANDLE_KEY,
    series_window_spec,
    get_close_prices,
    compute_log_returns,
    with_previous_window,
)
from tickloom.operators.ticks import SERIES_KEY, deduplicate_ticks, positively_priced
from tickloom.sources.tables import read_ticks
from tickloom.workspace import materialize_with_metric

log = logging.getLogger(__name__)

TRAIN_UNTIL = datetime(2024, 2, 29, tzinfo=UTC)
MAX_RANGE = 0.05

# Added before taking the logarithm of a range, which may be zero.
_RANGE_FLOOR = 2e-4
# Lookback of each range feature, as a row offset in candles.
_RANGE_HORIZONS = (-1, -3, -12, Window.unboundedPreceding)
# Lookbacks in minutes for summing the lead coin's returns, followed by the tanh saturation
# scales for the lead coin's returns and for a series' own previous return.
_LEAD_HORIZONS = (1, 2, 4, 10)
_LEAD_SCALE, _OWN_SCALE = 0.002, 0.005


@dataclass(frozen=True)
class Forecast:
    """Test-set predictions with the model and naive baseline errors, which are ``None`` if there are no rows."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def range_forecast(ticks: DataFrame, train_until: datetime = TRAIN_UNTIL) -> Forecast:
    """Forecast each candle's ``ln(high / low)``, reporting mean absolute error for the model and a previous-range baseline.

    The model regresses the log range on its trailing means over several horizons (after Corsi,
    2009). Back-transforming from log space approximates the median, which suits absolute error.
    """
    actual_range = F.least(F.log(F.max("price") / F.min("price")), F.lit(MAX_RANGE))
    label = F.log(F.col("actual_range") + _RANGE_FLOOR)
    trailing_means = [
        F.avg(label).over(series_window_spec().rowsBetween(start, -1))
        for start in _RANGE_HORIZONS
    ]
    candles = (
        deduplicate_ticks(positively_priced(ticks))
        .groupBy(*SERIES_KEY, floor_time("ts", CANDLE_WIDTH).alias("window_start"))
        .agg(actual_range.alias("actual_range"), F.count("*").alias("ticks"))
        .filter(F.col("ticks") >= 2)
        .withColumns(
            {
                "previous_range": F.lag("actual_range").over(series_window_spec()),
                "features": F.array(*trailing_means),
            }
        )
        .filter(F.col("previous_range").isNotNull())
    )
    is_train = F.col("window_start") < train_until
    examples, can_train = _materialize_examples(candles, is_train, label)
    weights = [1 / len(trailing_means)] * len(trailing_means)
    intercept = 0.0
    if can_train:
        model = LinearRegression(regParam=0.01, solver="normal").fit(
            _select_training_rows(examples, is_train, label)
        )
        weights = model.coefficients
        intercept = model.intercept
    forecast = clip(
        F.exp(_weighted_feature_sum(weights) + intercept) - _RANGE_FLOOR, 0.0, MAX_RANGE
    ).alias("forecast_range")
    predictions = examples.filter(~is_train).select(
        *CANDLE_KEY, "actual_range", "previous_range", forecast
    )
    errors = (
        F.avg(F.abs(F.col(prediction_col) - F.col("actual_range")))
        for prediction_col in ("forecast_range", "previous_range")
    )
    return Forecast(predictions, *predictions.agg(*errors).first())


def direction_forecast(
    ticks: DataFrame,
    train_until: datetime = TRAIN_UNTIL,
    lead: tuple[str, str] = (LEAD_COIN, MAIN_STABLE_COIN),
) -> Forecast:
    """Predict the probability that a close rises, given that it changes. Errors are Brier scores; the baseline is 0.5.

    The model is a logistic regression on the series' previous return and the lead coin's recent
    returns, which other coins follow with a lag. It has no intercept, to avoid overfitting
    to the drift of the training period.
    """
    ticks = positively_priced(ticks)
    close = F.col("close_price")
    previous_close = F.col("previous_close_price")
    returns = with_previous_window(get_close_prices(ticks), "close_price").withColumn(
        "move", F.log(close / previous_close)
    )
    lead_returns = _compute_lead_returns(
        ticks.filter((F.col("base") == lead[0]) & (F.col("quote") == lead[1]))
    )
    scaled_returns = [
        F.col("previous_move") / _OWN_SCALE,
        *(F.col(f"lead_{horizon}") / _LEAD_SCALE for horizon in _LEAD_HORIZONS),
    ]
    features = F.array(
        *(
            F.coalesce(F.tanh(scaled_return), F.lit(0.0))
            for scaled_return in scaled_returns
        )
    )
    price_changes = (
        with_previous_window(returns, "move")
        .filter(close != previous_close)
        .join(lead_returns, "window_start", "left")
        .select(
            *CANDLE_KEY,
            (close > previous_close).alias("went_up"),
            features.alias("features"),
        )
    )
    is_train = F.col("window_start") < train_until
    label = F.col("went_up").cast("double")
    examples, can_train = _materialize_examples(price_changes, is_train, label)
    weights = [0.0] * len(scaled_returns)
    if can_train:
        estimator = LogisticRegression(regParam=0.02, fitIntercept=False, tol=1e-4)
        weights = estimator.fit(
            _select_training_rows(examples, is_train, label)
        ).coefficients
    probability = 1 / (1 + F.exp(-_weighted_feature_sum(weights)))
    predictions = examples.filter(~is_train).select(
        *CANDLE_KEY, "went_up", probability.alias("up_probability")
    )
    errors = (
        F.avg((prediction - label) ** 2)
        for prediction in (F.col("up_probability"), F.lit(0.5))
    )
    return Forecast(predictions, *predictions.agg(*errors).first())


def _compute_lead_returns(lead_ticks: DataFrame) -> DataFrame:
    """Sum the lead coin's one-minute log returns over each lookback horizon before every window."""
    minute_returns = compute_log_returns(lead_ticks, MINUTE).withColumnRenamed(
        "window_start", "minute"
    )
    next_window = shift_timestamp(floor_time("minute", CANDLE_WIDTH), CANDLE_WIDTH)
    return minute_returns.groupBy(next_window.alias("window_start")).agg(
        *(
            F.sum(
                F.when(
                    shift_timestamp("minute", horizon * MINUTE) >= next_window,
                    F.col("log_return"),
                )
            ).alias(f"lead_{horizon}")
            for horizon in _LEAD_HORIZONS
        )
    )


def _materialize_examples(
    examples: DataFrame, is_train: Column, label: Column
) -> tuple[DataFrame, bool]:
    """Materialize the examples and report whether the training set has more than one distinct label."""
    train_label = F.when(is_train, label)
    return materialize_with_metric(
        examples, "examples", F.min(train_label) < F.max(train_label)
    )


def _select_training_rows(
    examples: DataFrame, is_train: Column, label: Column
) -> DataFrame:
    return examples.filter(is_train).select(
        array_to_vector(F.col("features")).alias("features"), label.alias("label")
    )


def _weighted_feature_sum(weights: Sequence[float]) -> Column:
    return sum(
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )


def forecast_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the high-low range of each test-set candle and log the mean absolute error.

    Returns one row per candle after the training period, with its actual and previous ranges for comparison.
    """
    forecast = range_forecast(read_ticks(spark, data_dir, ASSET))
    log.info(
        "mean absolute error: model %s, last range %s",
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast.rows


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each test-set 10-minute close rises and log the mean squared error.

    Returns one row per changed close after the training period, with the actual direction.
    """
    forecast = direction_forecast(read_ticks(spark, data_dir, ASSET))
    log.info(
        "mean squared error: model %s, even guess %s",
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast.rows
