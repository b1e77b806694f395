"""Forecasts and backtests for any number of time series.

Each series is one row with a `history` array of observations, bounded in size by the number of
calendar periods. The model is a struct column on the same row, so fitting, forecasting and scoring
need no shuffle or join.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from panelytics.functions.aggregates import CONSTANT_TOLERANCE
from panelytics.operators.damped_trend import FIT_FIELDS, fit_series
from panelytics.operators.joins import global_aggregate
from panelytics.runtime import repartition_by_keys

# Forecast horizon in periods, backtest holdout size in observations, and minimum history length.
HORIZON = 5
HOLDOUT = 5
MIN_SPAN = 8

NAIVE = "naive"
FLAT = "flat"
FIXED = "fixed"
FITTED = "fitted"
FIT_PARAMETERS = FIT_FIELDS[:5]

_FIRST = "get(history, 0)"
_LAST = "try_element_at(history, -1)"
_FIT_TYPE = StructType([StructField(name, DoubleType()) for name in FIT_FIELDS])


@dataclass(frozen=True)
class SmoothingParams:
    """Fixed parameters for level smoothing (alpha), trend smoothing (beta) and damping (phi)."""

    alpha: float = 0.4
    beta: float = 0.2
    phi: float = 0.98


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Collect one row per integer period into a sorted `history` per series, dropping nulls."""
    point = struct(
        col(period_col).alias("period"), col(value_col).cast("double").alias("value")
    )
    points_df = df.dropna(subset=[period_col, value_col]).select(
        *keys, point.alias("_point")
    )
    history = sort_array(collect_list("_point"))
    return (
        repartition_by_keys(points_df, keys, num_partitions)
        .groupBy(*keys)
        .agg(history.alias("history"))
    )


def first_observation() -> Column:
    """Return the earliest observation as a struct of period and value."""
    return expr(_FIRST)


def last_observation() -> Column:
    """Return the latest observation as a struct of period and value."""
    return expr(_LAST)


def series_span() -> Column:
    """Return the number of periods from the first observation to the last, including gaps."""
    return expr(f"{_LAST}.period - {_FIRST}.period + 1")


def is_constant_series(tolerance: float = CONSTANT_TOLERANCE) -> Column:
    """Check whether the population standard deviation of the observations is below `tolerance`."""
    offsets = f"transform(history, point -> point.value - {_FIRST}.value)"
    squares = f"transform({offsets}, x -> x * x)"
    return expr(f"{_mean_sql(squares)} - pow({_mean_sql(offsets)}, 2)") < tolerance**2


def can_forecast(min_span: int = MIN_SPAN) -> Column:
    """Check whether the series spans enough periods to forecast."""
    return series_span() >= min_span


def can_backtest(holdout: int = HOLDOUT, min_span: int = MIN_SPAN) -> Column:
    """Check whether at least `min_span` observations remain after removing the holdout."""
    return array_size("history") >= holdout + min_span


def with_model(
    series_df: DataFrame,
    method: str = FITTED,
    name: str = "model",
    min_span: int = MIN_SPAN,
    smoothing: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Add a model for each `history` as the column `name`, or null if the series is too short.

    `naive` repeats the last value. `fixed` is damped-trend smoothing with the given parameters.
    `fitted` estimates the parameters by least squares and falls back to `fixed` if no fit is
    finite. Both use `flat` for a constant series. The model's `method` field records the method
    actually used.
    """
    if method not in (NAIVE, FIXED, FITTED):
        raise ValueError(f"Unknown forecast method {method!r}.")
    has_min_span = can_forecast(min_span=min_span)
    if method == NAIVE:
        return series_df.withColumn(name, when(has_min_span, _constant_model(NAIVE)))

    series_df = series_df.withColumn("_flat", is_constant_series())
    model = when(col("_flat"), _constant_model(FLAT))
    if method == FITTED:
        history_to_fit = when(has_min_span & ~col("_flat"), col("history"))
        fit_udf = pandas_udf(_fit_batch, _FIT_TYPE)
        series_df = series_df.withColumn(
            "_fit", fit_udf(history_to_fit["period"], history_to_fit["value"])
        )
        fitted_sql = _model_struct_sql(
            FITTED, "_fit.level", "_fit.trend", "_fit.phi", "_fit"
        )
        model = model.when(isnotnull("_fit.sse"), expr(fitted_sql))
    model = model.otherwise(_fixed_model(smoothing))
    return series_df.withColumn(name, when(has_min_span, model)).drop("_flat", "_fit")


def fit_columns(
    fields: Sequence[str] = FIT_PARAMETERS, model_col: str = "model"
) -> list[Column]:
    """Return fields of a `fitted` model as columns; they are null for any other method."""
    return [expr(f"{model_col}.fit.{field} AS {field}") for field in fields]


def forecast_at(step_col: str, model_col: str = "model") -> Column:
    """Return the forecast `step_col` periods after the end of the series, floored at 0."""
    return expr(_forecast_sql(step_col, model_col))


def with_last_period(series_df: DataFrame, name: str) -> DataFrame:
    """Add the latest period across all series. This adds a scan, so checkpoint the input first."""
    return series_df.withColumn(
        name, global_aggregate(series_df, F.max(last_observation()["period"]))
    )


def forecast_steps(models_df: DataFrame, horizon: int, name: str) -> DataFrame:
    """Return one row per non-null model and `step` (1 to `horizon`), with the forecast as `name`."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one period.")
    return (
        models_df.where(col("model").isNotNull())
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumn(name, forecast_at("step"))
    )


def split_holdout(
    series_df: DataFrame, holdout: int = HOLDOUT, min_span: int = MIN_SPAN
) -> DataFrame:
    """Move the last `holdout` values from `history` to `held_out`, dropping short series."""
    if holdout < 1:
        raise ValueError("The holdout must be at least one observation.")
    return series_df.where(can_backtest(holdout, min_span)).withColumns(
        {
            "history": F.slice("history", 1, array_size("history") - holdout),
            "held_out": F.slice("history", -holdout, holdout)["value"],
        }
    )


def holdout_scores(model_col: str = "model") -> Column:
    """Return a struct of `mape`, `mean_actual` and `mean_forecast` over the `held_out` values.

    Forecasts and actuals are paired by position, ignoring gaps. The MAPE denominator is floored at
    1 so that series near zero do not dominate the metric.
    """
    forecasts = f"transform(held_out, (actual, position) -> {_forecast_sql('(position + 1)', model_col)})"
    errors = (
        f"zip_with(held_out, {forecasts}, (a, f) -> abs(a - f) / greatest(abs(a), 1))"
    )
    metrics = {"mape": errors, "mean_actual": "held_out", "mean_forecast": forecasts}
    return struct(
        *[expr(_mean_sql(array_sql)).alias(name) for name, array_sql in metrics.items()]
    )


# Array aggregations are written as Spark SQL strings, where lambdas are far shorter than in Python.


def _mean_sql(array_sql: str) -> str:
    return (
        f"(aggregate({array_sql}, 0d, (so_far, x) -> so_far + x) / size({array_sql}))"
    )


def _damping_sum_sql(phi: str, steps: str) -> str:
    """Return SQL for the geometric sum phi + phi^2 + ... + phi^steps."""
    return f"if({phi} = 1, {steps}, {phi} * ((1 - pow({phi}, {steps})) / (1 - {phi})))"


def _forecast_sql(step: str, model_col: str) -> str:
    forecast = f"{model_col}.level + {_damping_sum_sql(f'{model_col}.damping', step)} * {model_col}.trend"
    return f"if({model_col} IS NULL, NULL, greatest({forecast}, 0))"


def _model_struct_sql(
    method: str, level: str, trend: str, damping: str, fit: str = "NULL"
) -> str:
    return f"""struct('{method}' AS method, {level} AS level, {trend} AS trend,
                      {damping} AS damping, cast({fit} AS {_FIT_TYPE.simpleString()}) AS fit)"""


def _constant_model(method: str) -> Column:
    return expr(_model_struct_sql(method, f"{_LAST}.value", "0d", "1d"))


def _fixed_model(smoothing: SmoothingParams) -> Column:
    """Apply damped-trend smoothing, initialised with the first value and the slope to the second."""
    alpha, beta, phi = (f"{float(parameter)}d" for parameter in astuple(smoothing))
    second = "get(history, 1)"
    gap = "(point.period - state.period)"
    slope = f"({second}.value - {_FIRST}.value) / ({second}.period - {_FIRST}.period)"
    predicted = f"(state.level + {_damping_sum_sql(phi, gap)} * state.trend)"
    error = f"(point.value - {predicted})"
    return expr(f"""
        aggregate(
            slice(history, 2, size(history)),
            struct({_FIRST}.period AS period, {_FIRST}.value AS level, {slope} AS trend),
            (state, point) -> struct(
                point.period AS period,
                {predicted} + {alpha} * {error} AS level,
                pow({phi}, {gap}) * state.trend + {alpha} * {beta} * {error} AS trend),
            state -> {_model_struct_sql(FIXED, "state.level", "state.trend", phi)})""")


def _fit_batch(periods: pd.Series, values: pd.Series) -> pd.DataFrame:
    has_history = periods.notna().to_numpy()
    fits = np.full((len(periods), len(FIT_FIELDS)), np.nan)
    fits[has_history] = fit_series(
        list(periods[has_history]), list(values[has_history])
    )
    return pd.DataFrame(fits, columns=FIT_FIELDS)
