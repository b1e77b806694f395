"""Demand forecasts and backtests per subzone.

Forecast years start after the latest year across all series. A series that ends earlier is still
projected from its own last observation; `origin_year` and `step` expose the offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, least, lit, struct, when

from panelytics.functions.numeric import STABLE_DECIMALS
from panelytics.operators import forecast
from panelytics.operators.damped_trend import FIT_FIELDS
from panelytics.operators.forecast import FITTED, FIXED, HOLDOUT, HORIZON, NAIVE
from panelytics.operators.histogram import DEFAULT_BINS, histogram
from panelytics.operators.quantiles import QUARTILES, describe_exact
from panelytics.operators.ranking import with_rank
from panelytics.plans.childcare.demand import SUBZONE_KEYS
from panelytics.plans.childcare.population import LOCATION_KEYS
from panelytics.runtime import checkpoint, repartition_by_keys, estimate_partition_count

AGE_SEX_KEYS = (*SUBZONE_KEYS, "sex", "age_num")
# Ordered by increasing complexity; ties go to the simpler method.
COMPARED_METHODS = (NAIVE, FIXED, FITTED)
# Target number of long-format rows per task when aggregating and collecting time series.
CELLS_PER_TASK = 500_000


def fit_models(histories: DataFrame, method: str = FITTED) -> DataFrame:
    """Fit a model per series, checkpoint the result and add the global `last_year`.

    Series too short to forecast are retained with a null model.
    """
    models = checkpoint(forecast.with_model(histories, method))
    return forecast.with_last_period(models, "last_year")


def fitted_parameters(histories: DataFrame) -> DataFrame:
    """Return the least-squares fit for each subzone with a forecastable, non-constant series."""
    return (
        forecast.with_model(
            histories.filter(forecast.can_forecast() & ~forecast.is_constant_series())
        )
        .withColumn("observed_years", array_size("history"))
        .select(*SUBZONE_KEYS, "observed_years", *forecast.fit_columns(FIT_FIELDS))
    )


def explode_forecast_years(
    models: DataFrame, horizon: int = HORIZON, name: str = "demand_children_fc"
) -> DataFrame:
    """Explode `fit_models` output to one row per forecast `year`, with the forecast in `name`."""
    return forecast.forecast_steps(models, horizon, name).withColumns(
        {
            "year": col("last_year") + col("step"),
            "origin_year": forecast.last_observation()["period"],
            "method": col("model.method"),
        }
    )


def union_history_and_forecast(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Union observed and forecast demand. Their years never overlap, so no join is needed."""
    history_df = models.select(
        *SUBZONE_KEYS, inline("history").alias("year", "demand_children_hist")
    )
    forecast_df = explode_forecast_years(models, horizon).select(
        *SUBZONE_KEYS, "year", "demand_children_fc"
    )
    kind = when(col("demand_children_fc").isNull(), "history").otherwise("forecast")
    return history_df.unionByName(forecast_df, allowMissingColumns=True).select(
        *SUBZONE_KEYS,
        "year",
        kind.alias("kind"),
        "demand_children_hist",
        "demand_children_fc",
    )


def population_forecast(
    residents: DataFrame, keys: Sequence[str] = AGE_SEX_KEYS, horizon: int = HORIZON
) -> DataFrame:
    """Forecast population from long-format `residents`, with one series per `keys` group."""
    counts = residents.dropna(subset=LOCATION_KEYS).select(*keys, "year", "pop")
    num_partitions = estimate_partition_count(counts, CELLS_PER_TASK)
    # Few rows share a series and year, so map-side aggregation would only waste memory.
    yearly = (
        repartition_by_keys(counts, keys, num_partitions)
        .groupBy(*keys, "year")
        .agg(F.sum("pop").alias("pop"))
    )
    models = fit_models(
        forecast.pack_series(yearly, keys, "year", "pop", num_partitions)
    )
    return explode_forecast_years(models, horizon, "pop_fc").select(
        *keys,
        "year",
        "step",
        "origin_year",
        forecast.last_observation()["value"].cast("bigint").alias("last_pop"),
        "method",
        "pop_fc",
        *forecast.fit_columns(),
    )


def backtest(histories: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Refit each subzone with enough history on its training split and score it on the holdout."""
    refitted = forecast.with_model(forecast.split_holdout(histories, holdout))
    return checkpoint(
        refitted.withColumn("scores", forecast.holdout_scores()).select(
            *SUBZONE_KEYS,
            "model.method",
            "scores.mape",
            col("scores.mean_actual").alias("avg_demand_test"),
            col("scores.mean_forecast").alias("avg_demand_fc"),
            *forecast.fit_columns(),
        )
    )


def rank_errors(errors: DataFrame) -> DataFrame:
    """Add `error_rank` to `backtest` results; rank 1 is the subzone with the lowest MAPE."""
    result_columns = [
        name for name in errors.columns if name not in forecast.FIT_PARAMETERS
    ]
    ranked = with_rank(errors, [col("mape"), col("subzone")], "error_rank")
    return ranked.select(*result_columns, "error_rank", *forecast.FIT_PARAMETERS)


def error_histogram(errors: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Count the subzones in each MAPE bin of the `backtest` results."""
    bin_counts = histogram(errors, [], "mape", bins)
    return bin_counts.withColumnsRenamed(
        {"count": "subzones", "total": "total_subzones"}
    )


def error_summary(errors: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics for the `backtest` MAPE."""
    return describe_exact(errors, [], "mape").select(
        col("count").alias("subzones"),
        *[col(name).alias(f"{name}_mape") for name in ("mean", "std", "min")],
        *QUARTILES,
        col("max").alias("max_mape"),
    )


def compare_methods(histories: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Return each subzone's backtest MAPE per method, and the method with the lowest error."""
    series = forecast.split_holdout(histories, holdout)
    candidates = []
    for position, method in enumerate(COMPARED_METHODS):
        series = forecast.with_model(series, method, name=method)
        series = series.withColumn(
            f"mape_{method}", forecast.holdout_scores(method)["mape"]
        )
        error = F.round(f"mape_{method}", STABLE_DECIMALS)
        candidates.append(struct(error, lit(position), lit(method).alias("method")))
    mape_columns = [f"mape_{method}" for method in COMPARED_METHODS]
    return series.select(
        *SUBZONE_KEYS, *mape_columns, least(*candidates)["method"].alias("best_method")
    )
