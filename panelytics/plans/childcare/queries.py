"""Childcare study queries over the raw population and housing tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.operators.forecast import FIT_PARAMETERS, FITTED, FIXED, fit_columns
from panelytics.plans.childcare import capacity, demand, forecasts, housing, population
from panelytics.runtime import checkpoint, run_concurrently
from panelytics.sources.tables import load_table


def _load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.yearly_demand(population_long(spark, data_dir))


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.collect_demand_histories(_load_demand(spark, data_dir))


def _fit_models(spark: SparkSession, data_dir: str, method: str = FITTED) -> DataFrame:
    return forecasts.fit_models(_load_histories(spark, data_dir), method)


def _load_plan_inputs(
    spark: SparkSession, data_dir: str, method: str = FITTED
) -> tuple[DataFrame, DataFrame]:
    return _fit_models(spark, data_dir, method), load_table(spark, data_dir, "housing")


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resident totals for both sexes, one row per single-age source row and year."""
    return population.population_long(load_table(spark, data_dir, "population")).drop(
        "sex"
    )


def population_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals that do not reconcile with males plus females, with the likely causes."""
    return population.find_unreconciled_counts(
        load_table(spark, data_dir, "population")
    )


def fertility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fertility rate by planning area and year, as context for the forecasts."""
    indicators = population.unpivot_indicators(
        load_table(spark, data_dir, "indicators")
    )
    return population.indicator_series(indicators)


def cohort_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the childcare-age population and its demand per planning area, subzone and year."""
    return demand.cohort_demand(population_long(spark, data_dir))


def merged_subzone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subzone names that occur in multiple planning areas and are merged in the plan."""
    return demand.find_merged_subzones(cohort_demand(spark, data_dir))


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subzone's demand for every year in its observed range, with gaps flagged."""
    return demand.fill_missing_years(_load_demand(spark, data_dir))


def demand_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each subzone's history length and quality, which determine how it is forecast."""
    return demand.profile_series(checkpoint(_load_histories(spark, data_dir)))


def baseline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subzone's baseline demand and required centres from its latest observation."""
    return demand.baseline(
        checkpoint(demand.latest_demand(_load_demand(spark, data_dir)))
    )


def housing_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand uplift from new flats per subzone and forecast year."""
    last_year = demand.last_demand_year(population_long(spark, data_dir))
    return housing.housing_uplift(load_table(spark, data_dir, "housing"), last_year)


def unplanned_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing uplift excluded from the capacity plan, with the reason."""
    histories = checkpoint(_load_histories(spark, data_dir))
    return housing.find_unplanned_uplift(
        load_table(spark, data_dir, "housing"), histories
    )


def damped_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted smoothing parameters, error and final state for each subzone's demand."""
    return forecasts.fitted_parameters(_load_histories(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subzone's five-year demand forecast, with its method and fit parameters."""
    return forecasts.explode_forecast_years(_fit_models(spark, data_dir)).select(
        "subzone",
        "year",
        "step",
        "origin_year",
        "method",
        "demand_children_fc",
        *fit_columns()
    )


def fixed_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-year forecast using the same smoothing parameters for every subzone."""
    forecast_df = forecasts.explode_forecast_years(_fit_models(spark, data_dir, FIXED))
    return forecast_df.select("subzone", "year", "step", "method", "demand_children_fc")


def demand_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and forecast demand per subzone and year."""
    return forecasts.union_history_and_forecast(_fit_models(spark, data_dir))


def age_sex_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-year population forecast by subzone, sex and single-year age."""
    wide_df = load_table(spark, data_dir, "population")
    return forecasts.population_forecast(
        population.population_long(wide_df, population.MALE_FEMALE_LABELS)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subzones by forecast error on a holdout of their last five observations."""
    return forecasts.rank_errors(forecasts.backtest(_load_histories(spark, data_dir)))


def backtest_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of subzone backtest errors."""
    return forecasts.error_histogram(
        forecasts.backtest(_load_histories(spark, data_dir))
    )


def backtest_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for subzone backtest errors."""
    return forecasts.error_summary(forecasts.backtest(_load_histories(spark, data_dir)))


def forecast_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subzone's fitted model against the naive and fixed-smoothing forecasts."""
    return forecasts.compare_methods(_load_histories(spark, data_dir))


def adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast year's demand with and without that year's housing uplift."""
    return capacity.adjusted_forecast(*_load_plan_inputs(spark, data_dir)).select(
        "subzone",
        "year",
        "demand_children_fc",
        "bto_demand_uplift",
        "demand_children_fc_adj",
    )


def capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additional centres each subzone needs in five years, ranked by priority."""
    return capacity.capacity_plan(*_load_plan_inputs(spark, data_dir)).drop(
        "plan_year", *FIT_PARAMETERS
    )


def cumulative_capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `capacity_gap` using cumulative housing completions up to the plan year."""
    return capacity.cumulative_plan(*_load_plan_inputs(spark, data_dir))


def fixed_smoothing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `capacity_gap` with fixed smoothing parameters, to measure the effect of fitting."""
    plan = capacity.capacity_plan(*_load_plan_inputs(spark, data_dir, FIXED))
    return plan.drop("plan_year", *FIT_PARAMETERS)


def priority_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority subzones for new centres."""
    return capacity.priority_table(*_load_plan_inputs(spark, data_dir))


def planning_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked plan for each scenario in `planning_scenarios`."""
    scenarios = load_table(spark, data_dir, "planning_scenarios")
    return capacity.scenario_sweep(*_load_plan_inputs(spark, data_dir), scenarios)


def cumulative_uplift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of centres to open per subzone in each of the next five years."""
    return capacity.opening_schedule(*_load_plan_inputs(spark, data_dir))


def plan_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the `population_revisions` do to each subzone's plan for one and the same year."""
    wide_df, projects = (
        load_table(spark, data_dir, name) for name in ("population", "housing")
    )
    revisions = load_table(spark, data_dir, "population_revisions")
    original_models, revised_models = run_concurrently(
        spark,
        lambda: capacity.fit_revised_models(wide_df, None),
        lambda: capacity.fit_revised_models(wide_df, revisions),
    )
    return capacity.revision_impact(original_models, revised_models, projects)
