"""Compute the centres each subzone needs from demand forecasts and new housing.

Plans take the output of `forecasts.fit_models`, so one fit can be reused across plans,
along with the raw housing projects or None.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from panelytics.functions.numeric import clip, units_required
from panelytics.operators.forecast import (
    HOLDOUT,
    HORIZON,
    fit_columns,
    forecast_at,
    last_observation,
)
from panelytics.operators.joins import cross_join_scenarios
from panelytics.operators.ranking import top_k, with_rank
from panelytics.operators.windows import series_window
from panelytics.plans.childcare.demand import (
    CENTRE_CAPACITY,
    SUBZONE_KEYS,
    TAKE_UP,
    Cohort,
    baseline_method,
    filter_childcare_rows,
    collect_demand_histories,
    yearly_demand,
)
from panelytics.plans.childcare.forecasts import fit_models, explode_forecast_years
from panelytics.plans.childcare.housing import (
    CHILDREN_PER_FLAT,
    aggregate_completions,
    demand_from_units,
)
from panelytics.plans.childcare.population import SINGLE_AGE_LABEL_COLUMNS
from panelytics.plans.childcare.revisions import (
    published_cells,
    revised_cells,
    get_latest_revisions,
)

PRIORITY_ROWS = 20

_SIZING_COLUMNS = (
    "demand_children",
    "required_centres_hist",
    "bto_demand_uplift",
    "demand_children_plan",
    "required_centres_plan",
)


@dataclass(frozen=True)
class Assumptions:
    """Input assumptions for a capacity plan.

    `take_up` is the share of children in new flats who need a place; `resident_take_up` applies to
    all others. The cohort covers all children of `full_ages` and `partial_age_share` of those of
    `partial_age`. Placeholders and subzones whose name fully matches `excluded_subzones` are
    excluded. Backtests hold out `holdout` years, and `top` is the number of priority subzones.
    """

    take_up: float = TAKE_UP
    capacity: int = CENTRE_CAPACITY
    horizon: int = HORIZON
    children_per_flat: float = CHILDREN_PER_FLAT
    resident_take_up: float = TAKE_UP
    excluded_subzones: str = ""
    full_ages: Sequence[int] = Cohort.full_ages
    partial_age: int = Cohort.partial_age
    partial_age_share: float = Cohort.partial_age_share
    holdout: int = HOLDOUT
    top: int = PRIORITY_ROWS

    def __post_init__(self):
        if self.capacity < 1 or self.horizon < 1:
            raise ValueError("A plan needs a capacity and a horizon of at least 1.")

    @property
    def cohort(self) -> Cohort:
        """The age cohort used to compute demand."""
        return Cohort(self.full_ages, self.partial_age, self.partial_age_share)

    @property
    def gap_column(self) -> str:
        """The name of the column holding the number of additional centres required."""
        return f"delta_centres_{self.horizon}y"


def adjusted_forecast(
    models: DataFrame,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
    cumulative: bool = False,
) -> DataFrame:
    """Add demand from each year's new flats to the forecast, as a running total if `cumulative`."""
    forecast = _with_housing_units(
        explode_forecast_years(models, assumptions.horizon), housing, "year"
    )
    uplift = demand_from_units(
        col("units"), assumptions.take_up, assumptions.children_per_flat
    )
    if cumulative:
        uplift = F.sum(uplift).over(series_window(SUBZONE_KEYS, "year"))
    return forecast.withColumn("bto_demand_uplift", uplift).withColumn(
        "demand_children_fc_adj", col("demand_children_fc") + col("bto_demand_uplift")
    )


def opening_schedule(
    models: DataFrame,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute the centres to open each year, assuming cumulative housing demand and no closures."""
    preceding_years = series_window(SUBZONE_KEYS, "year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_max = F.max("required_centres").over(preceding_years)
    existing_centres = greatest("required_centres_hist", previous_max)
    capacity = assumptions.capacity
    return (
        adjusted_forecast(models, housing, assumptions, cumulative=True)
        .select(
            *SUBZONE_KEYS,
            "year",
            "demand_children_fc",
            col("bto_demand_uplift").alias("cumulative_uplift"),
            units_required(last_observation()["value"], capacity).alias(
                "required_centres_hist"
            ),
            units_required("demand_children_fc_adj", capacity).alias(
                "required_centres"
            ),
        )
        .withColumn(
            "centres_to_open", clip(col("required_centres") - existing_centres, lower=0)
        )
    )


def capacity_plan(
    models: DataFrame,
    housing: DataFrame | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Rank subzones by the gap between plan-year and baseline centres, including model fit columns.

    Only flats completed in the plan year count; see `cumulative_plan` to include earlier years.
    """
    columns = [
        *SUBZONE_KEYS,
        "baseline_method",
        *_SIZING_COLUMNS,
        assumptions.gap_column,
        "priority_rank",
    ]
    return rank_capacity_gaps(models, housing, assumptions).select(
        *columns, "plan_year", *fit_columns()
    )


def rank_capacity_gaps(
    models: DataFrame,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Rank subzones as in `capacity_plan`, keeping their `history` and `model` columns."""
    gap_col = assumptions.gap_column
    columns = [
        *SUBZONE_KEYS,
        "baseline_method",
        *_SIZING_COLUMNS,
        gap_col,
        "plan_year",
        "history",
        "model",
    ]
    gaps = _gaps_for_assumptions(models, housing, assumptions).select(*columns)
    return with_rank(gaps, _priority_order(gap_col), "priority_rank")


def cumulative_plan(
    models: DataFrame,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Like `capacity_plan`, but accumulate demand from all flats completed within the horizon."""
    gap_col = assumptions.gap_column
    capacity = assumptions.capacity
    latest = last_observation()
    gaps = (
        adjusted_forecast(models, housing, assumptions, cumulative=True)
        .filter(col("step") == assumptions.horizon)
        .select(
            *SUBZONE_KEYS,
            col("year").alias("plan_year"),
            baseline_method(latest["period"], col("last_year")).alias(
                "baseline_method"
            ),
            latest["value"].alias("demand_children"),
            units_required(latest["value"], capacity).alias("required_centres_hist"),
            "demand_children_fc",
            col("bto_demand_uplift").alias("cumulative_uplift"),
            col("demand_children_fc_adj").alias("demand_children_plan"),
            units_required("demand_children_fc_adj", capacity).alias(
                "required_centres_plan"
            ),
        )
        .withColumn(gap_col, expr("required_centres_plan - required_centres_hist"))
    )
    return with_rank(gaps, _priority_order(gap_col), "priority_rank")


def priority_table(
    models: DataFrame,
    housing: DataFrame | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Return the `top` subzones of `capacity_plan` using top-k selection instead of a full ranking."""
    gaps = _gaps_for_assumptions(models, housing, assumptions).drop("history", "model")
    top_subzones = top_k(
        gaps, _priority_order(assumptions.gap_column), assumptions.top, "priority_rank"
    )
    return get_top_subzones(top_subzones, assumptions)


def get_top_subzones(
    plan: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Select the `priority_table` rows and columns from an already ranked plan."""
    sizing_columns = [name for name in _SIZING_COLUMNS if name != "bto_demand_uplift"]
    top_subzones = plan.filter(col("priority_rank") <= assumptions.top)
    return top_subzones.select(
        "priority_rank",
        *SUBZONE_KEYS,
        "baseline_method",
        *sizing_columns,
        assumptions.gap_column,
    )


def scenario_sweep(
    models: DataFrame, housing: DataFrame | None, scenarios: DataFrame
) -> DataFrame:
    """Build a ranked plan per scenario row (scenario_id, take_up, capacity, horizon, use_housing).

    Scenarios with a capacity or horizon below 1 are skipped.
    """
    valid_scenarios = scenarios.filter(
        (col("capacity") >= 1) & (col("horizon") >= 1)
    ).select(
        "scenario_id",
        "take_up",
        "capacity",
        "horizon",
        when(col("use_housing"), CHILDREN_PER_FLAT)
        .otherwise(0.0)
        .alias("children_per_flat"),
    )
    gaps = _compute_gaps(
        cross_join_scenarios(_get_baseline(models), valid_scenarios), housing
    )
    plans = gaps.select(
        "scenario_id", *SUBZONE_KEYS, "plan_year", *_SIZING_COLUMNS, "delta_centres"
    )
    return with_rank(
        plans, _priority_order("delta_centres"), "priority_rank", ["scenario_id"]
    )


def revised_plan(
    population: DataFrame,
    revisions: DataFrame | None,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Apply revisions to the wide-format population data, forecast demand, and rank the subzones.

    `housing` may use either long or short column names. If it is None, no uplift is added.
    """
    return capacity_plan(
        fit_revised_models(population, revisions, assumptions), housing, assumptions
    )


def fit_revised_models(
    population: DataFrame,
    revisions: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Fit demand models on the wide-format population data after upserting any revisions."""
    filter_args = assumptions.excluded_subzones, assumptions.cohort
    residents = published_cells(
        filter_childcare_rows(population, *filter_args), SINGLE_AGE_LABEL_COLUMNS
    )
    if revisions is not None:
        latest_revisions = get_latest_revisions(
            filter_childcare_rows(revisions, *filter_args), SINGLE_AGE_LABEL_COLUMNS
        )
        residents = revised_cells(residents, latest_revisions)
    demand = yearly_demand(residents, assumptions.resident_take_up, assumptions.cohort)
    return fit_models(collect_demand_histories(demand))


def revision_impact(
    old_models: DataFrame,
    new_models: DataFrame,
    housing: DataFrame | None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compare the plans from `old_models` and `new_models` in the plan year of `new_models`.

    If revisions add years to a subzone, its old model is projected that many years further. Both
    plans then use the same year and housing, so any difference is due to the revisions.
    """
    last_period = last_observation()["period"]
    new_periods = new_models.select(
        *SUBZONE_KEYS,
        last_period.alias("later_end"),
        col("last_year").alias("later_year"),
    )
    aligned = old_models.join(new_periods, list(SUBZONE_KEYS), "left").withColumns(
        {
            "last_year": coalesce("later_year", "last_year"),
            "years_behind": zeroifnull(col("later_end") - last_period),
        }
    )
    return compare_plans(
        *[
            capacity_plan(models, housing, assumptions)
            for models in (aligned, new_models)
        ]
    )


def compare_plans(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two `capacity_plan` results for the same year and classify each subzone's change."""
    join_keys = [*SUBZONE_KEYS, "plan_year"]
    value_columns = ("required_centres_plan", "priority_rank")
    old_plan, new_plan = (
        plan.select(
            *join_keys, *[col(name).alias(f"{name}_{suffix}") for name in value_columns]
        )
        for suffix, plan in {"before": before, "after": after}.items()
    )
    centres_before = col("required_centres_plan_before")
    centres_after = col("required_centres_plan_after")
    change = (
        when(centres_before.isNull(), "entered")
        .when(centres_after.isNull(), "left")
        .when(centres_after > centres_before, "more_centres")
        .when(centres_after < centres_before, "fewer_centres")
        .otherwise("same_centres")
    )
    return old_plan.join(new_plan, join_keys, "full").withColumn("change", change)


def _priority_order(gap_col: str) -> Sequence[Column]:
    return desc(gap_col), desc("required_centres_plan"), asc("subzone")


def _get_baseline(models: DataFrame) -> DataFrame:
    """Return the subzones that have a fitted model, with their latest observed demand."""
    latest = last_observation()
    years_behind = col("years_behind") if "years_behind" in models.columns else lit(0)
    return models.filter(col("model").isNotNull()).select(
        *SUBZONE_KEYS,
        "history",
        "model",
        "last_year",
        years_behind.alias("years_behind"),
        baseline_method(latest["period"], col("last_year")).alias("baseline_method"),
        latest["value"].alias("demand_children"),
    )


def _gaps_for_assumptions(
    models: DataFrame, housing: DataFrame | None, assumptions: Assumptions
) -> DataFrame:
    names = ("take_up", "capacity", "horizon", "children_per_flat")
    assumption_columns = {name: lit(getattr(assumptions, name)) for name in names}
    gaps = _compute_gaps(_get_baseline(models).withColumns(assumption_columns), housing)
    return gaps.withColumnRenamed("delta_centres", assumptions.gap_column)


def _compute_gaps(subzones: DataFrame, housing: DataFrame | None) -> DataFrame:
    """Compute required centres and the capacity gap using each row's assumption columns."""
    capacity = col("capacity")
    horizon = col("horizon")
    with_plan_year = subzones.withColumn("plan_year", col("last_year") + horizon)
    uplift = demand_from_units(col("units"), col("take_up"), col("children_per_flat"))
    return (
        _with_housing_units(with_plan_year, housing, "plan_year")
        .withColumn("bto_demand_uplift", uplift)
        .withColumn("steps", horizon + col("years_behind"))
        .withColumn(
            "demand_children_plan", forecast_at("steps") + col("bto_demand_uplift")
        )
        .withColumns(
            {
                "required_centres_hist": units_required("demand_children", capacity),
                "required_centres_plan": units_required(
                    "demand_children_plan", capacity
                ),
            }
        )
        .withColumn(
            "delta_centres", expr("required_centres_plan - required_centres_hist")
        )
    )


def _with_housing_units(
    df: DataFrame, housing: DataFrame | None, year_col: str
) -> DataFrame:
    """Add the number of flats completed in each row's subzone and `year_col`, defaulting to 0."""
    if housing is None:
        return df.withColumn("units", lit(0.0))
    completions = aggregate_completions(housing).select(
        *SUBZONE_KEYS, col("year").alias(year_col), "units"
    )
    return df.join(completions, [*SUBZONE_KEYS, year_col], "left").fillna(0.0, "units")
