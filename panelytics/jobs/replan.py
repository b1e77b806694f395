"""Build a childcare capacity plan from a stored long-format table covering any range of years."""

from pyspark.sql import DataFrame

from panelytics.operators.forecast import (
    first_observation,
    fit_columns,
    last_observation,
)
from panelytics.plans.childcare import capacity, demand, forecasts, population
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.plans.childcare.demand import SUBZONE_KEYS
from panelytics.runtime import run_concurrently
from panelytics.sources.store import publish, read_table


def study(
    residents: DataFrame,
    housing: DataFrame | None,
    output: str,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Write the `plan`, `priority_table` and `backtest` tables and return `plan`.

    `residents` is a long-format table of location, age, sex, `year` and `pop`, such as `population`
    from workbook ingestion or `population_cells` from a revision merge. It may also be a cohort
    table of `subzone`, `year` and either `pop_18m_to_6y` or `demand_children`, in which case the
    assumptions used to compute those columns still apply. `housing` may be raw, typed or None.
    """
    models = forecasts.fit_models(
        demand.collect_demand_histories(_compute_yearly_demand(residents, assumptions))
    )
    ranked_gaps, backtest_errors = run_concurrently(
        residents.sparkSession,
        lambda: capacity.rank_capacity_gaps(models, housing, assumptions),
        lambda: forecasts.backtest(
            models.select(*SUBZONE_KEYS, "history"), assumptions.holdout
        ),
    )
    endpoints = {"first_year": first_observation(), "source_year": last_observation()}
    year_columns = [point["period"].alias(name) for name, point in endpoints.items()]
    metric_columns = ranked_gaps.drop(
        *SUBZONE_KEYS, "plan_year", "history", "model"
    ).columns
    plan = ranked_gaps.select(
        *SUBZONE_KEYS, *year_columns, "plan_year", *metric_columns, *fit_columns()
    )
    tables = {
        "plan": plan,
        "priority_table": capacity.get_top_subzones(plan, assumptions),
        "backtest": forecasts.rank_errors(backtest_errors),
    }
    publish(output, tables)
    return read_table(residents.sparkSession, output, "plan")


def _compute_yearly_demand(df: DataFrame, assumptions: Assumptions) -> DataFrame:
    excluded = assumptions.excluded_subzones
    cohort = assumptions.cohort
    if "pop" in df.columns:
        residents = demand.filter_childcare_rows(
            population.with_head_counts(df), excluded, cohort
        )
        return demand.yearly_demand(residents, assumptions.resident_take_up, cohort)
    cohorts = df.dropna(subset=SUBZONE_KEYS).filter(~population.is_excluded(excluded))
    return demand.subzone_demand(cohorts, assumptions.resident_take_up)
