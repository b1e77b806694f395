"""Demand uplift from new housing, which cannot be forecast from a subzone's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.text import to_number, to_whole_number, trim_whitespace
from panelytics.operators.forecast import HORIZON, can_forecast, last_observation
from panelytics.operators.joins import global_aggregate
from panelytics.plans.childcare.demand import SUBZONE_KEYS, TAKE_UP
from panelytics.sources.layouts import HOUSING
from panelytics.sources.tables import MissingColumnsError

# Expected number of childcare-age children per new flat.
CHILDREN_PER_FLAT = 0.25


def project_columns(housing: DataFrame) -> list[Column]:
    """Resolve header aliases and return parsed `subzone`, `completion_year` and `units` columns."""
    resolved_names = {
        column: next(
            (name for name in (*headers, column) if name in housing.columns), None
        )
        for column, headers in HOUSING.required.items()
    }
    if missing := [
        HOUSING.required[column][0]
        for column, name in resolved_names.items()
        if not name
    ]:
        raise MissingColumnsError("housing", missing)
    subzone_col, year_col, units_col = resolved_names.values()
    return [
        trim_whitespace(subzone_col).alias("subzone"),
        to_whole_number(year_col).alias("completion_year"),
        to_number(units_col).alias("units"),
    ]


def aggregate_completions(housing: DataFrame) -> DataFrame:
    """Count `projects` and sum `units` by subzone and completion `year`. Drops undated projects."""
    return (
        housing.select(*project_columns(housing))
        .dropna(subset=["subzone", "completion_year"])
        .groupBy(*SUBZONE_KEYS, col("completion_year").alias("year"))
        .agg(count("*").alias("projects"), sum_or_zero("units").alias("units"))
    )


def demand_from_units(
    units: Column,
    take_up: Column | float = TAKE_UP,
    children_per_flat: Column | float = CHILDREN_PER_FLAT,
) -> Column:
    """Estimate the childcare places needed for `units` new flats."""
    return units * children_per_flat * take_up


def housing_uplift(
    housing: DataFrame,
    last_year: Column,
    horizon: int = HORIZON,
    take_up: float = TAKE_UP,
    children_per_flat: float = CHILDREN_PER_FLAT,
) -> DataFrame:
    """Return completions and their demand uplift for the `horizon` years after `last_year`."""
    return (
        aggregate_completions(housing)
        .filter(col("year").between(last_year + 1, last_year + horizon))
        .withColumn(
            "bto_demand_uplift",
            demand_from_units(col("units"), take_up, children_per_flat),
        )
    )


def find_unplanned_uplift(
    housing: DataFrame, histories: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return uplift excluded from the capacity plan, with the reason. Scans `histories` twice."""
    last_year = global_aggregate(histories, F.max(last_observation()["period"]))
    known_subzones = histories.select(
        *SUBZONE_KEYS, can_forecast().alias("has_forecast")
    )
    reason = (
        when(col("has_forecast").isNull(), "unknown_subzone")
        .when(~col("has_forecast"), "short_history")
        .when(col("year") < last_year + horizon, "before_plan_year")
    )
    return (
        housing_uplift(housing, last_year, horizon)
        .join(known_subzones, list(SUBZONE_KEYS), "left")
        .select(
            *SUBZONE_KEYS, "year", "units", "bto_demand_uplift", reason.alias("reason")
        )
        .dropna(subset="reason")
    )
