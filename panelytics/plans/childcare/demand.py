"""Historical and baseline childcare demand per subzone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.numeric import units_required
from panelytics.operators import forecast
from panelytics.operators.joins import global_aggregate
from panelytics.operators.windows import fill_gaps
from panelytics.plans.childcare.population import LOCATION_KEYS, filter_single_ages

SUBZONE_KEYS = ("subzone",)

# Childcare serves children from 18 months to six years: ages two to six, and half of age one.
FULL_AGES = (2, 3, 4, 5, 6)
PARTIAL_AGE = 1
PARTIAL_AGE_SHARE = 0.5
# Share of those children who need childcare, and the number of places per centre.
TAKE_UP = 0.65
CENTRE_CAPACITY = 100


@dataclass(frozen=True)
class Cohort:
    """Ages eligible for childcare: those counted in full, plus one partially counted age."""

    full_ages: Sequence[int] = FULL_AGES
    partial_age: int = PARTIAL_AGE
    partial_age_share: float = PARTIAL_AGE_SHARE


def filter_childcare_rows(
    rows: DataFrame, excluded: str = "", cohort: Cohort = Cohort()
) -> DataFrame:
    """Filter raw population or revision rows to the cohort, trim labels and add `age_num`."""
    return _filter_childcare_ages(filter_single_ages(rows, excluded=excluded), cohort)


def _filter_childcare_ages(
    residents: DataFrame, cohort: Cohort = Cohort()
) -> DataFrame:
    ages = cohort.partial_age, *cohort.full_ages
    return residents.filter(col("age_num").isin(*ages)).dropna(subset=LOCATION_KEYS)


def cohort_demand(
    residents: DataFrame, take_up: float = TAKE_UP, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute the childcare-age population and its demand per location and year.

    Groups with no data for any of `cohort.full_ages` are dropped. Output column names always
    reflect the default cohort, even when a different one is passed.
    """
    is_full_age = col("age_num").isin(*cohort.full_ages)
    partial_share = cohort.partial_age_share
    return (
        _filter_childcare_ages(residents, cohort)
        .groupBy(*LOCATION_KEYS, "year")
        .agg(
            F.sum(when(is_full_age, col("pop"))).alias("pop_age2to6"),
            sum_or_zero(when(~is_full_age, col("pop"))).alias("pop_age1"),
        )
        .filter(col("pop_age2to6").isNotNull())
        .withColumn(
            "pop_18m_to_6y", col("pop_age2to6") + partial_share * col("pop_age1")
        )
        .withColumn("demand_children", col("pop_18m_to_6y") * take_up)
    )


def subzone_demand(cohorts: DataFrame, take_up: float = TAKE_UP) -> DataFrame:
    """Aggregate demand by subzone and year, merging same-named subzones across planning areas."""
    # Child counts sum exactly in any order. Summing demand instead has order-dependent
    # floating-point error, which could make model fits nondeterministic.
    has_child_counts = "pop_18m_to_6y" in cohorts.columns
    demand = (
        F.sum("pop_18m_to_6y") * take_up
        if has_child_counts
        else F.sum("demand_children")
    )
    grouped = cohorts.groupBy(*SUBZONE_KEYS, "year")
    return grouped.agg(count("*").alias("areas"), demand.alias("demand_children"))


def yearly_demand(
    residents: DataFrame, take_up: float = TAKE_UP, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute `subzone_demand` for every observed year in long-format `residents`."""
    return subzone_demand(cohort_demand(residents, cohort=cohort), take_up)


def latest_cohorts(residents: DataFrame) -> DataFrame:
    """Return the latest child count per location, the only data that `latest_demand` needs."""
    latest_count = max_by("pop_18m_to_6y", "year").alias("pop_18m_to_6y")
    return (
        cohort_demand(residents)
        .groupBy(*LOCATION_KEYS)
        .agg(F.max("year").alias("year"), latest_count)
    )


def last_demand_year(residents: DataFrame) -> Column:
    """Return the last year of `yearly_demand` without reading counts or shuffling input rows."""
    observed = _filter_childcare_ages(residents).filter(col("age_num") != PARTIAL_AGE)
    return global_aggregate(observed, F.max("year"))


def find_merged_subzones(cohorts: DataFrame) -> DataFrame:
    """Find subzone names in `cohort_demand` that `yearly_demand` merges across planning areas.

    A merged series covers several locations, which matters most when it ranks high in a plan.
    `largest_area_share` is the largest area's share of the latest year's demand.
    """
    yearly_totals = cohorts.groupBy(*SUBZONE_KEYS, "year").agg(
        count("*").alias("areas"),
        F.sum("demand_children").alias("demand"),
        F.max("demand_children").alias("largest"),
    )
    return (
        yearly_totals.groupBy(*SUBZONE_KEYS)
        .agg(
            F.max("areas").alias("most_areas"),
            count_if(col("areas") > 1).alias("merged_years"),
            max_by("demand", "year").alias("demand_children"),
            max_by(try_divide("largest", "demand"), "year").alias("largest_area_share"),
        )
        .filter(col("merged_years") > 0)
    )


def fill_missing_years(demand: DataFrame) -> DataFrame:
    """Add a row for each missing year in `yearly_demand`, with null demand rather than 0."""
    return fill_gaps(demand, SUBZONE_KEYS, "year").select(
        *SUBZONE_KEYS,
        "year",
        col("areas").isNotNull().alias("observed"),
        zeroifnull("areas").alias("areas"),
        "demand_children",
    )


def collect_demand_histories(demand: DataFrame) -> DataFrame:
    """Collect `yearly_demand` into one time series row per subzone for the forecast operators."""
    return forecast.pack_series(demand, SUBZONE_KEYS, "year", "demand_children")


def profile_series(histories: DataFrame) -> DataFrame:
    """Profile each subzone's year coverage and forecast eligibility. Scans `histories` twice."""
    last_year = forecast.last_observation()["period"]
    observed_years = array_size("history")
    return forecast.with_last_period(histories, "overall_last_year").select(
        *SUBZONE_KEYS,
        forecast.first_observation()["period"].alias("first_year"),
        last_year.alias("last_year"),
        forecast.series_span().alias("span_years"),
        observed_years.alias("observed_years"),
        (observed_years < forecast.series_span()).alias("has_gaps"),
        (last_year < col("overall_last_year")).alias("ended_early"),
        forecast.is_constant_series().alias("is_flat"),
        forecast.can_forecast().alias("can_forecast"),
        forecast.can_backtest().alias("can_backtest"),
    )


def latest_demand(demand: DataFrame) -> DataFrame:
    """Return each subzone's latest observed demand, with its year as `source_year`."""
    return demand.groupBy(*SUBZONE_KEYS).agg(
        F.max("year").alias("source_year"),
        max_by("demand_children", "year").alias("demand_children"),
    )


def baseline_method(source_year: Column, last_year: Column) -> Column:
    """Label baseline demand as observed or carried forward from an earlier year."""
    return when(source_year == last_year, "observed").otherwise(
        "backfilled_last_observed"
    )


def baseline(
    latest: DataFrame, capacity: int = CENTRE_CAPACITY, last_year: int | None = None
) -> DataFrame:
    """Carry `latest_demand` forward to `last_year` and compute the centres required.

    `last_year` defaults to the maximum `source_year`, which requires a second scan. Baseline centre
    counts are derived from demand, not from a register of existing centres.
    """
    year = (
        global_aggregate(latest, F.max("source_year"))
        if last_year is None
        else lit(last_year)
    )
    return latest.withColumn("year", year).select(
        *SUBZONE_KEYS,
        "year",
        "source_year",
        "demand_children",
        baseline_method(col("source_year"), col("year")).alias("baseline_method"),
        units_required("demand_children", capacity).alias("required_centres_hist"),
    )
