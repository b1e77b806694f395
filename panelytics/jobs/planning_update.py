"""Recompute the childcare plan when population data is revised or assumptions change."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.plans.childcare.capacity import Assumptions, revised_plan
from panelytics.runtime import new_scratch_path
from panelytics.sources.store import publish, read_table
from panelytics.sources.tables import load_optional_table, load_table


def run(
    population: DataFrame,
    revisions: DataFrame | None,
    housing: DataFrame | None,
    output: str,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Apply the revisions, recompute the plan, then overwrite and return the `plan` table.

    `assumptions` sets the take-up rate, capacity and horizon. `housing` may be None or empty, and
    may use either the long or the short column names.
    """
    publish(output, {"plan": revised_plan(population, revisions, housing, assumptions)})
    return read_table(population.sparkSession, output, "plan")


def run_planning_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Load the population, revision and optional housing tables from `data_dir` and call `run`."""
    return run(
        load_table(spark, data_dir, "population"),
        load_table(spark, data_dir, "population_revisions"),
        load_optional_table(spark, data_dir, "housing"),
        output or new_scratch_path(spark, "planning-update"),
        assumptions,
    )
