"""Pipelines that validate and ingest source files before running each of the three studies.

Unlike the jobs that expect clean exports, these never fail on an invalid file or record. Each load
writes its typed table, rejected files and quarantine to `<output>/loads/<dataset>`. Studies read
only the stored tables, so they can be rerun with different settings without the source files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelytics.jobs import (
    csv_ingest,
    portal_impact,
    quota_price,
    replan,
    workbook_ingest,
)
from panelytics.jobs.quota_price import MarketOptions, Options
from panelytics.jobs.revision_merge import PopulationTable
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.plans.resales.activity import COMMISSION_RATES
from panelytics.plans.resales.inputs import LAUNCH_YEAR
from panelytics.runtime import run_concurrently


def run_portal_pipeline(
    spark: SparkSession,
    resales_path: str,
    agent_records_path: str,
    output: str,
    launch_year: int = LAUNCH_YEAR,
    rates: Sequence[float] = COMMISSION_RATES,
) -> DataFrame:
    """Ingest resale and agent CSV files and run `portal_impact.run_study` on them."""
    tables = run_concurrently(
        spark,
        lambda: csv_ingest.ingest_resales(
            spark, resales_path, f"{output}/loads/resales"
        ),
        lambda: csv_ingest.ingest_agents(
            spark, agent_records_path, f"{output}/loads/agent_records"
        ),
    )
    return portal_impact.run_study(*tables, output, launch_year, rates)


def run_auction_pipeline(
    spark: SparkSession,
    auctions_path: str,
    output: str,
    options: Options = MarketOptions(),
) -> DataFrame:
    """Ingest auction CSV files and run `quota_price.study` on them, per market by default."""
    lots = csv_ingest.ingest_auctions(spark, auctions_path, f"{output}/loads/auctions")
    return quota_price.study(lots, output, options)


def run_planning_pipeline(
    spark: SparkSession,
    workbooks_path: str,
    revisions: DataFrame,
    housing_path: str,
    output: str,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Ingest workbooks and housing CSV files, merge the revisions, and run `replan.study`."""
    population_path = f"{output}/loads/population"
    table = PopulationTable(spark, population_path)

    def load_population() -> DataFrame:
        table.rebuild(workbook_ingest.run(spark, workbooks_path, population_path))
        table.merge(revisions)
        return table.cells.read()

    tables = run_concurrently(
        spark,
        load_population,
        lambda: csv_ingest.ingest_housing(
            spark, housing_path, f"{output}/loads/housing"
        ),
    )
    return replan.study(*tables, output, assumptions)
