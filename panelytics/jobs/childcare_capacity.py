"""End-to-end childcare study that builds a ranked capacity plan from workbooks and CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelytics.functions.text import MISSING_TOKENS
from panelytics.jobs import workbook_ingest
from panelytics.plans.childcare import capacity, demand, forecasts, population
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.runtime import checkpoint, run_concurrently
from panelytics.sources import layouts
from panelytics.sources.csv_export import read_csv, read_csv_year_cells
from panelytics.sources.files import read_files
from panelytics.sources.store import publish, read_table


def run(
    spark: SparkSession,
    workbooks_path: str,
    housing_path: str,
    indicators_path: str,
    output: str,
    assumptions: Assumptions = Assumptions(),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Build and return the childcare `plan` table. Each input path may be a file or a directory.

    Also writes `priority_table`, `demand_timeline`, `fertility`, `rejected_workbooks`, `backtest`,
    `backtest_summary` and `backtest_histogram`. Invalid workbooks are recorded and skipped. A CSV
    file with a missing column fails the job before any output is written.
    """
    projects, indicator_cells, sheet_rows = run_concurrently(
        spark,
        lambda: read_csv(spark, housing_path, layouts.HOUSING, missing_tokens),
        lambda: read_csv_year_cells(
            spark, indicators_path, layouts.INDICATORS, missing_tokens
        ),
        lambda: checkpoint(
            workbook_ingest.sheet_rows(read_files(spark, workbooks_path))
        ),
    )
    cells = population.with_head_counts(workbook_ingest.population_cells(sheet_rows))
    residents = demand.filter_childcare_rows(
        cells, assumptions.excluded_subzones, assumptions.cohort
    )
    yearly_demand = demand.yearly_demand(
        residents, assumptions.resident_take_up, assumptions.cohort
    )
    models = forecasts.fit_models(demand.collect_demand_histories(yearly_demand))
    plan, backtest_errors = run_concurrently(
        spark,
        lambda: capacity.capacity_plan(models, projects, assumptions),
        lambda: forecasts.backtest(
            models.select(*demand.SUBZONE_KEYS, "history"), assumptions.holdout
        ),
    )
    publish(
        output,
        {
            "plan": plan,
            "priority_table": capacity.get_top_subzones(plan, assumptions),
            "demand_timeline": forecasts.union_history_and_forecast(
                models, assumptions.horizon
            ),
            "fertility": population.indicator_series(indicator_cells),
            "rejected_workbooks": workbook_ingest.rejected_workbooks(sheet_rows),
            "backtest": forecasts.rank_errors(backtest_errors),
            "backtest_summary": forecasts.error_summary(backtest_errors),
            "backtest_histogram": forecasts.error_histogram(backtest_errors),
        },
    )
    return read_table(spark, output, "plan")
