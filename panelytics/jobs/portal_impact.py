"""End-to-end resale study: read CSV files or stored tables and write the report tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, year

from panelytics.functions.text import MISSING_TOKENS
from panelytics.operators.windows import SMOOTHING_ROWS
from panelytics.plans.resales import activity
from panelytics.plans.resales.inputs import LAUNCH_YEAR
from panelytics.runtime import checkpoint, run_concurrently
from panelytics.sources import layouts
from panelytics.sources.csv_export import read_csv
from panelytics.sources.store import publish, read_table


def run(
    spark: SparkSession,
    resales: str,
    agent_records: str,
    output: str,
    launch_year: int = LAUNCH_YEAR,
    rates: Sequence[float] = activity.COMMISSION_RATES,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Call `run_study` on CSV exports and return the yearly report without its `months` column.

    `resales` and `agent_records` are paths to CSV files or directories. Both are read in full
    before the first write, so a missing column or malformed resale month leaves `output` untouched.
    """
    inputs = run_concurrently(
        spark,
        lambda: read_csv(spark, resales, layouts.RESALES, missing_tokens),
        lambda: read_csv(spark, agent_records, layouts.AGENT_RECORDS, missing_tokens),
    )
    return run_study(*inputs, output, launch_year, rates).drop("months")


def run_study(
    resales: DataFrame,
    agent_records: DataFrame,
    output: str,
    launch_year: int = LAUNCH_YEAR,
    rates: Sequence[float] = activity.COMMISSION_RATES,
    smoothing_months: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Write `monthly_activity`, `yearly_report` and `pre_post_comparison`; return the report.

    Each input may be raw data or a typed table written by a batch load, a streaming job or
    `resale_table`. The report's `months` column identifies partial years.
    """
    # The row count is bounded by the number of months, so use one partition to avoid shuffles.
    monthly = checkpoint(activity.monthly_activity(resales, agent_records)).coalesce(1)
    # Carry each year's month count through the aggregation as a grouping key to avoid a join.
    month_count = count("*").over(Window.partitionBy(year("month_dt")))
    impact = activity.yearly_impact(
        monthly.withColumn("months", month_count), ["months"], rates=rates
    )
    report = activity.yearly_report(impact, ["months"], rates=rates)
    comparison = activity.pre_post_comparison(
        report, launch_year=launch_year, rates=rates
    )
    publish(
        output,
        {
            "monthly_activity": activity.representation_trend(
                monthly, rows=smoothing_months
            ),
            "yearly_report": report.select("year", *report.drop("year").columns),
            "pre_post_comparison": comparison,
        },
    )
    return read_table(resales.sparkSession, output, "yearly_report")
