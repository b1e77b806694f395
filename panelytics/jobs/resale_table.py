"""Publish raw resales as a typed table partitioned by year."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.plans.resales.inputs import has_valid_month, typed_resale_columns
from panelytics.runtime import new_scratch_path, run_concurrently
from panelytics.sources.store import StoredTable
from panelytics.sources.tables import load_table


def run(resales: DataFrame, output: str) -> DataFrame:
    """Write and return `resales`, partitioned by year; rows with no valid month go to `quarantine`.

    There is no shuffle, so a skewed year is written by as many tasks as read it.
    """
    spark = resales.sparkSession
    table, quarantine = (
        StoredTable(spark, f"{output}/{name}") for name in ("resales", "quarantine")
    )
    typed_resales = resales.filter(has_valid_month()).select(*typed_resale_columns())
    run_concurrently(
        spark,
        lambda: table.replace(typed_resales, partition_by=["year"]),
        lambda: quarantine.replace(resales.filter(~has_valid_month())),
    )
    return table.read()


def resale_table_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the `resales` table from `data_dir` and publish it with `run`."""
    return run(
        load_table(spark, data_dir, "resales"),
        output or new_scratch_path(spark, "resales"),
    )
