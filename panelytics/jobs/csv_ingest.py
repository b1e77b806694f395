"""Validate and ingest CSV files, tracking every rejected file and invalid record.

Each ingestion job writes `rejected_files` and `quarantine` alongside its typed table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from panelytics.functions.dates import parse_month, parse_month_name
from panelytics.functions.text import to_number, to_whole_number
from panelytics.plans.auctions.bidding import NUMERIC_COLUMNS, lot_rejection_reason
from panelytics.plans.childcare.housing import project_columns
from panelytics.plans.resales.inputs import (
    has_valid_month,
    typed_agent_columns,
    typed_resale_columns,
)
from panelytics.runtime import cached, new_scratch_path
from panelytics.sources import layouts
from panelytics.sources.deliveries import (
    VALIDATION_COLUMNS,
    check_files,
    parse_records,
    parse_year_cells,
    split_by_validity,
)
from panelytics.sources.files import read_files
from panelytics.sources.store import publish, read_table
from panelytics.sources.tables import load_table


def check_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate `csv_files`, write `file_checks` and `rejected_files`, and return `file_checks`."""
    output = output or new_scratch_path(spark, "csv-file-check")
    files = load_table(spark, data_dir, "csv_files")
    publish(output, {"file_checks": check_files(files, layouts.LAYOUTS_BY_DATASET)})
    checks = read_table(spark, output, "file_checks")
    rejected_files = checks.filter("NOT accepted").select(
        "path", "dataset", "missing_columns"
    )
    publish(output, {"rejected_files": rejected_files})
    return checks


def ingest_resales(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest a directory of resale files into the typed `resales` table and return it."""
    rejection_reason = when(~has_valid_month(), "unreadable month")
    raw_df = parse_records(read_files(spark, folder), layouts.RESALES, rejection_reason)
    return _write_and_reload(
        raw_df.select("path", *typed_resale_columns(), *VALIDATION_COLUMNS),
        output,
        "resales",
    )


def ingest_agents(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest agent register files into the typed `agent_records` table and return it."""
    rejection_reason = when(
        parse_month_name("transaction_date").isNull(), "unreadable transaction_date"
    )
    raw_df = parse_records(
        read_files(spark, folder), layouts.AGENT_RECORDS, rejection_reason
    )
    return _write_and_reload(
        raw_df.select("path", *typed_agent_columns(), *VALIDATION_COLUMNS),
        output,
        "agent_records",
    )


def ingest_auctions(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest a directory of auction files into the typed `auctions` table and return it."""
    records = parse_records(
        read_files(spark, folder), layouts.AUCTIONS, lot_rejection_reason()
    ).select(
        "path",
        "market",
        parse_month("month").alias("month_dt"),
        to_whole_number("bidding_no").alias("bidding_no"),
        "vehicle_class",
        *[to_number(name).alias(name) for name in NUMERIC_COLUMNS],
        *VALIDATION_COLUMNS,
    )
    return _write_and_reload(records, output, "auctions")


def ingest_housing(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest housing files with either header format into the `housing` table and return it."""
    raw_df = parse_records(read_files(spark, folder), layouts.HOUSING)
    records = raw_df.select(
        "path", "project_name", *project_columns(raw_df), "remarks", *VALIDATION_COLUMNS
    )
    return _write_and_reload(records, output, "housing")


def ingest_indicators(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Unpivot indicator files with any year columns into the `indicators` table and return it."""
    records = parse_year_cells(read_files(spark, folder), layouts.INDICATORS).select(
        "path",
        "data_series",
        "planning_area",
        "year",
        to_number("cell").alias("value"),
        *VALIDATION_COLUMNS,
    )
    return _write_and_reload(records, output, "indicators")


def _write_and_reload(records: DataFrame, output: str, table_name: str) -> DataFrame:
    with cached(records):
        valid_df, invalid_df, rejected_files = split_by_validity(records)
        publish(
            output,
            {
                table_name: valid_df,
                "quarantine": invalid_df,
                "rejected_files": rejected_files,
            },
        )
    return read_table(records.sparkSession, output, table_name)
