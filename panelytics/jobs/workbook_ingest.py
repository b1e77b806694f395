"""Ingest population workbooks into a single long-format table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, when

from panelytics.functions.text import to_number, trim_whitespace
from panelytics.plans.childcare.population import LABEL_COLUMNS, SHEET_YEARS
from panelytics.runtime import cached
from panelytics.sources.files import read_files
from panelytics.sources.listing import has_hidden_name
from panelytics.sources.store import publish, read_table
from panelytics.sources.workbooks import read_year_sheets

# The header follows two title rows and uses these names for the label columns.
HEADER_ROW = 3
LABEL_HEADERS = ("Planning Area", "Subzone", "Age", "Sex")


def sheet_rows(files: DataFrame) -> DataFrame:
    """Parse population workbooks from a DataFrame with `path` and `content` columns."""
    return read_year_sheets(files, list(SHEET_YEARS), LABEL_HEADERS, HEADER_ROW)


def rejected_workbooks(rows: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each file that yielded no data in `sheet_rows`."""
    reason = when(has_hidden_name(), "hidden name").otherwise(col("reason"))
    return rows.dropna(subset="reason").select("path", reason.alias("reason"))


def population_cells(rows: DataFrame) -> DataFrame:
    """Unpivot `sheet_rows` output to one row per year; `pop` is null for non-numeric cells."""
    labels = {name: col("labels")[index] for index, name in enumerate(LABEL_COLUMNS)}
    cleaned_labels = {
        name: label if name == "age" else trim_whitespace(label)
        for name, label in labels.items()
    }
    lineage_columns = ["path", "sheet", "sheet_row"]
    return (
        rows.withColumns(cleaned_labels)
        .select(
            *lineage_columns,
            *LABEL_COLUMNS,
            inline(arrays_zip("years", "cells")).alias("year", "cell")
        )
        .select(
            *lineage_columns, "year", *LABEL_COLUMNS, to_number("cell").alias("pop")
        )
    )


def run(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest `folder` into the `population` and `rejected_workbooks` tables; return `population`."""
    with cached(sheet_rows(read_files(spark, folder)), eager=False) as rows:
        # Write sequentially so the first write parses the workbooks and the second hits the cache.
        publish(output, {"population": population_cells(rows)})
        publish(output, {"rejected_workbooks": rejected_workbooks(rows)})
    return read_table(spark, output, "population")
