"""Parse and validate CSV deliveries: many smaller files with varying headers and malformed records.

Spark's CSV reader applies one header to all files and does not expose per-record field counts,
so deliveries are read whole and split by `csv_text`. For exports of any size, see `csv_export`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    lit,
    posexplode,
    transform,
    try_element_at,
    when,
)

from panelytics.functions.text import null_if_missing
from panelytics.sources.csv_text import (
    header_names,
    split_fields,
    split_records,
    unquote,
)
from panelytics.sources.layouts import FileLayout, year_positions
from panelytics.sources.listing import has_hidden_name

LARGE_FILE_BYTES = 8 * 1024 * 1024

# Columns from `parse_records` that `split_by_validity` requires, in addition to `path`.
VALIDATION_COLUMNS = ("missing_columns", "number", "reason", "record")


def check_files(files: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Report missing headers and field count mismatches per `path`, `dataset` and `content` row."""
    missing_by_dataset = [
        when(col("dataset") == name, layout.missing())
        for name, layout in layouts.items()
    ]
    header_width = array_size("header")
    field_count_diffs = transform(
        "records", lambda record: array_size(split_fields(record)) - header_width
    )
    return (
        _with_header(files)
        .withColumns(
            {
                "missing_columns": coalesce(*missing_by_dataset, lit("")),
                "surplus": field_count_diffs,
            }
        )
        .selectExpr(
            "path",
            "dataset",
            "missing_columns = '' AS accepted",
            "missing_columns",
            "bigint(size(surplus)) AS records",
            "bigint(size(filter(surplus, n -> n > 0))) AS long_records",
            "bigint(size(filter(surplus, n -> n < 0))) AS short_records",
        )
    )


def parse_records(
    files: DataFrame,
    layout: FileLayout,
    error_reason: Column | None = None,
    **file_columns: Column
) -> DataFrame:
    """Parse a batch or stream of files into records with the layout's columns as strings.

    A record gets a `reason` if it has too many fields or `error_reason` is non-null. A file that
    lacks a required header yields a single row with its `missing_columns`. `file_columns` adds
    expressions over the header. Use `split_by_validity` to separate the three kinds of row.
    """
    positions = layout.positions()
    file_columns |= {
        "missing_columns": layout.missing(),
        "width": array_size("header"),
        **positions,
    }
    accepted_records = when(col("missing_columns") == "", col("records"))
    records = posexplode(accepted_records.otherwise(array(lit(None)))).alias(
        "number", "record"
    )

    def explode_records(file_filter: Column) -> DataFrame:
        parsed_files = _with_header(files.filter(file_filter)).withColumns(file_columns)
        return parsed_files.select("path", *file_columns, records)

    # A single task must split each file, so repartition large files' records for parallel parsing.
    is_large = col("length") > LARGE_FILE_BYTES
    rebalanced = explode_records(~is_large).unionByName(
        explode_records(is_large).repartition("path", "number")
    )
    extra_fields_reason = when(array_size("fields") > col("width"), "too many fields")
    return (
        rebalanced.withColumn("fields", split_fields("record"))
        .withColumns({name: _field_at(name) for name in positions})
        .withColumn("reason", extra_fields_reason.otherwise(error_reason))
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
    )


def parse_year_cells(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse like `parse_records`, unpivoting valid records' year columns into `year` and `cell`."""
    return (
        parse_records(files, layout, years=year_positions())
        .select("*", inline_outer(when(_is_valid(), col("years"))))
        .filter(col("year").isNotNull() | ~_is_valid())
        .withColumn("cell", _field_at("position"))
    )


def split_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `parse_records` output into valid records, raw invalid records and rejected files."""
    is_rejected = col("missing_columns") != ""
    record_number = (col("number") + 1).alias("record_number")
    rejection_reason = (
        when(has_hidden_name(), "hidden name")
        .otherwise("missing columns")
        .alias("reason")
    )
    return (
        records.filter(_is_valid()).drop(*VALIDATION_COLUMNS),
        records.filter(~_is_valid() & ~is_rejected).select(
            "path", record_number, "reason", "record"
        ),
        records.filter(is_rejected).select("path", "missing_columns", rejection_reason),
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's `header` names and data `records`."""
    parsed_files = files.withColumn(
        "_all", split_records(col("content").cast("string"))
    )
    data_records = F.slice("_all", 2, array_size("_all"))
    return parsed_files.withColumns(
        {"header": header_names(get("_all", 0)), "records": data_records}
    )


def _field_at(position: str) -> Column:
    return null_if_missing(unquote(try_element_at("fields", position)))


def _is_valid() -> Column:
    return expr("missing_columns = '' AND reason IS NULL")
