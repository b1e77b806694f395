"""Read CSV exports of any size with Spark's built-in reader, resolving columns by header name."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    instr,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelytics.functions.text import MISSING_TOKENS, null_if_missing
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint
from panelytics.sources.csv_text import BYTE_ORDER_MARK, header_names, split_records
from panelytics.sources.files import HadoopPath
from panelytics.sources.layouts import FileLayout, year_positions
from panelytics.sources.listing import has_hidden_name, list_files
from panelytics.sources.tables import MissingColumnsError

# These options let strings round-trip: whitespace and line breaks are preserved, a null is written
# as an empty field, and an empty string as a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    # When it prunes a field containing doubled quotes, the parser can lose the next field.
    "columnPruning": False,
}
# By default, the multiline parser assumes a file's first line ending is used throughout, and
# normalizes line endings inside quotes. To avoid this, split records on LF, treat an empty CRLF
# line as a comment, and let `_value_at` strip the CR from each record's last field.
_WHOLE_FILE_OPTIONS = {"multiLine": True, "lineSep": "\n", "comment": "\r"}


def read_csv(
    spark: SparkSession,
    location: str,
    layout: FileLayout,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read the layout's columns as strings from a CSV file or directory, in any column order.

    Eagerly raises `MissingColumnsError` if any file is empty or lacks a required column. Supports
    LF, CRLF and mixed line endings, and skips whitespace-only lines. Each file is parsed
    independently of the others.
    """
    positions = layout.positions()
    records = _read_fields(spark, location, layout, positions)
    return records.select(
        *[_value_at(name, missing_tokens).alias(name) for name in positions]
    )


def read_csv_year_cells(
    spark: SparkSession,
    location: str,
    layout: FileLayout,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read like `read_csv`, unpivoting each file's year columns into `year` and `cell`."""
    positions = layout.positions()
    records = _read_fields(
        spark, location, layout, {**positions, "years": year_positions()}
    )
    id_columns = [_value_at(name, missing_tokens).alias(name) for name in positions]
    cells = records.select(*id_columns, "fields", "has_stray_returns", inline("years"))
    return cells.select(
        *positions, "year", _value_at("position", missing_tokens).alias("cell")
    )


def _value_at(position: str, missing_tokens: Sequence[str]) -> Column:
    field = get("fields", col(position) - 1)
    next_field = get("fields", col(position))
    has_trailing_cr = (
        col("has_stray_returns") & field.endswith("\r") & next_field.isNull()
    )
    stripped = when(field != "\r", left(field, length(field) - 1))
    return null_if_missing(
        when(has_trailing_cr, stripped).otherwise(field), missing_tokens
    )


def _read_fields(
    spark: SparkSession,
    location: str,
    layout: FileLayout,
    file_columns: Mapping[str, Column],
) -> DataFrame:
    """Read each record's `fields`, with `file_columns` evaluated against its file's `header`.

    An initial text scan finds each file's header and detects multiline fields. Large files without
    multiline fields are parsed in parallel, line by line. All other files are parsed whole.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    is_large = col("_metadata.file_size") > min_split_bytes
    lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    files = checkpoint(
        _inspect_files(lines, layout, is_large).withColumns(file_columns)
    )
    summary = files.selectExpr(
        "count(*) AS scanned",
        "min(struct(_file, missing)) FILTER (WHERE missing != '') AS fault",
        "max_by(struct(*), size(header)) AS widest",
        "min(struct(header, has_returns)) = max(struct(header, has_returns)) AS all_alike",
        "collect_set(is_large AND NOT spans_lines) AS ways",
        # Collect one path hash per large file that must be read by a single task.
        "collect_list(xxhash64(_file)) FILTER (WHERE is_large AND spans_lines) AS unsplittable",
    ).first()
    # Spark lists zero-byte files but does not scan them. Only the count is fetched from the JVM.
    if summary.scanned < len(lines._jdf.inputFiles()):
        _check_no_empty_files(spark, location, layout)
    if summary.fault:
        raise MissingColumnsError(
            summary.fault["_file"], summary.fault.missing.split(",")
        )
    if summary.widest is None:
        raise MissingColumnsError(location, _required_headers(layout))

    # Fields are read by position. Real names only avoid a header warning for files that match them.
    names = summary.widest.header
    if len({name.lower() for name in names if name}) < len(names):
        names = [f"_c{position}" for position in range(len(names))]
    schema = StructType([StructField(name, StringType()) for name in names])
    # File metadata filters are pushed down to the file listing, so each file is parsed only once.
    is_splittable = is_large & ~xxhash64("_metadata.file_path").isin(
        summary.unsplittable
    )
    parsed_dfs = [
        _parse_records(spark, location, schema, is_splittable, by_line)
        for by_line in summary.ways
    ]
    records, file_columns = reduce(DataFrame.union, parsed_dfs), [
        *file_columns,
        "has_returns",
    ]
    if summary.all_alike and all(
        isinstance(summary.widest[name], int | None) for name in file_columns
    ):
        # Positions are identical across files, so use literals to avoid the join.
        types = dict(files.dtypes)
        records = records.withColumns(
            {n: lit(summary.widest[n]).cast(types[n]) for n in file_columns}
        )
    else:
        records = lookup_join(records, files.select("_file", *file_columns), ["_file"])
    return records.withColumn("has_stray_returns", col("has_returns") & ~col("by_line"))


def _parse_records(
    spark: SparkSession,
    location: str,
    schema: StructType,
    is_splittable: Column,
    by_line: bool,
) -> DataFrame:
    options = CSV_READ_OPTIONS | (
        {"multiLine": False} if by_line else _WHOLE_FILE_OPTIONS
    )
    records = spark.read.options(**options, recursiveFileLookup=True).csv(
        location, schema
    )
    first_field, *other_fields = (
        col("fields")[position] for position in range(len(schema))
    )
    is_blank = (
        first_field.rlike(r"\A[\x00-\x20]+\z")
        & coalesce(*other_fields, lit(None)).isNull()
    )
    return (
        records.filter(is_splittable == by_line)
        .select(col("_metadata.file_path").alias("_file"), array("*").alias("fields"))
        .filter(first_field.isNull() | ~is_blank)
        .withColumn("by_line", lit(by_line))
    )


def _required_headers(layout: FileLayout) -> list[str]:
    return [aliases[0] for aliases in layout.required.values()]


def _check_no_empty_files(
    spark: SparkSession, location: str, layout: FileLayout
) -> None:
    files = list_files(spark, HadoopPath(spark, location).qualified())
    if (
        empty_file := files.filter("length = 0")
        .filter(~has_hidden_name())
        .agg(F.min("path"))
        .first()[0]
    ):
        raise MissingColumnsError(empty_file, _required_headers(layout))


def _inspect_files(lines: DataFrame, layout: FileLayout, is_large: Column) -> DataFrame:
    """Return each `_file` with its `header` (the first non-empty line) and line-ending flags.

    Lines containing no required column name cannot be a valid header. They are set to null so that
    partial aggregation collapses most of a file's lines into one row before the shuffle.
    """
    line = col("value")
    in_first_block = col("_metadata.file_block_start") == 0
    has_column_name = reduce(or_, map(line.contains, chain(*layout.required.values())))
    is_empty = line.isin("", "\r", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\r")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    has_embedded_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    flags = {
        "is_large": is_large,
        "spans_lines": (quote_count % 2 == 1) | has_embedded_cr,
        "ends_in_return": line.endswith("\r"),
        "quotes_return": line.contains('\r"'),
    }
    flag_aggs = [F.max(name).alias(name) for name in flags]
    first_lines = (
        lines.select(
            col("_metadata.file_path").alias("_file"),
            when(in_first_block & has_column_name, concat(line, lit("\n"))).alias(
                "text"
            ),
            when(in_first_block & ~is_empty, monotonically_increasing_id()).alias(
                "position"
            ),
            *[flag.alias(name) for name, flag in flags.items()],
        )
        .groupBy("_file", "text")
        .agg(F.min("position").alias("position"), *flag_aggs)
        .groupBy("_file")
        .agg(min_by("text", "position").alias("text"), *flag_aggs)
    )
    # If a quoted field ends in CR, only the header reliably shows whether the file uses CRLF.
    has_crlf = col("text").endswith("\r\n") | expr(
        "ends_in_return AND NOT quotes_return"
    )
    header = header_names(get(split_records("text"), 0))
    file_headers = first_lines.withColumns({"header": header, "has_returns": has_crlf})
    return file_headers.withColumn("missing", layout.missing()).drop("text")
