"""Data quality report on parse failures that the studies' lenient parsing would otherwise hide."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, min_by, struct, when

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.dates import parse_month, parse_month_name
from panelytics.functions.text import to_number, to_whole_number
from panelytics.plans.auctions.bidding import NUMERIC_COLUMNS
from panelytics.sources.tables import load_table

Parsers = Mapping[str, Callable[[str], Column]]

PARSED_COLUMNS: Mapping[str, Parsers] = {
    "resales": {"month": parse_month, "resale_price": to_number},
    "agent_records": {"transaction_date": parse_month_name},
    "auctions": {
        "month": parse_month,
        "bidding_no": to_whole_number,
        **dict.fromkeys(NUMERIC_COLUMNS, to_number),
    },
    "housing": {
        "estimated_completion_year": to_whole_number,
        "total_number_of_units": to_number,
    },
}


def profile_parse_failures(df: DataFrame, parsers: Parsers) -> DataFrame:
    """Count total, null and unparseable values per column in a single scan.

    Also reports each column's most frequent unparseable value.
    """
    # Map parseable values to null and wrap the rest in a struct, so most rows share a grouping key.
    failure_columns = [
        when(parse(name).isNull(), struct(name)).alias(name)
        for name, parse in parsers.items()
    ]
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            (col(name).isNotNull() & col(name)[name].isNull()).alias("is_null"),
            col(name)[name].alias("text"),
        )
        for name in parsers
    ]
    value_counts = (
        df.groupBy(*failure_columns)
        .count()
        .select(inline(array(*column_structs)), "count")
        .groupBy("column_name", "is_null", "text")
        .agg(F.sum("count").alias("count"))
    )
    # Ensure one output row per column even when the input is empty.
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(parsers))).alias("column_name")
    )
    count = col("count")
    is_unparseable = col("text").isNotNull()
    frequency_sort_key = when(is_unparseable, struct(-count, "text"))
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("total_cells"),
            sum_or_zero(when(col("is_null"), count)).alias("null_cells"),
            sum_or_zero(when(is_unparseable, count)).alias("unreadable_cells"),
            min_by("text", frequency_sort_key).alias("commonest_unreadable"),
        )
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `profile_parse_failures` on every raw column that a study parses."""
    reports = [
        profile_parse_failures(load_table(spark, data_dir, source), parsers).select(
            lit(source).alias("source"), "*"
        )
        for source, parsers in PARSED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, reports)
