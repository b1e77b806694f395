"""Parse and filter raw or typed resales and agent records. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper, year

from panelytics.functions.dates import parse_month, parse_month_name, parse_month_strict
from panelytics.functions.text import (
    null_if_empty,
    normalize_label,
    to_number,
    to_whole_number,
    trim_whitespace,
)

AGENT_ID_COLUMN = "salesperson_reg_num"
ADDRESS_COLUMNS = ("block", "street_name", "storey_range")

# The market segment served by the portal, which launched in January of LAUNCH_YEAR.
PROPERTY_TYPE = "HDB"
TRANSACTION_TYPE = "RESALE"
LAUNCH_YEAR = 2018


def parse_resales(resales: DataFrame) -> DataFrame:
    """Return resales with `month_dt` and `price`. Null months are dropped; malformed ones fail the job."""
    if "month" not in resales.columns:
        return resales.dropna(subset="month_dt").withColumn(
            "price", col("resale_price")
        )
    return resales.dropna(subset="month").withColumns(
        {"month_dt": parse_month_strict("month"), "price": to_number("resale_price")}
    )


def has_valid_month() -> Column:
    """Check whether `parse_resales` would accept a raw resale, for jobs that quarantine invalid rows."""
    return parse_month("month").isNotNull()


def typed_resale_columns() -> list[Column]:
    """Return typed column expressions for raw resales. Unparseable values become null."""
    month = parse_month("month")
    return [
        year(month).alias("year"),
        month.alias("month_dt"),
        *[normalize_label(name).alias(name) for name in ("town", "flat_type")],
        *map(col, ADDRESS_COLUMNS),
        to_number("floor_area_sqm").alias("floor_area_sqm"),
        to_whole_number("lease_commence_date").alias("lease_commence_year"),
        to_number("resale_price").alias("resale_price"),
    ]


def typed_agent_columns() -> list[Column]:
    """Return column expressions for raw agent records, parsing the month and uppercasing labels."""
    return [
        parse_month_name("transaction_date").alias("month_dt"),
        *map(col, (AGENT_ID_COLUMN, "salesperson_name")),
        *[upper(name).alias(name) for name in ("property_type", "transaction_type")],
        col("represented"),
        normalize_label("town").alias("town"),
        col("general_location"),
    ]


def filter_dated_records(agent_records: DataFrame) -> DataFrame:
    """Return agent records with a valid `month_dt`. Empty agent IDs become null."""
    return _parse_agent_records(agent_records).filter(col("month_dt").isNotNull())


def is_engagement() -> Column:
    """Check whether an agent record is one side of a flat resale (case-insensitive, without trimming)."""
    return (upper("property_type") == PROPERTY_TYPE) & (
        upper("transaction_type") == TRANSACTION_TYPE
    )


def filter_engagements(
    agent_records: DataFrame, keep_undated: bool = False
) -> DataFrame:
    """Return records with a valid date in which an agent represented one side of a flat resale.

    The null-date filter makes Spark parse each date twice. Set `keep_undated` to defer that filter.
    """
    engagements = agent_records.filter(is_engagement())
    return (
        _parse_agent_records(engagements)
        if keep_undated
        else filter_dated_records(engagements)
    )


def clean_required_labels(df: DataFrame, *columns: str) -> DataFrame:
    """Trim and uppercase the given label columns, dropping rows where any is null or blank."""
    for column in columns:
        df = df.filter(trim_whitespace(column) != "").withColumn(
            column, normalize_label(column)
        )
    return df


def _parse_agent_records(agent_records: DataFrame) -> DataFrame:
    if "transaction_date" in agent_records.columns:
        agent_records = agent_records.withColumn(
            "month_dt", parse_month_name("transaction_date")
        )
    return agent_records.withColumn(AGENT_ID_COLUMN, null_if_empty(AGENT_ID_COLUMN))
