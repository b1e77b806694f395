"""Aggregate raw auction lots to one row per bidding round and compute descriptive statistics.

A series is the set of rounds that share `keys`: by default a market and vehicle class. Lots are
aggregated before partitioning by series, so the auction calendar bounds the size of every series.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    last,
    lit,
    replace,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    year,
)

from panelytics.functions.aggregates import is_constant, sum_or_zero, weighted_mean
from panelytics.functions.dates import (
    month_index,
    parse_month,
    quarter_index,
    quarter_label,
    parse_month_strict,
)
from panelytics.functions.numeric import floored_ratio, relative_change
from panelytics.functions.text import (
    has_thousands_separators,
    raise_if_null,
    to_number,
    to_whole_number,
    remove_thousands_separators,
)
from panelytics.operators.joins import global_aggregate
from panelytics.operators.windows import SMOOTHING_ROWS, series_window, rolling_mean

SERIES_KEYS = ("market", "vehicle_class")
ROUND_KEYS = ("month_dt", "bidding_no")
COUNT_COLUMNS = ("quota", "bids_success", "bids_received")
NUMERIC_COLUMNS = (*COUNT_COLUMNS, "premium")
SUPPLY_COLUMNS = (
    "quarter_quota_total",
    "previous_quarter_quota",
    "quarter_quota_change_pct",
)

# The two permit categories for cars.
VEHICLE_CLASSES = ("Category A", "Category B")


def lot_rejection_reason() -> Column:
    """Return the reason a raw lot cannot be assigned to a round, or null if it is valid."""
    return when(parse_month("month").isNull(), "unreadable month").when(
        to_whole_number("bidding_no").isNull(), "unreadable bidding_no"
    )


def parse_lots(
    auctions: DataFrame, vehicle_classes: Sequence[str] = VEHICLE_CLASSES
) -> DataFrame:
    """Filter lots by vehicle class and parse their round keys. An invalid key fails the job.

    Already typed input from a load is not parsed again; its null markets are replaced with "".
    """
    filtered = auctions.filter(col("vehicle_class").isin(*vehicle_classes))
    if "month" not in auctions.columns:
        return filtered.fillna("", "market")
    bidding_no = raise_if_null(
        to_whole_number("bidding_no"), "bidding_no", "a whole bidding_no"
    )
    return filtered.withColumns(
        {"month_dt": parse_month_strict("month"), "bidding_no": bidding_no}
    )


def _round_aggregates(suffix: str = "") -> list[Column]:
    premium = weighted_mean(f"premium{suffix}", f"quota{suffix}").alias(
        f"premium{suffix}"
    )
    return [
        *[sum_or_zero(name + suffix).alias(name + suffix) for name in COUNT_COLUMNS],
        premium,
    ]


def aggregate_lots(
    lots: DataFrame, keys: Sequence[str] = SERIES_KEYS, parse_thousands: bool = False
) -> DataFrame:
    """Aggregate parsed lots by round, with a quota-weighted premium. Supports streaming input.

    A value like `1,234` is treated as null unless `parse_thousands` is set.
    """
    unparsed_columns = [
        name
        for name, dtype in lots.dtypes
        if name in NUMERIC_COLUMNS and dtype != "double"
    ]
    inputs = {
        name: remove_thousands_separators(name) if parse_thousands else name
        for name in unparsed_columns
    }
    parsed = lots.withColumns(
        {name: to_number(column) for name, column in inputs.items()}
    )
    return parsed.groupBy(*keys, *ROUND_KEYS).agg(*_round_aggregates())


def with_derived_columns(
    totals: DataFrame, base_year: Column | None = None
) -> DataFrame:
    """Add the quarter, the bid pressure, and a `time_index` of months since January of `base_year`.

    `base_year` defaults to the earliest year across all series.
    """
    base_year = (
        global_aggregate(totals, year(F.min("month_dt")))
        if base_year is None
        else base_year
    )
    return totals.withColumn("base_year", base_year).withColumns(
        {
            "quarter": quarter_label("month_dt"),
            "quarter_no": quarter_index("month_dt"),
            "time_index": month_index("month_dt", col("base_year")),
            "bid_pressure": floored_ratio("bids_received", "quota"),
        }
    )


def auction_rounds(
    auctions: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    vehicle_classes: Sequence[str] = VEHICLE_CLASSES,
    parse_thousands: bool = False,
) -> DataFrame:
    """Aggregate raw `auctions` to one row per series and round, and add the derived columns."""
    return with_derived_columns(
        aggregate_lots(parse_lots(auctions, vehicle_classes), keys, parse_thousands)
    )


def with_quarterly_supply(
    rounds: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add each series' total quota for the current and previous quarter, and the relative change."""
    window = series_window(keys, "quarter_no")
    current_col, previous_col, change_col = SUPPLY_COLUMNS
    preceding_quarters = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        rounds.withColumn(current_col, F.sum("quota").over(window.rangeBetween(0, 0)))
        .withColumn(previous_col, last(current_col).over(preceding_quarters))
        .withColumn(change_col, relative_change(current_col, previous_col))
    )


def coverage_summary(rounds: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Summarize each series with its date range, round count and per-round averages."""
    return (
        with_quarterly_supply(rounds, keys)
        .groupBy(*keys)
        .agg(
            F.min("month_dt").alias("start_month"),
            F.max("month_dt").alias("end_month"),
            count("*").alias("observations"),
            avg("quota").alias("avg_quota"),
            avg("quarter_quota_total").alias("avg_quarter_quota"),
            avg("premium").alias("avg_price"),
            avg("bid_pressure").alias("avg_bid_pressure"),
        )
    )


def monthly_price_supply(
    rounds: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    window_size: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Aggregate rounds by month and add rolling means of premium and quota (full windows only)."""
    # Repartition by series so the monthly aggregation and the rolling window share one shuffle.
    by_month = rounds.repartition(*keys).groupBy(*keys, "month_dt")
    monthly = by_month.agg(
        avg("premium").alias("premium"),
        F.sum("quota").alias("quota"),
        avg("bid_pressure").alias("bid_pressure"),
    )
    window = series_window(keys, "month_dt")
    return monthly.withColumns(
        {
            f"{name}_sm": rolling_mean(name, window, window_size, window_size)
            for name in ("premium", "quota")
        }
    )


def bid_pressure_regression(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the correlation and OLS fit of monthly premium on bid pressure for each series."""
    pressure_varies = ~is_constant("bid_pressure")
    premium_varies = ~is_constant("premium")
    covariance = covar_pop("bid_pressure", "premium")
    correlation = try_divide(
        covariance, stddev_pop("bid_pressure") * stddev_pop("premium")
    )
    raw_slope = when(premium_varies, try_divide(covariance, var_pop("bid_pressure")))
    slope = when(pressure_varies, raw_slope.otherwise(0.0))
    return (
        monthly.dropna(subset="premium")
        .groupBy(*keys)
        .agg(
            count("*").alias("months"),
            when(pressure_varies & premium_varies, correlation).alias("correlation"),
            slope.alias("slope"),
            (avg("premium") - slope * avg("bid_pressure")).alias("intercept"),
        )
    )


def audit_thousands_separators(
    lots: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return rounds whose lots contain values like `1,234`, with totals before and after repair."""
    flags = {
        f"{name}_separated": has_thousands_separators(name) for name in NUMERIC_COLUMNS
    }
    repaired = {
        f"{name}_repaired": to_number(when(col(flag), replace(name, lit(","))))
        for name, flag in zip(NUMERIC_COLUMNS, flags)
    }
    separated_cells = reduce(add, map(count_if, flags)).alias("separated_cells")
    return (
        lots.withColumns(flags)
        .withColumns(
            {**repaired, **{name: to_number(name) for name in NUMERIC_COLUMNS}}
        )
        .withColumns(
            {
                target: coalesce(target, source)
                for source, target in zip(NUMERIC_COLUMNS, repaired)
            }
        )
        .groupBy(*keys, *ROUND_KEYS)
        .agg(separated_cells, *_round_aggregates(), *_round_aggregates("_repaired"))
        .filter(col("separated_cells") > 0)
    )
