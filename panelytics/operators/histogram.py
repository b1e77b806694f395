"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelytics.operators.joins import lookup_join, global_aggregate

DEFAULT_BINS = 30


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count each group's non-null values in equal-width bins between its minimum and maximum.

    Returns keys, bin, bin_low, bin_high, count and the group's total, including empty bins. All
    bins but the last exclude their upper edge. A constant group's range is padded by 0.5 per side.
    The input is scanned twice, for the bounds and for the counts, and only counts are shuffled.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    values_df = df.select(*keys, value_col).dropna(subset=[*keys, value_col])
    padding = when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    bounds = struct(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
    )
    if keys:
        with_bounds_df = lookup_join(
            values_df, values_df.groupBy(*keys).agg(bounds.alias("_bounds")), keys
        )
    else:
        with_bounds_df = values_df.withColumn(
            "_bounds", global_aggregate(values_df, bounds)
        )

    counts_df = (
        with_bounds_df.withColumn("bin", _bin_index(col(value_col), num_bins))
        .groupBy(*keys, "_bounds", "bin")
        .count()
        .groupBy(*keys, "_bounds")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("_counts"),
            F.sum("count").alias("total"),
        )
    )
    index = col("bin")
    return counts_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        *keys,
        "bin",
        _bin_edge(index, num_bins).alias("bin_low"),
        _bin_edge(index + 1, num_bins).alias("bin_high"),
        coalesce(try_element_at("_counts", index), lit(0)).alias("count"),
        "total",
    )


def _bin_edge(index: Column, num_bins: int) -> Column:
    low = col("_bounds.low")
    high = col("_bounds.high")
    return when(index == num_bins, high).otherwise(
        low + index * ((high - low) / num_bins)
    )


def _bin_index(value: Column, num_bins: int) -> Column:
    """Return the bin index, checked against the bin edges to correct off-by-one rounding errors."""
    low = col("_bounds.low")
    high = col("_bounds.high")
    estimate = least(
        floor(try_divide(value - low, high - low) * num_bins), lit(num_bins - 1)
    )
    return (
        when(value < _bin_edge(estimate, num_bins), estimate - 1)
        .when(
            (value >= _bin_edge(estimate + 1, num_bins)) & (estimate < num_bins - 1),
            estimate + 1,
        )
        .otherwise(estimate)
        .cast("int")
    )
