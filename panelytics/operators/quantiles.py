"""Exact medians, quantiles and summary statistics for groups of any size.

Spark's exact `percentile` keeps all distinct values of a group in one task. Here rows are first
aggregated into a frequency table, which distributes large groups across the cluster. Groups that
still have too many distinct values are compressed until they fit, keeping the requested quantiles
exact.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    percentile_approx,
    regr_sxy,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelytics.functions.aggregates import sum_or_zero
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

FREQUENCY_COLUMN = "frequency"
MAX_VALUES_PER_TASK = 1_000_000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Slices per requested quantile. Each compression pass leaves at most three of them uncompressed.
_SLICES_PER_QUANTILE = 64


def value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `frequency` and any `extra_aggs` per group and distinct value, including null."""
    return df.groupBy(*keys, value_col).agg(
        F.count("*").alias(FREQUENCY_COLUMN), *extra_aggs
    )


def row_count() -> Column:
    """Aggregate a frequency table to its source row count."""
    return sum_or_zero(FREQUENCY_COLUMN)


def value_count(value_col: str) -> Column:
    """Aggregate a frequency table to the number of source rows with a non-null value."""
    return sum_or_zero(when(col(value_col).isNotNull(), col(FREQUENCY_COLUMN)))


def value_mean(value_col: str) -> Column:
    """Aggregate a frequency table to its frequency-weighted mean."""
    return try_divide(
        F.sum(col(value_col) * col(FREQUENCY_COLUMN)), value_count(value_col)
    )


def value_stddev(value_col: str) -> Column:
    """Aggregate a frequency table to its sample standard deviation; null for fewer than two values.

    The weighted sum of squares is computed from co-moments, because a naive sum of squares loses
    precision when the values are large and close together.
    """
    x = col(value_col)
    weight = col(FREQUENCY_COLUMN)
    count = value_count(value_col)
    sum_squares = regr_sxy(weight * x, x) - value_mean(value_col) * regr_sxy(weight, x)
    return when(count > 1, sqrt(greatest(sum_squares, lit(0.0)) / (count - 1)))


def exact_quantiles(
    freq_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Summarise a `value_frequencies` table as one row per group, with a column per named quantile.

    Quantiles use linear interpolation. `extra_aggs` are additional aggregates over the frequency
    table. No task sorts more than `max_values` values of a group.
    """
    if max_values < 2 * _SLICES_PER_QUANTILE * len(quantiles):
        raise ValueError(
            f"max_values must be at least {2 * _SLICES_PER_QUANTILE} per quantile."
        )
    quantile_aggs = [
        _quantile(value_col, p).alias(name) for name, p in quantiles.items()
    ]

    def sort_and_aggregate(df: DataFrame) -> DataFrame:
        return (
            _with_ranks(df, keys, value_col)
            .groupBy(*keys)
            .agg(*extra_aggs, *quantile_aggs)
        )

    # A single struct join key also works when key values are null or `keys` is empty.
    keyed_df = checkpoint(freq_df).withColumn(
        "_group", struct(lit(0).alias("_all"), *keys)
    )
    skewed_groups_df = _find_skewed_groups(keyed_df, max_values)
    if skewed_groups_df.isEmpty():
        return sort_and_aggregate(keyed_df)

    flagged_df = lookup_join(keyed_df, skewed_groups_df, ["_group"], "left")
    large_df = flagged_df.filter("_values IS NOT NULL")
    small_df = flagged_df.filter("_values IS NULL")
    values_df = large_df.select("_group", value_col, FREQUENCY_COLUMN).dropna(
        subset=value_col
    )
    while True:
        values_df = checkpoint(
            _compress_frequencies(values_df, value_col, list(quantiles.values()))
        )
        if _find_skewed_groups(values_df, max_values).isEmpty():
            break
    summary_df = large_df.groupBy("_group", *keys).agg(
        F.count("*").alias("_values"), *extra_aggs
    )
    quantiles_df = (
        _with_ranks(values_df, ["_group"], value_col)
        .groupBy("_group")
        .agg(*quantile_aggs)
    )
    large_stats_df = summary_df.join(quantiles_df, "_group").drop("_group", "_values")
    return (
        sort_and_aggregate(small_df).unionByName(large_stats_df)
        if keys
        else large_stats_df
    )


def _find_skewed_groups(freq_df: DataFrame, max_values: int) -> DataFrame:
    group_sizes_df = freq_df.groupBy("_group").agg(F.count("*").alias("_values"))
    return group_sizes_df.filter(col("_values") > max_values)


def _with_ranks(freq_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's highest zero-based rank as `_rank` and the group maximum as `_top_rank`."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(FREQUENCY_COLUMN)))
    frame_ends = {"_rank": Window.currentRow, "_top_rank": Window.unboundedFollowing}
    return freq_df.withColumns(
        {
            name: non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            - 1
            for name, end in frame_ends.items()
        }
    )


def _quantile(value_col: str, probability: float) -> Column:
    position = col("_top_rank") * probability
    lower, upper = (
        F.min(when(col("_rank") >= rank, col(value_col)))
        for rank in (floor(position), ceil(position))
    )
    weight = F.min(position % 1)
    return when(weight == 0.5, (lower + upper) / 2).otherwise(
        lower + weight * (upper - lower)
    )


def _compress_frequencies(
    freq_df: DataFrame, value_col: str, probabilities: list[float]
) -> DataFrame:
    """Compress each group to a few percent of its values, keeping the requested quantiles exact.

    Approximate percentiles split the group into contiguous slices. A slice with no target rank is
    collapsed to its minimum value and total frequency, which preserves all ranks outside it.
    """
    num_slices = _SLICES_PER_QUANTILE * len(probabilities)
    fractions = [i / num_slices for i in range(1, num_slices)]
    boundaries = percentile_approx(value_col, fractions, 10 * num_slices).alias("_cuts")
    sliced_df = lookup_join(
        freq_df, freq_df.groupBy("_group").agg(boundaries), ["_group"]
    )
    # Binary search for the number of slice boundaries below the value.
    sliced_df = sliced_df.withColumn("_slice", lit(0))
    for bit in reversed(range(num_slices.bit_length())):
        candidate = col("_slice") + 2**bit
        is_below = try_element_at("_cuts", candidate) < col(value_col)
        sliced_df = sliced_df.withColumn(
            "_slice", when(is_below, candidate).otherwise(col("_slice"))
        )
    sliced_df = sliced_df.drop("_cuts")

    group_window = Window.partitionBy("_group")
    next_rank = F.sum("_rows").over(group_window.orderBy("_slice"))
    first_rank = next_rank - col("_rows")
    positions = [p * (F.sum("_rows").over(group_window) - 1) for p in probabilities]
    has_target_rank = reduce(
        or_, [pos.between(first_rank - 1, next_rank) for pos in positions]
    )
    replacements_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(F.sum(FREQUENCY_COLUMN).alias("_rows"), F.min(value_col).alias("_lowest"))
        .select(
            "_group",
            "_slice",
            when(~has_target_rank, col("_lowest")).alias("_stand_in"),
        )
    )
    return (
        lookup_join(sliced_df, replacements_df, ["_group", "_slice"], "left")
        .groupBy("_group", coalesce("_stand_in", value_col).alias(value_col))
        .agg(F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN))
    )


def describe_exact(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute rows, count (of non-null values), mean, std, min, max, p25, p50 and p75 per group."""
    return exact_quantiles(
        value_frequencies(df, keys, value_col),
        keys,
        value_col,
        QUARTILES,
        row_count().alias("rows"),
        value_count(value_col).alias("count"),
        value_mean(value_col).alias("mean"),
        value_stddev(value_col).alias("std"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
