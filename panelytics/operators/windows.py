"""Window operators for time series.

Inputs must already be aggregated by period, so series length is bounded by the number of calendar
periods regardless of raw row count. This also holds without keys, when Spark warns of a single
partition. Rolling means and lags are row-based, so missing periods are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from panelytics.functions.numeric import relative_change

# Rolling window size in rows, and test set length in calendar months.
SMOOTHING_ROWS = 3
TEST_MONTHS = 12
TRAIN, TEST = "train", "test"


def series_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by time."""
    return Window.partitionBy(*keys).orderBy(time_col)


def rolling_mean(
    value_col: str,
    window: WindowSpec,
    num_rows: int = SMOOTHING_ROWS,
    min_values: int = 1,
) -> Column:
    """Average the non-null values in the last `num_rows` rows; null if fewer than `min_values`."""
    frame = window.rowsBetween(1 - num_rows, Window.currentRow)
    mean = avg(value_col).over(frame)
    return (
        mean
        if min_values <= 1
        else when(count(value_col).over(frame) >= min_values, mean)
    )


def with_rolling_means(
    df: DataFrame,
    window: WindowSpec,
    value_cols: Sequence[str],
    num_rows: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Add a rolling mean `<column>_roll<num_rows>` per column, requiring only one non-null value."""
    return df.withColumns(
        {f"{c}_roll{num_rows}": rolling_mean(c, window, num_rows) for c in value_cols}
    )


def with_period_change(
    df: DataFrame, window: WindowSpec, value_col: str, lag_col: str, change_col: str
) -> DataFrame:
    """Add the previous row's value as `lag_col` and the relative change as `change_col`."""
    lagged_df = df.withColumn(lag_col, lag(value_col).over(window))
    return lagged_df.withColumn(change_col, relative_change(value_col, lag_col))


def with_train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    test_months: int = TEST_MONTHS,
    usable: Column | None = None,
) -> DataFrame:
    """Add `test_start` and `split`, using each series' last `test_months` calendar months as test.

    Earlier rows are labelled train. Rows that are not `usable` get a null split and are ignored
    when finding the series' last month.
    """
    usable_month = col(month_col) if usable is None else when(usable, col(month_col))
    last_month = F.max(usable_month).over(Window.partitionBy(*keys))
    is_test = usable_month >= col("test_start")
    return df.withColumn(
        "test_start", add_months(last_month, 1 - test_months)
    ).withColumn("split", when(is_test, TEST).when(~is_test, TRAIN))


def fill_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Column | None = None
) -> DataFrame:
    """Add a row with null values for every integer period missing from a series.

    Each series ends at its own last period, or extends to the later period `through` if given.
    """
    gap_end = coalesce(
        lead(period_col).over(series_window(keys, period_col)) - 1,
        col(period_col) if through is None else through,
    )
    is_original = col("_period") == col(period_col)
    value_cols = [
        name for name in df.columns if name != period_col and name not in keys
    ]
    return (
        df.withColumn("_end", gap_end)
        .withColumn("_period", explode(sequence(period_col, "_end")))
        .select(
            *keys,
            col("_period").alias(period_col),
            *[when(is_original, col(name)).alias(name) for name in value_cols],
        )
    )
