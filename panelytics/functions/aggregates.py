"""Aggregate expressions with fixed-size state, allowing map-side aggregation at any group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, sqrt, stddev_pop, try_divide

from panelytics.functions.columns import ColumnOrName, as_column
from panelytics.functions.numeric import floored_ratio

# A series is treated as constant if its population standard deviation is below this threshold.
CONSTANT_TOLERANCE = 1e-6
MACHINE_EPSILON = 2.0**-52


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if all values are null."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean, or null if the weights sum to 0.

    Rows with a null value still add their weight to the denominator, biasing the mean toward 0.
    """
    return try_divide(
        sum_or_zero(as_column(value) * as_column(weight)), sum_or_zero(weight)
    )


def is_constant(value: ColumnOrName, tolerance: float = CONSTANT_TOLERANCE) -> Column:
    """Return whether the non-null values are constant within `tolerance`."""
    return stddev_pop(value) < tolerance


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return sqrt(avg(error * error))


def mape(
    actual: ColumnOrName, predicted: ColumnOrName, floor: float = MACHINE_EPSILON
) -> Column:
    """Return mean absolute percentage error as a fraction; `floor` is the minimum denominator."""
    error = as_column(actual) - as_column(predicted)
    return avg(floored_ratio(F.abs(error), F.abs(actual), floor))
