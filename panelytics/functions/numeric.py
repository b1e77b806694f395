"""Safe arithmetic expressions. Nulls propagate, unlike in Spark's `greatest` and `least`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    greatest,
    least,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from panelytics.functions.columns import ColumnOrName, as_column

LOG_FLOOR = 1e-9

# Rounding precision that keeps floating-point error from affecting comparisons and ceilings.
STABLE_DECIMALS = 9


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip the value to the given bounds."""
    value = clipped = as_column(value)
    if lower is not None:
        clipped = greatest(clipped, lit(lower))
    if upper is not None:
        clipped = least(clipped, lit(upper))
    return when(value.isNotNull(), clipped)


def floored_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, floor: float = 1.0
) -> Column:
    """Return `numerator / max(denominator, floor)`."""
    return as_column(numerator) / clip(denominator, lower=floor)


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change, `(current - previous) / max(previous, 1)`."""
    return floored_ratio(as_column(current) - as_column(previous), previous)


def safe_log(value: ColumnOrName, floor: float = LOG_FLOOR) -> Column:
    """Return the natural logarithm of `max(value, floor)`."""
    return log(clip(value, lower=floor))


def apply_elasticity(
    level: ColumnOrName,
    elasticity: ColumnOrName,
    supply_delta: ColumnOrName,
    supply: ColumnOrName,
) -> Column:
    """Scale `level` for a supply change at constant elasticity; null if old or new supply <= 0."""
    supply = as_column(supply)
    growth = 1 + try_divide(supply_delta, supply)
    return when(
        (supply > 0) & (growth > 0), as_column(level) * F.pow(growth, elasticity)
    )


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Scale by a power of ten, round half to even, and scale back.

    Spark's `bround` rounds the decimal representation instead and differs on values such as 1.015.
    """
    scale = float(10**digits)
    return rint(as_column(value) * scale) / scale


def round_to_long(value: ColumnOrName) -> Column:
    """Round half to even and cast to bigint."""
    return rint(value).cast("bigint")


def units_required(demand: ColumnOrName, capacity: Column | int) -> Column:
    """Return the number of units needed to meet `demand` at `capacity` per unit, rounded up."""
    return ceil(F.round(as_column(demand) / capacity, STABLE_DECIMALS))
