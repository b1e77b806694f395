"""Month, quarter and period label expressions. Months are represented by their first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    find_in_set,
    floor,
    lit,
    lpad,
    make_date,
    quarter,
    substring,
    try_to_date,
    when,
)

from panelytics.functions.columns import ColumnOrName, as_column
from panelytics.functions.text import is_full_match, raise_if_null, trim_whitespace

MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
NUMERIC_MONTH_PATTERN = "[0-9]{4}-(?:0?[1-9]|1[0-2])"
NAMED_MONTH_PATTERN = f"(?:{MONTH_NAMES.replace(',', '|')})-[0-9]{{4}}"


def parse_month(text: ColumnOrName) -> Column:
    """Parse a month like `2017-01` or `2017-1`, with no padding. Return null if invalid."""
    return when(
        is_full_match(text, NUMERIC_MONTH_PATTERN), as_column(text).try_cast("date")
    )


def parse_month_strict(text: ColumnOrName) -> Column:
    """Parse a month with `parse_month`, failing the job on invalid input."""
    return raise_if_null(parse_month(text), text, "a month written as yyyy-MM")


def parse_month_name(text: ColumnOrName) -> Column:
    """Parse a month like `JAN-2017`, ignoring case and padding. Return null if invalid."""
    text, trimmed = as_column(text), trim_whitespace(text)
    month = find_in_set(substring(text, 1, 3), lit(MONTH_NAMES))
    year = substring(text, 5, 4).try_cast("int")
    # Fast path: `try_to_date` could handle both branches, but is 3x slower on the common format.
    return when(
        is_full_match(text, NAMED_MONTH_PATTERN), make_date(year, month, lit(1))
    ).when(
        is_full_match(trimmed, f"(?i){NAMED_MONTH_PATTERN}"),
        try_to_date(trimmed, "MMM-yyyy"),
    )


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the given year."""
    return make_date(year, lit(1), lit(1))


def month_index(date: ColumnOrName, base_year: Column | int) -> Column:
    """Return the zero-based month offset from January of `base_year`."""
    return (F.year(date) - base_year) * 12 + F.month(date) - 1


def month_from_index(index: ColumnOrName, base_year: int) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return add_months(year_start(lit(base_year)), as_column(index))


def quarter_index(date: ColumnOrName) -> Column:
    """Return an index that increments by one each calendar quarter."""
    return F.year(date) * 4 + quarter(date) - 1


def quarter_label_from_index(index: ColumnOrName) -> Column:
    """Format a `quarter_index` as a label like `2020Q2`."""
    index = as_column(index)
    year = lpad(floor(index / 4).cast("string"), 4, "0")
    return concat(year, lit("Q"), (index % 4 + 1).cast("string"))


def quarter_label(date: ColumnOrName) -> Column:
    """Format the date's calendar quarter as a label like `2020Q2`."""
    return quarter_label_from_index(quarter_index(date))


def label_period(
    time: ColumnOrName, cutoff: object, pre: str = "pre", post: str = "post"
) -> Column:
    """Return `pre` for times before the cutoff and `post` for times on or after it."""
    time = as_column(time)
    return when(time < cutoff, pre).when(time >= cutoff, post)
