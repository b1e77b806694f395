"""Text cleaning and numeric parsing. Parsers return null on invalid input instead of raising."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    nullif,
    raise_error,
    replace,
    upper,
    when,
)

from panelytics.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# CSV field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
THOUSANDS_SEPARATED_PATTERN = r"[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?"

# Fast-path patterns: nearly all real values match, and matching is much cheaper than trimming.
_UNPADDED_PATTERN = "[!-~].*+(?<=[!-~])"
_SHORT_INTEGER_PATTERN = "[0-9]{1,9}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text, including any trailing newline, matches `pattern`."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = as_column(text).cast("string")
    return when(is_full_match(text, _UNPADDED_PATTERN), text).otherwise(_strip(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and uppercase the text, returning null if the result is empty."""
    return upper(null_if_empty(trim_whitespace(text)))


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace text that exactly matches one of the missing-value `tokens` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text) if tokens else text


def has_thousands_separators(text: ColumnOrName) -> Column:
    """Return whether the text is a number with thousands separators, like `1,234.5`."""
    return as_column(text).contains(",") & is_full_match(
        _strip(text), THOUSANDS_SEPARATED_PATTERN
    )


def remove_thousands_separators(text: ColumnOrName) -> Column:
    """Remove commas where `has_thousands_separators` is true, leaving other text unchanged."""
    text = as_column(text)
    return when(has_thousands_separators(text), replace(text, lit(","))).otherwise(text)


def to_number(text: ColumnOrName) -> Column:
    """Parse the text as a finite double, returning null if invalid.

    Unlike a plain Spark cast, this rejects `NaN`, `Infinity` and `1d`. `1,234` is also invalid.
    """
    text = as_column(text).cast("string")
    trimmed = _strip(text)
    value = trimmed.try_cast("double")
    return when(is_full_match(text, _SHORT_INTEGER_PATTERN), text.try_cast("int")).when(
        is_full_match(trimmed, NUMBER_PATTERN) & (F.abs(value) < math.inf), value
    )


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number like `2024.0` as an int, returning null if invalid or fractional."""
    text = as_column(text).cast("string")
    trimmed = _strip(text)
    value = trimmed.try_cast("double")
    return when(is_full_match(text, _SHORT_INTEGER_PATTERN), text.try_cast("int")).when(
        is_full_match(trimmed, NUMBER_PATTERN) & (value % 1 == 0), value.try_cast("int")
    )


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a number and truncate toward zero, returning null on invalid input or overflow."""
    return to_number(text).try_cast(data_type)


def raise_if_null(parsed: Column, text: ColumnOrName, expected: str) -> Column:
    """Return `parsed`, or fail the job with an error quoting `text` if `parsed` is null."""
    message = format_string(f"Expected {expected} but found '%s'", text)
    return coalesce(parsed, raise_error(message))


def _strip(text: ColumnOrName) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))
