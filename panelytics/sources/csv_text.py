"""Split CSV text into records and fields using regular expressions evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from panelytics.functions.columns import ColumnOrName

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, dropping the byte-order mark, line endings and empty lines."""
    without_bom = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    return regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(contains(record, lit('"')), quote_aware_split).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def header_names(record: ColumnOrName) -> Column:
    """Return the column names in a header record, or an empty array if the record is null."""
    return coalesce(transform(split_fields(record), unquote), array())
