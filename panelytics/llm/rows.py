"""Pack input rows into a struct to avoid name collisions with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

ROW_COLUMN = "row"


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into the `row` struct and add the given working columns."""
    return df.select(
        struct("*").alias(ROW_COLUMN), *[c.alias(name) for name, c in columns.items()]
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and add `result_columns`, which replace any with the same name."""
    columns = {
        name: col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    original_names = {name.lower(): name for name in columns}
    columns |= {
        original_names.get(name.lower(), name): col(name) for name in result_columns
    }
    return df.select(*columns.values())


def content_key(*columns: Column) -> Column:
    """Hash long or nullable values into a non-null 128-bit join or grouping key."""
    return struct(xxhash64(*columns).alias("a"), xxhash64(lit(1), *columns).alias("b"))
