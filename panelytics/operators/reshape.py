"""Wide-to-long unpivoting and cube-style grouping with totals."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, coalesce, col, explode, expr, inline, lit, when

ALL = "all"

_YEAR_COLUMN_PATTERN = re.compile(r"y?([0-9]{4})")


def find_year_columns(df: DataFrame) -> dict[int, str]:
    """Map each year to its column name, for columns named like `2020` or `y2020`."""
    matches = (_YEAR_COLUMN_PATTERN.fullmatch(name) for name in df.columns)
    return {int(match[1]): match[0] for match in matches if match}


def unpivot_years(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot year columns into rows of `id_cols`, `year` and a string `cell`, keeping nulls."""
    return df.select(*id_cols, inline(_year_cells_array(df, find_year_columns(df))))


def unpivot_sheets(
    df: DataFrame,
    id_cols: Sequence[str],
    sheet_col: str,
    sheet_years: Mapping[str, Iterable[int]],
) -> DataFrame:
    """Unpivot unioned sheets like `unpivot_years`, using only the years of each row's own sheet."""
    by_sheet = [
        when(col(sheet_col) == name, _year_cells_array(df, years))
        for name, years in sheet_years.items()
    ]
    return df.select(*id_cols, inline(coalesce(*by_sheet)))


def group_by_with_totals(
    df: DataFrame, dimensions: Mapping[str, Sequence[Column]]
) -> GroupedData:
    """Group by every combination of the dimensions' string labels, with an `all` total for each.

    Null labels are dropped, but the row still counts toward its other labels and the total.
    """
    for dimension, labels in dimensions.items():
        df = df.withColumn(dimension, explode(array(*labels, lit(ALL))))
    return df.dropna(subset=list(dimensions)).groupBy(*dimensions)


def _year_cells_array(df: DataFrame, years: Iterable[int]) -> Column:
    year_cols, years = find_year_columns(df), list(years)
    if not years or not year_cols.keys() >= set(years):
        raise ValueError(f"Expected year columns {years or ''} among {df.columns}.")
    cells = (
        f"struct({year} AS year, string(`{year_cols[year]}`) AS cell)" for year in years
    )
    return expr(f"array({', '.join(cells)})")
