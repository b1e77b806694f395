"""Resident counts by location, age and year, parsed from the published wide-format sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from panelytics.functions.columns import ColumnOrName
from panelytics.functions.text import (
    is_full_match,
    to_integer,
    to_number,
    trim_whitespace,
)
from panelytics.operators.reshape import unpivot_sheets, unpivot_years
from panelytics.runtime import repartition_by_keys, estimate_partition_count

LOCATION_KEYS = ("planning_area", "subzone")
LABEL_COLUMNS = (*LOCATION_KEYS, "age", "sex")
SINGLE_AGE_LABEL_COLUMNS = (*LABEL_COLUMNS, "age_num")

# Years covered by each published sheet.
SHEET_YEARS = {
    "2000": range(2000, 2001),
    "2001-2010": range(2001, 2011),
    "2011-2019": range(2011, 2020),
    "2020": range(2020, 2021),
}
# Names such as "Subzone 1" are placeholders, not real locations.
PLACEHOLDER_SUBZONE_PATTERN = r"Subzone\p{IsWhite_Space}+[0-9]+"
TOTAL_SEX_LABELS = ("Total",)
MALE_FEMALE_LABELS = ("Males", "Females")
FERTILITY_RATE = "Total Fertility Rate"
# Published counts are rounded to tens, so a total may differ from males plus females by this much.
ROUNDING_TOLERANCE = 10
# Wide rows are cheap to shuffle, but grow large once each year has its own aggregates.
SHEET_ROWS_PER_TASK = 200_000


def parse_head_count(column: ColumnOrName) -> Column:
    """Parse a resident count. The sheets use `-` for zero, so non-numeric values default to 0."""
    return coalesce(to_integer(column), lit(0))


def with_trimmed_labels(rows: DataFrame) -> DataFrame:
    """Trim whitespace from the planning area, subzone, age and sex columns."""
    return rows.withColumns({name: trim_whitespace(name) for name in LABEL_COLUMNS})


def with_head_counts(cells: DataFrame) -> DataFrame:
    """Truncate the numeric `pop` of long-format rows to an integer, replacing nulls with 0."""
    return cells.withColumn("pop", zeroifnull(col("pop").try_cast("bigint")))


def is_excluded(excluded: str = "") -> Column:
    """Return whether the subzone is a placeholder or fully matches the `excluded` regex."""
    pattern = (
        f"{PLACEHOLDER_SUBZONE_PATTERN}|(?:{excluded})"
        if excluded
        else PLACEHOLDER_SUBZONE_PATTERN
    )
    return coalesce(is_full_match("subzone", pattern), lit(False))


def filter_single_ages(
    rows: DataFrame, sexes: Sequence[str] = TOTAL_SEX_LABELS, excluded: str = ""
) -> DataFrame:
    """Filter wide or long rows to single-year ages (parsed as `age_num`) and the given sexes.

    Subzones matching `is_excluded` are dropped; null subzones are retained.
    """
    parsed = rows.filter(trim_whitespace("sex").isin(*sexes)).withColumn(
        "age_num", to_integer("age", "int")
    )
    return with_trimmed_labels(parsed).filter(
        col("age_num").isNotNull() & ~is_excluded(excluded)
    )


def sheet_cells(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Unpivot each wide row into one (`ids`, `year`, `pop`) row per year its sheet covers."""
    unpivoted = unpivot_sheets(rows, ids, "sheet", SHEET_YEARS)
    return unpivoted.select(*ids, "year", parse_head_count("cell").alias("pop"))


def population_long(
    population: DataFrame, sexes: Sequence[str] = TOTAL_SEX_LABELS, excluded: str = ""
) -> DataFrame:
    """Return residents by location, sex, single-year age and year. Filters before unpivoting."""
    return sheet_cells(
        filter_single_ages(population, sexes, excluded),
        [*LOCATION_KEYS, "sex", "age_num"],
    )


def find_unreconciled_counts(
    population: DataFrame, tolerance: int = ROUNDING_TOLERANCE
) -> DataFrame:
    """Find totals that differ from males plus females by more than `tolerance`.

    Returns one row per mismatched location, age and year, with counts of the likely causes: missing
    sex categories, duplicate cells and unparseable cells.
    """
    sexes = (*TOTAL_SEX_LABELS, *MALE_FEMALE_LABELS)
    keys = [*LOCATION_KEYS, "age_num"]
    # Repartition before unpivoting so labels are shuffled once per row, not once per year.
    num_partitions = estimate_partition_count(population, SHEET_ROWS_PER_TASK)
    wide_df = repartition_by_keys(
        filter_single_ages(population, sexes).dropna(subset=LOCATION_KEYS),
        keys,
        num_partitions,
    )
    unpivoted = unpivot_sheets(wide_df, [*keys, "sex"], "sheet", SHEET_YEARS)
    sex_conditions = [col("sex") == sex for sex in sexes]
    sums = [
        F.sum(when(condition, col("pop")).otherwise(0)) for condition in sex_conditions
    ]
    distinct_sex_count = sum(
        F.max(condition.cast("int")) for condition in sex_conditions
    )
    is_unparseable = to_number("cell").isNull() & ~trim_whitespace("cell").eqNullSafe(
        "-"
    )
    return (
        unpivoted.withColumns(
            {"pop": parse_head_count("cell"), "is_unreadable": is_unparseable}
        )
        .groupBy(*keys, "year")
        .agg(
            *[total.alias(f"pop_{sex.lower()}") for sex, total in zip(sexes, sums)],
            (sums[0] - sums[1] - sums[2]).alias("difference"),
            (len(sexes) - distinct_sex_count).alias("missing_sexes"),
            (count("*") - distinct_sex_count).alias("repeated_cells"),
            count_if("is_unreadable").alias("unreadable_cells"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def unpivot_indicators(indicators: DataFrame) -> DataFrame:
    """Unpivot the wide birth statistics table by year, leaving `cell` as an unparsed string."""
    return unpivot_years(indicators, ["data_series", "planning_area"])


def indicator_series(
    cells: DataFrame, pattern: str = FERTILITY_RATE, name: str = "tfr"
) -> DataFrame:
    """Filter `unpivot_indicators` output to series whose label contains a match for `pattern`.

    Values are parsed as numbers, or null if unparseable.
    """
    return cells.filter(col("data_series").rlike(pattern)).select(
        "data_series", "planning_area", "year", to_number("cell").alias(name)
    )
