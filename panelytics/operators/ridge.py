"""Ridge regression, one model per group, for any number and size of groups.

A model minimises the sum of squared errors plus `penalty` times the sum of squared coefficients;
features are unscaled and the intercept is not penalised. Rows are reduced to moments by a standard
aggregation, so large groups stay distributed and only their moments are collected in one task.

All fit functions take cells, the sufficient statistics built by `cell_moments` or `row_cells`.
A model table has the keys, `penalty`, `train_rows`, `intercept` and a `coefficients` map.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelytics.functions.columns import ColumnOrName
from panelytics.operators.ridge_algebra import RegressionSpec, GroupMoments

DEFAULT_PENALTY = 1.0
# Cells use several times more memory as Python objects than in Arrow, so convert in small chunks.
GROUPS_PER_CHUNK = 32

_MODEL_SCHEMA = (
    "penalty double, train_rows bigint, intercept double, "
    "features array<string>, values array<double>"
)


def indicator_name(prefix: str, level: str) -> Column:
    """Return the name of the one-hot feature for the row's categorical level."""
    return concat(lit(f"{prefix}_"), col(level).cast("string"))


def one_hot(prefix: str, level: str, keys: Sequence[str]) -> Column:
    """Return the row's active indicator name, or null for the group's lowest (reference) level."""
    reference_level = F.min(level).over(Window.partitionBy(*keys))
    return when(col(level) > reference_level, indicator_name(prefix, level))


def cell_moments(
    df: DataFrame,
    keys: Sequence[str],
    design: RegressionSpec,
    train: Column | None = None,
) -> DataFrame:
    """Aggregate each group to one `cell` and `rows` count per combination of categorical levels.

    Rows outside `train`, or with a null numeric feature or target, contribute only their levels.
    """
    train_values = [f"if(_counts, `{name}`, NULL)" for name in design.measured]
    moments = [f"avg({x})" for x in train_values]
    moments += [
        f"covar_pop({train_values[i]}, {train_values[j]})"
        for i, j in design.covariance_pairs
    ]
    grouped = _with_training_flag(df, design, train).groupBy(*keys, *design.levels)
    return grouped.agg(*_moment_columns(design, "count_if(_counts)", moments)).drop(
        *design.levels
    )


def row_cells(
    df: DataFrame,
    keys: Sequence[str],
    design: RegressionSpec,
    train: Column | None = None,
) -> DataFrame:
    """Build cells like `cell_moments`, but with one cell per input row.

    Use this for series with one row per period. Their size is bounded by the number of calendar
    periods, and their moments would take more space than the rows themselves.
    """
    train_values = [f"if(_counts, `{name}`, NULL)" for name in design.measured]
    columns = _moment_columns(design, "if(_counts, 1L, 0L)", train_values)
    return _with_training_flag(df, design, train).select(*keys, *columns)


def _with_training_flag(
    df: DataFrame, design: RegressionSpec, train: Column | None
) -> DataFrame:
    is_complete = expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in design.measured)
    )
    valid_df = df.dropna(subset=design.levels) if design.levels else df
    return valid_df.withColumn(
        "_counts", is_complete if train is None else is_complete & train
    )


def _moment_columns(
    design: RegressionSpec, count_sql: str, moments: list[str]
) -> list[Column]:
    levels = [f"`{level}`" for level in design.levels]
    elements = [*levels, count_sql, *[f"coalesce({moment}, 0d)" for moment in moments]]
    return [expr(f"{count_sql} AS rows"), expr(f"array({', '.join(elements)}) AS cell")]


def collect_moments(
    cells_df: DataFrame, keys: Sequence[str], block_col: str | None = None
) -> DataFrame:
    """Collect each group's `cells` into one row, dropping groups with no training `rows`.

    The value of the integer column `block_col`, or 0 if not given, is appended to each cell.
    """
    cell = array_append(
        "cell", (col(block_col) if block_col else lit(0)).cast("double")
    )
    aggs = F.sum("rows").alias("rows"), collect_list(cell).alias("cells")
    return cells_df.groupBy(*keys).agg(*aggs).where("rows > 0")


def apply_solver(
    solver: Callable[..., list[tuple]], schema: str, *inputs: ColumnOrName
) -> Column:
    """Apply `solver` to each group's inputs in an Arrow UDF, producing rows that match `schema`."""
    return_type = DataType.fromDDL(f"array<struct<{schema}>>")
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def solve_batch(*batch: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(batch[0]), GROUPS_PER_CHUNK):
            chunks = (column.slice(start, GROUPS_PER_CHUNK) for column in batch)
            arrays = (chunk.to_numpy(zero_copy_only=False) for chunk in chunks)
            results.append(pa.array(list(map(solver, *arrays)), arrow_type))
        return pa.concat_arrays(results)

    return inline(solve_batch(*inputs))


def fit_ridge(
    cells_df: DataFrame,
    keys: Sequence[str],
    design: RegressionSpec,
    penalties: Sequence[float] = (DEFAULT_PENALTY,),
) -> DataFrame:
    """Fit a model per group and penalty. `cells_df` may be at a finer grain than `keys`."""
    validate_penalties(penalties)

    def fit_group(group_cells: np.ndarray) -> list[tuple]:
        moments = GroupMoments(design, group_cells)
        gram = moments.gram()[None]
        return [
            model for penalty in penalties for model in moments.models(gram, penalty)
        ]

    fits = apply_solver(fit_group, _MODEL_SCHEMA, "cells")
    return with_coefficient_map(collect_moments(cells_df, keys).select(*keys, fits))


def fit_ridge_expanding(
    cells_df: DataFrame,
    keys: Sequence[str],
    design: RegressionSpec,
    block_col: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a model for each integer block after a group's first, training on all earlier blocks."""
    validate_penalties([penalty])

    def fit_group(group_cells: np.ndarray) -> list[tuple]:
        moments = GroupMoments(design, group_cells)
        blocks, grams = moments.block_grams()
        models = moments.models(grams.cumsum(axis=0)[:-1], penalty)
        return [(test_block, *model) for test_block, model in zip(blocks[1:], models)]

    fits = apply_solver(fit_group, f"`{block_col}` int, {_MODEL_SCHEMA}", "cells")
    return with_coefficient_map(
        collect_moments(cells_df, keys, block_col).select(*keys, fits)
    )


def with_coefficient_map(models_df: DataFrame) -> DataFrame:
    """Replace the `features` and `values` arrays with a `coefficients` map."""
    coefficients = map_from_arrays("features", "values")
    return models_df.withColumn("coefficients", coefficients).drop("features", "values")


def linear_prediction(design: RegressionSpec) -> Column:
    """Return the prediction for a row that has been joined to its model."""
    terms = [get_coefficient(name) * col(name) for name in design.numeric]
    terms += [
        coalesce(
            try_element_at("coefficients", indicator_name(prefix, level)), lit(0.0)
        )
        for prefix, level in design.categorical.items()
    ]
    return reduce(add, terms, col("intercept"))


def get_coefficient(feature: str) -> Column:
    """Return the coefficient of `feature` from a model row."""
    return col("coefficients")[feature]


def ridge_coefficients(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode a model table to long format, with one row per model and feature."""
    pairs = explode("coefficients").alias("feature", "coefficient")
    return models_df.select(*keys, pairs, "intercept", "train_rows")


def validate_penalties(penalties: Sequence[float]) -> None:
    """Require one or more penalties, all positive, to guarantee a unique solution for any data."""
    if not penalties or min(penalties) <= 0:
        raise ValueError(f"Ridge penalties must be positive, not {list(penalties)}.")
