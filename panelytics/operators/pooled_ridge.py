"""Panel ridge regression with shared coefficients and per-unit intercepts (fixed effects).

With an unpenalised intercept per unit, the coefficients depend only on each unit's mean-centred
scatter matrix. These matrices are summed element-wise across units with a standard aggregation.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, posexplode, struct

from panelytics.operators.ridge import (
    DEFAULT_PENALTY,
    validate_penalties,
    collect_moments,
    apply_solver,
    with_coefficient_map,
)
from panelytics.operators.ridge_algebra import RegressionSpec, GroupMoments


def fit_pooled_ridge(
    cells: DataFrame,
    keys: Sequence[str],
    unit_keys: Sequence[str],
    design: RegressionSpec,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit one model per group of `keys`, with its `units` count, `train_rows` and `coefficients`."""
    validate_penalties([penalty])
    scatter = apply_solver(
        partial(_unit_scatter, design),
        "names array<string>, scatter array<double>",
        "cells",
    )
    entries_df = (
        collect_moments(cells.filter("rows > 0"), [*keys, *unit_keys])
        .select(*keys, "rows", scatter)
        .select(
            *keys, "rows", "names", posexplode("scatter").alias("position", "value")
        )
        .groupBy(
            *keys,
            expr("names[position div size(names)]").alias("row"),
            expr("names[position % size(names)]").alias("column"),
        )
        .agg(
            F.sum("value").alias("value"),
            count("*").alias("n"),
            F.sum("rows").alias("rows"),
        )
    )
    # Every unit contributes to the numeric features' entries, so the maximum counts are the totals.
    pooled_df = entries_df.groupBy(*keys).agg(
        F.max("n").alias("units"),
        F.max("rows").alias("train_rows"),
        collect_list(struct("row", "column", "value")).alias("entries"),
    )
    model = apply_solver(
        partial(_solve, design, penalty),
        "features array<string>, values array<double>",
        "entries",
    )
    return with_coefficient_map(pooled_df.select(*keys, "units", "train_rows", model))


def _unit_scatter(design: RegressionSpec, cells: np.ndarray) -> list[tuple]:
    """Compute a unit's scatter matrix over all levels, as the reference level is set per group."""
    moments = GroupMoments(design, cells, drop_lowest=False)
    return [([*moments.features, design.target], moments.gram()[1:-1, 1:].ravel())]


def _solve(
    design: RegressionSpec, penalty: float, entries: Sequence[dict]
) -> list[tuple]:
    scatter = {(entry["row"], entry["column"]): entry["value"] for entry in entries}
    indicators = [
        row.rpartition("_") for row in {row for row, _ in scatter} - set(design.numeric)
    ]
    features = list(design.numeric)
    for prefix in design.categorical:
        levels = sorted(
            int(level) for name_prefix, _, level in indicators if name_prefix == prefix
        )
        features += [f"{prefix}_{level}" for level in levels[1:]]
    columns = [*features, design.target]
    system = np.array(
        [[scatter.get((row, column), 0.0) for column in columns] for row in features]
    )
    coefficients = np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(features)), system[:, -1]
    )
    return [(features, coefficients)]
