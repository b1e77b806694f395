"""What-if price scenarios for increases in the permit quota."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    avg,
    col,
    collect_set,
    count,
    greatest,
    least,
)

from panelytics.functions.numeric import apply_elasticity
from panelytics.operators.joins import cross_join_values, global_aggregate
from panelytics.plans.auctions.bidding import SERIES_KEYS

BASELINE_MONTHS = 6
BASELINE_COLUMNS = ("baseline_price", "baseline_quarter_quota")

# Extra permits per quarter.
QUOTA_ADDITIONS = (50, 100, 200, 500)


def recent_baseline(
    rounds: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lookback_months: int = BASELINE_MONTHS,
) -> DataFrame:
    """Average each series' premium and quarterly quota over the table's last `lookback_months`.

    A quarter that only partly overlaps the window counts as a full quarter.
    """
    window_start = add_months(
        global_aggregate(rounds, F.max("month_dt")), 1 - lookback_months
    )
    quarter_count = array_size(collect_set("quarter_no"))
    return (
        rounds.filter(col("month_dt") >= window_start)
        .groupBy(*keys)
        .agg(
            count("*").alias("rounds"),
            avg("premium").alias("baseline_price"),
            (F.sum("quota") / quarter_count).alias("baseline_quarter_quota"),
        )
    )


def supply_scenarios(
    elasticities: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    quota_additions: Sequence[int] = QUOTA_ADDITIONS,
) -> DataFrame:
    """Predict the price per series and quota increase; it is null for series without a baseline."""
    with_baseline = elasticities.join(
        baseline.select(*keys, *BASELINE_COLUMNS), list(keys), "left"
    )
    grid = cross_join_values(with_baseline, "additional_quota", quota_additions)
    return grid.withColumn("predicted_price", _scenario_price("elasticity"))


def with_price_range(scenarios: DataFrame) -> DataFrame:
    """Add price bounds from the elasticity's confidence interval, dropping null predictions."""
    bounds = _scenario_price("ci_low"), _scenario_price("ci_high")
    return scenarios.dropna(subset="predicted_price").withColumns(
        {
            "price_low": least(*bounds),
            "price_high": greatest(*bounds),
            "price_falls": col("ci_high") < 0,
        }
    )


def _scenario_price(elasticity_col: str) -> Column:
    price_col, quota_col = BASELINE_COLUMNS
    return apply_elasticity(price_col, elasticity_col, "additional_quota", quota_col)
