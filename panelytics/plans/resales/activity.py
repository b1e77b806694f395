"""Monthly and yearly market activity, and the portal's estimated impact on agent commissions.

Functions accept optional grouping `keys` to compute the same metrics by town or any other segment.
The estimates are descriptive and do not establish that the portal caused the changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, try_divide, year

from panelytics.functions.dates import label_period
from panelytics.functions.numeric import clip, round_half_even, round_to_long
from panelytics.operators.quantiles import (
    exact_quantiles,
    row_count,
    value_frequencies,
    value_mean,
)
from panelytics.operators.windows import (
    SMOOTHING_ROWS,
    series_window,
    with_rolling_means,
)
from panelytics.plans.resales.inputs import (
    AGENT_ID_COLUMN,
    LAUNCH_YEAR,
    filter_engagements,
    parse_resales,
)
from panelytics.runtime import checkpoint, run_concurrently

# Each sale has two sides (buyer and seller). Agents charge 1% or 2% of the sale price.
SIDES_PER_SALE = 2
COMMISSION_RATES = (0.01, 0.02)

SMOOTHED_COLUMNS = (
    "total_resales",
    "agent_engagements",
    "active_agents",
    "side_representation_rate_capped",
    "engagements_per_agent",
)


def price_frequencies(resales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count resales by month and price."""
    return value_frequencies(parse_resales(resales), [*keys, "month_dt"], "price")


def agent_frequencies(agent_records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count engagements by month and agent."""
    return value_frequencies(
        filter_engagements(agent_records), [*keys, "month_dt"], AGENT_ID_COLUMN
    )


def summarise_months(
    price_counts: DataFrame, agent_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `monthly_activity` using only the price and agent frequency tables."""
    month_keys = [*keys, "month_dt"]
    sales_aggs = row_count().alias("total_resales"), value_mean("price").alias(
        "mean_price"
    )
    agent_aggs = row_count().alias("agent_engagements"), count(AGENT_ID_COLUMN).alias(
        "active_agents"
    )
    sales_stats, agent_stats = run_concurrently(
        price_counts.sparkSession,
        lambda: exact_quantiles(
            price_counts, month_keys, "price", {"median_price": 0.5}, *sales_aggs
        ),
        lambda: checkpoint(agent_counts.groupBy(*month_keys).agg(*agent_aggs)),
    )
    count_columns = ["agent_engagements", "active_agents"]
    return (
        sales_stats.join(agent_stats, month_keys, "left")
        .fillna(0, count_columns)
        .select(
            *month_keys, "total_resales", "median_price", "mean_price", *count_columns
        )
    )


def monthly_activity(
    resales: DataFrame, agent_records: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return resale volume, prices, engagements and distinct agents for each month with resales."""
    price_counts = price_frequencies(resales, keys)
    agent_counts = agent_frequencies(agent_records, keys)
    return summarise_months(price_counts, agent_counts, keys)


def participation_ratios(sides: int = SIDES_PER_SALE) -> dict[str, Column]:
    """Build expressions for side representation rate (raw and capped at 1) and engagements per agent."""
    rate = try_divide("agent_engagements", sides * col("total_resales"))
    return {
        "side_representation_rate": rate,
        "side_representation_rate_capped": clip(rate, upper=1.0),
        "engagements_per_agent": try_divide("agent_engagements", "active_agents"),
    }


def representation_trend(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    sides: int = SIDES_PER_SALE,
    rows: int = SMOOTHING_ROWS,
) -> DataFrame:
    """Add participation ratios and rolling means of the main metrics to monthly activity."""
    per_resale = try_divide("agent_engagements", "total_resales")
    ratios = monthly.withColumns(
        {"engagements_per_resale": per_resale, **participation_ratios(sides)}
    )
    return with_rolling_means(
        ratios, series_window(keys, "month_dt"), SMOOTHED_COLUMNS, rows
    )


def yearly_activity(
    monthly: DataFrame, keys: Sequence[str] = (), sides: int = SIDES_PER_SALE
) -> DataFrame:
    """Aggregate activity by year, using mean monthly agent counts and the median of monthly median prices."""
    return (
        monthly.groupBy(*keys, year("month_dt").alias("year"))
        .agg(
            F.sum("total_resales").alias("total_resales"),
            F.sum("agent_engagements").alias("agent_engagements"),
            avg("active_agents").alias("active_agents"),
            median("median_price").alias("median_price"),
        )
        .withColumns(participation_ratios(sides))
    )


def format_rate_label(rate: float) -> str:
    """Format a commission rate for column names, e.g. `1pct` for 0.01 or `1_5pct` for 0.015."""
    return f"{rate * 100:g}pct".replace(".", "_")


def commission_column(rate: float) -> str:
    """Return the name of the foregone commission column for the given rate."""
    return f"est_commission_foregone_{format_rate_label(rate)}_sgd"


def with_self_service_estimate(
    yearly: DataFrame, sides: int = SIDES_PER_SALE
) -> DataFrame:
    """Estimate yearly resales with agents on all sides, and count the remainder as self-service."""
    assisted = col("agent_engagements") / sides
    unassisted = clip(col("total_resales") - assisted, lower=0.0)
    return yearly.withColumns(
        {"est_agent_assisted_txn": assisted, "est_diy_txn": unassisted}
    )


def with_foregone_commission(
    estimate: DataFrame, rates: Sequence[float] = COMMISSION_RATES
) -> DataFrame:
    """Add the estimated commission foregone on self-service sales at each rate."""
    self_service_value = col("est_diy_txn") * col("median_price")
    return estimate.withColumns(
        {commission_column(rate): self_service_value * rate for rate in rates}
    )


def yearly_impact(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    sides: int = SIDES_PER_SALE,
    rates: Sequence[float] = COMMISSION_RATES,
) -> DataFrame:
    """Return yearly activity with unrounded self-service and commission estimates."""
    yearly = yearly_activity(monthly, keys, sides)
    return with_foregone_commission(with_self_service_estimate(yearly, sides), rates)


def yearly_report(
    impact: DataFrame,
    keys: Sequence[str] = (),
    rates: Sequence[float] = COMMISSION_RATES,
) -> DataFrame:
    """Round and rename the `yearly_impact` columns for publication."""
    representation_pct = col("side_representation_rate_capped") * 100
    estimate_columns = [
        "est_agent_assisted_txn",
        "est_diy_txn",
        *map(commission_column, rates),
    ]
    return impact.select(
        *keys,
        "year",
        "total_resales",
        col("agent_engagements").alias("agent_engagements_records"),
        round_half_even(representation_pct, 1).alias("side_representation_rate_pct"),
        round_to_long("active_agents").alias("avg_monthly_active_agents"),
        round_half_even("engagements_per_agent", 2).alias("engagements_per_agent"),
        round_to_long("median_price").alias("median_resale_price_sgd"),
        *[round_to_long(name).alias(name) for name in estimate_columns],
    )


def pre_post_comparison(
    report: DataFrame,
    keys: Sequence[str] = (),
    launch_year: int = LAUNCH_YEAR,
    rates: Sequence[float] = COMMISSION_RATES,
) -> DataFrame:
    """Average yearly report metrics before and from `launch_year`. Partial years get full weight."""
    labels = f"Pre-Portal ({launch_year - 1})", f"Post-Portal ({launch_year}+)"
    source_columns = {
        "avg_resales": "total_resales",
        "avg_agent_engagements": "agent_engagements_records",
        "avg_side_rep_rate_pct": "side_representation_rate_pct",
        "avg_active_agents": "avg_monthly_active_agents",
        "avg_engagements_per_agent": "engagements_per_agent",
        "avg_est_diy_txn": "est_diy_txn",
        **{
            f"avg_comm_foregone_{format_rate_label(rate)}": commission_column(rate)
            for rate in rates
        },
    }
    return report.groupBy(
        *keys, label_period("year", launch_year, *labels).alias("period")
    ).agg(
        count("*").alias("years"),
        *[avg(source).alias(name) for name, source in source_columns.items()],
    )
