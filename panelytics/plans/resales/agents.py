"""Agent churn, retention and activity across market segments.

Every table starts from counts per agent and month. High-volume agents are partially aggregated
before any shuffle, and the counts have at most one row per agent and month, which limits skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    try_divide,
    upper,
    when,
    year,
)

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.dates import label_period, month_from_index, month_index
from panelytics.functions.text import normalize_label
from panelytics.operators.joins import global_aggregate
from panelytics.operators.reshape import group_by_with_totals
from panelytics.operators.windows import (
    series_window,
    fill_gaps,
    with_period_change,
    with_rolling_means,
)
from panelytics.plans.resales.inputs import (
    AGENT_ID_COLUMN,
    LAUNCH_YEAR,
    filter_dated_records,
    filter_engagements,
    is_engagement,
)
from panelytics.runtime import checkpoint

SEGMENT_KEYS = ("property_type", "transaction_type")

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def monthly_agent_engagements(agent_records: DataFrame) -> DataFrame:
    """Count `engagements` per agent and active month, excluding records without an agent ID."""
    engagements = filter_engagements(agent_records).dropna(subset=AGENT_ID_COLUMN)
    return engagements.groupBy(AGENT_ID_COLUMN, "month_dt").agg(
        count("*").alias("engagements")
    )


def segment_comparison(
    agent_records: DataFrame, launch_year: int = LAUNCH_YEAR
) -> DataFrame:
    """Compare average monthly activity before and after launch by property and transaction type.

    Segments that the portal does not serve act as the control group.
    """
    avg_records = avg("records")
    avg_agents = avg("agents")
    return (
        filter_dated_records(agent_records.dropna(subset=SEGMENT_KEYS))
        .groupBy(*[upper(name).alias(name) for name in SEGMENT_KEYS], "month_dt")
        .agg(
            count("*").alias("records"), count_distinct(AGENT_ID_COLUMN).alias("agents")
        )
        .groupBy(
            *SEGMENT_KEYS, label_period(year("month_dt"), launch_year).alias("period")
        )
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("months"),
            avg_records.alias("avg_monthly_records"),
            avg_agents.alias("avg_active_agents"),
            try_divide(avg_records, avg_agents).alias("records_per_agent"),
        )
    )


def pre_post_activity(monthly: DataFrame, launch_year: int = LAUNCH_YEAR) -> DataFrame:
    """Aggregate `monthly_agent_engagements` pre- and post-launch, with each agent's retention status."""
    is_pre_launch = year("month_dt") < launch_year
    periods = {"pre": is_pre_launch, "post": ~is_pre_launch}
    status = (
        when(col("post_months") == 0, "left")
        .when(col("pre_months") == 0, "joined")
        .otherwise("stayed")
    )
    return (
        monthly.groupBy(AGENT_ID_COLUMN)
        .agg(
            *[
                sum_or_zero(when(in_period, col("engagements"))).alias(
                    f"{period}_engagements"
                )
                for period, in_period in periods.items()
            ],
            *[
                count_if(in_period).alias(f"{period}_months")
                for period, in_period in periods.items()
            ],
        )
        .withColumns(
            {
                f"{p}_per_month": try_divide(f"{p}_engagements", f"{p}_months")
                for p in periods
            }
        )
        .withColumn("status", status)
    )


def activity_trend(monthly: DataFrame) -> DataFrame:
    """Zero-fill gaps in `monthly_agent_engagements` and add a rolling mean and month-over-month change."""
    indexed = monthly.withColumn("period", month_index("month_dt", LAUNCH_YEAR)).drop(
        "month_dt"
    )
    gap_filled = fill_gaps(indexed, [AGENT_ID_COLUMN], "period").select(
        AGENT_ID_COLUMN,
        month_from_index("period", LAUNCH_YEAR).alias("month_dt"),
        coalesce("engagements", lit(0)).alias("engagements"),
    )
    agent_window = series_window([AGENT_ID_COLUMN], "month_dt")
    smoothed = with_rolling_means(gap_filled, agent_window, ["engagements"])
    return with_period_change(
        smoothed,
        agent_window,
        "engagements",
        "previous_engagements",
        "engagement_change",
    )


def find_lapsed_agents(agent_records: DataFrame) -> DataFrame:
    """Return agents with past engagements but none in the latest year of engagement data."""
    has_engagements = col("engagements") > 0
    # Other segments only need yearly granularity, so truncate their dates to shuffle fewer rows.
    period = when(col("in_resale"), col("month_dt")).otherwise(
        trunc("month_dt", "year")
    )
    agent_history = checkpoint(
        filter_dated_records(agent_records)
        .withColumn("in_resale", is_engagement())
        .groupBy(AGENT_ID_COLUMN, period.alias("month_dt"))
        .agg(count_if("in_resale").alias("engagements"))
        .groupBy(AGENT_ID_COLUMN)
        .agg(
            F.sum("engagements").alias("engagements"),
            F.max(when(has_engagements, struct("month_dt", "engagements"))).alias(
                "last"
            ),
            collect_set(year("month_dt")).alias("years_on_record"),
        )
        .filter(has_engagements)
    )
    # `agent_history` keeps the null agent ID row, so those engagements also affect the latest year.
    latest_year = global_aggregate(agent_history, year(F.max("last.month_dt")))
    return agent_history.filter(
        col(AGENT_ID_COLUMN).isNotNull() & (year("last.month_dt") < latest_year)
    ).select(
        AGENT_ID_COLUMN,
        "engagements",
        col("last.month_dt").alias("last_month"),
        col("last.engagements").alias("last_month_engagements"),
        array_contains("years_on_record", latest_year).alias("works_elsewhere"),
    )


def approximate_headcount(
    agent_records: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count engagements and estimate distinct agents per town and overall, by month, year and all time.

    Builds one HyperLogLog sketch per town and month, then merges the sketches for the rollups.
    """
    sketches = (
        filter_engagements(agent_records)
        .groupBy(normalize_label("town").alias("town"), "month_dt")
        .agg(
            count("*").alias("engagements"),
            hll_sketch_agg(AGENT_ID_COLUMN, precision).alias("sketch"),
        )
    )
    date_str = col("month_dt").cast("string")
    levels = {
        "town": [col("town")],
        "period": [date_str.substr(1, 7), date_str.substr(1, 4)],
    }
    return group_by_with_totals(sketches, levels).agg(
        F.sum("engagements").alias("engagements"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_agents_approx"),
    )
