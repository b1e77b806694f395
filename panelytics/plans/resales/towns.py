"""Per-town portal impact and resale volume forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, when

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.dates import month_from_index, month_index
from panelytics.functions.numeric import STABLE_DECIMALS
from panelytics.operators.forecast import (
    FIXED,
    forecast_steps,
    last_observation,
    pack_series,
    with_model,
)
from panelytics.operators.joins import global_aggregate
from panelytics.operators.ranking import with_rank
from panelytics.operators.windows import fill_gaps
from panelytics.plans.resales import activity
from panelytics.plans.resales.inputs import (
    LAUNCH_YEAR,
    clean_required_labels,
    parse_resales,
)
from panelytics.runtime import checkpoint

TOWN_KEYS = ("town",)
FORECAST_MONTHS = 12


def town_activity(resales: DataFrame, agent_records: DataFrame) -> DataFrame:
    """Aggregate monthly activity by town. An agent is counted in every town they worked in."""
    return activity.monthly_activity(
        clean_required_labels(resales, *TOWN_KEYS),
        clean_required_labels(agent_records, *TOWN_KEYS),
        TOWN_KEYS,
    )


def rank_towns_by_impact(
    monthly: DataFrame,
    launch_year: int = LAUNCH_YEAR,
    rate: float = activity.COMMISSION_RATES[0],
) -> DataFrame:
    """Rank the towns from `town_activity` by change in representation rate, largest decline first.

    Towns without resales both before and after the launch have a null change and are excluded.
    """
    is_pre_launch = col("year") < launch_year
    representation_rate = col("side_representation_rate_capped")
    foregone_commission = when(~is_pre_launch, col(activity.commission_column(rate)))
    pre_rate = avg(when(is_pre_launch, representation_rate))
    post_rate = avg(when(~is_pre_launch, representation_rate))
    changes = (
        activity.yearly_impact(monthly, TOWN_KEYS, rates=[rate])
        .groupBy(*TOWN_KEYS)
        .agg(
            count_if(is_pre_launch).alias("pre_years"),
            count_if(~is_pre_launch).alias("post_years"),
            pre_rate.alias("pre_rate"),
            post_rate.alias("post_rate"),
            (post_rate - pre_rate).alias("rate_change"),
            sum_or_zero(foregone_commission).alias(
                f"commission_foregone_{activity.format_rate_label(rate)}"
            ),
        )
        .dropna(subset="rate_change")
    )
    sort_keys = F.round("rate_change", STABLE_DECIMALS), col("town")
    return with_rank(changes, sort_keys, "impact_rank")


def volume_forecast(resales: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast each town's resale volume for `months` months past the latest month in the dataset.

    Months without resales are treated as zero, not as missing data.
    """
    counts = checkpoint(
        parse_resales(clean_required_labels(resales, *TOWN_KEYS))
        .groupBy(*TOWN_KEYS, month_index("month_dt", LAUNCH_YEAR).alias("period"))
        .count()
    )
    filled_counts = fill_gaps(
        counts, TOWN_KEYS, "period", global_aggregate(counts, F.max("period"))
    ).fillna(0, "count")
    models = with_model(pack_series(filled_counts, TOWN_KEYS, "period", "count"), FIXED)
    month = month_from_index(last_observation()["period"] + col("step"), LAUNCH_YEAR)
    return forecast_steps(models, months, "resales_fc").select(
        *TOWN_KEYS, "step", month.alias("month_dt"), "resales_fc"
    )
