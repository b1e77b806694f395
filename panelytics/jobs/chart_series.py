"""Export resale and auction chart data for use in any plotting tool."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from panelytics.functions.dates import year_start
from panelytics.plans.auctions import bidding
from panelytics.plans.resales import activity
from panelytics.runtime import checkpoint, new_scratch_path
from panelytics.sources.store import StoredTable
from panelytics.sources.tables import load_table

MONTHLY_SERIES = tuple(f"{name}_roll3" for name in activity.SMOOTHED_COLUMNS)
YEARLY_SERIES = (
    "est_diy_txn",
    "est_agent_assisted_txn",
    *map(activity.commission_column, activity.COMMISSION_RATES),
)
AUCTION_SERIES = ("premium", "bid_pressure", "premium_sm", "quota_sm")


def chart_series(
    resales: DataFrame, agent_records: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Return one row per `series`, `scope` and `period_start`, with its unrounded `value`."""
    monthly = checkpoint(activity.monthly_activity(resales, agent_records))
    prices = bidding.monthly_price_supply(bidding.auction_rounds(auctions))
    global_scope = lit("all")
    month = col("month_dt")
    series_dfs = [
        _unpivot_series(
            activity.representation_trend(monthly), MONTHLY_SERIES, global_scope, month
        ),
        _unpivot_series(
            activity.yearly_impact(monthly),
            YEARLY_SERIES,
            global_scope,
            year_start("year"),
        ),
        _unpivot_series(
            prices, AUCTION_SERIES, concat_ws("/", *bidding.SERIES_KEYS), month
        ),
    ]
    return reduce(DataFrame.unionByName, series_dfs).select(
        "series", "scope", "period_start", "value"
    )


def chart_series_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `chart_series` as CSV partitioned by series, and return the exported data."""
    table_names = "resales", "agent_records", "auctions"
    tables = [load_table(spark, data_dir, name) for name in table_names]
    target = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'charts')}/chart_series"
    )
    return target.replace(
        chart_series(*tables), partition_by=["series"], file_format="csv"
    ).read()


def _unpivot_series(
    wide_df: DataFrame, series: Sequence[str], scope: Column, period: Column
) -> DataFrame:
    values = [col(name).cast("double") for name in series]
    labelled = wide_df.select(
        scope.alias("scope"), period.alias("period_start"), *values
    )
    return labelled.unpivot(["scope", "period_start"], list(series), "series", "value")
