"""Resale study queries over the raw `resales` and `agent_records` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.plans.resales import activity, agents, effect, prices, towns
from panelytics.sources.tables import load_table


def _load_resales_and_agents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "resales"), load_table(
        spark, data_dir, "agent_records"
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resale volume, prices and agent participation by month."""
    return activity.monthly_activity(*_load_resales_and_agents(spark, data_dir))


def representation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and smoothed monthly share of buyers and sellers who used an agent."""
    trend = activity.representation_trend(monthly_activity(spark, data_dir))
    return trend.drop("median_price", "mean_price")


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resale volume, prices and agent participation by calendar year."""
    return activity.yearly_activity(monthly_activity(spark, data_dir))


def self_service_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate self-service sales and foregone commission by year."""
    return activity.yearly_impact(monthly_activity(spark, data_dir)).select(
        "year",
        "total_resales",
        "median_price",
        "est_agent_assisted_txn",
        "est_diy_txn",
        *map(activity.commission_column, activity.COMMISSION_RATES),
    )


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's main report: rounded representation and foregone commission by year."""
    return activity.yearly_report(
        activity.yearly_impact(monthly_activity(spark, data_dir))
    )


def pre_post_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average yearly report metrics before and after the portal launch."""
    return activity.pre_post_comparison(yearly_report(spark, data_dir))


def town_representation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity and the smoothed side representation rate for each town."""
    monthly = towns.town_activity(*_load_resales_and_agents(spark, data_dir))
    return activity.representation_trend(monthly, towns.TOWN_KEYS).select(
        "town",
        "month_dt",
        "total_resales",
        "median_price",
        "agent_engagements",
        "active_agents",
        "side_representation_rate_capped",
        "engagements_per_agent",
        "total_resales_roll3",
        "side_representation_rate_capped_roll3",
        "engagements_per_agent_roll3",
    )


def town_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by the post-launch decline in agent representation."""
    return towns.rank_towns_by_impact(
        towns.town_activity(*_load_resales_and_agents(spark, data_dir))
    )


def town_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each town's resale volume for the next twelve months."""
    return towns.volume_forecast(load_table(spark, data_dir, "resales"))


def segment_pre_post_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre- and post-launch agent activity in every segment, whether or not the portal serves it."""
    return agents.segment_comparison(load_table(spark, data_dir, "agent_records"))


def agent_pre_post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's pre- and post-launch resale volumes and status (left, joined or stayed)."""
    monthly = agents.monthly_agent_engagements(
        load_table(spark, data_dir, "agent_records")
    )
    return agents.pre_post_activity(monthly)


def agent_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's gap-filled monthly engagements, rolling mean and month-over-month change."""
    return agents.activity_trend(
        agents.monthly_agent_engagements(load_table(spark, data_dir, "agent_records"))
    )


def lapsed_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents no longer active in flat resales, flagging those still active in other segments."""
    return agents.find_lapsed_agents(load_table(spark, data_dir, "agent_records"))


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct agent counts by town and period, including totals."""
    return agents.approximate_headcount(load_table(spark, data_dir, "agent_records"))


def resale_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact descriptive statistics of prices per town and year."""
    return prices.price_summary(load_table(spark, data_dir, "resales"))


def resale_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin price histogram for each flat type."""
    return prices.price_histogram(load_table(spark, data_dir, "resales"))


def town_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter change in median price by town and flat type."""
    return prices.quarterly_price_change(load_table(spark, data_dir, "resales"))


def town_resale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model on area, lease and time per town, and evaluate it on a one-year holdout."""
    return prices.fit_town_price_model(load_table(spark, data_dir, "resales"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles by town and year, including totals."""
    return prices.approximate_quantiles(load_table(spark, data_dir, "resales"))


def portal_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly loss of resale engagements against other segments, with a confidence interval."""
    return effect.estimate_portal_effect(load_table(spark, data_dir, "agent_records"))
