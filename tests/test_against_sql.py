"""Check every query expressible in SQL against DuckDB, on both sample and dirty data."""

import pytest

from panelytics.jobs import chart_series, resale_table, revision_merge
from panelytics.jobs import sql as jobs_sql
from panelytics.plans import quality, quality_sql
from panelytics.plans.auctions import queries as auctions
from panelytics.plans.auctions import sql as auctions_sql
from panelytics.plans.childcare import queries as childcare
from panelytics.plans.childcare import sql as childcare_sql
from panelytics.plans.resales import queries as resales
from panelytics.plans.resales import sql as resales_sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    resales.monthly_activity: resales_sql.MONTHLY_ACTIVITY,
    resales.representation_trend: resales_sql.REPRESENTATION_TREND,
    resales.yearly_activity: resales_sql.YEARLY_ACTIVITY,
    resales.self_service_commission: resales_sql.SELF_SERVICE_COMMISSION,
    resales.yearly_report: resales_sql.YEARLY_REPORT,
    resales.pre_post_comparison: resales_sql.PRE_POST_COMPARISON,
    resales.town_representation_trend: resales_sql.TOWN_REPRESENTATION_TREND,
    resales.town_impact_ranking: resales_sql.TOWN_IMPACT_RANKING,
    resales.town_volume_forecast: resales_sql.TOWN_VOLUME_FORECAST,
    resales.segment_pre_post_comparison: resales_sql.SEGMENT_PRE_POST_COMPARISON,
    resales.agent_pre_post_activity: resales_sql.AGENT_PRE_POST_ACTIVITY,
    resales.agent_activity_trend: resales_sql.AGENT_ACTIVITY_TREND,
    resales.lapsed_agents: resales_sql.LAPSED_AGENTS,
    resales.resale_price_summary: resales_sql.RESALE_PRICE_SUMMARY,
    resales.resale_price_histogram: resales_sql.RESALE_PRICE_HISTOGRAM,
    resales.town_price_change: resales_sql.TOWN_PRICE_CHANGE,
    auctions.auction_rounds: auctions_sql.AUCTION_ROUNDS,
    auctions.quarterly_supply: auctions_sql.QUARTERLY_SUPPLY,
    auctions.coverage_summary: auctions_sql.COVERAGE_SUMMARY,
    auctions.monthly_price_supply: auctions_sql.MONTHLY_PRICE_SUPPLY,
    auctions.bid_pressure_relation: auctions_sql.BID_PRESSURE_RELATION,
    auctions.recent_baseline: auctions_sql.RECENT_BASELINE,
    auctions.thousands_separator_audit: auctions_sql.THOUSANDS_SEPARATOR_AUDIT,
    auctions.price_model_matrix: auctions_sql.PRICE_MODEL_MATRIX,
    childcare.population_long: childcare_sql.POPULATION_LONG,
    childcare.cohort_demand: childcare_sql.COHORT_DEMAND,
    childcare.merged_subzone_audit: childcare_sql.MERGED_SUBZONE_AUDIT,
    childcare.demand_series: childcare_sql.DEMAND_SERIES,
    childcare.demand_series_profile: childcare_sql.DEMAND_SERIES_PROFILE,
    childcare.baseline_backfill: childcare_sql.BASELINE_BACKFILL,
    childcare.fertility_series: childcare_sql.FERTILITY_SERIES,
    childcare.housing_uplift: childcare_sql.HOUSING_UPLIFT,
    childcare.unplanned_housing: childcare_sql.UNPLANNED_HOUSING,
    childcare.fixed_smoothing_forecast: childcare_sql.FIXED_SMOOTHING_FORECAST,
    childcare.fixed_smoothing_plan: childcare_sql.FIXED_SMOOTHING_PLAN,
    quality.source_quality_report: quality_sql.SOURCE_QUALITY_REPORT,
    resale_table.resale_table_publish: jobs_sql.TYPED_RESALES,
    chart_series.chart_series_export: jobs_sql.CHART_SERIES,
    revision_merge.population_revision_merge: jobs_sql.REVISED_POPULATION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
