"""Tests for physical plan structure, which determines how the queries scale to large data."""

import re

import pytest

from panelytics.plans.auctions import queries as auctions
from panelytics.plans.childcare import queries as childcare
from panelytics.plans.resales import queries as resales
from tests.comparing import assert_rows_equal
from tests.sessions import spark_setting

# Query -> (largest input table, scans of that table, Python UDF stages). A second scan computes
# a global bound or applies a model, and reads only a few columns.
PLAN_BUDGETS = {
    resales.pre_post_comparison: ("agent_records", 1, 0),
    resales.town_impact_ranking: ("resales", 1, 0),
    resales.lapsed_agents: ("agent_records", 1, 0),
    resales.resale_price_histogram: ("resales", 2, 0),
    resales.town_resale_price_model: ("resales", 2, 1),
    auctions.coverage_summary: ("auctions", 1, 0),
    auctions.elasticity_interval: ("auctions", 2, 1),
    auctions.price_model_metrics: ("auctions", 2, 1),
    auctions.supply_scenarios: ("auctions", 1, 1),
    auctions.separator_repair_impact: ("auctions", 1, 1),
    childcare.fixed_smoothing_plan: ("population", 1, 0),
    childcare.forecast_backtest: ("population", 1, 1),
    childcare.planning_scenario_sweep: ("population", 1, 1),
}

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.panelytics.maxBroadcastBytes": "0",
}


@pytest.fixture
def plans_of(spark, rough_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a query and all its checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plans(query) -> str:
        with spark_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
            query(spark, rough_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_plan_has_expected_scans_udfs_and_joins(plans_of, query):
    plans, (table, expected_scans, expected_udf_stages) = (
        plans_of(query),
        PLAN_BUDGETS[query],
    )
    assert plans.count(f"/{table}.parquet]") == expected_scans
    assert plans.count("ArrowEvalPython") == expected_udf_stages
    assert not re.search("BatchEvalPython|CartesianProduct", plans)
    # Only the sweep needs a cross join: subzones with the size-checked, broadcast scenarios.
    assert plans.count("NestedLoopJoin") == (query is childcare.planning_scenario_sweep)


def test_features_are_computed_once_for_fitting_and_scoring(plans_of):
    window_count = plans_of(auctions.elasticity_interval).count("Window [")
    assert plans_of(auctions.price_model_metrics).count("Window [") == window_count > 0


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of(auctions.quarterly_supply)
    assert "PushedFilters: [In(vehicle_class, [Category A,Category B])]" in plans
    assert "premium" not in re.search("ReadSchema: .*", plans)[0]
    assert plans.count("Exchange") == 2


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_result_is_independent_of_session_config(spark, rough_dir, query):
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_SESSION_CONF.items():
        non_default_session.conf.set(key, value)
    assert_rows_equal(query(non_default_session, rough_dir), query(spark, rough_dir))
