"""End-to-end job tests covering stored output, reruns, crash recovery and invalid input."""

import re
import shutil
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from panelytics.jobs import (
    childcare_capacity,
    planning_update,
    portal_impact,
    quota_price,
    resale_table,
)
from panelytics.jobs.activity_refresh import ActivityTable
from panelytics.jobs.chart_series import chart_series_export
from panelytics.jobs.revision_merge import PopulationTable
from panelytics.jobs.sql import REVISED_POPULATION
from panelytics.plans.auctions import queries as auction_queries
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.plans.childcare.sql import FERTILITY_SERIES
from panelytics.plans.resales import activity
from panelytics.plans.resales import sql as resales_sql
from panelytics.sources.store import publish, read_table
from panelytics.sources.tables import MissingColumnsError, load_table
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.samples import write_files, read_rows, read_sample_files, write_csv_parts
from tests.stopping import SimulatedCrash, stop_before_commit

AGENT_HEADER = "property_type,transaction_type,transaction_date,salesperson_reg_num"


def export_table_to_csv(data_dir, name, tmp_path, rename=lambda column: column) -> str:
    rows = [
        {rename(column): v for column, v in row.items()}
        for row in read_rows(data_dir, name)
    ]
    return write_csv_parts(rows, tmp_path / name)


def test_portal_impact_recovers_from_crash(spark, rough_dir, tmp_path):
    input_paths = [
        export_table_to_csv(rough_dir, name, tmp_path)
        for name in ("resales", "agent_records")
    ]
    output_dir = str(tmp_path / "output")
    with stop_before_commit("pre_post_comparison"), pytest.raises(SimulatedCrash):
        portal_impact.run(spark, *input_paths, output_dir, missing_tokens=())
    report_df = portal_impact.run(spark, *input_paths, output_dir, missing_tokens=())
    assert_matches_sql(report_df, resales_sql.YEARLY_REPORT, rough_dir)
    comparison_df = read_table(spark, output_dir, "pre_post_comparison")
    assert_matches_sql(comparison_df, resales_sql.PRE_POST_COMPARISON, rough_dir)
    monthly_df = read_table(spark, output_dir, "monthly_activity").drop(
        "median_price", "mean_price"
    )
    assert_matches_sql(monthly_df, resales_sql.REPRESENTATION_TREND, rough_dir)


@pytest.mark.parametrize(
    ("resales", "failure", "message"),
    [
        ("month,price\n2017-01,5\n", MissingColumnsError, "resale_price"),
        ("month,resale_price\n2017-01,5\n2017/02,6\n", PySparkException, "2017/02"),
    ],
)
def test_portal_impact_fails_before_writing(spark, tmp_path, resales, failure, message):
    write_files({"resales.csv": resales, "agents.csv": AGENT_HEADER}, tmp_path)
    paths = [str(tmp_path / name) for name in ("resales.csv", "agents.csv", "output")]
    with pytest.raises(failure, match=message):
        portal_impact.run(spark, *paths)
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        (
            ["2016-05", "2017-01", "2017-01", "2017-2", None, "2018-03"],
            [(2016, 1, 1, 0), (2017, 2, 3, 2), (2018, 1, 1, 0)],
        ),
        ([None], []),
        ([], []),
    ],
)
def test_each_portal_table_uses_one_scan_and_no_shuffle(
    spark, tmp_path, months, expected
):
    sales = [(month, None) for month in months]
    resales_df = spark.createDataFrame(sales, "month string, resale_price string")
    dates = ["JAN-2017", "JAN-2017", "JAN-2019", None]
    agents_df = spark.createDataFrame(
        [("HDB", "RESALE", date, None) for date in dates],
        ", ".join(f"{name} string" for name in AGENT_HEADER.split(",")),
    )
    with patch.object(portal_impact, "publish", wraps=publish) as publish_spy:
        report_df = portal_impact.run_study(resales_df, agents_df, str(tmp_path))
    first_columns = ["year", "months", "total_resales", "agent_engagements_records"]
    assert report_df.columns[:4] == first_columns
    assert_rows_equal(report_df.select(*first_columns), expected)
    comparison_df = read_table(spark, str(tmp_path), "pre_post_comparison")
    assert sum(row.years for row in comparison_df.collect()) == len(expected)
    for df in publish_spy.call_args.args[1].values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan ") == 1 and "Exchange" not in plan


def test_quota_price_pools_all_markets(spark, rough_dir, tmp_path):
    pooled_dir = str(tmp_path / "merged")
    output_dir = str(tmp_path / "output")
    pooled_df = load_table(spark, rough_dir, "auctions").withColumn(
        "market", lit("all")
    )
    pooled_df.write.parquet(f"{pooled_dir}/auctions.parquet")
    result_df = quota_price.run(
        spark, export_table_to_csv(rough_dir, "auctions", tmp_path), output_dir
    )
    assert result_df.count() == 8
    for table, query in [
        ("scenarios", auction_queries.supply_scenarios),
        ("coverage", auction_queries.coverage_summary),
        ("monthly_price_supply", auction_queries.monthly_price_supply),
        ("coefficients", auction_queries.price_model_coefficients),
        ("predictions", auction_queries.price_model_predictions),
        ("metrics", auction_queries.price_model_metrics),
    ]:
        expected_df = query(spark, pooled_dir).drop("market")
        assert_rows_equal(
            read_table(spark, output_dir, table).select(*expected_df.columns),
            expected_df,
            tol=1e-6,
        )
    columns_by_table = {
        "metrics": ["mape_test", "rmse_test"],
        "elasticities": ["ci_low", "ci_high"],
    }
    for table, columns in columns_by_table.items():
        stored_df = read_table(spark, output_dir, table).select(
            "vehicle_class", *columns
        )
        assert_rows_equal(result_df.select(*stored_df.columns).distinct(), stored_df)


def test_quota_price_fails_before_writing(spark, tmp_path):
    text = "month,bidding_no,vehicle_class,quota,bids_success,bids_received,premium\n"
    text += "2020-01,1.5,Category A"
    with pytest.raises(PySparkException, match="whole bidding_no but found '1.5'"):
        quota_price.run(
            spark,
            write_files({"a.csv": text}, tmp_path / "in"),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()


def test_childcare_capacity_end_to_end(spark, sample_dir, tmp_path):
    files = read_sample_files(sample_dir, "workbooks")
    histories = brute_force.compute_demand_from_workbooks(files.values())
    headers = {
        "estimated_completion_year": "Estimated completion year",
        "total_number_of_units": "units",
        "data_series": "DataSeries",
        "planning_area": "Planning Area",
    }
    csv_inputs = [
        export_table_to_csv(
            sample_dir,
            name,
            tmp_path,
            lambda column: headers.get(column, column.lstrip("y")),
        )
        for name in ("housing", "indicators")
    ]
    output_dir = str(tmp_path / "output")
    plan_df = childcare_capacity.run(
        spark, write_files(files, tmp_path / "books"), *csv_inputs, output_dir
    )

    brute_force.assert_valid_plan(
        plan_df.collect(), histories, read_rows(sample_dir, "housing")
    )
    assert_matches_sql(
        read_table(spark, output_dir, "fertility"), FERTILITY_SERIES, sample_dir
    )
    priority_df = read_table(spark, output_dir, "priority_table")
    assert_rows_equal(
        priority_df, plan_df.filter("priority_rank <= 20").select(*priority_df.columns)
    )
    backtest_count = sum(len(years) >= 13 for years in histories.values())
    assert read_table(spark, output_dir, "backtest").count() == backtest_count
    assert (
        read_table(spark, output_dir, "backtest_summary").first().subzones
        == backtest_count
    )
    assert read_table(spark, output_dir, "backtest_histogram").count() == 30
    assert read_table(spark, output_dir, "rejected_workbooks").count() > 0
    timeline_count = sum(map(len, histories.values())) + 5 * plan_df.count()
    assert read_table(spark, output_dir, "demand_timeline").count() == timeline_count


def test_planning_update_handles_housing_variants_without_leaking_state(
    spark, tmp_path
):
    year_ddl = ", ".join(f"y{year} string" for year in range(2000, 2021))
    schema = f"sheet string, planning_area string, subzone string, age string, sex string, {year_ddl}"
    sheet_row = "2011-2019", "N", "A", "3", "Total", *["200"] * 21
    population_df = spark.createDataFrame([sheet_row], schema)
    projects = [(" A", 2022, 400), ("A", 2021, 1000)]
    assumptions = Assumptions(take_up=0.5, capacity=60, horizon=3)

    def run_update(housing_df):
        plan_df = planning_update.run(
            population_df, None, housing_df, str(tmp_path), assumptions
        )
        return plan_df.select("demand_children_plan", "delta_centres_3y", "plan_year")

    short_names_df = spark.createDataFrame(
        projects, ["subzone", "completion_year", "units"]
    )
    long_names_df = short_names_df.toDF(
        "Subzone", "Estimated completion year", "Total number of units"
    )
    for housing_df in (short_names_df, long_names_df):
        assert_rows_equal(run_update(housing_df), [(180.0, 0, 2022)])
    for housing_df in (None, short_names_df.limit(0)):
        assert_rows_equal(run_update(housing_df), [(130.0, 0, 2022)])
    with pytest.raises(MissingColumnsError, match="Total number of units"):
        run_update(short_names_df.drop("units"))


def test_planning_update_runs_without_housing_table(spark, rough_dir, tmp_path):
    for name in ("population", "population_revisions"):
        shutil.copy(f"{rough_dir}/{name}.parquet", tmp_path)
    plan_df = planning_update.run_planning_update(spark, str(tmp_path))
    assert_rows_equal(plan_df.select("bto_demand_uplift").distinct(), [(0.0,)])


def test_resale_table_partitions_by_year_and_quarantines_invalid_rows(
    spark, rough_dir, tmp_path
):
    resales_df = load_table(spark, rough_dir, "resales")
    resales_df = resales_df.union(resales_df.limit(3).withColumn("month", lit("soon")))
    resale_table.run(resales_df, str(tmp_path))
    typed_df = resale_table.run(resales_df, str(tmp_path))
    quarantine_df = read_table(spark, str(tmp_path), "quarantine")
    assert_rows_equal(
        quarantine_df, resales_df.filter("month IS NULL OR month = 'soon'")
    )
    assert typed_df.count() + quarantine_df.count() == resales_df.count()
    assert all(re.search(r"/year=\d{4}/", file) for file in typed_df.inputFiles())


def test_chart_series_export_writes_csv_partitioned_by_series(
    spark, rough_dir, tmp_path
):
    chart_series_export(spark, rough_dir, str(tmp_path))
    files = list(tmp_path.glob("chart_series/*/series=*/*.csv"))
    assert len({file.parent for file in files}) == 13
    assert all(
        file.read_text().startswith("scope,period_start,value\n") for file in files
    )


def test_revision_merge_is_order_independent_and_recovers_from_crash(
    spark, rough_dir, tmp_path
):
    table = PopulationTable(spark, str(tmp_path))
    table.create(load_table(spark, rough_dir, "population"))
    revisions_df = load_table(spark, rough_dir, "population_revisions")
    odd_df, even_df = (
        revisions_df.filter(col("revision_id") % 2 == parity) for parity in (1, 0)
    )
    table.merge(odd_df)
    rows_before_crash = table.cells.read().collect()
    with stop_before_commit("population_cells"), pytest.raises(SimulatedCrash):
        table.merge(even_df)
    assert_rows_equal(table.cells.read(), rows_before_crash)
    table.merge(even_df)
    table.merge(odd_df)
    assert_matches_sql(
        table.cells.read().drop("issued_at"), REVISED_POPULATION, rough_dir
    )
    valid_df = revisions_df.dropna(
        subset=["planning_area", "subzone", "age", "sex", "year"]
    )
    assert_rows_equal(table.quarantine.read(), revisions_df.subtract(valid_df))


def test_incremental_refresh_matches_full_recompute_after_each_load(
    spark, rough_dir, tmp_path
):
    table = ActivityTable(spark, str(tmp_path))
    input_dfs = [
        load_table(spark, rough_dir, name) for name in ("resales", "agent_records")
    ]
    load_id_col = pmod(F.hash("received_at", "town"), lit(3))
    for load_id in range(3):
        table.apply(load_id, *[df.filter(load_id_col == load_id) for df in input_dfs])
        expected_df = activity.monthly_activity(
            *[df.filter(load_id_col <= load_id) for df in input_dfs]
        )
        assert_rows_equal(table.read().drop("last_load"), expected_df)


def test_refresh_applies_loads_exactly_once_and_in_order(spark, tmp_path):
    def make_load(sales: list[tuple], months: list[str]) -> tuple:
        records = [("HDB", "RESALE", month, "agent") for month in months]
        return (
            spark.createDataFrame(sales, "month string, resale_price string"),
            spark.createDataFrame(
                records, AGENT_HEADER.replace(",", " string,") + " string"
            ),
        )

    table = ActivityTable(spark, str(tmp_path))
    first = make_load([("2020-01", "1")], ["FEB-2020"])
    second = make_load([("2020-02", "5")], ["FEB-2020"])
    table.apply(1, *first)
    with stop_before_commit("monthly_activity"), pytest.raises(SimulatedCrash):
        table.apply(3, *second)
    with pytest.raises(ValueError, match="Load 3 was stopped"):
        table.apply(4, *first)
    for load_id, input_dfs in [
        (3, second),
        (3, second),
        (1, first),
        (4, make_load([], [])),
    ]:
        table.apply(load_id, *input_dfs)
    with pytest.raises(ValueError, match="too late"):
        table.apply(2, *first)
    assert table.applied_loads() == [1, 3, 4]
    assert_rows_equal(
        table.read().drop("month_dt"), [(1, 1.0, 1.0, 0, 0, 1), (1, 5.0, 5.0, 2, 1, 3)]
    )
