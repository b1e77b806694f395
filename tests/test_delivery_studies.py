"""Test the study pipelines and their settings on malformed source files and ingested tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelytics import cli
from panelytics.jobs import delivery_studies, portal_impact, replan, resale_table
from panelytics.jobs.revision_merge import PopulationTable
from panelytics.plans.auctions import queries as auction_queries
from panelytics.plans.childcare.capacity import Assumptions
from panelytics.plans.resales import sql as resales_sql
from panelytics.plans.resales.queries import yearly_report
from panelytics.sources.store import read_table
from panelytics.sources.tables import STREAM_SCHEMAS, load_table
from tests import brute_force
from tests.brute_force import parse_csv_records, month, parse_int
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.samples import write_files, read_rows, read_sample_files
from tests.test_ingest import find_missing_columns, typed_project

POPULATION_LONG_SCHEMA = (
    "planning_area string, subzone string, age string, sex string, year int, pop double"
)


def read_accepted_records(data_dir: str, dataset: str) -> list[dict]:
    texts = read_sample_files(data_dir, dataset).values()
    return [
        record
        for text in texts
        if not find_missing_columns(dataset, text)
        for record in parse_csv_records(text)
    ]


@pytest.fixture
def inbox(sample_dir, tmp_path):
    return lambda dataset: write_files(
        read_sample_files(sample_dir, dataset), tmp_path / dataset
    )


@pytest.fixture
def write_raw(spark, sample_dir, tmp_path):
    """Return a function that saves valid records, parsed in Python, as a raw table in `tmp_path`."""

    def write(dataset: str, is_valid) -> None:
        records = list(filter(is_valid, read_accepted_records(sample_dir, dataset)))
        df = spark.createDataFrame(records, STREAM_SCHEMAS[dataset])
        df.write.parquet(f"{tmp_path}/{dataset}.parquet")

    return write


def test_portal_pipeline_matches_report_from_raw_tables(
    spark, inbox, write_raw, tmp_path
):
    write_raw("resales", lambda record: month(record["month"]))
    write_raw("agent_records", bool)
    paths = inbox("resales"), inbox("agent_records"), str(tmp_path / "output")
    report_df = delivery_studies.run_portal_pipeline(spark, *paths)
    assert_rows_equal(report_df.drop("months"), yearly_report(spark, str(tmp_path)))
    month_counts_df = (
        read_table(spark, paths[-1], "monthly_activity")
        .groupBy(F.year("month_dt"))
        .count()
    )
    assert_rows_equal(report_df.select(report_df.columns[:2]), month_counts_df)


def test_portal_study_accepts_published_resales(spark, rough_dir, tmp_path):
    published_df = resale_table.resale_table_publish(spark, rough_dir)
    agents_df = load_table(spark, rough_dir, "agent_records")
    report_df = portal_impact.run_study(published_df, agents_df, str(tmp_path))
    assert_matches_sql(report_df.drop("months"), resales_sql.YEARLY_REPORT, rough_dir)


def test_auction_pipeline_matches_queries_and_rerun_applies_custom_settings(
    spark, inbox, write_raw, tmp_path
):
    write_raw(
        "auctions",
        lambda r: month(r["month"]) and parse_int(r["bidding_no"]) is not None,
    )
    default_dir = str(tmp_path / "usual")
    custom_dir = str(tmp_path / "other")
    actual_df = delivery_studies.run_auction_pipeline(
        spark, inbox("auctions"), default_dir
    )
    expected_df = auction_queries.supply_scenarios(spark, str(tmp_path))
    assert not actual_df.isEmpty()
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df, tol=1e-6)
    rounds_df = auction_queries.auction_rounds(spark, str(tmp_path))
    assert_rows_equal(read_table(spark, default_dir, "auction_rounds"), rounds_df)

    options = ["--penalty", "50", "--baseline-months", "24", "--smoothing-months", "2"]
    cli.main(
        [
            "auction-study",
            f"{default_dir}/loads/auctions/auctions",
            custom_dir,
            *options,
        ]
    )
    for table, column in [
        ("scenarios", "elasticity"),
        ("scenarios", "rmse_test"),
        ("scenarios", "baseline_price"),
        ("monthly_price_supply", "premium_sm"),
    ]:
        sums = [
            read_table(spark, path, table).agg(F.sum(column)).first()[0]
            for path in (default_dir, custom_dir)
        ]
        assert sums[0] != pytest.approx(sums[1])


def test_planning_pipeline_uses_merged_population(spark, sample_dir, inbox, tmp_path):
    cells = defaultdict(int)
    for content in read_sample_files(sample_dir, "workbooks").values():
        for _, _, year, *labels, pop in brute_force.parse_workbook_cells(content):
            if None not in labels:
                cells[year, *map(str.strip, labels)] += int(pop or 0)
    revisions = read_rows(sample_dir, "population_revisions")
    for row in sorted(
        revisions, key=lambda row: (row["issued_at"], row["revision_id"])
    ):
        labels = [row[name] for name in ("planning_area", "subzone", "age", "sex")]
        if None not in (*labels, row["year"]):
            cells[row["year"], *map(str.strip, labels)] = int(
                brute_force.parse_float(row["pop"]) or 0
            )
    housing_cols = ("subzone", "estimated_completion_year", "total_number_of_units")
    projects = [
        typed_project(record)[0][1:4]
        for record in read_accepted_records(sample_dir, "housing")
    ]
    housing = [
        dict(zip(housing_cols, (subzone, str(year), str(units))))
        for subzone, year, units in projects
    ]

    inputs = inbox("workbooks"), load_table(spark, sample_dir, "population_revisions")
    plan_df = delivery_studies.run_planning_pipeline(
        spark, *inputs, inbox("housing"), str(tmp_path)
    )
    histories = brute_force.compute_demand_from_cells(
        (*key, pop) for key, pop in cells.items()
    )
    year_cols = ["first_year", "source_year", "plan_year"]
    rows = plan_df.select(*plan_df.drop(*year_cols).columns, *year_cols).collect()
    brute_force.assert_valid_plan(rows, histories, housing)
    year_ranges = {
        subzone: (min(history), max(history)) for subzone, history in histories.items()
    }
    assert all(
        (row.first_year, row.source_year) == year_ranges[row.subzone] for row in rows
    )


def test_replan_supports_arbitrary_years_long_formats_and_custom_settings(
    spark, tmp_path
):
    pop_by_age = {"0": 1000.0, "1": 100.9, "2": 10.0, "7": 1.0}
    keys = [
        ("N", subzone, age) for subzone in ("A", "B", "Subzone 1") for age in pop_by_age
    ]
    rows = [
        (*key, "Total", year, pop_by_age[key[2]])
        for key in keys
        for year in range(2031, 2041)
    ]
    population_df = spark.createDataFrame(rows, POPULATION_LONG_SCHEMA)
    output_dir = str(tmp_path)

    def run_and_summarize(df, **settings):
        plan_df = replan.study(
            df, None, output_dir, Assumptions(resident_take_up=1.0, **settings)
        )
        ((demand, plan_year),) = (
            plan_df.select("demand_children", "plan_year").distinct().collect()
        )
        row_counts = [
            read_table(spark, output_dir, name).count()
            for name in ("priority_table", "backtest")
        ]
        return demand, plan_year, *row_counts

    assert run_and_summarize(population_df) == (60, 2045, 2, 0)
    cohort_settings = {"full_ages": [1, 7], "partial_age": 0, "partial_age_share": 0.25}
    assert run_and_summarize(
        population_df, **cohort_settings, horizon=1, top=1, holdout=2
    ) == (351, 2041, 1, 2)
    demand_df = population_df.filter("age = '2'").selectExpr(
        "subzone", "year", "pop AS demand_children"
    )
    assert run_and_summarize(demand_df) == (10, 2045, 2, 0)


def test_rebuild_overwrites_population_but_create_does_not(spark, tmp_path):
    table = PopulationTable(spark, str(tmp_path))
    steps = [(table.create, 1.0, 1), (table.create, 2.0, 1), (table.rebuild, 3.0, 3)]
    for write, pop, expected in steps:
        write(
            spark.createDataFrame(
                [("N", "A", "3", "Total", 2020, pop)], POPULATION_LONG_SCHEMA
            )
        )
        assert table.cells.read().first()["pop"] == expected
