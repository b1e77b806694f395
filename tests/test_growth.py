"""Test that file counts, shuffle sizes and per-task load stay small as tables and clusters scale."""

import re
import sys
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

from panelytics.jobs.revision_merge import PopulationTable
from panelytics.operators.joins import BROADCAST_LIMIT_SETTING, bloom_anti_join
from panelytics.operators.ridge import apply_solver
from panelytics.plans.childcare import demand, forecasts, population
from panelytics.plans.resales.inputs import filter_engagements
from panelytics.runtime import checkpoint
from panelytics.sources.store import StoredTable
from panelytics.sources.tables import STREAM_SCHEMAS
from panelytics.streaming import resales
from panelytics.streaming.childcare import start_demand_baseline
from panelytics.streaming.sinks import await_all, start_upsert
from tests.comparing import assert_rows_equal
from tests.sessions import spark_setting


def as_stream(df, folder: Path):
    df.write.parquet(str(folder))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(folder))


def sheet_rows(spark, num_subzones: int):
    """Build synthetic sheet rows with 100 three-year-olds per subzone and year from 2011 to 2019."""
    return spark.range(num_subzones).selectExpr(
        "'2011-2019' AS sheet",
        "'North' AS planning_area",
        "concat('Zone ', id) AS subzone",
        "'3' AS age",
        "'Total' AS sex",
        *[f"'100' AS y{year}" for year in range(2000, 2021)],
    )


def make_revisions_to_200(spark, *cell_keys: tuple[str, str, int]):
    rows = [
        (revision_id, "North", subzone, age, "Total", year, "200", datetime(2022, 1, 1))
        for revision_id, (subzone, age, year) in enumerate(cell_keys)
    ]
    return spark.createDataFrame(rows, STREAM_SCHEMAS["population_revisions"])


def test_micro_batch_writes_one_file_per_bucket(spark, tmp_path):
    counts_df = as_stream(spark.range(500), tmp_path / "landing").groupBy("id").count()
    await_all([start_upsert(counts_df, str(tmp_path), "counts", ["id"])])
    stored_df = StoredTable(spark, f"{tmp_path}/counts").read()
    assert_rows_equal(stored_df, [(key, 1) for key in range(500)])
    assert set(
        Counter(Path(file).parent for file in stored_df.inputFiles()).values()
    ) == {1}


def test_state_partitions_match_core_count_and_session_config_is_preserved(
    spark, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    config_key = "spark.sql.shuffle.partitions"
    counts_df = as_stream(spark.range(5), tmp_path / "landing").groupBy("id").count()
    with spark_setting(spark, config_key, str(3 * num_cores)):
        await_all([start_upsert(counts_df, str(tmp_path), "counts", ["id"])])
        assert spark.conf.get(config_key) == str(3 * num_cores)
    assert len(list(tmp_path.glob("_streams/counts/state/0/[0-9]*"))) == num_cores


def test_agent_roster_aggregates_without_sorts_or_stateful_operators(spark, tmp_path):
    # Synthetic data: 500 agents with one transaction per month from 2017 to 2024.
    records_df = spark.range(500 * 96).selectExpr(
        "concat('R', id % 500) AS salesperson_reg_num",
        "date_format(add_months('2017-01-01', int(id div 500)), 'MMM-yyyy') AS transaction_date",
        "'HDB' AS property_type",
        "'RESALE' AS transaction_type",
        "timestamp_ntz '2025-01-01' AS received_at",
    )
    (query,) = resales.start_agent_roster(
        as_stream(records_df, tmp_path / "landing"), str(tmp_path)
    )
    await_all([query])
    assert not query.lastProgress.stateOperators
    expected = [
        (f"R{n}", date(2017, 1, 1), date(2024, 12, 1), 96, 96, 94) for n in range(500)
    ]
    assert_rows_equal(StoredTable(spark, f"{tmp_path}/agent_roster").read(), expected)
    agent_spans_df = resales.aggregate_agent_spans(filter_engagements(records_df))
    physical_plan = (
        resales.agent_roster(agent_spans_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert set(re.findall(r"\w+Aggregate|Sort", physical_plan)) == {"HashAggregate"}
    assert agent_spans_df.count() == 500 * 2


def test_streaming_baseline_recomputes_only_latest_year_candidates(spark, tmp_path):
    cell_keys = ("Zone 0", "3", 2012), ("Zone 1", "3", 2021), ("Zone 2", "1", 2021)
    revisions_df = as_stream(
        make_revisions_to_200(spark, *cell_keys), tmp_path / "landing"
    )
    with patch.object(
        demand, "latest_cohorts", wraps=demand.latest_cohorts
    ) as latest_cohorts_spy:
        await_all(
            start_demand_baseline(sheet_rows(spark, 3), revisions_df, str(tmp_path))
        )
    baseline_df = StoredTable(spark, f"{tmp_path}/baseline").read()
    expected = [("Zone 0", 2019, 65.0), ("Zone 1", 2021, 130.0), ("Zone 2", 2019, 65.0)]
    assert_rows_equal(
        baseline_df.select("subzone", "source_year", "demand_children"), expected
    )
    assert {row.year for row in latest_cohorts_spy.call_args.args[0].collect()} == {
        2012,
        2019,
        2021,
    }


def test_apply_solver_does_not_deserialize_entire_batch_at_once(spark):
    num_groups, group_size = 4001, 500
    batch_df = spark.range(num_groups, numPartitions=1).selectExpr(
        "id", f"array_repeat(array(double(id)), {group_size}) AS cells"
    )
    memory_probe = apply_solver(
        lambda group: [(group[-1][0], sys.getallocatedblocks())],
        "x double, held long",
        "cells",
    )
    rows = batch_df.select("id", memory_probe).collect()
    assert [(row.id, row.x) for row in rows] == [
        (key, key) for key in range(num_groups)
    ]
    assert max(row.held for row in rows) < num_groups * group_size


def test_merged_population_read_shuffles_few_unrevised_rows(spark, tmp_path, capsys):
    table = PopulationTable(spark, str(tmp_path))
    table.create(sheet_rows(spark, 100))
    table.merge(
        make_revisions_to_200(spark, ("Zone 0", "3", 2012), ("Zone 1", "3", 2021))
    )
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        cells_df = table.cells.read()
        assert Counter(row["pop"] for row in cells_df.collect()) == {100: 899, 200: 2}
    cells_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 20


def test_bloom_anti_join_is_exact_with_saturated_filter(spark):
    left_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    right_df = left_df.filter("id % 7 = 0").select("key")
    with spark_setting(spark, BROADCAST_LIMIT_SETTING, "64"):
        assert_rows_equal(
            bloom_anti_join(left_df, right_df, ["key"]),
            left_df.join(right_df, "key", "left_anti"),
        )


def test_reconciliation_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(population, "SHEET_ROWS_PER_TASK", 10)
    actual_df = population.find_unreconciled_counts(checkpoint(sheet_rows(spark, 200)))
    assert actual_df.rdd.getNumPartitions() == 20
    assert_rows_equal(
        actual_df.groupBy("difference", "missing_sexes").count(), [(100, 2, 1800)]
    )


def test_population_forecast_partitions_scale_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(forecasts, "CELLS_PER_TASK", 90)
    population_df = population.population_long(sheet_rows(spark, 60))
    actual_df = forecasts.population_forecast(population_df.unionByName(population_df))
    assert actual_df.rdd.getNumPartitions() == 12
    assert_rows_equal(
        actual_df.groupBy("method", "pop_fc").count(), [("flat", 200.0, 300)]
    )
