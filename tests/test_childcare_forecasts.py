"""Test fitted forecasts and capacity plans against a plain Python reference implementation."""

import numpy as np
import pytest

from panelytics.functions.sql import with_ctes
from panelytics.jobs.planning_update import run_planning_update
from panelytics.plans.childcare import capacity, queries, sql
from tests import brute_force
from tests.brute_force import (
    SMOOTHING_PARAMETERS,
    count_required_centres,
    validate_fit_and_forecast,
    sum_flat_completions,
    group_rows,
)
from tests.comparing import assert_rows_equal, fetch_sql_records
from tests.samples import read_rows


def build_yearly_series(rows: list[dict], value_col: str, *keys: str) -> dict:
    groups = group_rows([row for row in rows if row[value_col] is not None], *keys)
    series = {
        key: {row["year"]: row[value_col] for row in group}
        for key, group in groups.items()
    }
    return {
        key if len(keys) > 1 else key[0]: history for key, history in series.items()
    }


def filter_by_min_history(histories: dict) -> dict:
    return {
        key: years for key, years in histories.items() if max(years) - min(years) >= 7
    }


@pytest.fixture(scope="module")
def histories(data_dir) -> dict[str, dict[int, float]]:
    return build_yearly_series(
        fetch_sql_records(sql.DEMAND_SERIES, data_dir), "demand_children", "subzone"
    )


@pytest.fixture(scope="module")
def last_year(histories) -> int:
    return max(map(max, histories.values()))


@pytest.fixture(scope="module")
def forecast(spark, data_dir) -> list:
    return queries.demand_forecast(spark, data_dir).collect()


@pytest.fixture(scope="module")
def backtest(spark, data_dir) -> list:
    return queries.forecast_backtest(spark, data_dir).collect()


@pytest.fixture(scope="module")
def due(data_dir) -> dict:
    return sum_flat_completions(read_rows(data_dir, "housing"))


def split_holdout(history: dict) -> tuple[dict, np.ndarray]:
    years = sorted(history)
    return {y: history[y] for y in years[:-5]}, np.array(
        [history[y] for y in years[-5:]]
    )


def compute_mape(actual: np.ndarray, predicted: list[float]) -> float:
    return float(np.mean(abs(actual - predicted) / np.maximum(abs(actual), 1)))


def test_damped_trend_fit_matches_reference(spark, data_dir, histories, forecast):
    expected = []
    for row in forecast:
        if row.step == 1 and row.method == "fitted":
            history = histories[row.subzone]
            parameters = [row[name] for name in SMOOTHING_PARAMETERS]
            errors, level, trend = brute_force.smooth_damped_trend(history, *parameters)
            expected.append(
                (row.subzone, len(history), *parameters, errors @ errors, level, trend)
            )
    assert_rows_equal(queries.damped_trend_fit(spark, data_dir), expected, tol=1e-7)


def test_forecast_uses_near_optimal_fit(histories, last_year, forecast):
    rows_by_subzone = group_rows(forecast, "subzone")
    assert {subzone for (subzone,) in rows_by_subzone} == filter_by_min_history(
        histories
    ).keys()
    for (subzone,), rows in rows_by_subzone.items():
        predicted = validate_fit_and_forecast(histories[subzone], rows[0])
        method = "flat" if rows[0].alpha is None else "fitted"
        expected = [
            (subzone, last_year + step, step, max(histories[subzone]), method, value)
            for step, value in enumerate(predicted, 1)
        ]
        assert_rows_equal([row[:6] for row in rows], expected)


def test_timeline_combines_history_and_forecast(spark, data_dir, histories, forecast):
    history_rows = [
        (s, y, "history", v, None)
        for s, years in histories.items()
        for y, v in years.items()
    ]
    forecast_rows = [
        (r.subzone, r.year, "forecast", None, r.demand_children_fc) for r in forecast
    ]
    assert_rows_equal(
        queries.demand_timeline(spark, data_dir), history_rows + forecast_rows
    )


def test_backtest_excludes_holdout_from_training(histories, backtest):
    assert {row.subzone for row in backtest} == {
        s for s, y in histories.items() if len(y) >= 13
    }
    for row in backtest:
        train, actual = split_holdout(histories[row.subzone])
        predicted = validate_fit_and_forecast(train, row)
        assert row[2:5] == pytest.approx(
            (compute_mape(actual, predicted), actual.mean(), np.mean(predicted))
        )
    ranked = sorted(backtest, key=lambda row: (row.mape, row.subzone))
    assert [row.error_rank for row in ranked] == list(range(1, len(ranked) + 1))


def test_backtest_summary_and_histogram(spark, data_dir, backtest):
    errors = np.array([row.mape for row in backtest])
    percentiles = np.percentile(errors, [0, 25, 50, 75, 100])
    summary = len(errors), errors.mean(), errors.std(ddof=1), *percentiles
    assert_rows_equal(queries.backtest_error_summary(spark, data_dir), [summary])
    counts, edges = np.histogram(errors, 30)
    bins = [(i, edges[i], edges[i + 1], int(counts[i]), len(errors)) for i in range(30)]
    assert_rows_equal(queries.backtest_error_histogram(spark, data_dir), bins)


def test_method_comparison(spark, data_dir, histories, backtest):
    expected = []
    for row in backtest:
        train, actual = split_holdout(histories[row.subzone])
        errors = {
            "naive": compute_mape(actual, [max(train[max(train)], 0)] * 5),
            "fixed": compute_mape(
                actual,
                [brute_force.forecast_with_fixed_params(train, k) for k in range(1, 6)],
            ),
            "fitted": row.mape,
        }
        best_method = min(errors, key=lambda method: round(errors[method], 9))
        expected.append((row.subzone, *errors.values(), best_method))
    assert_rows_equal(queries.forecast_method_comparison(spark, data_dir), expected)


def test_population_forecast_by_age_and_sex(spark, rough_dir):
    cells_sql = with_ctes(
        "FROM sheet_cells WHERE sex IN ('Males', 'Females')", sql.SHEET_CELL_CTES
    )
    series = {}
    for cell in fetch_sql_records(cells_sql, rough_dir):
        age = brute_force.parse_float(cell["age"])
        words = (cell["subzone"] or "").split()
        is_placeholder = (
            len(words) == 2 and words[0] == "Subzone" and words[1].isdigit()
        )
        if (
            None not in (age, cell["subzone"], cell["planning_area"])
            and not is_placeholder
        ):
            history = series.setdefault((cell["subzone"], cell["sex"], int(age)), {})
            history[cell["year"]] = history.get(cell["year"], 0) + cell["pop"]
    actual = queries.age_sex_population_forecast(spark, rough_dir).collect()
    actual = group_rows(actual, "subzone", "sex", "age_num")
    last_year = max(map(max, series.values()))
    assert actual.keys() == filter_by_min_history(series).keys()
    for key, rows in actual.items():
        origin_year, predicted = max(series[key]), validate_fit_and_forecast(
            series[key], rows[0]
        )
        last_pop = series[key][origin_year]
        expected = [
            (last_year + k, k, origin_year, last_pop, v)
            for k, v in enumerate(predicted, 1)
        ]
        assert_rows_equal([(*row[3:7], row.pop_fc) for row in rows], expected)


def test_adjusted_forecast(spark, data_dir, forecast, due):
    expected = []
    for row in forecast:
        base_demand = row.demand_children_fc
        uplift = due[row.subzone, row.year] * 0.25 * 0.65
        expected.append(
            (row.subzone, row.year, base_demand, uplift, base_demand + uplift)
        )
    assert_rows_equal(queries.adjusted_forecast(spark, data_dir), expected)


def build_ranked_plan(
    histories, forecast, completions, take_up=0.65, capacity=100, horizon=5
) -> list[tuple]:
    plan = []
    plan_year = max(map(max, histories.values())) + horizon
    for row in (row for row in forecast if row.step == 1):
        history = histories[row.subzone]
        current_demand = history[max(history)]
        uplift = completions[row.subzone, plan_year] * 0.25 * take_up
        planned_demand = validate_fit_and_forecast(history, row, [horizon])[0] + uplift
        current_centres = count_required_centres(current_demand, capacity)
        planned_centres = count_required_centres(planned_demand, capacity)
        plan.append(
            (
                row.subzone,
                current_demand,
                current_centres,
                uplift,
                planned_demand,
                planned_centres,
                planned_centres - current_centres,
            )
        )
    plan.sort(key=lambda row: (-row[-1], -row[-2], row[0]))
    return [(*row, rank) for rank, row in enumerate(plan, 1)]


def test_capacity_gap_and_priority_table(
    spark, data_dir, histories, last_year, forecast, due
):
    expected = [
        (
            subzone,
            (
                "observed"
                if last_year in histories[subzone]
                else "backfilled_last_observed"
            ),
            *metrics,
        )
        for subzone, *metrics in build_ranked_plan(histories, forecast, due)
    ]
    assert_rows_equal(queries.capacity_gap(spark, data_dir), expected)
    top_rows = [(row[-1], *row[:4], *row[5:-1]) for row in expected[:20]]
    assert_rows_equal(queries.priority_table(spark, data_dir), top_rows)


def test_scenario_sweep(spark, data_dir, histories, last_year, forecast, due):
    expected = []
    for scenario in read_rows(data_dir, "planning_scenarios"):
        take_up = scenario["take_up"] if scenario["use_housing"] else 0.0
        plan = build_ranked_plan(
            histories, forecast, due, take_up, scenario["capacity"], scenario["horizon"]
        )
        expected += [
            (scenario["scenario_id"], row[0], last_year + scenario["horizon"], *row[1:])
            for row in plan
        ]
    assert_rows_equal(queries.planning_scenario_sweep(spark, data_dir), expected)


def test_centre_opening_schedule(spark, data_dir, histories, forecast, due):
    expected = []
    for (subzone,), rows in group_rows(forecast, "subzone").items():
        current_centres = total_centres = count_required_centres(
            histories[subzone][max(histories[subzone])]
        )
        uplift = 0.0
        for row in sorted(rows, key=lambda row: row.year):
            uplift += due[subzone, row.year] * 0.25 * 0.65
            required_centres = count_required_centres(row.demand_children_fc + uplift)
            new_centres = max(required_centres - total_centres, 0)
            total_centres += new_centres
            expected.append(
                (
                    subzone,
                    row.year,
                    row.demand_children_fc,
                    uplift,
                    current_centres,
                    required_centres,
                    new_centres,
                )
            )
    assert_rows_equal(queries.cumulative_uplift_plan(spark, data_dir), expected)


def test_planning_update_uses_revised_population(spark, data_dir):
    demand_sql = with_ctes(
        "FROM demand", sql.REVISED_CELL_CTES, sql.build_demand_ctes("revised_cells")
    )
    revised_histories = build_yearly_series(
        fetch_sql_records(demand_sql, data_dir), "demand_children", "subzone"
    )
    plan = run_planning_update(spark, data_dir).collect()
    brute_force.assert_valid_plan(
        plan, revised_histories, read_rows(data_dir, "housing")
    )


def test_revision_impact_matches_updated_plan_and_flags_only_revised_subzones(
    spark, sample_dir
):
    impact_df = queries.plan_revision_impact(spark, sample_dir)
    columns = "subzone", "plan_year", "required_centres_plan", "priority_rank"
    actual_df = impact_df.select(
        *columns[:2], *[f"{name}_after" for name in columns[2:]]
    )
    assert_rows_equal(
        actual_df.dropna(), run_planning_update(spark, sample_dir).select(*columns)
    )
    revised_subzones = {
        (r["subzone"] or "").strip()
        for r in read_rows(sample_dir, "population_revisions")
    }
    changes = {
        row.change for row in impact_df.collect() if row.subzone not in revised_subzones
    }
    assert (
        changes <= {"same_centres"}
        and impact_df.select("plan_year").distinct().count() == 1
    )


def test_compare_plans_labels_each_change_type(spark):
    schema = (
        "subzone string, required_centres_plan int, plan_year int, priority_rank int"
    )
    before_df, after_df = (
        spark.createDataFrame(
            [(*pair, 2025, 1) for pair in zip(subzones, centre_counts)], schema
        )
        for subzones, centre_counts in [("abcd", [2, 2, 2, 2]), ("bcde", [1, 2, 3, 2])]
    )
    changes = ["left", "fewer_centres", "same_centres", "more_centres", "entered"]
    actual_df = capacity.compare_plans(before_df, after_df).select("subzone", "change")
    assert_rows_equal(actual_df, zip("abcde", changes))
