"""Compare the auction price models with NumPy ridge fits on the SQL-built feature matrix."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelytics.plans.auctions import bidding, price_model, queries, sql
from panelytics.sources.store import read_table
from panelytics.sources.tables import load_table
from tests.brute_force import group_rows, compute_price_errors, fit_ridge
from tests.comparing import assert_rows_equal, fetch_sql_records
from tests.samples import read_rows

SERIES_KEYS = ("market", "vehicle_class")
NUMERIC_FEATURES = [
    "log_quarter_quota",
    "quarter_quota_change_pct_filled",
    "log_bids_received",
    "log_price_lag_1",
    "log_price_lag_2",
    "time_index",
]


def get_feature_names(rows: list[dict]) -> list[str]:
    months = sorted({row["month_dt"].month for row in rows})[1:]
    bidding_rounds = sorted({row["bidding_no"] for row in rows})[1:]
    return (
        NUMERIC_FEATURES
        + [f"month_{m}" for m in months]
        + [f"round_{b}" for b in bidding_rounds]
    )


def build_feature_matrix(rows: list[dict], feature_names: list[str]) -> np.ndarray:
    encoded_rows = [
        r | {f"month_{r['month_dt'].month}": 1, f"round_{r['bidding_no']}": 1}
        for r in rows
    ]
    return np.array(
        [[row.get(name, 0) for name in feature_names] for row in encoded_rows], float
    )


@dataclass
class Series:
    names: list[str]
    rows: list[dict]

    def part(self, split: str) -> list[dict]:
        return [row for row in self.rows if row["split"] == split]

    def fit(self, rows: list[dict] | None = None, penalty: float = 1.0):
        rows = rows or self.part("train")
        return fit_ridge(
            build_feature_matrix(rows, self.names),
            [row["log_price"] for row in rows],
            penalty,
        )

    def predict(self, model, rows: list[dict]) -> np.ndarray:
        return np.exp(model[0] + build_feature_matrix(rows, self.names) @ model[1])

    def errors(self, model, rows: list[dict]) -> tuple[float, float]:
        return compute_price_errors(
            [row["premium"] for row in rows], self.predict(model, rows)
        )


@pytest.fixture(scope="module")
def panel(data_dir) -> dict[tuple, Series]:
    all_rounds = fetch_sql_records(sql.AUCTION_ROUNDS, data_dir)
    join_keys = (*SERIES_KEYS, "month_dt", "bidding_no")
    rounds_by_key = group_rows(all_rounds, *join_keys)
    features_by_key = group_rows(
        fetch_sql_records(sql.PRICE_MODEL_MATRIX, data_dir), *join_keys
    )
    model_rows = group_rows(
        [rounds_by_key[k][0] | row for k, (row,) in features_by_key.items()],
        *SERIES_KEYS,
    )
    series_rounds = group_rows(all_rounds, *SERIES_KEYS)
    return {
        key: Series(get_feature_names(series_rounds[key]), model_rows[key])
        for key in series_rounds
    }


@pytest.fixture(scope="module")
def trained(panel) -> dict[tuple, Series]:
    return {key: series for key, series in panel.items() if series.part("train")}


def test_coefficients_match_reference_and_are_persisted(
    spark, data_dir, trained, tmp_path
):
    expected = []
    for key, series in trained.items():
        intercept, coefficients = series.fit()
        train_count = len(series.part("train"))
        expected += [
            (*key, name, coef, intercept, train_count)
            for name, coef in zip(series.names, coefficients)
        ]
    assert_rows_equal(
        queries.price_model_coefficients(spark, data_dir, str(tmp_path)), expected
    )
    assert read_table(spark, str(tmp_path), "price_models").count() == len(trained)


def test_predictions(spark, data_dir, trained):
    expected = []
    for key, series in trained.items():
        for row, predicted in zip(
            series.rows, series.predict(series.fit(), series.rows)
        ):
            input_values = [
                row[name] for name in ("month_dt", "bidding_no", "split", "premium")
            ]
            expected.append(
                (*key, *input_values, predicted, row["premium"] - predicted)
            )
    assert_rows_equal(
        queries.price_model_predictions(spark, data_dir), expected, rel=1e-8, tol=1e-4
    )


def test_holdout_metrics(spark, data_dir, trained):
    expected = []
    for key, series in trained.items():
        test_rows = series.part("test")
        test_start = (
            np.datetime64(max(row["month_dt"] for row in test_rows), "M") - 11
        ).item()
        counts = len(series.part("train")), len(test_rows)
        expected.append(
            (*key, *counts, test_start, *series.errors(series.fit(), test_rows))
        )
    assert_rows_equal(queries.price_model_metrics(spark, data_dir), expected, rel=1e-8)


def test_separator_repair_impact_matches_runs_on_raw_and_cleaned_data(
    spark, rough_dir, tmp_path
):
    rows = read_rows(rough_dir, "auctions")
    for row, column in product(
        rows, ("quota", "bids_success", "bids_received", "premium")
    ):
        if re.fullmatch(r"\d{1,3}(,\d{3})+", row[column] or ""):
            row[column] = row[column].replace(",", "")
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "auctions.parquet")
    actual = queries.separator_repair_impact(spark, rough_dir).collect()
    for input_dir, columns in [(rough_dir, slice(2, 5)), (str(tmp_path), slice(5, 8))]:
        expected = queries.ridge_penalty_search(spark, input_dir).filter("penalty = 1")
        expected = expected.select(*SERIES_KEYS, "elasticity", "mape_test", "rmse_test")
        assert_rows_equal([row[:2] + row[columns] for row in actual], expected)
    assert any(row.elasticity != row.elasticity_repaired for row in actual)


def test_penalty_search(spark, data_dir, trained):
    expected = []
    for key, series in trained.items():
        models = {
            exponent: series.fit(penalty=10.0**exponent) for exponent in range(-2, 3)
        }
        errors = {
            e: series.errors(model, series.part("test")) for e, model in models.items()
        }
        best_exponent = min(
            models, key=lambda exponent: (round(errors[exponent][1], 2), -exponent)
        )
        expected += [
            (*key, e, 10.0**e, models[e][1][0], *errors[e], e == best_exponent)
            for e in models
        ]
    assert_rows_equal(queries.ridge_penalty_search(spark, data_dir), expected, rel=1e-7)


def test_rolling_backtest(spark, data_dir, panel):
    expected = []
    for key, series in panel.items():
        for year in {row["month_dt"].year for row in series.rows}:
            train_rows = [row for row in series.rows if row["month_dt"].year < year]
            test_rows = [row for row in series.rows if row["month_dt"].year == year]
            if len(train_rows) >= 24:
                model = series.fit(train_rows)
                counts = len(train_rows), len(test_rows)
                expected.append(
                    (*key, year, *counts, model[1][0], *series.errors(model, test_rows))
                )
    assert_rows_equal(
        queries.price_model_rolling_backtest(spark, data_dir), expected, rel=1e-7
    )


def test_pooled_model_matches_market_fixed_effects(spark, data_dir, trained):
    train_rows = [row for series in trained.values() for row in series.part("train")]
    expected = []
    for (vehicle_class,), rows in group_rows(train_rows, "vehicle_class").items():
        names, markets = get_feature_names(rows), sorted(
            {row["market"] for row in rows}
        )
        market_dummies = [
            [row["market"] == market for market in markets] for row in rows
        ]
        _, coefficients = fit_ridge(
            build_feature_matrix(rows, names),
            [row["log_price"] for row in rows],
            free=market_dummies,
        )
        expected += [
            (vehicle_class, name, coef, len(markets), len(rows))
            for name, coef in zip(names, coefficients)
        ]
    assert_rows_equal(queries.pooled_price_model(spark, data_dir), expected)


def test_bootstrap_is_uniform_and_intervals_match_refits_on_resampled_rows(
    spark, data_dir, trained
):
    samples = group_rows(
        queries.quarter_block_resample(spark, data_dir).collect(), *SERIES_KEYS
    )
    assert samples.keys() == trained.keys()
    expected = []
    for key, series in trained.items():
        rows = series.part("train")
        x = build_feature_matrix(rows, series.names)
        y = np.array([row["log_price"] for row in rows])
        quarters = np.array([row["quarter"] for row in rows])
        blocks = {
            quarter: np.flatnonzero(quarters == quarter) for quarter in set(quarters)
        }
        assert sorted(sample.replicate for sample in samples[key]) == list(
            range(1, 301)
        )
        estimates = []
        for sample in samples[key]:
            row_indices = np.concatenate(
                [blocks[quarter] for quarter in sample.quarters]
            )
            assert sample.quarters == sorted(sample.quarters)
            assert (sample.blocks, sample.sample_rows) == (
                len(sample.quarters),
                len(row_indices),
            )
            estimates.append(fit_ridge(x[row_indices], y[row_indices])[1][0])
        draw_counts = Counter(
            quarter for sample in samples[key] for quarter in sample.quarters
        )
        assert all(190 <= draw_counts[quarter] <= 420 for quarter in blocks)
        if len(blocks) >= 20:
            assert (
                0.6
                < np.mean([len(set(s.quarters)) for s in samples[key]]) / len(blocks)
                < 0.68
            )
        interval = np.percentile(estimates, [2.5, 97.5])
        expected.append((*key, len(blocks), series.fit()[1][0], *interval))
    assert_rows_equal(queries.elasticity_interval(spark, data_dir), expected)


def test_intervals_do_not_depend_on_partitioning(spark, sample_dir):
    repartitioned_df = load_table(spark, sample_dir, "auctions").repartition(13)
    features = price_model.build_price_features(
        bidding.auction_rounds(repartitioned_df)
    )
    expected = queries.elasticity_interval(spark, sample_dir)
    assert_rows_equal(price_model.elasticity_interval(features), expected, rel=0, tol=0)


def test_supply_scenarios_and_price_intervals(spark, data_dir, trained):
    baselines = group_rows(
        fetch_sql_records(sql.RECENT_BASELINE, data_dir), *SERIES_KEYS
    )
    intervals = group_rows(
        queries.elasticity_interval(spark, data_dir).collect(), *SERIES_KEYS
    )
    expected_scenarios, expected_intervals = [], []
    for key, series in trained.items():
        elasticity, (low, high) = series.fit()[1][0], intervals[key][0][-2:]
        baseline = baselines[key][0] if key in baselines else {}
        price, quota = baseline.get("baseline_price"), baseline.get(
            "baseline_quarter_quota"
        )
        for added_quota in (50, 100, 200, 500):
            if price is None or quota <= 0:
                expected_scenarios.append(
                    (*key, added_quota, elasticity, price, quota, None)
                )
                continue
            estimate, *bounds = (
                price * (1 + added_quota / quota) ** e for e in (elasticity, low, high)
            )
            expected_scenarios.append(
                (*key, added_quota, elasticity, price, quota, estimate)
            )
            expected_intervals.append(
                (
                    *key,
                    added_quota,
                    price,
                    quota,
                    estimate,
                    low,
                    high,
                    *sorted(bounds),
                    high < 0,
                )
            )
    assert_rows_equal(queries.supply_scenarios(spark, data_dir), expected_scenarios)
    assert_rows_equal(
        queries.scenario_price_interval(spark, data_dir), expected_intervals
    )
