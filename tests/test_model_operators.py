"""Tests for regression and forecasting operators on small series with known results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from panelytics.operators import forecast
from panelytics.operators.bootstrap import (
    BootstrapConfig,
    block_resample,
    bootstrap_interval,
)
from panelytics.operators.damped_trend import FIT_FIELDS, fit_series
from panelytics.operators.ridge import (
    cell_moments,
    ridge_coefficients,
    fit_ridge,
    row_cells,
)
from panelytics.operators.ridge_algebra import RegressionSpec
from tests import brute_force
from tests.comparing import assert_rows_equal

LINEAR_DESIGN = RegressionSpec(target="y", numeric=("x",))
HISTORY_STRATEGY = st.dictionaries(
    st.integers(1990, 2020),
    st.integers(0, 5000).map(lambda n: n * 0.65),
    min_size=2,
    max_size=21,
)


def fit(histories: list[dict], **options) -> np.ndarray:
    periods = [np.array(sorted(history), np.int32) for history in histories]
    values = [np.array([h[year] for year in sorted(h)], float) for h in histories]
    return fit_series(periods, values, **options)


def make_packed_series_df(spark, histories: dict[str, dict]):
    rows = [
        (key, year, float(v))
        for key, years in histories.items()
        for year, v in years.items()
    ]
    df = spark.createDataFrame(rows, "key string, year int, x double")
    return forecast.pack_series(df, ["key"], "year", "x")


@pytest.mark.parametrize("to_cells", [cell_moments, row_cells])
def test_ridge_matches_known_coefficients_and_skips_rows_with_nulls(spark, to_cells):
    rows = [
        ("a", 1, 2),
        ("a", 2, 4),
        ("a", 3, 6),
        ("a", None, 9),
        ("b", 5, 7),
        ("c", 1, None),
    ]
    cells_df = to_cells(
        spark.createDataFrame(rows, "key string, x int, y int"), ["key"], LINEAR_DESIGN
    )
    models_df = fit_ridge(cells_df, ["key"], LINEAR_DESIGN)
    expected = [("a", "x", 4 / 3, 4 / 3, 3), ("b", "x", 0.0, 7.0, 1)]
    assert_rows_equal(ridge_coefficients(models_df, ["key"]), expected)


def test_ridge_is_numerically_stable_on_large_group_with_large_offset(spark):
    x = col("id") % 1000 + 1e9
    df = spark.range(200_000, numPartitions=9).select(
        x.alias("x"),
        lit(0.1).alias("constant"),
        (col("id") % 3).alias("kind"),
        (0.5 * (x - 1e9) + when(col("id") % 3 == 2, 4).otherwise(0)).alias("y"),
    )
    design = RegressionSpec("y", ("x", "constant"), {"kind": "kind"})
    actual = (
        fit_ridge(cell_moments(df, [], design), [], design, [1e-6]).first().coefficients
    )
    assert actual == pytest.approx(
        {"x": 0.5, "constant": 0, "kind_1": 0, "kind_2": 4}, abs=1e-5
    )


def test_ridge_rejects_zero_penalty(spark):
    with pytest.raises(ValueError, match="positive"):
        fit_ridge(
            row_cells(spark.createDataFrame([], "x int, y int"), [], LINEAR_DESIGN),
            [],
            LINEAR_DESIGN,
            [0.0],
        )


def test_bootstrap_interval_has_zero_width_for_single_block(spark):
    rows = [("a", 7, x, 2 * x) for x in (1, 2, 3)]
    df = spark.createDataFrame(rows, "key string, q int, x int, y int")
    cells_df = cell_moments(df, ["key", "q"], LINEAR_DESIGN)
    assert_rows_equal(
        bootstrap_interval(cells_df, ["key"], LINEAR_DESIGN, "x", "q"),
        [("a", 1, 4 / 3, 4 / 3, 4 / 3)],
    )


def test_block_resample_differs_across_groups_replicates_and_seeds(spark):
    df = spark.createDataFrame(
        [(key, q) for key in "ab" for q in range(30)], "key string, q int"
    )
    samples = [
        block_resample(df, ["key"], "q", BootstrapConfig(50, seed)).collect()
        for seed in (1, 2)
    ]
    assert len({tuple(row.drawn) for rows in samples for row in rows}) == 200


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(HISTORY_STRATEGY, min_size=1, max_size=4))
def test_fit_is_batch_independent_and_no_worse_than_grid_search(histories):
    batch_results = fit(histories)
    for history, row in zip(histories, batch_results):
        fitted = dict(zip(FIT_FIELDS, row))
        errors, level, trend = brute_force.smooth_damped_trend(history, *row[:5])
        assert (
            0 <= fitted["beta"] <= fitted["alpha"] <= 1
            and 0.8 <= fitted["phi"] <= 0.995
        )
        assert row[5:] == pytest.approx((errors @ errors, level, trend), abs=1e-6)
        assert (
            fitted["sse"]
            <= brute_force.grid_search_min_sse(history) * (1 + 1e-9) + 1e-6
        )
        assert fit([history])[0].tolist() == row.tolist()


def test_refinement_approximates_fine_grid_search():
    rng = np.random.default_rng(3)
    walks = (
        500
        + rng.normal(0, 4, (20, 21)).cumsum(1).cumsum(1)
        + rng.normal(0, 9, (20, 21))
    )
    histories = [dict(enumerate(walk)) for walk in walks]
    fine_sse = [
        brute_force.grid_search_min_sse(h, 40, np.linspace(0.8, 0.995, 14))
        for h in histories
    ]
    refined_sse = fit(histories)[:, 5]
    coarse_sse = fit(histories, refinements=0)[:, 5]
    assert (refined_sse <= coarse_sse).all() and (refined_sse < coarse_sse).any()
    assert (refined_sse <= 1.005 * np.array(fine_sse)).all()


def test_forecast_method_is_selected_per_series(spark):
    histories = {
        "flat": dict.fromkeys(range(8), 50),
        "short": {year: year for year in range(7)},
        "two points": {2010: 10, 2017: 24},
        "overflowing": {year: (year % 3) * 1e200 for year in range(9)},
    }
    methods_df = forecast.with_model(make_packed_series_df(spark, histories)).select(
        "key", "model.method"
    )
    assert_rows_equal(methods_df, zip(histories, ["flat", None, "fitted", "fixed"]))


def test_undamped_forecast_extrapolates_linearly_and_clips_at_zero(spark):
    series_df = make_packed_series_df(
        spark, {"up": {1: 10, 2: 12, 4: 16}, "down": {1: 9, 2: 6, 3: 3}}
    )
    models_df = forecast.with_model(
        series_df, "fixed", min_span=3, smoothing=forecast.SmoothingParams(phi=1)
    )
    steps_df = forecast.forecast_steps(models_df, 2, "value").select(
        "key", "step", "value"
    )
    assert_rows_equal(
        steps_df, [("up", 1, 18.0), ("up", 2, 20.0), ("down", 1, 0.0), ("down", 2, 0.0)]
    )


def test_forecast_rejects_invalid_options(spark):
    series_df = make_packed_series_df(spark, {})
    with pytest.raises(ValueError, match="method"):
        forecast.with_model(series_df, "seasonal")
    with pytest.raises(ValueError, match="horizon"):
        forecast.forecast_steps(forecast.with_model(series_df), 0, "value")
