"""Unit tests for column expressions, using hand-computed expected values."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, struct

from panelytics.functions import aggregates, dates, numeric, text
from tests import brute_force
from tests.samples import NBSP, WIDE_SPACE


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_cases(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_trimming_handles_unicode_whitespace(spark):
    padded = f"{NBSP}\t côte d{WIDE_SPACE}\n"
    assert_cases(
        spark, text.trim_whitespace("x"), {padded: "côte d", " ": "", None: None}
    )
    assert_cases(
        spark, text.normalize_label("x"), {padded: "CÔTE D", " ": None, None: None}
    )


def test_number_parsing(spark):
    valid = {
        "12": 12,
        " -.5 ": -0.5,
        "4.10E+05": 410000,
        "7.": 7,
        "12345678901": 12345678901,
    }
    invalid = dict.fromkeys(
        ["1,234", "-", "1d", "2f", "NaN", "Infinity", "1e999", "", ".", None]
    )
    assert_cases(spark, text.to_number("x"), valid | invalid)
    separator_cases = {"1,234": 1234, " -1,234,567.5": -1234567.5, "8": 8}
    separator_cases |= dict.fromkeys(["12,34", "1234,567"])
    assert_cases(
        spark, text.to_number(text.remove_thousands_separators("x")), separator_cases
    )


def test_integer_parsing_and_truncation(spark):
    cases = {
        "2024.0": 2024,
        "2e3": 2000,
        "2.5": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    assert_cases(spark, text.to_whole_number("x"), cases)
    assert_cases(
        spark, text.to_integer("x"), {"2.9": 2, "-2.9": -2, "1e30": None, "Total": None}
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(f"0123456789+-.eE, \n{NBSP}d", max_size=6), min_size=100, max_size=200
    )
)
def test_number_parsing_matches_python_reference(spark, texts):
    actual = evaluate(
        spark, struct(text.to_number("x"), text.to_whole_number("x")), texts
    )
    assert actual == [
        (brute_force.parse_float(t), brute_force.parse_int(t)) for t in texts
    ]


def test_null_if_missing_requires_exact_match(spark):
    assert_cases(
        spark,
        text.null_if_missing("x"),
        {"NA": None, "": None, "na": "na", " NA": " NA"},
    )


def test_months(spark):
    invalid = dict.fromkeys(
        ["2017-13", "2017-00", " 2017-01", "2017-01\n", "2017-01-15", "17-01", None]
    )
    numeric_months = {"2017-01": date(2017, 1, 1), "2017-9": date(2017, 9, 1)}
    assert_cases(spark, dates.parse_month("x"), numeric_months | invalid)
    named_months = {"JAN-2017": date(2017, 1, 1), f" dEc-2020{NBSP}": date(2020, 12, 1)}
    invalid = dict.fromkeys(["JAN-17", "SEPT-2017", "ANF-2017", "N,F-2017", None])
    assert_cases(spark, dates.parse_month_name("x"), named_months | invalid)


def test_parse_month_strict_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="Jan 2017"):
        evaluate(spark, dates.parse_month_strict("x"), ["2017-01", "Jan 2017"])


def test_calendar_features(spark):
    index = dates.month_index("x", 2018)
    period = dates.label_period("x", date(2018, 1, 1))
    features = struct(
        dates.quarter_label("x"), index, dates.month_from_index(index, 2018), period
    )
    pre_launch = date(2017, 12, 1)
    launch = date(2018, 1, 1)
    cases = {
        pre_launch: ("2017Q4", -1, pre_launch, "pre"),
        launch: ("2018Q1", 0, launch, "post"),
    }
    assert_cases(spark, features, cases | {None: (None,) * 4}, "date")


def test_numeric_guards_propagate_nulls(spark):
    log_floor = pytest.approx(math.log(1e-9))
    for expression, cases in [
        (numeric.clip("x", 0.0, 1.0), {-1.0: 0, 0.5: 0.5, 2.0: 1}),
        (numeric.floored_ratio(lit(6), "x"), {0.0: 6, 3.0: 2}),
        (numeric.safe_log("x"), {1.0: 0, 0.0: log_floor, -4.0: log_floor}),
    ]:
        assert_cases(spark, expression, cases | {None: None}, "double")


def test_rounds_half_to_even(spark):
    assert_cases(
        spark, numeric.round_to_long("x"), {2.5: 2, 3.5: 4, None: None}, "double"
    )
    values = np.arange(4000) / 1000 + 0.005
    actual = evaluate(spark, numeric.round_half_even("x", 2), values.tolist(), "double")
    assert actual == values.round(2).tolist()


def test_units_required_tolerates_floating_point_error(spark):
    cases = {0.0: 0, 100.0: 1, 100.5: 2, 1 * 0.65 + 1999 * 0.65: 13}
    assert_cases(spark, numeric.units_required("x", 100), cases, "double")


def test_apply_elasticity_returns_null_without_positive_supply(spark):
    price = numeric.apply_elasticity(lit(1000), lit(-1), lit(100), "x")
    assert_cases(
        spark, price, {100.0: 500, 0.0: None, -500.0: None, None: None}, "double"
    )


def test_aggregates(spark):
    def run_agg(rows, aggregate):
        return (
            spark.createDataFrame(rows, "a double, b double").agg(aggregate).first()[0]
        )

    assert run_agg([(None, 1.0)], aggregates.sum_or_zero("a")) == 0
    assert (
        run_agg([(100.0, 1.0), (200.0, 3.0)], aggregates.weighted_mean("a", "b")) == 175
    )
    assert (
        run_agg([(100.0, 1.0), (None, 3.0)], aggregates.weighted_mean("a", "b")) == 25
    )
    assert run_agg([(100.0, 0.0)], aggregates.weighted_mean("a", "b")) is None
    assert (
        run_agg([(0.0, 2.0), (10.0, 5.0)], aggregates.mape("a", "b", floor=1.0)) == 1.25
    )
    assert run_agg([(0.0, 1.0)], aggregates.mape("a", "b")) == 2.0**52
    assert run_agg([(1.0, 2.0), (9.0, 2.0)], aggregates.rmse("a", "b")) == 5
    assert run_agg([(5.0, 1.0), (None, 2.0), (5.0, 3.0)], aggregates.is_constant("a"))
