"""Tests for resale queries with no SQL equivalent: the town price model and approximate aggregates."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, concat, lit, when

from panelytics.functions.sql import with_ctes
from panelytics.plans.resales import agents, prices, queries
from panelytics.plans.resales.sql import AGENT_RECORD_CTES
from tests.brute_force import month, parse_float, compute_price_errors, fit_ridge
from tests.comparing import assert_rows_equal, run_sql
from tests.samples import read_rows


def test_town_price_model(spark, data_dir):
    rows_by_town = defaultdict(list)
    for row in read_rows(data_dir, "resales"):
        town = (row["town"] or "").strip().upper()
        sale_month = month(row["month"])
        price, area = (
            parse_float(row[name]) or 0 for name in ("resale_price", "floor_area_sqm")
        )
        lease_start_year = parse_float(row["lease_commence_date"])
        if (
            town
            and sale_month
            and price > 0
            and area > 0
            and lease_start_year is not None
        ):
            time_index = (sale_month.year - 2017) * 12 + sale_month.month - 1
            rows_by_town[town].append(
                (math.log(area), lease_start_year - 1990, time_index, price)
            )
    expected = []
    for town, rows in rows_by_town.items():
        rows = np.array(rows)
        is_test = rows[:, 2] > rows[:, 2].max() - 12
        train, test = rows[~is_test], rows[is_test]
        if len(train):
            intercept, coefficients = fit_ridge(train[:, :3], np.log(train[:, 3]))
            errors = compute_price_errors(
                test[:, 3], np.exp(intercept + test[:, :3] @ coefficients)
            )
            expected.append(
                (town, len(train), len(test), intercept, *coefficients, *errors)
            )
    assert_rows_equal(
        queries.town_resale_price_model(spark, data_dir), expected, rel=1e-8
    )


def assert_quantiles_within_rank_tolerance(row, values):
    values, count = sorted(values), len(values)
    assert row.priced == count and list(row[3:]) == sorted(row[3:])
    for p, estimate in zip((0.025, 0.25, 0.5, 0.75, 0.975), row[3:]):
        min_rank = math.floor((p - 0.01) * count)
        max_rank = math.ceil((p + 0.01) * count) + 1
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )


def test_approx_price_quantiles_cover_every_town_and_period(spark, data_dir):
    prices_by_group = defaultdict(list)
    for row in read_rows(data_dir, "resales"):
        if row["month"] and (price := parse_float(row["resale_price"])) is not None:
            for town in filter(None, [(row["town"] or "").strip().upper(), "all"]):
                prices_by_group[town, row["month"][:4]].append(price)
                prices_by_group[town, "all"].append(price)
    actual = queries.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(prices_by_group)
    for row in actual:
        assert_quantiles_within_rank_tolerance(
            row, prices_by_group[row.town, row.period]
        )


def test_approx_price_quantiles_stay_within_tolerance_for_large_town(spark):
    resales = spark.range(300_000, numPartitions=7).select(
        lit("2020-01").alias("month"),
        lit("BIG").alias("town"),
        col("id").cast("string").alias("resale_price"),
    )
    for row in prices.approximate_quantiles(resales).collect():
        assert_quantiles_within_rank_tolerance(row, range(300_000))


def test_approx_agent_counts_cover_every_town_and_period(spark, data_dir):
    exact_counts_sql = with_ctes(
        """
        SELECT t, p, count(*), count(DISTINCT agent)
        FROM engaged, unnest([town, 'all']) a(t),
             unnest([strftime(month_dt, '%Y-%m'), strftime(month_dt, '%Y'), 'all']) b(p)
        WHERE t IS NOT NULL GROUP BY ALL""",
        AGENT_RECORD_CTES,
    )
    expected = sorted(run_sql(exact_counts_sql, data_dir)[1])
    actual = sorted(queries.approx_active_agents(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_agent_counts_stay_within_tolerance_at_high_cardinality(spark):
    records = spark.range(400_000).select(
        lit("HDB").alias("property_type"),
        lit("RESALE").alias("transaction_type"),
        when(col("id") < 200_000, "JAN-2020")
        .otherwise("FEB-2020")
        .alias("transaction_date"),
        lit(None).cast("string").alias("town"),
        concat(lit("A"), (col("id") % 150_000).cast("string")).alias(
            "salesperson_reg_num"
        ),
    )
    actual = agents.approximate_headcount(records).collect()
    assert sorted(row.period for row in actual) == ["2020", "2020-01", "2020-02", "all"]
    assert all(abs(row.active_agents_approx - 150_000) < 7_500 for row in actual)
