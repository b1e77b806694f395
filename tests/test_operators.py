"""Tests for relational and window operators, including code paths for large or skewed data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    year,
)

from panelytics.operators import joins, reshape, windows
from panelytics.operators.histogram import histogram
from panelytics.operators.quantiles import (
    describe_exact,
    exact_quantiles,
    row_count,
    value_frequencies,
)
from panelytics.operators.ranking import top_k, with_rank
from tests.brute_force import group_rows
from tests.comparing import assert_rows_equal
from tests.sessions import COALESCE_PARTITIONS_KEY, spark_setting


@pytest.fixture
def nothing_may_be_broadcast(spark):
    with spark_setting(spark, joins.BROADCAST_LIMIT_SETTING, "0"):
        yield


def make_keyed_df(spark, groups: dict):
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in np.array(values).tolist()
    ]
    return spark.createDataFrame(rows, "key string, x double")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_join_splits_hot_key_across_partitions(
    spark, nothing_may_be_broadcast, how
):
    key = when(col("id") % 3 > 0, 0).when(col("id") % 50 > 0, col("id") % 40)
    skewed_df = spark.range(6000, numPartitions=24).select(key.alias("key"))
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        key_partitions = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 2


def test_cross_join_scenarios_returns_cartesian_product(spark):
    df = spark.createDataFrame([("a",), ("b",)], "key string")
    scenarios_df = spark.createDataFrame(
        [(70, 0.5), (-3, 0.9)], "scenario int, share double"
    )
    expected = [(key, *scenario) for key in "ab" for scenario in [(70, 0.5), (-3, 0.9)]]
    assert_rows_equal(joins.cross_join_scenarios(df, scenarios_df), expected)
    assert joins.cross_join_scenarios(df, scenarios_df.filter("share > 1")).isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
def test_quantiles_are_exact_when_groups_exceed_max_values(spark, keys):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.lognormal(0, 6, 40_000),
        "narrow": 1e9 + rng.random(3_001) * 1e-3,
        None: np.concatenate([np.zeros(2_000), rng.normal(size=2_000)]),
        "small": [1, 2, 4, 10.0],
    }
    df = make_keyed_df(spark, groups).union(
        make_keyed_df(spark, {"wide": [None], "unpriced": [None]})
    )
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.975}
    frequencies_df = value_frequencies(df, keys, "x")
    result_df = exact_quantiles(
        frequencies_df, keys, "x", quantiles, row_count(), max_values=400
    )
    if keys:
        sizes = {key: len(values) + (key == "wide") for key, values in groups.items()}
        expected = [
            (k, sizes[k], *np.quantile(v, [0, 0.5, 0.975])) for k, v in groups.items()
        ]
        expected.append(("unpriced", 1, None, None, None))
    else:
        values = np.concatenate(list(groups.values()))
        expected = [(len(values) + 2, *np.quantile(values, [0, 0.5, 0.975]))]
    assert_rows_equal(result_df, expected, rel=1e-15, tol=0)


def test_describe_exact_preserves_precision_for_large_low_variance_values(spark):
    close_values = 1e9 + np.array([0.25, 0.25, 0.25, 0.5, 1.0])
    groups = {
        "a": [1, 2, 4, 10.0],
        "close": close_values,
        "same": [0.1] * 7,
        "one": [3.0],
        "none": [None],
    }
    stats = {
        row.key: row
        for row in describe_exact(make_keyed_df(spark, groups), ["key"], "x").collect()
    }
    expected_std = np.std(groups["a"], ddof=1)
    assert stats["a"][1:] == pytest.approx(
        (4, 4, 4.25, expected_std, 1, 10, 1.75, 3, 5.5)
    )
    assert stats["close"].std == pytest.approx(close_values.std(ddof=1), rel=1e-5)
    assert (stats["same"].std, stats["one"].std) == (0, None)
    assert stats["none"][1:] == (1, 0, *[None] * 7)


def test_describe_exact_returns_one_row_for_empty_input(spark):
    assert_rows_equal(
        describe_exact(make_keyed_df(spark, {}), [], "x"), [(0, 0, *[None] * 7)]
    )


def test_histogram_matches_numpy_at_bin_edges(spark):
    groups = {
        "edges": np.linspace(0.1, 2.3, 31),
        "tenths": np.arange(31) / 10,
        "same": [7.0, 7.0],
    }
    expected = []
    for key, values in groups.items():
        counts, edges = np.histogram(values, 30)
        bins = zip(range(30), edges, edges[1:], counts.tolist())
        expected += [(key, *row, len(values)) for row in bins]
    assert_rows_equal(
        histogram(make_keyed_df(spark, groups | {"none": [None]}), ["key"], "x"),
        expected,
    )
    assert histogram(make_keyed_df(spark, {}), [], "x").isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_are_consecutive_across_partitions(spark, keys):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 5 > 0, col("id") % 7)
    df = spark.range(5_000).withColumns(
        {"key": key, "score": pmod(F.hash("id"), lit(4))}
    )
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        ranked_rows = with_rank(df, [desc("score"), asc("id")], "rank", keys).collect()
    assert len(ranked_rows) == 5_000
    for rows in group_rows(ranked_rows, *keys).values():
        rows.sort(key=lambda row: (-row.score, row.id))
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))


def test_top_k(spark):
    assert_rows_equal(
        top_k(spark.range(100), [desc("id")], 2, "rank"), [(99, 1), (98, 2)]
    )


def test_rolling_mean_uses_row_based_window_and_skips_nulls(spark):
    df = spark.createDataFrame(
        list(zip([1, 2, 5, 6, 9], [1, None, 3, 5, 7])), "t int, x int"
    )
    window_spec = windows.series_window([], "t")
    means = [windows.rolling_mean("x", window_spec, min_values=n) for n in (1, 3)]
    expected = [
        (1, 1.0, None),
        (2, 1.0, None),
        (5, 2.0, None),
        (6, 4.0, None),
        (9, 5.0, 5.0),
    ]
    assert_rows_equal(df.select("t", *means), expected)


def test_period_change_clamps_denominator(spark):
    df = spark.createDataFrame([(1, 0), (2, 50), (4, 75)], "t int, x int")
    result_df = windows.with_period_change(
        df, windows.series_window([], "t"), "x", "before", "change"
    )
    assert_rows_equal(
        result_df, [(1, 0, None, None), (2, 50, 0, 50.0), (4, 75, 50, 0.5)]
    )


def test_holdout_ends_at_last_usable_month(spark):
    months = [date(2019, 12, 1), date(2020, 1, 1), date(2020, 12, 1), date(2021, 6, 1)]
    df = spark.createDataFrame(
        [("a", month) for month in months], "key string, month date"
    )
    split_df = windows.with_train_test_split(
        df, ["key"], "month", usable=year("month") < 2021
    )
    expected = [
        ("a", m, months[1], s) for m, s in zip(months, ["train", "test", "test", None])
    ]
    assert_rows_equal(split_df, expected)


def test_fill_gaps_inserts_null_rows(spark):
    rows = [("a", 1, 10), ("a", 3, 30), ("b", 4, 5)]
    df = spark.createDataFrame(rows, "key string, t int, x int")
    expected = [("a", 1, 10), ("a", 2, None), ("a", 3, 30), ("b", 4, 5)]
    assert_rows_equal(windows.fill_gaps(df, ["key"], "t"), expected)
    assert_rows_equal(
        windows.fill_gaps(df, ["key"], "t", through=lit(4)), [*expected, ("a", 4, None)]
    )


def test_unpivot_preserves_nulls_and_handles_mixed_types(spark):
    schema = "key string, `2019` int, y2020 string, note string"
    wide_df = spark.createDataFrame([("a", 5, None, "x")], schema)
    assert_rows_equal(
        reshape.unpivot_years(wide_df, ["key"]), [("a", 2019, "5"), ("a", 2020, None)]
    )
    with pytest.raises(ValueError, match="2021"):
        reshape.unpivot_sheets(wide_df, ["key"], "note", {"x": [2020, 2021]})
