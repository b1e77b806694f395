"""Resale price distributions, trends and per-town regression models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    first,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    lpad,
    try_divide,
    when,
    year,
)

from panelytics.functions.aggregates import mape, rmse
from panelytics.functions.dates import (
    month_index,
    quarter_index,
    quarter_label_from_index,
)
from panelytics.functions.text import normalize_label, to_number
from panelytics.operators.histogram import DEFAULT_BINS, histogram
from panelytics.operators.joins import lookup_join
from panelytics.operators.quantiles import (
    QUARTILES,
    describe_exact,
    exact_quantiles,
    row_count,
    value_frequencies,
)
from panelytics.operators.reshape import group_by_with_totals
from panelytics.operators.ridge import (
    DEFAULT_PENALTY,
    cell_moments,
    get_coefficient,
    linear_prediction,
    fit_ridge,
)
from panelytics.operators.ridge_algebra import RegressionSpec
from panelytics.operators.windows import (
    TEST_MONTHS,
    TRAIN,
    series_window,
    with_train_test_split,
    with_period_change,
)
from panelytics.plans.resales.inputs import clean_required_labels, parse_resales

# The lease feature is relative to 1990, and the time feature to January 2017.
LEASE_ORIGIN = 1990
TIME_ORIGIN = 2017
PRICE_REGRESSION_SPEC = RegressionSpec(
    target="log_price", numeric=("log_area", "lease", "time")
)

RANGE_QUANTILES = {"p025": 0.025, **QUARTILES, "p975": 0.975}
# A KLL sketch of this size has a rank error of about 0.15% and retains a few thousand values.
SKETCH_SIZE = 2000


def price_summary(resales: DataFrame) -> DataFrame:
    """Compute exact price count, mean, standard deviation, min, max and quartiles per town and year."""
    sales = parse_resales(clean_required_labels(resales, "town")).withColumn(
        "year", year("month_dt")
    )
    return describe_exact(sales, ["town", "year"], "price").select(
        "town",
        "year",
        col("rows").alias("total_resales"),
        col("count").alias("priced"),
        *[col(name).alias(f"{name}_price") for name in ("mean", "std", "min")],
        *QUARTILES,
        col("max").alias("max_price"),
    )


def price_histogram(resales: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute an equal-width price histogram for each flat type, ignoring the month of sale."""
    sales = clean_required_labels(resales, "flat_type").withColumn(
        "price", to_number("resale_price")
    )
    bin_counts = histogram(sales, ["flat_type"], "price", bins)
    return bin_counts.withColumnRenamed("count", "resales").drop("total")


def quarterly_price_change(resales: DataFrame) -> DataFrame:
    """Compute median price, its change and price per square metre by town, flat type and quarter."""
    series_keys = ["town", "flat_type"]
    sales = (
        parse_resales(clean_required_labels(resales, *series_keys))
        .dropna(subset="price")
        .withColumns(
            {"quarter": quarter_index("month_dt"), "area": to_number("floor_area_sqm")}
        )
    )
    has_valid_area = col("area") > 0
    frequencies = value_frequencies(
        sales,
        [*series_keys, "quarter"],
        "price",
        F.sum(when(has_valid_area, col("price"))).alias("measured_price"),
        F.sum(when(has_valid_area, col("area"))).alias("measured_area"),
    )
    quarterly = exact_quantiles(
        frequencies,
        [*series_keys, "quarter"],
        "price",
        {"median_price": 0.5},
        row_count().alias("priced"),
        try_divide(F.sum("measured_price"), F.sum("measured_area")).alias(
            "price_per_sqm"
        ),
    ).select(
        *series_keys,
        quarter_label_from_index("quarter").alias("quarter"),
        "priced",
        "median_price",
        "price_per_sqm",
    )
    return with_period_change(
        quarterly,
        series_window(series_keys, "quarter"),
        "median_price",
        "previous_median_price",
        "price_change",
    )


def approximate_quantiles(
    resales: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate price quartiles and the central 95% range per town and overall, by year and all time.

    Builds one KLL sketch per town and year, then merges the sketches for the rollups.
    """
    sketches = (
        parse_resales(resales)
        .dropna(subset="price")
        .groupBy(normalize_label("town").alias("town"), year("month_dt").alias("year"))
        .agg(
            count("*").alias("priced"),
            kll_sketch_agg_double("price", sketch_size).alias("sketch"),
        )
    )
    levels = {
        "town": [col("town")],
        "period": [lpad(col("year").cast("string"), 4, "0")],
    }
    merged = group_by_with_totals(sketches, levels).agg(
        F.sum("priced").alias("priced"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit(list(RANGE_QUANTILES.values()))
    )
    return merged.select(
        *levels,
        "priced",
        *[quantiles[i].alias(name) for i, name in enumerate(RANGE_QUANTILES)],
    )


def fit_town_price_model(
    resales: DataFrame, test_months: int = TEST_MONTHS, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a ridge regression of log price on log area, lease and time for each town.

    Each model is evaluated on the town's most recent months. Individual sales are never shuffled:
    one pass aggregates moments per month, and a second aggregates prediction errors.
    """
    features = (
        parse_resales(clean_required_labels(resales, "town"))
        .select(
            "town",
            "month_dt",
            "price",
            log("price").alias("log_price"),
            log(to_number("floor_area_sqm")).alias("log_area"),
            (to_number("lease_commence_date") - LEASE_ORIGIN).alias("lease"),
            month_index("month_dt", TIME_ORIGIN).alias("time"),
        )
        .dropna(subset=["log_price", "log_area", "lease"])
    )
    monthly_moments = cell_moments(
        features, ["town", "month_dt"], PRICE_REGRESSION_SPEC
    )
    split_moments = with_train_test_split(
        monthly_moments, ["town"], "month_dt", test_months
    )
    train_moments = split_moments.filter(col("split") == TRAIN)
    models = fit_ridge(
        train_moments, ["town", "test_start"], PRICE_REGRESSION_SPEC, [penalty]
    )
    return (
        lookup_join(features, models, ["town"])
        .filter(col("month_dt") >= col("test_start"))
        .withColumn("predicted", exp(linear_prediction(PRICE_REGRESSION_SPEC)))
        .groupBy("town")
        .agg(
            first("train_rows").alias("train_rows"),
            count("*").alias("test_rows"),
            first("intercept").alias("intercept"),
            *[
                first(get_coefficient(name)).alias(f"coef_{name}")
                for name in PRICE_REGRESSION_SPEC.numeric
            ],
            mape("price", "predicted").alias("mape_test"),
            rmse("price", "predicted").alias("rmse_test"),
        )
    )
