"""Auction price model: regress log premium on supply, demand, momentum, trend and seasonality.

Supply is log-transformed, so its coefficient is the price elasticity. Lags use actual premiums and
bids come from the round being predicted, so holdout errors are one-step-ahead and conditional.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    first,
    isnotnull,
    lag,
    log10,
    month,
    rint,
    row_number,
    when,
    year,
    zeroifnull,
)

from panelytics.functions.aggregates import mape, rmse
from panelytics.functions.numeric import safe_log
from panelytics.functions.text import remove_thousands_separators
from panelytics.operators.bootstrap import (
    BootstrapConfig,
    block_resample,
    bootstrap_interval,
)
from panelytics.operators.joins import cross_join_values
from panelytics.operators.pooled_ridge import fit_pooled_ridge
from panelytics.operators.ridge import (
    DEFAULT_PENALTY,
    get_coefficient,
    linear_prediction,
    one_hot,
    fit_ridge,
    fit_ridge_expanding,
    row_cells,
)
from panelytics.operators.ridge_algebra import RegressionSpec
from panelytics.operators.windows import (
    TEST,
    TEST_MONTHS,
    TRAIN,
    series_window,
    with_train_test_split,
)
from panelytics.plans.auctions.bidding import (
    NUMERIC_COLUMNS,
    ROUND_KEYS,
    SERIES_KEYS,
    aggregate_lots,
    parse_lots,
    with_derived_columns,
    with_quarterly_supply,
)
from panelytics.runtime import checkpoint, repartition_by_keys

SUPPLY_FEATURE = "log_quarter_quota"
REGRESSION_SPEC = RegressionSpec(
    target="log_price",
    numeric=(
        SUPPLY_FEATURE,
        "quarter_quota_change_pct_filled",
        "log_bids_received",
        "log_price_lag_1",
        "log_price_lag_2",
        "time_index",
    ),
    categorical={"month": "month_num", "round": "bidding_no"},
)
SCORE_COLUMNS = ("premium", "predicted_price", "residual")
ERROR_COLUMNS = ("mape_test", "rmse_test")

PENALTY_EXPONENTS = (-2, -1, 0, 1, 2)
MIN_BACKTEST_ROWS = 24


def build_price_features(
    rounds: DataFrame, keys: Sequence[str] = SERIES_KEYS, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Add the target, features and train/test `split` to every round, in one shuffle by series.

    Lags come from earlier months with the same `bidding_no`. Rounds missing a premium or a lag get
    a null split, but are kept because they contribute to the series' month and round levels.
    """
    lag_window = series_window([*keys, "bidding_no"], "month_dt")
    lags = {f"log_price_lag_{k}": lag("log_price", k).over(lag_window) for k in (1, 2)}
    features = (
        with_quarterly_supply(repartition_by_keys(rounds, keys), keys)
        .withColumns(
            {
                "log_price": safe_log("premium"),
                SUPPLY_FEATURE: safe_log("quarter_quota_total"),
                "quarter_quota_change_pct_filled": zeroifnull(
                    "quarter_quota_change_pct"
                ),
                "log_bids_received": safe_log("bids_received"),
                "month_num": month("month_dt"),
            }
        )
        .withColumns(lags)
    )
    is_complete = isnotnull(
        col("log_price") + col("log_price_lag_1") + col("log_price_lag_2")
    )
    return with_train_test_split(features, keys, "month_dt", test_months, is_complete)


def build_model_matrix(
    features: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build the model matrix of train and test rounds, naming each row's active one-hot features."""
    indicators = [
        one_hot(prefix, column, keys).alias(f"{prefix}_feature")
        for prefix, column in REGRESSION_SPEC.categorical.items()
    ]
    matrix = features.select(
        *keys,
        *ROUND_KEYS,
        REGRESSION_SPEC.target,
        *REGRESSION_SPEC.numeric,
        *indicators,
        "split",
    )
    return matrix.dropna(subset="split")


def fit_models(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    penalties: Sequence[float] = (DEFAULT_PENALTY,),
) -> DataFrame:
    """Fit one ridge model per series and penalty, with the metadata needed to score new rounds."""
    model_keys = [*keys, "test_start", "base_year"]
    cells = row_cells(
        repartition_by_keys(features, keys), model_keys, REGRESSION_SPEC, _is_train()
    )
    models = fit_ridge(cells, model_keys, REGRESSION_SPEC, penalties)
    return models.withColumn("elasticity", get_coefficient(SUPPLY_FEATURE))


def get_series_keys(models: DataFrame) -> list[str]:
    """Return the series key columns of a `fit_models` result."""
    return models.columns[: models.columns.index("test_start")]


def predict(
    features: DataFrame, models: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Join train and test rounds to their models, and add `predicted_price` and `residual`."""
    return (
        features.dropna(subset="split")
        .drop("test_start", "base_year")
        .join(models, list(keys))
        .withColumn("predicted_price", exp(linear_prediction(REGRESSION_SPEC)))
        .withColumn("residual", col("premium") - col("predicted_price"))
    )


def score_new_rounds(
    totals: DataFrame, models: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Score aggregated rounds from each stored model's `test_start` on, using its `base_year`."""
    base_years = models.select(*keys, "base_year")
    rounds = with_derived_columns(totals.join(base_years, list(keys)), col("base_year"))
    scored = predict(build_price_features(rounds, keys), models, keys)
    return scored.filter(col("month_dt") >= col("test_start")).select(
        *keys, *ROUND_KEYS, *SCORE_COLUMNS
    )


def holdout_metrics(
    predictions: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each model's elasticity and its test-set MAPE and RMSE on the price scale."""
    return _aggregate_errors(
        predictions.filter(col("split") == TEST), [*keys, "penalty", "test_start"]
    )


def repair_impact(auctions: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compare each series' elasticity and errors with values like `1,234` nulled versus repaired."""
    # Add `is_repaired` to the series keys so both variants run in a single query plan.
    is_repaired = col("is_repaired")
    variant_keys = [*keys, "is_repaired"]
    numeric_exprs = {
        name: when(is_repaired, remove_thousands_separators(name)).otherwise(col(name))
        for name in NUMERIC_COLUMNS
    }
    variants = cross_join_values(
        parse_lots(auctions), "is_repaired", [False, True]
    ).withColumns(numeric_exprs)
    rounds = with_derived_columns(checkpoint(aggregate_lots(variants, variant_keys)))
    features = checkpoint(build_price_features(rounds, variant_keys))
    metrics = holdout_metrics(
        predict(features, fit_models(features, variant_keys), variant_keys),
        variant_keys,
    )
    pivoted_metrics = [
        F.max(when(condition, col(name))).alias(name + suffix)
        for suffix, condition in {"": ~is_repaired, "_repaired": is_repaired}.items()
        for name in ("elasticity", *ERROR_COLUMNS)
    ]
    return metrics.groupBy(*keys).agg(*pivoted_metrics)


def search_penalties(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    exponents: Sequence[int] = PENALTY_EXPONENTS,
) -> DataFrame:
    """Grid-search power-of-ten penalties by holdout RMSE. Near ties go to the larger penalty."""
    models = fit_models(features, keys, [10.0**exponent for exponent in exponents])
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("rmse_test", 2), desc("penalty")
    )
    return holdout_metrics(predict(features, models, keys), keys).select(
        *keys,
        rint(log10("penalty")).cast("int").alias("penalty_exponent"),
        "penalty",
        "elasticity",
        *ERROR_COLUMNS,
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def rolling_backtest(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    min_rows: int = MIN_BACKTEST_ROWS,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Run an expanding-window backtest by calendar year, requiring `min_rows` training rounds."""
    with_year = features.withColumn("test_year", year("month_dt"))
    fold_keys = [*keys, "test_year"]
    cells = row_cells(repartition_by_keys(with_year, keys), fold_keys, REGRESSION_SPEC)
    models = (
        fit_ridge_expanding(cells, keys, REGRESSION_SPEC, "test_year", penalty)
        .filter(col("train_rows") >= min_rows)
        .withColumn("elasticity", get_coefficient(SUPPLY_FEATURE))
    )
    return _aggregate_errors(predict(with_year, models, fold_keys), fold_keys)


def fit_pooled_model(
    features: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit coefficients per vehicle class, pooled across markets with a separate intercept each."""
    cells = row_cells(features, SERIES_KEYS, REGRESSION_SPEC, _is_train())
    return fit_pooled_ridge(
        cells, ["vehicle_class"], ["market"], REGRESSION_SPEC, penalty
    ).select(
        "vehicle_class",
        explode("coefficients").alias("feature", "coefficient"),
        col("units").alias("markets"),
        "train_rows",
    )


def resample_quarters(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the bootstrap samples of training quarters that `elasticity_interval` refits on."""
    samples = block_resample(features.filter(_is_train()), keys, "quarter", config)
    return samples.withColumnRenamed("drawn", "quarters")


def elasticity_interval(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    penalty: float = DEFAULT_PENALTY,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Bootstrap each series' elasticity interval, resampling by quarter as quota is set quarterly."""
    cells = row_cells(features, [*keys, "quarter_no"], REGRESSION_SPEC, _is_train())
    return bootstrap_interval(
        cells, keys, REGRESSION_SPEC, SUPPLY_FEATURE, "quarter_no", penalty, config
    ).withColumnRenamed("estimate", "elasticity")


def _is_train() -> Column:
    return col("split") == TRAIN


def _aggregate_errors(predictions: DataFrame, model_keys: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*model_keys).agg(
        first("train_rows").alias("train_rows"),
        count("*").alias("test_rows"),
        first("elasticity").alias("elasticity"),
        mape("premium", "predicted_price").alias("mape_test"),
        rmse("premium", "predicted_price").alias("rmse_test"),
    )
