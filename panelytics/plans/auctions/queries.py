"""Queries for the auction study, computed from the raw `auctions` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelytics.operators.ridge import ridge_coefficients
from panelytics.plans.auctions import bidding, price_model, scenarios
from panelytics.plans.auctions.bidding import ROUND_KEYS, SERIES_KEYS
from panelytics.runtime import checkpoint, new_scratch_path
from panelytics.sources.store import StoredTable
from panelytics.sources.tables import load_table


def _load_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bidding.auction_rounds(load_table(spark, data_dir, "auctions"))


def _materialize_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `_load_rounds`, but checkpoint the totals for plans that read them more than once."""
    lots = bidding.parse_lots(load_table(spark, data_dir, "auctions"))
    return bidding.with_derived_columns(checkpoint(bidding.aggregate_lots(lots)))


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_model.build_price_features(_load_rounds(spark, data_dir))


def _fit_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    features = checkpoint(_build_features(spark, data_dir))
    return price_model.predict(features, price_model.fit_models(features))


def auction_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidding round with its totals, price and bid pressure."""
    return _load_rounds(spark, data_dir).drop("base_year", "quarter_no")


def quarterly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidding round with its quarterly quota and the quarter-over-quarter change."""
    rounds = bidding.with_quarterly_supply(_load_rounds(spark, data_dir))
    return rounds.select(
        *SERIES_KEYS, *ROUND_KEYS, "quarter", "quota", *bidding.SUPPLY_COLUMNS
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' date coverage and its average quota, price and bid pressure."""
    return bidding.coverage_summary(_load_rounds(spark, data_dir))


def monthly_price_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price and quota, both raw and smoothed."""
    return bidding.monthly_price_supply(_load_rounds(spark, data_dir))


def bid_pressure_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each series' monthly price on the number of bids per permit."""
    return bidding.bid_pressure_regression(monthly_price_supply(spark, data_dir))


def thousands_separator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rounds where thousands separators break parsing, with their repaired totals."""
    return bidding.audit_thousands_separators(
        bidding.parse_lots(load_table(spark, data_dir, "auctions"))
    )


def recent_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active series' average price and quarterly quota over the last six months."""
    return scenarios.recent_baseline(_load_rounds(spark, data_dir))


def price_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, features and split of every bidding round that the model can use."""
    return price_model.build_model_matrix(_build_features(spark, data_dir))


def price_model_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit every series, store the models as `price_models` for scoring, and list coefficients."""
    output = output or new_scratch_path(spark, "price-models")
    models = price_model.fit_models(_build_features(spark, data_dir))
    model_table = StoredTable(spark, f"{output}/price_models").replace(models)
    return ridge_coefficients(model_table.read(), SERIES_KEYS)


def price_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for both training and test rounds."""
    return _fit_and_predict(spark, data_dir).select(
        *SERIES_KEYS, *ROUND_KEYS, "split", *price_model.SCORE_COLUMNS
    )


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' error metrics on the held-out final year."""
    metrics = price_model.holdout_metrics(_fit_and_predict(spark, data_dir))
    return metrics.select(
        *SERIES_KEYS,
        "train_rows",
        "test_rows",
        "test_start",
        *price_model.ERROR_COLUMNS,
    )


def separator_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' elasticity and errors with and without thousands separator repair."""
    return price_model.repair_impact(load_table(spark, data_dir, "auctions"))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' elasticity and errors for five ridge penalties, flagging the best."""
    return price_model.search_penalties(checkpoint(_build_features(spark, data_dir)))


def price_model_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' elasticity and errors by year, training on all earlier years."""
    return price_model.rolling_backtest(checkpoint(_build_features(spark, data_dir)))


def pooled_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one set of coefficients per vehicle class, pooled across all markets."""
    return price_model.fit_pooled_model(_build_features(spark, data_dir))


def quarter_block_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarters sampled by each bootstrap replicate, so that an interval can be audited."""
    return price_model.resample_quarters(_build_features(spark, data_dir))


def elasticity_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' elasticity of price to quota, with a confidence interval."""
    return price_model.elasticity_interval(_build_features(spark, data_dir))


def supply_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' price under four increases in the quarterly quota."""
    rounds = _materialize_rounds(spark, data_dir)
    models = price_model.fit_models(price_model.build_price_features(rounds))
    return scenarios.supply_scenarios(models, scenarios.recent_baseline(rounds)).select(
        *SERIES_KEYS,
        "additional_quota",
        "elasticity",
        *scenarios.BASELINE_COLUMNS,
        "predicted_price",
    )


def scenario_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supply scenarios with price bounds from the elasticity's confidence interval."""
    rounds = _materialize_rounds(spark, data_dir)
    intervals = price_model.elasticity_interval(
        price_model.build_price_features(rounds)
    )
    predictions = scenarios.supply_scenarios(
        intervals, scenarios.recent_baseline(rounds)
    )
    return scenarios.with_price_range(predictions).select(
        *SERIES_KEYS,
        "additional_quota",
        *scenarios.BASELINE_COLUMNS,
        "predicted_price",
        "ci_low",
        "ci_high",
        "price_low",
        "price_high",
        "price_falls",
    )
