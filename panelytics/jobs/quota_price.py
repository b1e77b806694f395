"""End-to-end auction study: read CSV files or a stored table and write models and scenarios."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelytics.functions.text import MISSING_TOKENS
from panelytics.operators.bootstrap import BootstrapConfig
from panelytics.operators.ridge import DEFAULT_PENALTY, ridge_coefficients
from panelytics.operators.windows import SMOOTHING_ROWS, TEST_MONTHS
from panelytics.plans.auctions import bidding, price_model, scenarios
from panelytics.runtime import checkpoint
from panelytics.sources.csv_export import read_csv
from panelytics.sources.layouts import AUCTIONS, FileLayout, identity_aliases
from panelytics.sources.store import publish, read_table


@dataclass(frozen=True)
class Options:
    """Auction study settings.

    `keys` identify a price series, and `thousands` enables parsing of numbers such as `1,234`.
    `penalty` is the ridge regularization strength. Scenarios use the last `baseline_months` as
    their baseline, and the monthly series are smoothed over `smoothing_months`.
    """

    keys: Sequence[str] = ("vehicle_class",)
    classes: Sequence[str] = bidding.VEHICLE_CLASSES
    thousands: bool = False
    test_months: int = TEST_MONTHS
    additions: Sequence[int] = scenarios.QUOTA_ADDITIONS
    replicates: int = BootstrapConfig.replicates
    seed: int = BootstrapConfig.seed
    penalty: float = DEFAULT_PENALTY
    baseline_months: int = scenarios.BASELINE_MONTHS
    smoothing_months: int = SMOOTHING_ROWS


@dataclass(frozen=True)
class MarketOptions(Options):
    """Auction study settings with one price series per market and vehicle class."""

    keys: Sequence[str] = bidding.SERIES_KEYS


def run(
    spark: SparkSession,
    auctions_path: str,
    output: str,
    options: Options = Options(),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Run `study` on a CSV file or directory and return scenario prices and error metrics.

    The input is read in full before the first write, so a missing column or a malformed month or
    bidding number leaves `output` untouched.
    """
    layout = FileLayout(identity_aliases(*AUCTIONS.required, *options.keys))
    scenario_prices = study(
        read_csv(spark, auctions_path, layout, missing_tokens), output, options
    )
    return scenario_prices.drop("rounds", "train_rows")


def study(
    auctions: DataFrame, output: str, options: Options = MarketOptions()
) -> DataFrame:
    """Fit price models to raw lots or an ingested typed table and return the `scenarios` table.

    Also writes `auction_rounds`, `coverage`, `monthly_price_supply`, `price_models`,
    `elasticities`, `coefficients`, `predictions` and `metrics`.
    """
    spark = auctions.sparkSession
    keys = options.keys
    penalty = options.penalty
    bootstrap_config = BootstrapConfig(options.replicates, options.seed)
    totals = bidding.aggregate_lots(
        bidding.parse_lots(auctions, options.classes), keys, options.thousands
    )
    rounds = bidding.with_derived_columns(checkpoint(totals))
    features = checkpoint(
        price_model.build_price_features(rounds, keys, options.test_months)
    )
    monthly = bidding.monthly_price_supply(rounds, keys, options.smoothing_months)
    publish(
        output,
        {
            "auction_rounds": rounds.drop("base_year", "quarter_no"),
            "coverage": bidding.coverage_summary(rounds, keys),
            "monthly_price_supply": monthly,
            "price_models": price_model.fit_models(features, keys, [penalty]),
            "elasticities": price_model.elasticity_interval(
                features, keys, penalty, bootstrap_config
            ),
        },
    )

    models = read_table(spark, output, "price_models")
    predictions = price_model.predict(features, models, keys)
    metrics = price_model.holdout_metrics(predictions, keys).drop("elasticity")
    round_counts = read_table(spark, output, "coverage").selectExpr(
        *keys, "observations AS rounds"
    )
    model_summary = read_table(spark, output, "elasticities").join(metrics, list(keys))
    model_summary = model_summary.join(round_counts, list(keys))
    baseline = scenarios.recent_baseline(rounds, keys, options.baseline_months)
    scenario_prices = scenarios.supply_scenarios(
        model_summary, baseline, keys, options.additions
    ).select(
        *keys,
        "additional_quota",
        "rounds",
        "train_rows",
        "elasticity",
        "ci_low",
        "ci_high",
        *price_model.ERROR_COLUMNS,
        *scenarios.BASELINE_COLUMNS,
        "predicted_price",
    )
    publish(
        output,
        {
            "coefficients": ridge_coefficients(models, keys),
            "predictions": predictions.select(
                *keys, *bidding.ROUND_KEYS, "split", *price_model.SCORE_COLUMNS
            ),
            "metrics": metrics,
            "scenarios": scenario_prices,
        },
    )
    return read_table(spark, output, "scenarios")
