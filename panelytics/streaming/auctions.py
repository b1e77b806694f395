"""Streaming tables for the auction study: quarterly supply and model scores.

A late-arriving lot affects its own round and, through lags and quarterly totals, neighbouring
rounds too. Each micro-batch therefore recomputes the affected series and writes only changed rows.
The tables are bucketed by series, so a micro-batch reads only the affected buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_set, struct
from pyspark.sql.streaming import StreamingQuery

from panelytics.functions.aggregates import sum_or_zero
from panelytics.functions.dates import quarter_label
from panelytics.functions.text import to_number
from panelytics.operators.windows import series_window, with_period_change
from panelytics.plans.auctions import bidding, price_model
from panelytics.plans.auctions.bidding import (
    ROUND_KEYS,
    SERIES_KEYS,
    SUPPLY_COLUMNS,
    VEHICLE_CLASSES,
)
from panelytics.runtime import checkpoint
from panelytics.sources.store import StoredTable
from panelytics.streaming.sinks import start_foreach_batch, quarantine

QUARTER_KEYS = (*SERIES_KEYS, "quarter")


def start_quarterly_supply(
    auctions_df: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start the queries that update the `quarterly_supply` table from a stream of lots."""
    supply_table = StoredTable(
        auctions_df.sparkSession,
        f"{output}/quarterly_supply",
        QUARTER_KEYS,
        SERIES_KEYS,
    )
    lots_df, invalid_df = _split_by_validity(auctions_df)
    totals_df = lots_df.groupBy(
        *SERIES_KEYS, quarter_label("month_dt").alias("quarter")
    ).agg(
        array_size(collect_set(struct(*ROUND_KEYS))).cast("bigint").alias("rounds"),
        sum_or_zero(to_number("quota")).alias("quarter_quota_total"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        quarters_df = changes_df = checkpoint(batch_df)
        affected_keys_df = changes_df.select(*SERIES_KEYS)
        if supply_table.exists():
            existing_df = supply_table.read(within=affected_keys_df).select(
                *changes_df.columns
            )
            quarters_df = existing_df.join(
                changes_df, list(QUARTER_KEYS), "left_anti"
            ).unionByName(changes_df)
        supply_table.sync(
            with_period_change(
                quarters_df, series_window(SERIES_KEYS, "quarter"), *SUPPLY_COLUMNS
            ),
            affected_keys_df,
        )

    return [
        start_foreach_batch(
            totals_df, process_batch, output, "quarterly_supply", interval
        ),
        quarantine(invalid_df, output, interval),
    ]


def start_price_scoring(
    auctions_df: DataFrame, models_path: str, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start updating `scores` for all rounds from each model's test start on, without refitting.

    `models_path` is a stored table holding the output of `price_model.fit_models`. The round
    history is stored in the `bidding_rounds` table.
    """
    spark = auctions_df.sparkSession
    models_df = StoredTable(spark, models_path).read()
    series_keys = price_model.get_series_keys(models_df)
    rounds_table = StoredTable(
        spark, f"{output}/bidding_rounds", [*series_keys, *ROUND_KEYS], series_keys
    )
    scores_table = StoredTable(
        spark, f"{output}/scores", [*series_keys, *ROUND_KEYS], series_keys
    )
    lots_df, invalid_df = _split_by_validity(auctions_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys_df = (
            rounds_table.upsert(batch_df).last_written().select(*series_keys).distinct()
        )
        history_df = rounds_table.read(within=affected_keys_df)
        scores_table.sync(
            price_model.score_new_rounds(history_df, models_df, series_keys),
            affected_keys_df,
        )

    return [
        start_foreach_batch(
            bidding.aggregate_lots(lots_df, series_keys),
            process_batch,
            output,
            "scores",
            interval,
        ),
        quarantine(invalid_df, output, interval),
    ]


def _split_by_validity(auctions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lots of the modelled classes into parsed valid lots and invalid lots with a `reason`."""
    validated_df = auctions_df.filter(
        col("vehicle_class").isin(*VEHICLE_CLASSES)
    ).withColumn("reason", bidding.lot_rejection_reason())
    return bidding.parse_lots(
        validated_df.filter(col("reason").isNull())
    ), validated_df.dropna(subset="reason")
