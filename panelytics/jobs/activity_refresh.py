"""Incrementally refresh monthly activity without rereading raw data from earlier loads.

Medians and distinct counts cannot be updated from their previous values, so each load persists
price and agent frequency tables. The affected months are then recomputed from those tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelytics.operators.quantiles import FREQUENCY_COLUMN
from panelytics.plans.resales.activity import (
    agent_frequencies,
    price_frequencies,
    summarise_months,
)
from panelytics.plans.resales.inputs import AGENT_ID_COLUMN
from panelytics.runtime import run_concurrently
from panelytics.sources.store import StoredTable


class ActivityTable:
    """The `monthly_activity` table and its supporting frequency tables in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self._months = StoredTable(spark, f"{output}/monthly_activity", ["month_dt"])
        self._prices = StoredTable(spark, f"{output}/price_frequencies")
        self._agents = StoredTable(spark, f"{output}/agent_frequencies")

    def read(self) -> DataFrame:
        """Return monthly activity across all applied loads, including each month's `last_load`."""
        return self._months.read()

    def applied_loads(self) -> list[int]:
        """Return the applied load IDs from the table's commit history."""
        return self._months.batches()

    def apply(self, load_id: int, resales: DataFrame, agent_records: DataFrame) -> None:
        """Apply one load of raw rows. Load IDs must increase; reapplying a load is a no-op."""
        if self._months.last_commit().includes(load_id):
            if load_id in self.applied_loads():
                return
            raise ValueError(
                f"Load {load_id} comes too late: a later one has been applied."
            )
        self._refuse_unfinished_loads(load_id)
        run_concurrently(
            self._months.spark,
            lambda: self._prices.append(
                _add_load_id(price_frequencies(resales), load_id), load_id
            ),
            lambda: self._agents.append(
                _add_load_id(agent_frequencies(agent_records), load_id), load_id
            ),
        )
        prices = self._prices.read()
        agents = self._agents.read()
        load_months = prices.select("load", "month_dt").union(
            agents.select("load", "month_dt")
        )
        # Safe to collect: at most one row per month. A literal list enables Parquet filter pushdown.
        affected_months = [
            row.month_dt
            for row in load_months.filter(col("load") == load_id).distinct().collect()
        ]

        def sum_across_loads(frequencies: DataFrame, value_column: str) -> DataFrame:
            filtered = frequencies.filter(col("month_dt").isin(affected_months))
            return filtered.groupBy("month_dt", value_column).agg(
                F.sum(FREQUENCY_COLUMN).alias(FREQUENCY_COLUMN)
            )

        updates = summarise_months(
            sum_across_loads(prices, "price"), sum_across_loads(agents, AGENT_ID_COLUMN)
        )
        self._months.upsert(updates.withColumn("last_load", lit(load_id)), load_id)

    def _refuse_unfinished_loads(self, load_id: int) -> None:
        last_commit = self._months.last_commit()
        for table in (self._prices, self._agents):
            started_load_id = table.last_commit().batch
            if started_load_id not in (None, load_id) and not last_commit.includes(
                started_load_id
            ):
                raise ValueError(
                    f"Load {started_load_id} was stopped midway; apply it again first."
                )


def _add_load_id(frequencies: DataFrame, load_id: int) -> DataFrame:
    return frequencies.withColumn("load", lit(load_id)).sortWithinPartitions("month_dt")
