"""Distributed ranking that avoids sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from panelytics.runtime import checkpoint


def with_rank(
    df: DataFrame, order_by: Sequence[Column], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which should have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the number of
    rows their group has in earlier partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    sorted_df = checkpoint(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_piece": struct(spark_partition_id().alias("_range"), *keys),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy(*[f"_piece.{key}" for key in keys]).orderBy(
        "_piece._range"
    )
    offset = F.sum(count("*")).over(running_window) - F.max("_position")
    offsets_df = sorted_df.groupBy("_piece").agg(offset.alias("_shift"))
    # Without keys there is one offset per partition, small enough to broadcast. With keys, each
    # join key covers at most one partition's rows, which bounds skew.
    joined_df = sorted_df.join(offsets_df if keys else broadcast(offsets_df), "_piece")
    return joined_df.select(*df.columns, (col("_position") + col("_shift")).alias(name))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str) -> DataFrame:
    """Return the top `k` rows by `order_by`, ranked from 1. Each task emits only its own top `k`."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).withColumn(name, rank)
