"""Spark session setup, shared storage, and reliable checkpoints that survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
FIXED_PARTITIONS_SETTING = "spark.panelytics.lastingPartitions"

# Assume at least this many cores, since executors may still be starting.
_MIN_CLUSTER_CORES = 8

# These settings do not affect results, so an externally created session also works.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force every stream to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "panelytics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by `settings`."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="panelytics-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/panelytics/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, for plans that read it more than once."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache `df` while a job writes it to several sinks; lost blocks are recomputed from lineage.

    If `eager`, materialize the cache first so that concurrent writers do not each compute `df`.
    Sequential writers can skip that pass, since the first write populates the cache.
    """
    try:
        df.persist()
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at the core count in local mode."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _is_local(spark):
        return min(configured, spark.sparkContext.defaultParallelism)
    return configured


def estimate_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    """Count `df` and return enough shuffle partitions to limit each to about `rows_per_partition`."""
    return max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(df.count() / rows_per_partition),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by `keys` before CPU-intensive work, defaulting to the shuffle partition count.

    Adaptive query execution coalesces partitions by size, which would limit model fitting to a few
    cores. An explicit partition count prevents that.
    """
    return (
        df.repartition(num_partitions or get_shuffle_partitions(df.sparkSession), *keys)
        if keys
        else df
    )


def get_fixed_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream, or buckets for a new table.

    Spark never coalesces these, and each adds files in every batch. On a fixed-size cluster the
    count therefore scales with the cores, unless `spark.panelytics.lastingPartitions` overrides it.
    """
    if configured := spark.conf.get(FIXED_PARTITIONS_SETTING, None):
        return int(configured)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CLUSTER_CORES)
    return min(get_shuffle_partitions(spark), 2 * cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so a job with few tasks leaves no cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
