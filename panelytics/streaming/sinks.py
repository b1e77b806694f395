"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelytics.runtime import get_fixed_partitions
from panelytics.sources.store import StoredTable

_POLL_SECONDS = 0.05

# State never expires, so use RocksDB to keep it off the heap unless the session overrides this.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_stream_dir(output_dir: str, name: str) -> str:
    """Return the checkpoint and state directory for the stream `name`."""
    return f"{output_dir}/_streams/{name}"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    output_dir: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to `batch_handler`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the original values can then be restored.
    conf = stream_df.sparkSession.conf
    overrides = {
        key: value
        for key, value in STREAM_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    overrides["spark.sql.shuffle.partitions"] = str(
        get_fixed_partitions(stream_df.sparkSession)
    )
    original_conf = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        return writer.start(checkpointLocation=get_stream_dir(output_dir, name))
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def start_upsert(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    interval: str | None = None,
    get_changes: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into the table `name`.

    For other streams, pass `get_changes` to derive the changed rows from each batch and its ID.
    """
    table = StoredTable(
        stream_df.sparkSession, f"{output_dir}/{name}", keys, bucket_by=keys
    )

    # Replayed batches are rewritten, not skipped: a batch must be evaluated to commit its state.
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(get_changes(batch_df, batch_id) if get_changes else batch_df)

    return start_foreach_batch(stream_df, upsert_batch, output_dir, name, interval)


def quarantine(
    stream_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each batch of a stateless stream to the `quarantine` table exactly once."""
    table = StoredTable(stream_df.sparkSession, f"{output_dir}/quarantine")
    return start_foreach_batch(
        stream_df, table.append, output_dir, "quarantine", interval
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and raise its exception."""
    try:
        while any(q.isActive for q in queries) and not any(
            q.exception() for q in queries
        ):
            time.sleep(_POLL_SECONDS)
        for query in queries:
            if failure := query.exception():
                raise failure
    finally:
        for query in queries:
            query.stop()
