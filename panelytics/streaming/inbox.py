"""A landing folder source that also tracks the files Spark skips.

Spark's file source ignores hidden files. It also marks a zero-byte file as processed without
emitting a row, and does not reread it once it has content. Each micro-batch therefore also lists
the folder and tracks those files in the `unscanned_files` table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, length, lit, when

from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint
from panelytics.sources.files import HadoopPath, stream_files, with_null_content
from panelytics.sources.listing import is_ignored_by_spark, list_files, with_content
from panelytics.sources.store import StoredTable

WAITING = "waiting"
FILLED = "filled"
GONE = "gone"


@dataclass(frozen=True)
class FileBatch:
    """A micro-batch's files in the `read_files` schema, and the paths whose rejection is cleared."""

    files: DataFrame
    lifted: DataFrame

    def with_lifted(self, rejections_df: DataFrame) -> DataFrame:
        """Build the upsert for a rejected files table: new rejections, deletes for cleared ones."""
        upserts_df = rejections_df.withColumn("_deleted", lit(False))
        deletes_df = self.lifted.join(rejections_df, "path", "left_anti").withColumn(
            "_deleted", lit(True)
        )
        return upserts_df.unionByName(deletes_df, allowMissingColumns=True)


class Inbox:
    """A landing folder whose file tracking state is stored under the stream's `output`."""

    def __init__(self, spark: SparkSession, folder: str, output: str):
        self._spark = spark
        self._root = HadoopPath(spark, folder).qualified()
        self._unscanned = StoredTable(spark, f"{output}/unscanned_files", ["path"])
        if not self._unscanned.exists():
            self._unscanned.replace(spark.sql("SELECT '' AS path, '' AS state LIMIT 0"))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the files, unioned with an empty rate source to force a batch on every trigger."""
        files_df = stream_files(self._spark, self._root, files_per_batch)
        reader = self._spark.readStream.format("rate-micro-batch")
        rate_df = reader.load(rowsPerBatch=1, numPartitions=1)
        heartbeat_df = rate_df.filter("value < 0").select(
            col("value").cast("string").alias("path")
        )
        return files_df.unionByName(with_null_content(heartbeat_df))

    def arrivals(self, batch_df: DataFrame, batch_id: int) -> FileBatch | None:
        """Return the files to load for a `stream` batch, or None. Replays give the same result."""
        if not self._unscanned.last_commit().includes(batch_id):
            changes_df = checkpoint(self._changes())
            if changes_df.isEmpty() and batch_df.isEmpty():
                return None
            self._unscanned.upsert(changes_df, batch_id)
        changes_df = self._unscanned.last_written()
        state = col("state")
        # Avoid duplicates: Spark may still emit a FILLED file if it never saw it while empty.
        ingested_df = self._unscanned.read().filter(state == FILLED)
        new_files_df = (
            lookup_join(batch_df, ingested_df, ["path"], "left")
            .filter(state.isNull())
            .drop("state")
        )
        filled_df = with_content(
            changes_df.filter(state == FILLED).select("path"), self._root
        )
        files_df = new_files_df.unionByName(
            filled_df.withColumn("length", length("content"))
        )
        waiting_df = with_null_content(changes_df.filter(state == WAITING))
        return FileBatch(
            files_df.unionByName(waiting_df),
            changes_df.filter(state != WAITING).select("path"),
        )

    def _changes(self) -> DataFrame:
        """Return the files entering or leaving the WAITING state, with their new `state`."""
        old_state = coalesce("state", lit(GONE))
        new_state = (
            when(isnull("length"), GONE)
            .when(is_ignored_by_spark(), WAITING)
            .otherwise(FILLED)
        )
        return (
            list_files(self._spark, self._root)
            .join(self._unscanned.read(), "path", "full")
            .filter(
                when(new_state == WAITING, old_state == GONE).otherwise(
                    old_state == WAITING
                )
            )
            .select("path", new_state.alias("state"))
        )
