"""Result tables with atomic, crash-safe commits.

Every write goes to a new folder, and only then is a small commit file added that lists the folders
making up the table. Readers use the latest commit, so they never see a partial write, and a rerun
replaces rows instead of duplicating them. No file is overwritten or deleted; `superseded_folders`
lists the folders that can be cleaned up. A table supports only one writer at a time.

A keyed table can be hash-bucketed on a subset of its keys. Each write then has one folder per
bucket, so reading a few series or compacting their upserts skips the other buckets.

This is a minimal table format for the jobs' needs, built on plain files with no extra jars.
"""

import dataclasses
import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelytics.operators.joins import bloom_anti_join
from panelytics.runtime import get_fixed_partitions, run_concurrently
from panelytics.sources.csv_export import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from panelytics.sources.files import HadoopPath

# Compact a bucket once it has this many pending upserts, to bound the cost of a read.
MAX_PENDING_UPSERTS = 24
# Compact this many appended folders of a tier into one of the next, to limit write amplification.
FOLDERS_PER_TIER = 24

_VERSION_FOLDER_PATTERN = re.compile(r"v(?P<version>[0-9]{8})-[0-9a-f]{8}")


@dataclasses.dataclass(frozen=True)
class Commit:
    """A table snapshot. Rows in `upserts` replace those in `folders` with the same `keys`."""

    version: int = 0
    batch: int | None = None
    file_format: str = "parquet"
    schema: dict | None = None
    keys: Sequence[str] = ()
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    written: Sequence[str] = ()
    tiers: Mapping[str, int] = dataclasses.field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    @property
    def columns(self) -> StructType:
        """The table schema as a `StructType`."""
        return StructType.fromJson(self.schema)

    def includes(self, batch: int | None) -> bool:
        """Return whether this batch, or a later one, has been applied."""
        return batch is not None and self.batch is not None and batch <= self.batch

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket ID from its `bucket_by` columns."""
        bucket_cols = [
            col(name).cast(self.columns[name].dataType) for name in self.bucket_by
        ]
        return pmod(xxhash64(*bucket_cols), lit(self.buckets))

    def limited_to(self, buckets: Collection[int]) -> Self:
        """Return a copy of this snapshot with only the folders of the given buckets."""
        folders = [
            folder for folder in self.folders if _parse_bucket_id(folder) in buckets
        ]
        upserts = [
            folder for folder in self.upserts if _parse_bucket_id(folder) in buckets
        ]
        return dataclasses.replace(self, folders=folders, upserts=upserts)


class StoredTable:
    """A versioned table at `path`. `keys` are required only for upserts and must never be null.

    A write can pass an increasing batch or load ID as `batch`. The write is skipped if that batch
    has already been applied, which makes retries idempotent.

    `bucket_by` lists the key columns to bucket on. The bucket count is taken from the session's
    `get_fixed_partitions` when the table is first written, replaced or rewritten by `compact`.

    Use `sparse_upserts` for a large table where upserts affect a small fraction of the rows: a read
    then shuffles little more than the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        sparse_upserts: bool = False,
    ):
        if not set(bucket_by) <= set(keys):
            raise ValueError(f"{path} can be cut into buckets only by its keys.")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.bucket_by = list(bucket_by)
        self.sparse_upserts = sparse_upserts
        self._version_seen = 0

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty version 0 before the first write."""
        # Versions are contiguous, so an exponential search finds the latest without listing them.
        step = 1
        while step:
            if self._commit_file(self._version_seen + step).exists():
                self._version_seen += step
                step *= 2
            else:
                step //= 2
        return self._load(self._version_seen) if self._version_seen else Commit()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit_file(1).exists()

    def batches(self) -> list[int]:
        """Return the IDs of the applied batches in ascending order."""
        commits = map(self._load, range(1, self.last_commit().version + 1))
        return sorted({commit.batch for commit in commits} - {None})

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        `within` filters the rows with a semi join on its columns, which must be a subset of the
        keys. If they include `bucket_by`, only the matching buckets are scanned.
        """
        commit = self._readable_commit()
        if within is None:
            return self._current_rows(commit)
        commit = _prune_buckets(commit, within)
        df = self._scan(commit, [*commit.folders, *commit.upserts])
        df = _get_latest_records(df.join(within, within.columns, "left_semi"), commit)
        return df.select(*commit.columns.names)

    def read_around(self, within: DataFrame) -> DataFrame:
        """Read all rows in the buckets matching `within`, to aggregate before joining with it."""
        return self._current_rows(_prune_buckets(self._readable_commit(), within))

    def last_written(self) -> DataFrame:
        """Read the rows written by the last replace or upsert. Deleted keys have null values."""
        commit = self._readable_commit()
        return self._scan(commit, commit.written).select(*commit.columns.names)

    def replace(
        self,
        df: DataFrame,
        batch: int | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Self:
        """Replace the table's contents with `df`. Keyed tables cannot use `partition_by` or CSV."""
        if self.keys and (partition_by or file_format != "parquet"):
            raise ValueError(
                f"{self.path} takes upserts, so it must be unpartitioned Parquet."
            )
        commit = self.last_commit()
        if not commit.includes(batch):
            bucket_by = self.bucket_by or commit.bucket_by
            new_commit = Commit(
                commit.version,
                commit.batch,
                file_format,
                df.schema.jsonValue(),
                commit.keys,
            )
            if bucket_by:
                num_buckets = get_fixed_partitions(self.spark)
                new_commit = dataclasses.replace(
                    new_commit, bucket_by=bucket_by, buckets=num_buckets
                )
            new_folders = self._write(df, new_commit, partition_by)
            self._commit(new_commit, batch, folders=new_folders, written=new_folders)
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> Self:
        """Append rows to an unkeyed, unpartitioned table. A no-op if it exists and `df` is empty."""
        commit = self.last_commit()
        if not commit.version:
            return self.replace(df, batch)
        if not commit.includes(batch) and not df.isEmpty():
            commit = self._fold_appends(commit)
            new_folders = self._write(_cast_to_schema(df, commit), commit)
            self._commit(commit, batch, folders=[*commit.folders, *new_folders])
        return self

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> Self:
        """Upsert rows by key, writing only the changes. `changes_df` must have one row per key.

        Keys whose optional boolean `_deleted` column is true are deleted instead.
        """
        if not self.keys:
            raise ValueError(f"Upserts into {self.path} need the table's keys.")
        if "_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("_deleted", lit(False))
        commit = self.last_commit()
        if not commit.version:
            return self.replace(
                changes_df.filter("NOT _deleted").drop("_deleted"), batch
            )
        if not commit.includes(batch):
            commit = self._fold_upserts(commit)
            versioned_df = _cast_to_schema(
                changes_df, commit, f"{commit.version + 1}L AS _version", "_deleted"
            )
            new_folders = self._write(versioned_df, commit)
            upserts = [*commit.upserts, *new_folders]
            self._commit(
                commit, batch, keys=self.keys, upserts=upserts, written=new_folders
            )
        return self

    def sync(self, rows: DataFrame, within: DataFrame | None = None) -> Self:
        """Make `read(within)` equal `rows` by upserting or deleting only the keys that differ."""
        if not self.exists():
            return self.upsert(rows)
        value_struct = struct(*[name for name in rows.columns if name not in self.keys])
        source_df = rows.select(*self.keys, value_struct.alias("_new"))
        target_df = self.read(within).select(*self.keys, value_struct.alias("_old"))
        diff_df = source_df.join(target_df, self.keys, "full").filter(
            "_new IS DISTINCT FROM _old"
        )
        is_deleted = isnull("_new").alias("_deleted")
        return self.upsert(diff_df.select(*self.keys, "_new.*", is_deleted))

    def compact(self) -> Self:
        """Rewrite the table in a single write to speed up reads after many small writes."""
        commit = self._readable_commit()
        if len(_referenced_folders(commit)) <= 1 and not commit.upserts:
            return self
        return self.replace(self.read(), file_format=commit.file_format)

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced or aborted writes. Only readers of old snapshots need any."""
        commit = self._readable_commit()
        # An in-progress write has a higher version, so it is excluded.
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                HadoopPath(self.spark, self.path).names(),
            ),
        )
        candidates = {
            match[0] for match in matches if int(match["version"]) <= commit.version
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(candidates - _referenced_folders(commit))
        ]

    def _readable_commit(self) -> Commit:
        commit = self.last_commit()
        if not commit.version:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return commit

    def _current_rows(self, commit: Commit) -> DataFrame:
        df = self._scan(commit, commit.folders)
        if commit.upserts:
            # Only the upserts are sorted for deduplication; the base rows just need an anti join.
            changes_df = self._scan(commit, commit.upserts)
            if self.sparse_upserts:
                unchanged_df = bloom_anti_join(df, changes_df, commit.keys)
            else:
                unchanged_df = df.join(changes_df, commit.keys, "left_anti")
            df = unchanged_df.unionByName(_get_latest_records(changes_df, commit))
        return df.select(*commit.columns.names)

    def _fold_upserts(self, commit: Commit) -> Commit:
        upsert_counts = Counter(map(_parse_bucket_id, commit.upserts))
        buckets_to_compact = {
            bucket
            for bucket, count in upsert_counts.items()
            if count >= MAX_PENDING_UPSERTS
        }
        if not buckets_to_compact:
            return commit
        compacted_folders = self._write(
            self._current_rows(commit.limited_to(buckets_to_compact)), commit
        )
        pruned_commit = commit.limited_to(
            set(range(commit.buckets)) - buckets_to_compact
        )
        return self._commit(
            pruned_commit, None, folders=[*pruned_commit.folders, *compacted_folders]
        )

    def _fold_appends(self, commit: Commit, tier: int = 0) -> Commit:
        tier_folders = [
            folder for folder in commit.folders if commit.tiers.get(folder, 0) == tier
        ]
        if len(tier_folders) < FOLDERS_PER_TIER:
            return commit
        (compacted_folder,) = self._write(self._scan(commit, tier_folders), commit)
        tiers = {
            name: commit.tiers.get(name, 0)
            for name in commit.folders
            if name not in tier_folders
        }
        tiers[compacted_folder] = tier + 1
        commit = self._commit(commit, None, folders=list(tiers), tiers=tiers)
        return self._fold_appends(commit, tier + 1)

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        """Read `folders`. If there are upserts, add `_version` and `_deleted` (null in base rows)."""
        schema = commit.columns
        if commit.upserts:
            schema = schema.add("_version", "long").add("_deleted", "boolean")
        paths = [f"{self.path}/{folder}" for folder in folders]
        options = CSV_READ_OPTIONS if commit.file_format == "csv" else {}
        return self.spark.read.load(paths, commit.file_format, schema, **options)

    def _write(
        self, df: DataFrame, commit: Commit, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Write `df` with the format and bucketing of `commit`, and return the new folders."""
        folder = f"v{commit.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        if commit.bucket_by:
            df = _repartition_by_bucket(df, commit)
            partition_by = ["_bucket"]
        options = CSV_WRITE_OPTIONS if commit.file_format == "csv" else {}
        writer = df.write.format(commit.file_format).options(**options)
        writer.save(f"{self.path}/{folder}", partitionBy=list(partition_by) or None)
        if not commit.bucket_by:
            return [folder]
        names = HadoopPath(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in names if name.startswith("_bucket=")]

    def _commit(
        self, base_commit: Commit, batch: int | None, **changes: object
    ) -> Commit:
        batch = base_commit.batch if batch is None else batch
        commit = dataclasses.replace(
            base_commit, version=base_commit.version + 1, batch=batch, **changes
        )
        self._commit_file(commit.version).create_text(
            json.dumps(dataclasses.asdict(commit))
        )
        return commit

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version:08d}.json")


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the table `name` from a job's output folder."""
    return StoredTable(spark, f"{output}/{name}").read()


def publish(
    output: str, tables: Mapping[str, DataFrame], file_format: str = "parquet"
) -> None:
    """Replace the named tables in a job's output folder. Commits are atomic per table only."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(
            StoredTable(spark, f"{output}/{name}").replace, df, file_format=file_format
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)


def _parse_bucket_id(folder: str) -> int:
    """Return the bucket ID in a folder name, or 0 for an unbucketed table."""
    return int(folder.partition("=")[2] or 0)


def _repartition_by_bucket(df: DataFrame, commit: Commit) -> DataFrame:
    """Add `_bucket` and repartition by it, so tasks do not each write a file for every bucket."""
    df = df.withColumn("_bucket", commit.bucket())
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "_bucket")
    # Stateful streaming micro-batches run without AQE, so the rebalance hint would be ignored.
    return df.repartitionById(commit.buckets, col("_bucket").cast("int"))


def _referenced_folders(commit: Commit) -> set[str]:
    return {
        name.partition("/")[0]
        for name in (*commit.folders, *commit.upserts, *commit.written)
    }


def _prune_buckets(commit: Commit, within: DataFrame) -> Commit:
    if not commit.bucket_by or not set(commit.bucket_by) <= set(within.columns):
        return commit
    # Safe to collect: there is at most one row per bucket.
    buckets = within.select(commit.bucket()).distinct().collect()
    return commit.limited_to({bucket for (bucket,) in buckets})


def _cast_to_schema(df: DataFrame, commit: Commit, *extra_exprs: str) -> DataFrame:
    cast_exprs = [
        f"cast(`{field.name}` AS {field.dataType.simpleString()})"
        for field in commit.columns
    ]
    return df.selectExpr(*cast_exprs, *extra_exprs)


def _get_latest_records(rows: DataFrame, commit: Commit) -> DataFrame:
    if not commit.upserts:
        return rows
    version_window = Window.partitionBy(*commit.keys).orderBy(
        desc_nulls_last("_version")
    )
    ranked_df = rows.withColumn("_age", row_number().over(version_window))
    return ranked_df.filter("_age = 1 AND _deleted IS NOT TRUE").drop("_age")
