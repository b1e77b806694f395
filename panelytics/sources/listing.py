"""Distributed file listing that includes the files Spark's scans ignore.

Spark silently skips zero-byte files and names starting with `_` or `.`, but failed or misnamed
deliveries must be detected. Tasks access the file system through PyArrow.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from panelytics.runtime import get_shuffle_partitions

_ENTRY_SCHEMA = "path string, length long"
# Metadata files written alongside the data: success markers, commit markers and checksums.
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS|_(started|committed)_[^/]*|\.[^/]*\.crc)\z"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative `path` and `length` of each file under `root`, which must include a scheme.

    One task lists the root directory, then its subdirectories are listed in parallel. If `root` is
    a file, its `path` is the file name. Writer metadata files are excluded.
    """
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS length"
    )
    return (
        root_entry.mapInArrow(
            partial(_expand_folders, root=root, recursive=False), _ENTRY_SCHEMA
        )
        .repartition(get_shuffle_partitions(spark), "path")
        .mapInArrow(partial(_expand_folders, root=root, recursive=True), _ENTRY_SCHEMA)
        .filter(col("length").isNotNull() & ~col("path").rlike(_METADATA_FILE_PATTERN))
    )


def has_hidden_name() -> Column:
    """Return whether Spark treats the relative `path` as hidden."""
    return col("path").rlike(r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_\z")


def is_ignored_by_spark() -> Column:
    """Return whether Spark's scans skip a file from `list_files` because it is hidden or empty."""
    return has_hidden_name() | (col("length") == 0)


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add binary `content` to a small subset of `list_files` rows without scanning other files."""

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        file_system, root_path = resolve_filesystem(root)
        contents = []
        for path in paths.to_pylist():
            with file_system.open_input_stream(
                f"{root_path}/{path}", compression=None
            ) as stream:
                contents.append(stream.readall())
        return pa.array(contents, pa.binary())

    return files.withColumn("content", read_contents("path"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path (not URI-encoded)."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", location), safe="/:@"))


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through and replace each directory row (null length) with its entries."""
    file_system, root_path = resolve_filesystem(root)
    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["length"].is_valid()).columns, batch.schema.names
        )
        for name in batch.filter(batch["length"].is_null())["path"].to_pylist():
            file_info = file_system.get_file_info(
                f"{root_path}/{name}" if name else root_path
            )
            selector = fs.FileSelector(
                file_info.path, allow_not_found=True, recursive=recursive
            )
            entries = (
                [file_info]
                if file_info.is_file
                else file_system.get_file_info(selector)
            )
            paths = [
                entry.path[len(root_path) + 1 :] or entry.base_name for entry in entries
            ]
            lengths = pa.array([entry.size for entry in entries], pa.int64())
            yield pa.record_batch(
                {"path": pa.array(paths, pa.string()), "length": lengths}
            )
