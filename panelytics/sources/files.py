"""Read whole files as rows and manage small control files on any Spark-supported file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index, when
from pyspark.sql.streaming import DataStreamReader

from panelytics.sources.listing import is_ignored_by_spark, list_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative `path`, `length` and binary `content` of each file under `folder`.

    Following Spark's convention, names starting with `_` or `.` are not treated as data. These
    files get a row with empty content so that a load reports them as rejected.
    """
    scanned_files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True
    )
    ignored_files = list_files(spark, HadoopPath(spark, folder).qualified()).filter(
        is_ignored_by_spark()
    )
    return _with_relative_paths(scanned_files, folder).unionByName(
        with_null_content(ignored_files)
    )


def with_null_content(files: DataFrame) -> DataFrame:
    """Return rows in the `read_files` schema, with zero length and empty content, for unread files."""
    return files.select(
        "path", lit(0).cast("long").alias("length"), lit(b"").alias("content")
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files under `folder` in the `read_files` schema, emitting each file once."""
    reader = build_stream_reader(spark, files_per_batch)
    return _with_relative_paths(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA), folder
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age.

    By default, Spark ignores a new file whose modification time is over a week older than the
    latest file's, which can happen with copied or restored deliveries.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _with_relative_paths(files: DataFrame, folder: str) -> DataFrame:
    root = HadoopPath(files.sparkSession, folder).qualified()
    relative_path = substr("path", lit(len(root) + 2))
    file_name = substring_index("path", "/", -1)
    path = when(col("path") == root, file_name).otherwise(relative_path)
    return files.select(path.alias("path"), "length", "content")


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's readers report it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.qualified()} was created by another writer.")
