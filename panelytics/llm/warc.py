"""Read and write WARC archives (ISO 28500) in chunks, so no record has to fit in memory.

Each record is one or more rows of the chunk table:

    record_id, chunk_number   the record ID and zero-based chunk index
    is_last                   whether this is the record's final chunk
    warc_header, http_header  the raw header blocks; `http_header` is empty for non-HTTP records
    data                      at most `chunk_bytes` of the payload

Reading adds `archive`, plus the cumulative `payload_bytes` and `payload_digest` (hex SHA-1) up to
and including the chunk. The last chunk therefore has the record's totals without a shuffle.

Spark lists the files, and tasks stream them through PyArrow from mounted folders, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelytics.functions.columns import ColumnOrName, as_column
from panelytics.llm.batches import iter_batch_slices
from panelytics.runtime import checkpoint, get_shuffle_partitions, repartition_by_keys
from panelytics.sources.files import HadoopPath
from panelytics.sources.listing import resolve_filesystem

CHUNK_BYTES = 64 << 10
CHUNK_COLUMNS = (
    "record_id",
    "chunk_number",
    "is_last",
    "warc_header",
    "http_header",
    "data",
)

_FILES_SCHEMA = "archive string, records long, bytes long"
_READ_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "is_last": pa.bool_(),
        "warc_header": pa.binary(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RECORD_END = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20


class ArchiveError(ValueError):
    """Raised when an archive or chunk table contains incomplete or corrupt records."""


def header_field(header: ColumnOrName, name: str) -> Column:
    """Return the first value of a WARC or HTTP header field (case-insensitive); null if absent."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(as_column(header).cast("string"), pattern, 1), lit(""))


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows of `record_id`, `warc_header`, `http_header` and `payload` into a chunk table.

    An empty payload produces one empty chunk.
    """
    last_index = (greatest(length("payload") - 1, lit(0)) / chunk_bytes).cast("int")
    start = col("chunk_number") * chunk_bytes + 1
    return (
        records.withColumn("chunk_number", explode(sequence(lit(0), last_index)))
        .withColumn("is_last", col("chunk_number") == last_index)
        .withColumn("data", substring("payload", start, chunk_bytes))
        .select(*CHUNK_COLUMNS)
    )


def repartition_by_record(chunks: DataFrame) -> DataFrame:
    """Co-locate and sort each record's chunks after a shuffle or a table read.

    Returns the columns that `write_archives` needs. Single-chunk records are not shuffled.
    Multi-chunk records are deduplicated for the shuffle, then their copies are restored in parallel.
    """
    chunks, n_partitions = chunks.select(*CHUNK_COLUMNS), get_shuffle_partitions(
        chunks.sparkSession
    )
    is_single_chunk = (col("chunk_number") == 0) & col("is_last")
    chunk_counts = chunks.where(~is_single_chunk).groupBy(*CHUNK_COLUMNS).count()
    first_copy = explode(sequence(lit(1), least("count", lit(n_partitions))))
    sorted_chunks = (
        repartition_by_keys(
            chunk_counts.withColumn("first_copy", first_copy),
            ["record_id", "first_copy"],
        )
        .withColumn("copy", explode(sequence("first_copy", "count", lit(n_partitions))))
        .sortWithinPartitions("record_id", "warc_header", "copy", "chunk_number")
    )
    return chunks.where(is_single_chunk).union(sorted_chunks.select(*CHUNK_COLUMNS))


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Stream each partition to one `.warc.gz` in a new `folder`, with one gzip member per record.

    Returns `archive`, `records` and `bytes` per file. A record's chunks must be contiguous and in
    order, as returned by `to_chunks`, `read_chunks` and `repartition_by_record`; a gap is an error.
    Each file is written to a hidden temporary path and renamed on completion, so a retried task
    overwrites its own output.
    """
    target = HadoopPath(chunks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already.")
    file_system, path = resolve_filesystem(target.qualified())
    file_system.create_dir(path)
    write = partial(
        _write_partition, folder=target.qualified(), level=compression_level
    )
    return checkpoint(chunks.select(*CHUNK_COLUMNS).mapInArrow(write, _FILES_SCHEMA))


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all plain or gzipped archives under `folder` into a chunk table.

    Each file is streamed by a single task. A truncated or non-WARC file, or a SHA-1 payload digest
    mismatch, raises an error naming the file. A folder without archives gives an empty table.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte.")
    files = (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select("path")
    )
    read = partial(_read_partition, chunk_bytes=chunk_bytes)
    return files.mapInArrow(read, from_arrow_schema(_READ_SCHEMA))


def _get_header_field(header: bytes, name: bytes) -> bytes:
    match = re.search(rb"(?i)\n" + name + rb":([^\r\n]*)", header)
    return match[1].strip() if match else b""


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["data"]).to_numpy(), _BATCH_BYTES
        )
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.warc.gz"
    file_system, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        while first_chunk is not None:
            _write_record(first_chunk, chunks, out, level)
            first_chunk, n_records = next(chunks, None), n_records + 1
        size = out.tell()
    file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{name}"], "records": [n_records], "bytes": [size]}
    )


def _write_record(
    first_chunk: dict, chunks: Iterator[dict], out: BinaryIO, level: int
) -> None:
    """Write the record that starts with `first_chunk`, consuming the rest of it from `chunks`."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    out.write(
        compressor.compress(first_chunk["warc_header"] + first_chunk["http_header"])
    )
    remaining_bytes = int(
        _get_header_field(first_chunk["warc_header"], b"Content-Length")
    ) - len(first_chunk["http_header"])
    for chunk_number, chunk in enumerate(chain([first_chunk], chunks)):
        if (chunk["record_id"], chunk["chunk_number"]) != (
            first_chunk["record_id"],
            chunk_number,
        ):
            raise ArchiveError(
                f"Chunk {chunk_number} of {first_chunk['record_id']} is not in its place."
            )
        out.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
        if chunk["is_last"]:
            break
    if remaining_bytes:
        raise ArchiveError(
            f"The chunks of {first_chunk['record_id']} miss its Content-Length."
        )
    out.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_partition(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for chunk in read_archive(archive, chunk_bytes):
            buffer.append(chunk)
            size += (
                len(chunk["warc_header"])
                + len(chunk["http_header"])
                + len(chunk["data"])
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)
                buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)


def read_archive(archive: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield the `read_chunks` rows for one file. `archive` must include its URI scheme."""
    file_system, path = resolve_filesystem(archive)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            while header := _read_header(stream, _MAX_HEADER_BYTES):
                if header not in _BLANK_LINES:
                    for chunk in _read_record(stream, header, chunk_bytes):
                        yield chunk | {"archive": archive}
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{archive} is damaged: {error}") from error


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines)


def _read_record(stream: BinaryIO, header: bytes, chunk_bytes: int) -> Iterator[dict]:
    declared_length = _get_header_field(header, b"Content-Length")
    if not header.startswith(b"WARC/") or not declared_length.isdigit():
        raise ArchiveError("a record lacks its version line or its length")
    record_id = _get_header_field(header, b"WARC-Record-ID").decode(errors="replace")
    is_http = (
        _get_header_field(header, b"Content-Type")
        .lower()
        .startswith(b"application/http")
    )
    http_header = _read_header(
        stream, min(int(declared_length), _MAX_HEADER_BYTES) * is_http
    )
    total_bytes = int(declared_length) - len(http_header)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_number in count():
        read_size = min(chunk_bytes, total_bytes - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise ArchiveError(f"{record_id} is cut off")
        digest.update(data)
        bytes_read += read_size
        if bytes_read == total_bytes and not _is_digest_valid(header, digest.digest()):
            raise ArchiveError(f"{record_id} fails its payload digest")
        yield {
            "record_id": record_id,
            "chunk_number": chunk_number,
            "is_last": bytes_read == total_bytes,
            "warc_header": header,
            "http_header": http_header,
            "data": data,
            "payload_bytes": bytes_read,
            "payload_digest": digest.hexdigest(),
        }
        if bytes_read == total_bytes:
            return


def _is_digest_valid(header: bytes, digest: bytes) -> bool:
    """Check the declared SHA-1 (hex or base32), if any. Records without a full payload pass."""
    algorithm, _, declared = (
        _get_header_field(header, b"WARC-Payload-Digest").upper().partition(b":")
    )
    return (
        algorithm != b"SHA1"
        or declared == base64.b16encode(digest)
        or declared == base64.b32encode(digest)
        or _get_header_field(header, b"WARC-Type") == b"revisit"
        or any(
            _get_header_field(header, name)
            for name in (b"WARC-Truncated", b"WARC-Segment-Number")
        )
    )
