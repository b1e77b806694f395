"""Helpers for processing Arrow batches with bounded memory."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from panelytics.functions.columns import ColumnOrName, as_column

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")
_STRETCH_BYTES = 1 << 18


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `BATCH_BYTES`, unless a limit is already configured.

    A batch of texts uses several times its size in off-heap memory, in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused Python worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to binary so invalid UTF-8 can pass through Arrow. Null becomes empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def iter_values(array: pa.Array) -> Iterator:
    """Lazily yield the values of an Arrow array as Python objects."""
    return (value.as_py() for value in array)


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose `sizes` sum to at most `max_size`; an oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_word_chunks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Split `text` on ASCII whitespace and yield its words in chunks of bounded size.

    Each chunk starts with the last `overlap` words of the previous one, so every n-gram of
    `overlap + 1` words falls in exactly one chunk. A text with fewer words yields a single chunk,
    or none if it has no words.
    """
    words, start, is_first_chunk = [], 0, True
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + _STRETCH_BYTES)
        stop = separator.end() if separator else len(text)
        words += text[start:stop].split()
        start = stop
        if len(words) > overlap:
            yield words
            words = words[len(words) - overlap :]
            is_first_chunk = False
    if words and is_first_chunk:
        yield words
