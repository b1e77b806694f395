"""Deduplicates lines across documents using a sharded minimal perfect hash index.

Lines are never shuffled or joined; only their 128-bit hashes are aggregated. The distinct hashes
are partitioned into shards, and each shard's perfect hash indexes three flat arrays: fingerprint,
document count, and the id of the document that keeps the line. Hashes found in only one document
are not indexed, since their lines are always kept; the fingerprint check rejects lookups for them.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from panelytics.llm.batches import iter_values, to_list_array, to_utf8_bytes
from panelytics.llm.perfect_hash import PerfectHash
from panelytics.llm.rows import ROW_COLUMN, content_key, pack_rows, unpack_rows
from panelytics.operators.joins import broadcast_limit, lookup_join
from panelytics.runtime import checkpoint

_SHARD_ARRAYS = {
    "words": "<u8",
    "level_sizes": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = "shard long, " + ", ".join(f"{name} binary" for name in _SHARD_ARRAYS)
_CLEANED_TYPE = "struct<text: binary, n_lines: long, dropped_lines: array<int>>"
_PROBES_PER_TASK = 500_000


@dataclass(frozen=True)
class LineIndex:
    """Index of a corpus's duplicate lines: one row of flat arrays per shard, 21 bytes per line."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_length: int


def build_line_index(
    docs: DataFrame,
    min_length: int = 40,
    lines_per_shard: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineIndex:
    """Index the line keys of at least `min_length` code points that occur in multiple documents."""
    hashes = docs.select(
        col(id_column).cast("long").alias("id"),
        inline(_line_hashes(to_utf8_bytes(text_column), min_length)),
    )
    duplicates = checkpoint(
        hashes.groupBy("high", "low")
        .agg(count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .filter("documents > 1")
    )
    n_shards = duplicates.count() // lines_per_shard + 1
    by_shard = duplicates.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    shards = checkpoint(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA))
    n_bytes = shards.agg(F.sum(sum(length(name) for name in _SHARD_ARRAYS))).first()[0]
    return LineIndex(shards, n_shards, n_bytes or 0, min_length)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines whose key occurs in at least `min_documents` documents.

    Only the document with the largest id keeps such a line. Lines are split on LF. A line's key is
    its text with leading and trailing ASCII whitespace stripped and A-Z lowercased. Every row is
    returned with its cleaned text, `n_lines` (before dropping) and `dropped_lines` (zero-based).

    The index is broadcast if it fits within the broadcast limit. Otherwise the hashes are shuffled
    to the shards and the dropped line numbers are joined back. Both give the same result.

    A null or empty text counts as one empty line and is unchanged; a text with all lines dropped
    becomes empty. Rows with the same id count as one document. A row with a null id is not counted
    and never keeps a deduplicated line. Empty input returns an empty result.
    """
    rows = pack_rows(docs, id=col(id_column).cast("long"))
    text = col(ROW_COLUMN)[text_column]
    can_broadcast = index.n_bytes <= broadcast_limit(docs.sparkSession)
    deduplicate = _dedup_with_broadcast if can_broadcast else _dedup_with_shuffle
    cleaned_text = when(text.isNotNull(), col("cleaned.text").cast("string"))
    results = deduplicate(rows, to_utf8_bytes(text), index, min_documents).select(
        col(ROW_COLUMN).withField(text_column, cleaned_text).alias(ROW_COLUMN),
        "cleaned.n_lines",
        "cleaned.dropped_lines",
    )
    return unpack_rows(results, "n_lines", "dropped_lines")


def _dedup_with_broadcast(
    rows: DataFrame, text: Column, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_length = index.min_length

    @arrow_udf(_CLEANED_TYPE)
    def dedup_lines(ids: pa.Array, texts: pa.Array) -> pa.Array:
        doc_idx, line_numbers, keys = _hash_lines(texts, min_length)
        shard_ids = keys[:, 0].view(np.int64) % n_shards
        drop_mask = np.zeros(len(keys), bool)
        for shard in broadcast_shards.value:
            idx = np.flatnonzero(shard_ids == shard["shard"])
            drop_mask[idx] = _should_drop_line(
                shard, keys[idx], ids.take(doc_idx[idx]), min_documents
            )
        drops_per_doc = np.bincount(doc_idx[drop_mask], minlength=len(texts))
        return _remove_lines(
            texts, to_list_array(line_numbers[drop_mask], drops_per_doc)
        )

    return rows.withColumn("cleaned", dedup_lines("id", text))


def _dedup_with_shuffle(
    rows: DataFrame, text: Column, index: LineIndex, min_documents: int
) -> DataFrame:
    """Deduplicate with a salted cogroup, replicating shards by probe count to spread hot keys."""

    def probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
        drop_mask = _should_drop_line(
            shards.to_pylist()[0], _hashes_to_keys(probes), probes["id"], min_documents
        )
        return probes.filter(drop_mask).select(["key", "line"])

    rows = rows.withColumn("key", content_key(col("id"), text))
    probes = checkpoint(
        rows.select("key", "id", inline(_line_hashes(text, index.min_length)))
        .withColumn("shard", pmod("high", lit(index.n_shards)))
        .withColumn("ticket", xxhash64(monotonically_increasing_id()))
    )
    fanout = probes.groupBy("shard").agg(
        ceil(count("*") / _PROBES_PER_TASK).alias("copies")
    )
    probed_shards = checkpoint(index.shards.join(fanout.hint("merge"), "shard"))
    replicas = probed_shards.selectExpr(
        "shard AS home", "explode(sequence(0, copies - 1)) AS copy", *_SHARD_ARRAYS
    )
    dropped = (
        lookup_join(probes, probed_shards.select("shard", "copies"), ["shard"])
        .withColumn("copy", pmod("ticket", "copies"))
        .drop("ticket", "copies")
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("home", "copy"))
        .applyInArrow(probe_shard, probes.select("key", "line").schema)
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("dropped"))
    )
    remove_lines_udf = arrow_udf(_remove_lines, _CLEANED_TYPE)
    joined = lookup_join(rows, dropped, ["key"], "left")
    return joined.withColumn(
        "cleaned", remove_lines_udf(text, coalesce("dropped", array()))
    )


def _line_hashes(text: Column, min_length: int) -> Column:
    @arrow_udf("array<struct<line: int, high: long, low: long>>")
    def line_hashes(texts: pa.Array) -> pa.Array:
        doc_idx, line_numbers, keys = _hash_lines(texts, min_length)
        hashes = pa.StructArray.from_arrays(
            [line_numbers, *keys.view(np.int64).T], ["line", "high", "low"]
        )
        return to_list_array(hashes, np.bincount(doc_idx, minlength=len(texts)))

    return line_hashes(text)


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, line number and hash of each line key that meets `min_length`."""
    doc_indices = []
    line_numbers = []
    digests = bytearray()
    for doc_idx, text in enumerate(iter_values(texts)):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A UTF-8 code point is at most four bytes, so long keys can skip decoding.
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                doc_indices.append(doc_idx)
                line_numbers.append(line_number)
                digests += xxhash.xxh3_128_digest(key)
    keys = np.frombuffer(digests, "<u8").reshape(-1, 2)
    return np.array(doc_indices, np.int64), np.array(line_numbers, np.int32), keys


def _hashes_to_keys(hashes: pa.Table) -> np.ndarray:
    return np.column_stack([hashes["high"], hashes["low"]]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _hashes_to_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "words": perfect_hash.words,
        "level_sizes": perfect_hash.level_sizes,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(
            lines["documents"].to_numpy()[slot_order], np.iinfo(np.uint32).max
        ),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    blobs = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAYS.items()
    }
    return pa.table({"shard": lines["shard"][:1], **blobs})


def _should_drop_line(
    shard: dict, keys: np.ndarray, ids: pa.Array, min_documents: int
) -> np.ndarray:
    """Return a mask of whether to drop the line with hash `keys[i]` from document `ids[i]`."""
    arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_ARRAYS.items()
    }
    slot = PerfectHash(arrays["words"], arrays["level_sizes"]).slots(keys)
    is_indexed = (slot >= 0) & (arrays["fingerprints"][slot] == keys[:, 1])
    is_retained = np.array(ids.is_valid()) & (
        arrays["keepers"][slot] == np.array(ids.fill_null(0))
    )
    return is_indexed & (arrays["counts"][slot] >= min_documents) & ~is_retained


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    def drop_lines(text: bytes, line_numbers: Iterable[int]) -> bytes:
        to_drop = set(line_numbers)
        return b"\n".join(
            line for n, line in enumerate(text.split(b"\n")) if n not in to_drop
        )

    cleaned = pa.array(
        map(drop_lines, iter_values(texts), iter_values(dropped)),
        pa.binary(),
        size=len(texts),
    )
    n_lines = pa.array(
        [text.count(b"\n") + 1 for text in iter_values(texts)], pa.int64()
    )
    fields = {"text": cleaned, "n_lines": n_lines, "dropped_lines": dropped}
    return pa.record_batch(fields).to_struct_array()
