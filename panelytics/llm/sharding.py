"""Partition a corpus into size-bounded shards by extendible hashing, using only DataFrame operations.

A bucket holds the documents whose hashes share a prefix. Starting from the empty prefix, any bucket
over the byte limit is split on the next bit, leaving the others unchanged. As a corpus grows, only
the shards that overflow are split.

The directory maps fixed-length hash prefixes to shards. Its first level is just deep enough for a
uniformly distributed corpus. The few buckets that are still too large get an additional level, so
one huge document does not repeatedly double the whole directory.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from panelytics.llm.rows import pack_rows, unpack_rows
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint, repartition_by_keys

MAX_SHARD_BYTES = 16 << 20

# The leading hash bits come from the id, so a shard can be looked up by id alone. The remaining
# bits come from the text, to split a skewed id whose documents don't fit in one shard.
_ID_BITS, _TEXT_BITS = 40, 22
HASH_BITS = _ID_BITS + _TEXT_BITS
_BITS_PER_LEVEL = 16
_SHARD_COLUMNS = ("shard_id", "depth", "shard_bytes")


@dataclass(frozen=True)
class ShardDirectory:
    """Lookup tables from `prefix` to `shard_id`, `depth` and `shard_bytes`, keyed by prefix length.

    A shard's `depth` is the length of its own prefix, and its id is that prefix with a 1 bit
    prepended: shard n splits into 2n and 2n + 1. Prefixes without documents have no entry.
    """

    levels: dict[int, DataFrame]

    def entries(self) -> DataFrame:
        """Union all levels into one DataFrame, with `prefix_bits` identifying the level."""
        tables = [
            df.withColumn("prefix_bits", lit(bits)) for bits, df in self.levels.items()
        ]
        return reduce(DataFrame.unionByName, tables)


def document_hash(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Return the `HASH_BITS`-bit hash that determines a document's shard."""
    id_hash = shiftrightunsigned(xxhash64(id_column), 64 - _ID_BITS)
    text_hash = shiftrightunsigned(xxhash64(text_column), 64 - _TEXT_BITS)
    return shiftleft(id_hash, _TEXT_BITS).bitwiseOR(text_hash)


def text_bytes(text_column: str = "text") -> Column:
    """Return the size of the text in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length(text_column), lit(0)).cast("long")


def build_shard_directory(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ShardDirectory:
    """Split buckets until each holds at most `max_bytes` of text.

    Null ids and texts are hashed like any other value. Rows with the same full hash cannot be split:
    an oversized document, or duplicates by id and text that together exceed the limit, get their
    own shard with `shard_bytes` above `max_bytes`. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("The byte limit must be positive.")
    doc_hash = document_hash(id_column, text_column).alias("hash")
    pending = checkpoint(docs.select(doc_hash, text_bytes(text_column).alias("bytes")))
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    levels = {}
    min_depth = 0
    bits = (2 * total_bytes // max_bytes).bit_length()
    while True:
        level = checkpoint(_build_directory_level(pending, min_depth, bits, max_bytes))
        levels[bits] = level.filter(col("shard_id").isNotNull())
        overflowing = level.filter(col("shard_id").isNull()).select("prefix")
        if overflowing.count() == 0:
            return ShardDirectory(levels)
        pending = lookup_join(
            pending.withColumn("prefix", _hash_prefix(bits)), overflowing, ["prefix"]
        )
        pending = checkpoint(pending.drop("prefix"))
        min_depth = bits + 1
        bits = min(bits + _BITS_PER_LEVEL, HASH_BITS)


def assign_shards(
    docs: DataFrame,
    directory: ShardDirectory,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `shard_id`, `depth` and `shard_bytes` to every row that `directory` was built from."""
    return unpack_rows(
        _join_shard_directory(docs, directory, id_column, text_column), *_SHARD_COLUMNS
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard and return the stored rows with their `shard_id`.

    Files are written to `<folder>/shards`, which must not exist. The shard directory is written
    last, to `<folder>/directory`, so it acts as a completion marker. An oversized shard of
    duplicate rows that cannot be split is written as overflow files by multiple tasks.
    """
    directory = build_shard_directory(docs, max_bytes, id_column, text_column)
    # Salt by partition id: it separates even identical rows and is stable across task retries.
    n_files = greatest(ceil(col("shard_bytes") / max_bytes), lit(1))
    rows = _join_shard_directory(docs, directory, id_column, text_column)
    rows = rows.withColumn("overflow", spark_partition_id() % n_files)
    assigned = unpack_rows(
        repartition_by_keys(rows, ["shard_id", "overflow"]), "shard_id"
    )
    assigned.write.partitionBy("shard_id").parquet(f"{folder}/shards")
    directory.entries().write.parquet(f"{folder}/directory")
    return docs.sparkSession.read.schema(assigned.schema).parquet(f"{folder}/shards")


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits)


def _build_directory_level(
    pending: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Compute all splits from `min_depth` to `bits` in one pass over the documents.

    Each prefix maps to the shallowest enclosing bucket that needs no split, or null if there is none.
    """
    aggregates = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    prefix_stats = (
        pending.withColumns({"low": col("hash"), "high": col("hash")})
        .groupBy(_hash_prefix(bits).alias("prefix"))
        .agg(*aggregates)
    )
    depths = explode(sequence(lit(min_depth), lit(bits)))
    bucket_id = expr(f"shiftleft(1L, depth) | shiftright(prefix, {bits} - depth)")
    ancestors = checkpoint(
        prefix_stats.withColumn("depth", depths).withColumn("shard_id", bucket_id)
    )
    eligible_buckets = (
        ancestors.groupBy("shard_id")
        .agg(*aggregates)
        .filter((col("bytes") <= max_bytes) | (col("low") == col("high")))
        .select("shard_id", col("bytes").alias("shard_bytes"))
    )
    shard = F.min(when(col("shard_bytes").isNotNull(), struct(*_SHARD_COLUMNS)))
    entries = lookup_join(ancestors, eligible_buckets, ["shard_id"], "left").groupBy(
        "prefix"
    )
    return entries.agg(shard.alias("shard")).select("prefix", "shard.*")


def _join_shard_directory(
    docs: DataFrame, directory: ShardDirectory, id_column: str, text_column: str
) -> DataFrame:
    rows = pack_rows(docs, hash=document_hash(id_column, text_column), shard=lit(None))
    for bits, level in directory.levels.items():
        entries = level.select("prefix", struct(*_SHARD_COLUMNS).alias("entry"))
        rows = lookup_join(
            rows.withColumn("prefix", _hash_prefix(bits)), entries, ["prefix"], "left"
        )
        rows = rows.withColumn("shard", coalesce("shard", "entry")).drop("entry")
    return rows.select("*", "shard.*")
