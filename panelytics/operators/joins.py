"""Join strategies that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from panelytics.runtime import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.panelytics.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Broadcast size of a row of two longs.
_BLOOM_WORD_BYTES = 32


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery, for use in row expressions."""
    return df.agg(agg_expr).scalar()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= broadcast_limit(df.sparkSession)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table; `how` must be inner or left.

    The lookup is checkpointed and measured first. If it fits `spark.panelytics.maxBroadcastBytes`,
    it is broadcast and `df` is not shuffled. Otherwise a shuffle join is used, with hot keys salted.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how!r}.")
    lookup_df = checkpoint(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, list(keys), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting keys that have more rows than an average shuffle partition."""
    key_counts_df = checkpoint(df.groupBy(*keys).agg(count("*").alias("_rows")))
    rows_per_partition = global_aggregate(
        key_counts_df, F.sum("_rows")
    ) / get_shuffle_partitions(df.sparkSession)
    # There are always fewer hot keys than shuffle partitions, so this broadcast stays small.
    hot_keys_df = broadcast(
        key_counts_df.select(
            *keys, ceil(col("_rows") / rows_per_partition).alias("_salts")
        ).filter("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))
    salt = _salt(df, num_salts)
    salted_df = df.join(hot_keys_df, keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a hash-based salt in [0, `num_salts`) that distributes rows evenly."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition id spreads duplicate rows too, and the id is stable across task retries.
    return pmod(xxhash64(spark_partition_id(), *hashable_cols), num_salts)


def bloom_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact left anti join optimised for few matches; key types must match on both sides.

    A Bloom filter of the right-side keys, sized to the broadcast limit, identifies most unmatched
    rows without a shuffle. Only possible matches are shuffled and joined. Both sides are read twice.
    """
    num_words = max(broadcast_limit(left_df.sparkSession) // _BLOOM_WORD_BYTES, 1)
    word_index = expr(f"pmod(shiftright(_hash, 18), {num_words})")
    bits = [
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    ]
    mask = expr(" | ".join(bits))

    def with_bloom_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(*keys)).withColumns(
            {"_word": word_index, "_mask": mask}
        )

    bloom_df = (
        with_bloom_hash(right_df).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
    )
    probed_df = with_bloom_hash(left_df).join(broadcast(bloom_df), "_word", "left")
    may_match = expr("(_bits & _mask) <=> _mask")
    unmatched_df, candidates_df = (
        probed_df.filter(c).select(*left_df.columns) for c in (~may_match, may_match)
    )
    return unmatched_df.unionByName(
        candidates_df.join(right_df, list(keys), "left_anti")
    )


def cross_join_values(df: DataFrame, name: str, values: Sequence[object]) -> DataFrame:
    """Cross join `df` with a list of literal values, added as the column `name`."""
    return df.withColumn(name, explode(lit(list(values))))


def cross_join_scenarios(df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Cross join `df` with a table of scenario parameters.

    The scenario table is broadcast if its measured size is within the limit. Otherwise `df` is
    salted and the table is replicated per salt for a sort-merge join, which can spill to disk.
    """
    if _fits_broadcast(scenarios_df):
        return df.crossJoin(broadcast(scenarios_df))
    num_salts = lit(get_shuffle_partitions(df.sparkSession))
    replicated_df = scenarios_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = df.withColumn("_salt", _salt(df, num_salts))
    return salted_df.join(replicated_df.hint("merge"), "_salt").drop("_salt")
