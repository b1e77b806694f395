"""Convert raw documents to token IDs: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input yields empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from panelytics.llm import bpe, line_dedup, mixing, quality, simhash
from panelytics.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from panelytics.llm.queries import multilingual_vocabulary, quality_model
from panelytics.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from panelytics.runtime import new_scratch_path
from panelytics.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `data_dir`.

    Only the text is scored, and null text is treated as empty. No documents are dropped unless the
    training labels include both classes.
    """
    limit_arrow_batch_size(spark)
    return quality.filter_by_quality(docs, quality_model(spark, data_dir))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them in the last document.

    All rows are preserved, even if their text becomes empty, and null text stays null. `n_chars` is
    recomputed for documents that had lines removed.
    """
    limit_arrow_batch_size(spark)
    # Pack the other columns into a struct so the operator's output columns cannot overwrite them.
    packed = pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    packed = packed.withColumn(ROW_COLUMN, col(ROW_COLUMN).withField("text", lit("")))
    cleaned = line_dedup.drop_repeated_lines(packed, line_dedup.build_line_index(docs))
    n_chars = when(size("dropped_lines") > 0, length("text")).otherwise(
        col(ROW_COLUMN)["n_chars"]
    )
    row = col(ROW_COLUMN).withField("text", col("text")).withField("n_chars", n_chars)
    return unpack_rows(cleaned.select(row.alias(ROW_COLUMN)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, keeping the row with the smallest ID in each cluster.

    Uses four-word shingles and a maximum Hamming distance of four. Null and empty texts form a
    single cluster, and exact duplicate rows are reduced to one.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, skipping exhausted sources.

    Each row appears exactly once, in mixture order. A null source is treated as a separate source.
    """
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs), key_columns=("doc_id", "text")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the text with `token_ids`, `n_tokens` and the round-trip check `is_lossless`.

    Null or empty text produces no tokens.
    """
    encoded = bpe.encode_documents(docs, multilingual_vocabulary(), also_decode=True)
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == to_utf8_bytes("text"),
    }
    return encoded.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
