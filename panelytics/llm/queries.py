"""Queries that run each operator on a full `documents`, `pages` or `embeddings` table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    create_map,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substr,
    to_json,
)

from panelytics.llm import (
    bpe,
    embedding_dedup,
    line_dedup,
    mixing,
    neighbours,
    page_archive,
    quality,
    sharding,
    simhash,
    url_filter,
    warc,
)
from panelytics.llm.batches import to_utf8_bytes
from panelytics.llm.merge_replay import Vocabulary
from panelytics.runtime import new_scratch_path
from panelytics.sources.tables import load_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the cleaned text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(
        docs, line_dedup.build_line_index(docs)
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(to_utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WARC archives to shared scratch storage and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    page_archive.archive_pages(load_table(spark, data_dir, "pages"), archive_dir)
    records = page_archive.parse_archived_pages(warc.read_chunks(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(load_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_model(spark, data_dir).score("text")
    scored = load_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture weighted by the square root of source size."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_mixture(docs, mixing.compute_temperature_weights(docs)).drop(
        "epoch"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(
        docs, multilingual_vocabulary(), also_decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards to shared scratch storage and read back each document's size and shard."""
    docs = load_table(spark, data_dir, "documents")
    return sharding.write_shards(docs, new_scratch_path(spark, "shards")).select(
        "doc_id",
        sharding.text_bytes().alias("n_bytes"),
        "shard_id",
        substr(F.bin("shard_id"), lit(2)).alias("hash_prefix"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edge count, cluster, and whether it is the representative."""
    clusters = embedding_dedup.cluster_embeddings(
        load_table(spark, data_dir, "embeddings")
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the applied rule from `URL_RULES`, and its verdict."""
    rule_map = create_map(*[lit(part) for entry in URL_RULES.items() for part in entry])
    rules = spark.tvf.explode(rule_map).toDF("rule", "verdict")
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).drop("url")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the `labels` table, holding out 20% for testing."""
    labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    examples = quality.build_training_examples(
        load_table(spark, data_dir, "documents"), labels
    )
    return quality.fit_quality_model(examples)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `RANK_FILE` in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_held_out() -> Column:
    """Flag holdout documents. Null for documents without an id, which cannot have a label."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
