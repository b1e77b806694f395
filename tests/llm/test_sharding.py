import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelytics.llm import queries, sharding
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import TEXT_SCHEMA


def make_edge_case_rows():
    rng = random.Random(0)
    rows = [(i, "é" * int(rng.expovariate(1 / 30))) for i in range(400)]
    rows += [(500, "x" * 50_000), (501, None), (502, "")] + [(503, "same" * 100)] * 5
    return (
        rows
        + [(None, f"{i:0200}") for i in range(30)]
        + [(504, f"{i:0300}") for i in range(9)]
    )


def compute_reference_shards(rows, max_bytes, shard_id=1, depth=0):
    """Assign (id, hash, bytes) rows to shards by recursively splitting on the next hash bit."""
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= max_bytes or len({doc_hash for _, doc_hash, _ in rows}) == 1:
        return [(*row, shard_id, depth, total_bytes) for row in rows]
    assignments = []
    for bit in (0, 1):
        child_rows = [
            row for row in rows if row[1] >> (sharding.HASH_BITS - 1 - depth) & 1 == bit
        ]
        assignments += compute_reference_shards(
            child_rows, max_bytes, 2 * shard_id + bit, depth + 1
        )
    return assignments


def run_sharding(docs, max_bytes):
    return sharding.assign_shards(docs, sharding.build_shard_directory(docs, max_bytes))


@pytest.mark.parametrize("limit", [1000, 10**6])
def test_shards_match_recursive_split_reference(spark, limit):
    docs = spark.createDataFrame(make_edge_case_rows(), TEXT_SCHEMA)
    doc_columns = ["doc_id", sharding.document_hash(), sharding.text_bytes()]
    actual = run_sharding(docs, limit).select(
        *doc_columns, "shard_id", "depth", "shard_bytes"
    )
    expected = compute_reference_shards(docs.select(*doc_columns).collect(), limit)
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_adding_documents_splits_only_overflowing_shards(spark):
    docs = spark.range(330).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    before = {
        row.doc_id: row.shard_id
        for row in run_sharding(docs.limit(300), 2000).collect()
    }
    with corpora.disable_broadcast_joins(spark):
        after = {row.doc_id: row.shard_id for row in run_sharding(docs, 2000).collect()}
    reassigned_ids = [doc_id for doc_id in before if before[doc_id] != after[doc_id]]
    assert 0 < len(reassigned_ids) < 150
    assert all(
        bin(after[doc_id]).startswith(bin(before[doc_id])) for doc_id in reassigned_ids
    )


def test_writes_one_file_per_shard_preserving_rows_and_columns(spark, tmp_path):
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows()[:403], TEXT_SCHEMA)
    )
    stored_df = sharding.write_shards(docs, str(tmp_path), max_bytes=8000)
    assert_rows_equal(stored_df.select("doc_id", "text"), make_edge_case_rows()[:403])
    corpora.assert_conflicting_columns_preserved(stored_df)
    shard_sizes = (
        stored_df.groupBy("shard_id").agg(F.sum(sharding.text_bytes())).collect()
    )
    directory_df = spark.read.parquet(f"{tmp_path}/directory")
    assert_rows_equal(
        directory_df.select("shard_id", "shard_bytes").distinct(), shard_sizes
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)
    assert [size for _, size in shard_sizes if size > 8000] == [50_000]


def test_empty_table(spark, tmp_path):
    assert (
        sharding.write_shards(
            spark.createDataFrame([], TEXT_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )


def test_query_returns_every_document(spark, sample_dir):
    docs = corpora.read_table_rows(sample_dir, "documents")
    expected = [(doc["doc_id"], len(doc["text"].encode())) for doc in docs]
    assert_rows_equal(
        queries.stored_shards(spark, sample_dir).select("doc_id", "n_bytes"), expected
    )


def test_oversized_shard_of_duplicates_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [(i, f"text {i:05d}") if i % 3 else (None, "said again") for i in range(900)]
    docs = spark.createDataFrame(rows, corpora.TEXT_SCHEMA).repartition(8)
    stored_df = sharding.write_shards(docs, str(tmp_path), max_bytes=400)
    assert_rows_equal(stored_df.select("doc_id", "text"), rows)

    (skewed_shard_id,) = {
        row.shard_id for row in stored_df.filter("doc_id IS NULL").collect()
    }
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts.pop(f"shard_id={skewed_shard_id}") > 1
    assert set(file_counts.values()) == {1}
