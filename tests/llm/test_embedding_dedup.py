import math

import numpy as np
import pytest

from panelytics.llm import embedding_dedup, queries, sql
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import VECTOR_SCHEMA, find_connected_components
from tests.sessions import COALESCE_PARTITIONS_KEY, spark_setting

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def generate_clustered_vectors(n_rows, n_dims, noise):
    rng = np.random.default_rng(n_dims)
    centres = rng.normal(size=(n_rows // 8, n_dims))
    cluster_ids = np.where(
        rng.random(n_rows) < 1 / 3, 0, rng.integers(len(centres), size=n_rows)
    )
    vectors = centres[cluster_ids] + rng.normal(scale=noise, size=(n_rows, n_dims))
    vectors[::10] = vectors[5::10]
    return [
        (i, vector.tolist(), int(rng.integers(2))) for i, vector in enumerate(vectors)
    ]


def deduplicate_brute_force(rows, min_cosine=0.98):
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(rows)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in range(len(rows))
    ]


@pytest.mark.parametrize("width, block_size", [(3, 16), (48, 2048)])
def test_clusters_match_brute_force(spark, monkeypatch, width, block_size):
    monkeypatch.setattr(embedding_dedup, "_LEAF_SIZE", 7)
    rows = generate_clustered_vectors(1000, width, noise=0.14)
    embeddings = spark.createDataFrame(rows, VECTOR_SCHEMA)
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        clusters = embedding_dedup.cluster_embeddings(embeddings, block_size=block_size)
    assert_rows_equal(clusters.select(RESULT_COLUMNS), deduplicate_brute_force(rows))


def test_compares_all_rows_without_label_column(spark):
    rows = generate_clustered_vectors(200, 5, noise=0.3)
    embeddings = spark.createDataFrame(rows, VECTOR_SCHEMA).drop("label")
    clusters = embedding_dedup.cluster_embeddings(
        embeddings, 0.95, n_axes=2, label_column=None
    )
    assert_rows_equal(
        clusters.select(RESULT_COLUMNS),
        deduplicate_brute_force([(i, v, 0) for i, v, _ in rows], 0.95),
    )


def test_edge_case_rows(spark):
    axis = [1.0, 0.0, 0.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        ((1, axis, 0), (2, 1, True)),
        ((2, [49.0, 7.0, 7.0, 1.0], 0), (2, 1, False)),
        ((3, [2.0**900, 0.0, 0.0, 0.0], 0), (2, 1, False)),
        ((4, [49.0, -7.0, -7.0, -1.001], 0), (0, 4, True)),
        ((5, [1.0, 0.0], 0), (0, 5, True)),
        *[((6, axis, 1), (2, 6, True))] * 2,
        ((None, axis, 1), (2, 6, False)),
        ((None, axis, 2), (0, None, True)),
        *[((i, axis, None), (0, i, True)) for i in (7, 8)],
        *[
            ((i, vector, 0), (0, i, True))
            for i, vector in enumerate(invalid_vectors * 2, 10)
        ],
    ]
    embeddings = spark.createDataFrame([row for row, _ in cases], VECTOR_SCHEMA)
    with corpora.disable_broadcast_joins(spark):
        clusters = embedding_dedup.cluster_embeddings(
            corpora.with_conflicting_columns(embeddings)
        )
    assert_rows_equal(
        clusters.select(RESULT_COLUMNS),
        [(row[0], *expected) for row, expected in cases],
    )
    corpora.assert_conflicting_columns_preserved(clusters)


def test_prunes_distant_block_pairs(spark):
    bounding_boxes = spark.range(2000).selectExpr(
        "'g' AS group",
        "id AS block",
        "array(double(id)) AS low",
        "array(id + 0.9D) AS high",
    )
    pairs = embedding_dedup.find_candidate_block_pairs(
        bounding_boxes, 2000, 1, 0.2
    ).select("a", "b")
    assert_rows_equal(
        pairs, [(a, b) for a in range(2000) for b in (a, a + 1) if b < 2000]
    )


def test_prunes_distant_leaf_pairs():
    points = np.arange(4096.0)[:, None]
    all_rows = slice(0, len(points))
    leaf_pairs = embedding_dedup.find_candidate_leaf_pairs(
        points, points, all_rows, all_rows, 1.5
    )
    assert {b.start - a.start for a, b in leaf_pairs} == {0, 256}


def test_empty_table(spark):
    assert (
        embedding_dedup.cluster_embeddings(
            spark.createDataFrame([], VECTOR_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    embeddings = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    extra_rows = [
        (10_000 + i, vector, label)
        for i, vector, label in generate_clustered_vectors(200, 64, noise=0.14)
    ]
    embeddings.union(
        spark.createDataFrame(extra_rows, embeddings.schema)
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.embedding_duplicates(spark, str(tmp_path))
    path = f"{tmp_path}/embeddings.parquet/*.parquet"
    corpora.assert_matches_sql(result, sql.EMBEDDING_DUPLICATES, path, "embeddings")
