import math

import numpy as np
import pytest

from panelytics.llm import neighbours, queries
from panelytics.llm.small_world import SmallWorld
from panelytics.llm.vectors import l2_normalize
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import VECTOR_SCHEMA


def validate_and_compute_recall(results, vectors, query_ids):
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbours."""
    unit_vectors, hits = l2_normalize(vectors), 0
    for query_id in query_ids:
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -np.inf
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(cosines[row.vec_id], abs=1e-12)
            for row in query_rows
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-cosines, kind="stable")[:5])
        )
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_graph_is_hierarchical_and_has_high_recall_with_narrow_beam():
    points = l2_normalize(np.random.default_rng(0).normal(size=(3200, 12)))
    indexed_points = points[:3000]
    query_points = points[3000:]
    graph = SmallWorld.build(indexed_points, degree=8, beam=40)
    assert len(graph.layers) > 2 and graph.layer_sizes[1] < 500
    for layer in graph.layers:
        for node, slots in enumerate(layer.tolist()):
            neighbour_ids = [other for other in slots if other >= 0]
            assert len(set(neighbour_ids) - {node}) == len(neighbour_ids) and max(
                slots
            ) < len(layer)
    assert (
        graph.search(query_points, 16)[:, 0]
        == (query_points @ indexed_points.T).argmax(axis=1)
    ).mean() >= 0.95


def test_persisted_index_recall_with_many_near_and_exact_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 64))
    vectors[::3] = vectors[0] + rng.normal(scale=0.1, size=(3000, 64))
    vectors[1::6] = vectors[1]
    embeddings = spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(vectors)], VECTOR_SCHEMA
    )
    neighbours.build_index(embeddings).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(i for row in index.select("ids").collect() for i in row.ids) == list(
        range(9000)
    )
    results = neighbours.find_nearest_neighbours(
        index, embeddings.filter("vec_id % 25 = 0")
    ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 9000, 25)) >= 0.97


def test_edge_case_rows_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors, 20)]
    rows += [
        (0, [1.0, 0.0], None),
        (3, [2.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
    ]
    rows += [(4, [-1e-300, 0.0], 0), (5, [3.0, 4.0], 0), (5, [4.0, 3.0], 0)]
    rows += [(None, [1.0, 0.0], 0), (9, [1.0, 0.0, 0.0], 0)]
    embeddings = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA)
    )
    query_embeddings = embeddings.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 9")
    with corpora.disable_broadcast_joins(spark):
        results = neighbours.find_nearest_neighbours(
            neighbours.build_index(embeddings), query_embeddings
        )
    assert_rows_equal(
        results, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 5, 0.6), (0, 4, 4, -1.0)]
    )


def test_empty_table(spark):
    embeddings = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        neighbours.find_nearest_neighbours(
            neighbours.build_index(embeddings), embeddings
        ).collect()
        == []
    )


def test_query_meets_recall_threshold(spark, sample_dir):
    rows = sorted(
        corpora.read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.embedding_neighbours(spark, sample_dir).collect()
    assert validate_and_compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.9
