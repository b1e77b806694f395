import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelytics.llm import batches, components
from panelytics.llm.rows import pack_rows, unpack_rows
from tests.llm.corpora import find_connected_components, disable_broadcast_joins
from tests.sessions import COALESCE_PARTITIONS_KEY, spark_setting


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_batch_slices_cover_input_within_size_limit(sizes, max_size):
    parts = [
        sizes[part]
        for part in batches.iter_batch_slices(np.array(sizes, int), max_size)
    ]
    assert sum(parts, []) == sizes
    assert all(sum(part) <= max_size or len(part) == 1 for part in parts)


@given(st.text("ab \n\t", max_size=60), st.integers(0, 4))
def test_word_chunks_contain_each_shingle_exactly_once(text, overlap):
    def get_shingles(words):
        return [
            words[i : i + overlap + 1]
            for i in range(max(len(words) - overlap, bool(words)))
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "_STRETCH_BYTES", 5)
        chunk_shingles = [
            get_shingles(words)
            for words in batches.iter_word_chunks(text.encode(), overlap)
        ]
    assert sum(chunk_shingles, []) == get_shingles(text.encode().split())


def test_unpack_rows_replaces_same_named_column_in_place(spark):
    packed = pack_rows(spark.sql("SELECT 1 AS a, 2 AS Score, 3 AS `b.c`")).selectExpr(
        "*", "9 AS score"
    )
    assert unpack_rows(packed, "score").first().asDict() == {
        "a": 1,
        "score": 9,
        "b.c": 3,
    }


def assert_components(spark, n_nodes, edges):
    nodes_df = spark.range(n_nodes).selectExpr("id AS node", "id + 1000 AS first_id")
    edges_df = spark.createDataFrame(edges, components.EDGE_SCHEMA)
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        actual = components.with_connected_components(nodes_df, edges_df).collect()
    expected = find_connected_components(range(n_nodes), edges)
    assert {row.node: (row.root, row.component_id - 1000) for row in actual} == {
        node: (root, root) for node, root in expected.items()
    }


def test_components_of_long_chain_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 10)
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)
    ]
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_components(spark, 500, [*zip(chain, chain[1:]), *random_edges, (7, 7)])


def test_components_of_star_graph_without_broadcast_joins(spark):
    with disable_broadcast_joins(spark):
        assert_components(spark, 300, [(150, node) for node in range(100, 250)] * 2)


def test_components_without_edges(spark):
    assert_components(spark, 3, [])
