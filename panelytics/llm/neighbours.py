"""Approximate nearest neighbour search by cosine similarity, with a small-world graph per shard.

Vectors are hash-partitioned by id, so clusters and duplicates do not skew shard sizes. The index
is a table with one row of flat arrays per shard; it can be persisted and searched repeatedly.
Each query block is run against every shard, and the results are merged into a top k per query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from panelytics.llm.batches import iter_batch_slices, spans
from panelytics.llm.small_world import SmallWorld
from panelytics.llm.vectors import (
    as_matrix,
    l2_normalize,
    get_row_array,
    to_arrow_row,
    is_valid_vector,
    norms,
)
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint, repartition_by_keys

# A node is a distinct vector. `ids` is sorted by node, then id; `copies` is each node's id count.
_SHARD_SCHEMA = (
    "width int, shard long, ids array<long>, copies array<long>, vectors array<double>, "
    "layer_sizes array<long>, neighbours array<int>"
)
_SHARD_KEY = ["width", "shard"]
_QUERY_BLOCK_SCHEMA = "width int, query_ids array<long>, queries array<double>"
_QUERIES_PER_BLOCK = 1024
_MIN_SHARDS = 4
_FLOATS_PER_BATCH = 1 << 20


def build_index(
    embeddings: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build a sharded vector index with up to roughly `shard_size` vectors per shard.

    On each of its layers, a new node links to `degree` of the `beam` nearest candidates found.
    Larger shards make searches cheaper, but need more task memory and time to build.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Empty input
    returns an empty index.
    """
    if not 2 <= degree <= beam or shard_size < 1:
        raise ValueError(
            "The degree lies between 2 and the beam, and shards are not empty."
        )
    shards = _partition_vectors(
        embeddings, shard_size, _MIN_SHARDS, id_column, vector_column
    )

    def build(rows: pa.Table) -> pa.Table:
        return _build_shard(rows.sort_by("id"), degree, beam)

    return checkpoint(shards.applyInArrow(build, _SHARD_SCHEMA))


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output columns are `query_id`, `rank` (one-based), the neighbour's id and `score`. The score
    is the cosine similarity of the original vectors in double precision, with ties broken by the
    smaller id. Candidates are all indexed vectors with the query's dimension, excluding its own id.
    A wider `beam` improves recall. Queries are filtered and deduplicated like the rows in
    `build_index`, and a query with no candidates produces no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    blocks = _partition_vectors(
        queries, _QUERIES_PER_BLOCK, 1, id_column, vector_column
    ).applyInArrow(_build_query_block, _QUERY_BLOCK_SCHEMA)
    probes = repartition_by_keys(
        lookup_join(blocks, index.select(_SHARD_KEY), ["width"]), _SHARD_KEY
    )
    search = partial(_search_shards, k=k, beam=max(beam, k + 1))
    candidates = probes.join(index.hint("merge"), _SHARD_KEY).mapInArrow(
        search, "query_id long, id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _partition_vectors(
    rows: DataFrame,
    partition_size: int,
    min_partitions: int,
    id_column: str,
    vector_column: str,
) -> GroupedData:
    """Group valid vectors, one per id, by `width` and a `part` of about `partition_size` rows."""
    vectors = checkpoint(
        rows.filter(col(id_column).isNotNull() & is_valid_vector(col(vector_column)))
        .groupBy(col(id_column).cast("long").alias("id"))
        .agg(F.min(vector_column).alias("vector"))
    )
    n_partitions = max(min_partitions, -(-vectors.count() // partition_size))
    keys = {"width": size("vector"), "part": pmod(xxhash64("id"), lit(n_partitions))}
    return repartition_by_keys(vectors.withColumns(keys), list(keys)).groupBy(*keys)


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    # Duplicate vectors share one node; otherwise they would fill each other's neighbour lists.
    vectors, inverse = np.unique(as_matrix(rows["vector"]), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    node_idx = np.argsort(order)[inverse.ravel()]
    graph = SmallWorld.build(l2_normalize(vectors), degree, beam)
    arrays = to_arrow_row(
        ids=rows["id"].to_numpy()[np.argsort(node_idx, kind="stable")],
        copies=np.bincount(node_idx),
        vectors=vectors,
        layer_sizes=graph.layer_sizes,
        neighbours=graph.neighbours,
    )
    return pa.table({"width": rows["width"][:1], "shard": rows["part"][:1], **arrays})


def _build_query_block(rows: pa.Table) -> pa.Table:
    arrays = to_arrow_row(
        query_ids=rows["id"].to_numpy(), queries=as_matrix(rows["vector"])
    )
    return pa.table({"width": rows["width"][:1], **arrays})


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [field.name for field in batch.schema if pa.types.is_list(field.type)]
        for row in range(len(batch)):
            yield _search_shard(
                {name: get_row_array(batch, name, row) for name in names}, k, beam
            )


def _search_shard(arrays: dict[str, np.ndarray], k: int, beam: int) -> pa.RecordBatch:
    """Return the top `k` matches in one shard for each query in one block."""
    query_ids = arrays["query_ids"]
    id_counts = arrays["copies"]
    queries = arrays["queries"].reshape(len(query_ids), -1)
    vectors = arrays["vectors"].reshape(len(id_counts), -1)
    graph = SmallWorld(
        l2_normalize(vectors), arrays["layer_sizes"], arrays["neighbours"]
    )
    candidates = graph.search(l2_normalize(queries), beam)
    query_pos, node_idx = np.nonzero(candidates >= 0)[0], candidates[candidates >= 0]

    slices = iter_batch_slices(
        np.full(len(node_idx), vectors.shape[1]), _FLOATS_PER_BATCH
    )
    dots = np.concatenate(
        [(queries[query_pos[s]] * vectors[node_idx[s]]).sum(axis=1) for s in slices]
    )
    scores = dots / (norms(queries)[query_pos] * norms(vectors)[node_idx])

    # A node's ids all tie, so only the first k are needed, plus one in case of a self-match.
    capped_counts = np.minimum(id_counts[node_idx], k + 1)
    ids = arrays["ids"][
        spans((np.cumsum(id_counts) - id_counts)[node_idx], capped_counts)
    ]
    query_pos, scores = np.repeat(query_pos, capped_counts), np.repeat(
        scores, capped_counts
    )
    order = np.lexsort([ids, -scores, query_pos])
    order = order[ids[order] != query_ids[query_pos[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_pos[order], query_pos[order]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_pos[top_k]],
            "id": ids[top_k],
            "score": scores[top_k],
        }
    )
