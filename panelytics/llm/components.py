"""Connected components for edge tables of any size, including graphs with a giant component.

Edges are contracted into star graphs rooted at each component's smallest node, following Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Each iteration contracts the edges
within each partition, then points every node to its grandparent (pointer jumping). The number of
iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"
_LINKS_AT_ONCE = 500_000


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root` and `component_id`, the smallest `node` and `first_id` in each node's component.

    `nodes` has a unique `node` of type long and a nullable `first_id`. `edges` holds undirected
    edges between `node` and `parent`.
    """
    members = nodes.join(_contract_until_converged(edges), "node", "left")
    members = checkpoint(
        members.withColumn("root", coalesce("parent", "node")).drop("parent")
    )
    components = (
        members.groupBy("root")
        .agg(F.min("first_id").alias("component_id"), count("*").alias("members"))
        .filter("members > 1")
    )
    labelled_nodes = lookup_join(members, components.drop("members"), ["root"], "left")
    return labelled_nodes.withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def _contract_until_converged(edges: DataFrame) -> DataFrame:
    """Contract the graph until each non-root node has one edge, to its component's smallest node."""
    edges = edges.filter("node != parent").select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoint(sorted_edges.mapInArrow(_contract_partition, EDGE_SCHEMA))
        unconverged = checkpoint(_find_unconverged_nodes(edges))
        if unconverged.count() == 0:
            return edges
        edges = lookup_join(edges, unconverged, ["parent"], "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes that violate the star invariant: multiple parents, or both a parent and a child."""
    outgoing = edges.selectExpr(
        "node AS parent", "parent AS grandparent", "0 AS has_child"
    )
    incoming = edges.selectExpr("parent", "NULL AS grandparent", "1 AS has_child")
    role_count = count("grandparent") + F.max("has_child")
    return (
        outgoing.unionByName(incoming)
        .groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), role_count.alias("roles"))
        .filter("roles > 1")
        .drop("roles")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node into star graphs, buffering a bounded number at a time."""
    buffer, n_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_edges += len(batch)
        if n_buffered_edges >= _LINKS_AT_ONCE:
            star_edges = _contract_batches(buffer)
            yield star_edges[:-1]
            # Carry over the last edge, since its node may have more edges in the next batch.
            buffer, n_buffered_edges = [star_edges[-1:]], 1
    if buffer:
        yield _contract_batches(buffer)


def _contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [
        np.concatenate([batch[column] for batch in batches])
        for column in ("node", "parent")
    ]
    return pa.record_batch(list(compute_star_edges(*endpoints)), ["node", "parent"])
