"""Find near-duplicate embeddings with an exact epsilon grid order join (Boehm et al., 2001).

Two unit vectors with cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each
other, and projecting onto the leading principal axes cannot increase that distance. Vectors are
sorted by their cell in an epsilon-wide grid on those axes, so an interval of the sorted sequence
has a small bounding box. The self-join recursively splits intervals and prunes pairs whose bounding
boxes are more than epsilon apart. Spark recurses down to block pairs, and each task continues down
to leaf intervals, which it compares by matrix multiplication.

Pruning effectiveness depends on the data. With uniformly distributed directions, nearly every block
pair within a label must be compared, in bounded chunks distributed across all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    transform,
    when,
    zip_with,
)

from panelytics.llm.batches import to_list_array
from panelytics.llm.components import compute_star_edges, with_connected_components
from panelytics.llm.rows import ROW_COLUMN, content_key, pack_rows, unpack_rows
from panelytics.llm.vectors import (
    as_matrix,
    l2_normalize,
    get_row_array,
    to_arrow_row,
    is_valid_vector,
    norms,
)
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

_BLOCK_SCHEMA = (
    "group string, number long, low array<double>, high array<double>, "
    "nodes array<long>, copies array<long>, points array<double>, vectors array<double>"
)
_BLOCK_DATA_COLUMNS = ("nodes", "copies", "points", "vectors")
_BLOCK_BYTES = 2 << 20
_SPLITS_PER_INTERVAL = 32
_LEAF_SIZE = 256
# Added to epsilon so that rounding errors in the projections never prune a matching pair.
_TOLERANCE = 1e-6


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    n_axes: int = 16,
    block_size: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Add `n_links`, `component_id` (the component's smallest id) and `kept` (the row has that id).

    Two rows are linked if they have the same non-null label, their vectors have the same dimension,
    and their double-precision cosine similarity is at least `min_cosine`. If `label_column` is
    None, all rows are compared.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Ids do not affect linking: duplicate rows link to each other and get the same result, and a row
    with a null id is kept only if every id in its component is null. An empty input produces an
    empty result. `n_axes` and `block_size` affect performance only.
    """
    if not -1 <= min_cosine <= 1 or min(n_axes, block_size) < 1:
        raise ValueError("A cosine lies between -1 and 1, and sizes must be positive.")
    vector = col(ROW_COLUMN)[vector_column]
    label = col(ROW_COLUMN)[label_column] if label_column else lit(0)
    is_comparable = is_valid_vector(vector) & label.isNotNull()
    rows = pack_rows(embeddings, id=col(id_column)).withColumn(
        "key", when(is_comparable, content_key(label, vector))
    )
    # Collapse exact duplicates into a single node before the similarity join.
    group_key = concat_ws(" ", size(vector), F.hex(label.cast("string")))
    nodes = checkpoint(
        rows.filter(is_comparable)
        .groupBy("key", group_key.alias("group"), vector.alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    blocks = _blocks(nodes, _compute_principal_axes(nodes, n_axes), epsilon, block_size)
    compare = partial(_compare_blocks, epsilon=epsilon, min_cosine=min_cosine)
    edges = checkpoint(
        _join_candidate_blocks(blocks, n_axes, epsilon).mapInArrow(
            compare, "node long, parent long, n long"
        )
    )

    neighbor_counts = edges.groupBy("node").agg(F.sum("n").alias("partners"))
    linked_nodes = (
        with_connected_components(nodes.drop("group", "vector"), edges.drop("n"))
        .join(neighbor_counts, "node", "left")
        .selectExpr(
            "key", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
        )
        .filter("n_links > 0")
    )
    clustered_rows = (
        lookup_join(rows, linked_nodes, ["key"], "left")
        .fillna({"n_links": 0})
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )
    return unpack_rows(clustered_rows, "n_links", "component_id", "kept")


def find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs `a` <= `b` in the same `group` whose bounding boxes are within `epsilon`.

    `boxes` has each `block`'s index in sort order (less than `n_blocks`) and its bounding box
    corners `low` and `high`. Subintervals are paired only if their parents were a candidate pair.
    """

    def compute_interval_boxes(length: int, side: str) -> DataFrame:
        low = array(*[F.min(col("low")[axis]) for axis in range(n_axes)])
        high = array(*[F.max(col("high")[axis]) for axis in range(n_axes)])
        return (
            boxes.groupBy("group", expr(f"block DIV {length}").alias(f"part_{side}"))
            .agg(low.alias(f"low_{side}"), high.alias(f"high_{side}"))
            .withColumn(side, expr(f"part_{side} DIV {_SPLITS_PER_INTERVAL}"))
            .hint("merge")
        )

    def find_candidate_interval_pairs(length: int) -> DataFrame:
        if length >= n_blocks:
            return boxes.selectExpr("group", "0L AS a", "0L AS b").distinct()
        return (
            find_candidate_interval_pairs(length * _SPLITS_PER_INTERVAL)
            .join(compute_interval_boxes(length, "a"), ["group", "a"])
            .join(compute_interval_boxes(length, "b"), ["group", "b"])
            .filter("part_a <= part_b")
            .filter(
                _squared_box_distance("low_a", "high_b")
                + _squared_box_distance("low_b", "high_a")
                <= epsilon**2
            )
            .selectExpr("group", "part_a AS a", "part_b AS b")
        )

    return find_candidate_interval_pairs(1)


def find_candidate_leaf_pairs(
    left: np.ndarray, right: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs in `left[a]` and `right[b]` that may have points within `epsilon`.

    If both sides are the same array, symmetric duplicate pairs are skipped.
    """
    if left is right and a.start >= b.stop:
        return
    gaps = np.maximum(
        left[a].min(0) - right[b].max(0), right[b].min(0) - left[a].max(0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(a.stop - a.start, b.stop - b.start) <= _LEAF_SIZE:
        yield a, b
        return
    for part_a in _bisect_interval(a):
        for part_b in _bisect_interval(b):
            yield from find_candidate_leaf_pairs(left, right, part_a, part_b, epsilon)


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_SIZE:
        return [interval]
    midpoint = (interval.start + interval.stop) // 2
    return [slice(interval.start, midpoint), slice(midpoint, interval.stop)]


def _squared_box_distance(low: str, high: str) -> Column:
    gaps = zip_with(low, high, lambda start, end: greatest(start - end, lit(0.0)))
    return aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)


def _normalize_and_resize(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize, then truncate or zero-pad to `width`. Resizing never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    resized = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        mask = lengths == length
        resized[mask, :length] = l2_normalize(as_matrix(vectors.filter(mask)))[
            :, :width
        ]
    return resized


def _compute_principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the unit vectors' top covariance eigenvectors as columns, zero-padded to `n_axes`."""
    width = nodes.agg(mode(size("vector"), deterministic=True)).first()[0] or 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            points = np.insert(
                _normalize_and_resize(batch["vector"], width), 0, 1.0, axis=1
            )
            sums += points.T @ points
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    # Coalesce to one partition per core, since each partial sum is the size of the covariance matrix.
    vectors = nodes.select("vector").coalesce(
        nodes.sparkSession.sparkContext.defaultParallelism
    )
    totals = (
        vectors.mapInArrow(accumulate_moments, "entry long, total double")
        .groupBy("entry")
        .sum("total")
    )
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    sums = np.bincount(indices, values, (width + 1) ** 2).reshape(width + 1, width + 1)
    scatter_matrix = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(
        sums[0, 0], 1
    )
    top_eigenvectors = np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(top_eigenvectors, [(0, 0), (0, n_axes - top_eigenvectors.shape[1])])


def _blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort nodes in epsilon grid order and pack each group into block rows with bounding boxes."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _normalize_and_resize(vectors, len(axes)) @ axes
        return to_list_array(points.ravel(), np.full(len(points), axes.shape[1]))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_numbers = count()
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch["group"]).run_ends.tolist()]
            ):
                max_rows = min(
                    block_size, _BLOCK_BYTES // (8 * len(batch["vector"][start])) + 1
                )
                for offset in range(start, stop, max_rows):
                    yield _build_block(
                        batch[offset : min(offset + max_rows, stop)],
                        next(block_numbers),
                    )

    grid_cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    points = nodes.select(
        "group", "node", "copies", "vector", project("vector").alias("point")
    )
    blocks = points.orderBy("group", grid_cell, "node").mapInArrow(
        pack_blocks, _BLOCK_SCHEMA
    )
    return checkpoint(blocks.withColumn("range", spark_partition_id()))


def _build_block(rows: pa.RecordBatch, number: int) -> pa.RecordBatch:
    points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
    arrays = to_arrow_row(
        low=points.min(axis=0),
        high=points.max(axis=0),
        nodes=rows["node"].to_numpy(),
        copies=rows["copies"].to_numpy(),
        points=points,
        vectors=as_matrix(rows["vector"]),
    )
    return pa.record_batch({"group": rows["group"][:1], "number": [number], **arrays})


def _join_candidate_blocks(blocks: DataFrame, n_axes: int, epsilon: float) -> DataFrame:
    """Join block data onto each candidate pair. The recursion shuffles only bounding boxes."""
    max_partition_id, max_block_number = blocks.agg(
        F.max("range"), F.max("number")
    ).first()
    n_partitions = (max_partition_id or 0) + 1
    blocks_per_partition = (max_block_number or 0) + 1
    blocks = blocks.withColumn(
        "block", col("range").cast("long") * blocks_per_partition + col("number")
    )
    boxes = checkpoint(blocks.select("group", "block", "low", "high"))
    pairs = find_candidate_block_pairs(
        boxes, n_partitions * blocks_per_partition, n_axes, epsilon
    ).drop("group")
    for side in "ab":
        data_columns = [
            col(name).alias(f"{name}_{side}") for name in _BLOCK_DATA_COLUMNS
        ]
        pairs = pairs.join(
            blocks.select(col("block").alias(side), *data_columns).hint("merge"), side
        )
    return pairs


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], epsilon: float, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, is_same_block in enumerate(
            pc.equal(batch["a"], batch["b"]).tolist()
        ):
            left = _Block(batch, row_index, "a")
            yield _link_similar_nodes(
                left,
                left if is_same_block else _Block(batch, row_index, "b"),
                epsilon,
                min_cosine,
            )


class _Block:
    """One side of a block pair, with a running count of the rows linked to each node."""

    def __init__(self, batch: pa.RecordBatch, row_index: int, side: str):
        nodes, copies, points, vectors = (
            get_row_array(batch, f"{name}_{side}", row_index)
            for name in _BLOCK_DATA_COLUMNS
        )
        self.nodes, self.copies = nodes, copies
        self.points = points.reshape(len(nodes), -1)
        self.vectors = vectors.reshape(len(nodes), -1)
        self.norms = norms(self.vectors)
        self.whole = slice(0, len(nodes))
        self.partners = np.zeros(len(nodes), np.int64)


def _link_similar_nodes(
    left: _Block, right: _Block, epsilon: float, min_cosine: float
) -> pa.RecordBatch:
    """Return each linked node in a block pair with its smallest reachable node and link count.

    Matching pairs are counted and reduced to star edges locally; the full set is never emitted.
    """
    star_edges = [np.empty((2, 0), np.int64)]
    for a, b in find_candidate_leaf_pairs(
        left.points, right.points, left.whole, right.whole, epsilon
    ):
        similarities = (
            left.vectors[a]
            @ right.vectors[b].T
            / np.outer(left.norms[a], right.norms[b])
        )
        is_match = similarities >= min_cosine
        if left is right:
            is_match = np.triu(is_match, a.start - b.start + 1)
        if is_match.any():
            left.partners[a] += is_match @ right.copies[b]
            right.partners[b] += left.copies[a] @ is_match
            i, j = np.nonzero(is_match)
            star_edges.append(compute_star_edges(left.nodes[a][i], right.nodes[b][j]))
    leaves, roots = compute_star_edges(*np.hstack(star_edges))
    blocks = [left] if left is right else [left, right]
    neighbor_counts = np.concatenate([block.partners for block in blocks])
    linked_nodes = np.concatenate([block.nodes for block in blocks])[
        neighbor_counts > 0
    ]
    parents = linked_nodes.copy()
    is_leaf = np.isin(linked_nodes, leaves)
    parents[is_leaf] = roots[np.searchsorted(leaves, linked_nodes[is_leaf])]
    return pa.record_batch(
        {
            "node": linked_nodes,
            "parent": parents,
            "n": neighbor_counts[neighbor_counts > 0],
        }
    )
