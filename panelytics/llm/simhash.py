"""SimHash near-duplicate detection using a range join on per-segment popcounts.

Each fingerprint is split into segments and embedded as a vector of their popcounts. Flipping a bit
changes one count by one, so the Manhattan distance between embeddings is a lower bound on the
Hamming distance. A single grid over all axes would give each cell thousands of neighbours, so the
axes are partitioned across a few grids such that sum(radius + 1) exceeds the maximum distance. Any
matching pair is then within the radius on at least one grid. Cells are joined with their neighbours,
and candidate pairs are filtered by the full Manhattan bound, then verified by Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from panelytics.functions.columns import ColumnOrName
from panelytics.llm.batches import (
    iter_values,
    iter_batch_slices,
    spans,
    to_utf8_bytes,
    iter_word_chunks,
)
from panelytics.llm.components import (
    EDGE_SCHEMA,
    compute_star_edges,
    with_connected_components,
)
from panelytics.llm.rows import content_key, pack_rows, unpack_rows
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint

SHINGLE_SEED = 42
_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria (`shingle_words`, `max_distance`) and search tuning parameters.

    Tuning never changes the result. Narrow segments separate unrelated fingerprints best.
    A `grid_radius` of 2 compares about 15x fewer pairs than 1 but shuffles about 12x more data,
    which pays off above a billion fingerprints. Cells larger than `block_size` are split.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    grid_radius: int = 1
    block_size: int = 256

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("A segment has 2, 4, 8 or 16 bits.")
        if min(self.shingle_words, self.block_size) < 1 or self.max_distance < 0:
            raise ValueError("Sizes must be positive and the distance not negative.")


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text shorter than `shingle_words`
    forms a single shingle. Null text and text without words have fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text, shingle_words) for text in iter_values(texts)
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(to_utf8_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each row in `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component, or null if all its ids are null. Null and empty texts
    share fingerprint zero. Matching ignores ids, so duplicate rows and rows with duplicate or null
    ids are clustered by text. Empty input produces an empty result.
    """
    clustered = _assign_components(docs, settings, col(id_column), col(text_column))
    return clustered.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster from `cluster_near_duplicates`.

    Null ids sort last, and ties on id are broken by content hash. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    ids, texts = col(id_column), col(text_column)
    first_key = F.min(struct(isnull("id"), "id", "key"))["key"]
    representatives = (
        _assign_components(docs, settings, ids, texts)
        .groupBy("root")
        .agg(first_key.alias("key"))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = (
        pack_rows(docs, key=content_key(ids, texts))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unpack_rows(rows.join(representatives.hint("merge"), "key", "left_semi"))


def build_fingerprint_edges(
    nodes: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build near-duplicate edges between the distinct fingerprints in `node`.

    Each task reduces its matching pairs to star graphs. This preserves the connected components
    while keeping the edge count linear rather than quadratic in cluster size.
    """
    grids = _build_grids(settings)
    cells = array(*[_cell_id(axes, settings) for axes, _ in grids])
    offsets = array(
        *[
            lit(_neighbour_offsets(len(axes), radius, settings))
            for axes, radius in grids
        ]
    )

    points = nodes.select("node", posexplode(cells).alias("grid", "cell"))
    skewed_cells = checkpoint(
        points.groupBy("grid", "cell")
        .agg(ceil(F.count("*") / settings.block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = coalesce("blocks", lit(1))
    cell_blocks = checkpoint(
        lookup_join(points, skewed_cells, ["grid", "cell"], "left")
        .groupBy("grid", "cell", pmod(xxhash64("node"), n_blocks).alias("block"))
        .agg(collect_list("node").alias("residents"))
    )
    probes = cell_blocks.withColumn("step", explode(offsets[col("grid")])).selectExpr(
        "grid", "cell + step AS cell", "residents AS visitors"
    )
    probes = lookup_join(probes, skewed_cells, ["grid", "cell"], "left").withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    block_pairs = probes.join(cell_blocks.hint("merge"), ["grid", "cell", "block"])
    verify = partial(_verify_candidates, settings=settings)
    return block_pairs.select("visitors", "residents").mapInArrow(verify, EDGE_SCHEMA)


def _assign_components(
    docs: DataFrame, settings: SimHashConfig, ids: Column, texts: Column
) -> DataFrame:
    """Assign components over distinct fingerprints, so exact duplicates cost one pre-aggregated count."""
    fingerprints = checkpoint(
        docs.select(
            ids.alias("id"),
            content_key(ids, texts).alias("key"),
            fingerprint(texts, settings.shingle_words).alias("node"),
        )
    )
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    duplicate_nodes = (
        with_connected_components(nodes, build_fingerprint_edges(nodes, settings))
        .filter("copies > 1 OR root != node OR NOT component_id <=> first_id")
        .select("node", "root", "component_id")
    )
    return lookup_join(fingerprints, duplicate_nodes, ["node"], "left").withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for words in iter_word_chunks(text.lower(), shingle_words - 1):
        shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
        )
        bits = np.unpackbits(
            np.fromiter(hashes, "<u8").view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(bits) // 64
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _build_grids(settings: SimHashConfig) -> list[tuple[list[int], int]]:
    """Return each grid's axes and radius. Axes are split at least two ways so cell ids fit in a long."""
    budget = settings.max_distance + 1
    n_grids = max(2, -(-budget // (settings.grid_radius + 1)))
    axes = np.array_split(np.arange(64 // settings.segment_bits), n_grids)
    radii = [len(share) - 1 for share in np.array_split(np.arange(budget), n_grids)]
    return [
        (grid_axes.tolist(), radius)
        for grid_axes, radius in zip(axes, radii)
        if radius >= 0
    ]


def _radix(settings: SimHashConfig) -> int:
    """Return the radix for cell ids (one digit per axis), padded for offsets past the grid's edge."""
    return settings.segment_bits + settings.grid_radius + 1


def _cell_id(axes: list[int], settings: SimHashConfig) -> Column:
    cell = lit(0).cast("long")
    width = settings.segment_bits
    for axis in axes:
        segment = shiftrightunsigned("node", axis * width).bitwiseAND((1 << width) - 1)
        cell = cell * _radix(settings) + bit_count(segment)
    return cell


def _neighbour_offsets(n_axes: int, radius: int, settings: SimHashConfig) -> np.ndarray:
    """Return the non-negative cell id offsets within Manhattan distance `radius`, including zero."""
    unit_steps = [
        sign * _radix(settings) ** axis for axis in range(n_axes) for sign in (1, -1)
    ]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + step for offset in offsets for step in unit_steps}
    return np.array(sorted(offset for offset in offsets if offset >= 0), np.int64)


def _build_unary_popcount_table(segment_bits: int) -> np.ndarray:
    """Build a lookup table from each 16-bit value to its unary-encoded segment popcounts.

    The Manhattan distance between two embeddings equals the Hamming distance between their codes.
    """
    values = np.arange(1 << 16)
    codes = np.zeros(1 << 16, np.int64)
    for shift in range(0, 16, segment_bits):
        count = np.bitwise_count(values >> shift & (1 << segment_bits) - 1).astype(
            np.int64
        )
        codes |= (1 << count) - 1 << shift
    return codes.astype(np.uint16)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    unary_table = _build_unary_popcount_table(settings.segment_bits)
    for batch in batches:
        left_nodes, right_nodes = (side.flatten().to_numpy() for side in batch.columns)
        left_sizes, right_sizes = (
            side.value_lengths().to_numpy() for side in batch.columns
        )
        left_codes = unary_table[left_nodes.view(np.uint16)].view(np.uint64)
        right_codes = unary_table[right_nodes.view(np.uint16)].view(np.uint64)
        candidate_starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
        n_candidates = np.repeat(right_sizes, left_sizes)
        for batch_slice in iter_batch_slices(n_candidates, _PAIRS_PER_BATCH):
            left = np.repeat(
                np.arange(batch_slice.start, batch_slice.stop),
                n_candidates[batch_slice],
            )
            right = spans(candidate_starts[batch_slice], n_candidates[batch_slice])
            in_range = (
                np.bitwise_count(left_codes[left] ^ right_codes[right])
                <= settings.max_distance
            )
            a = left_nodes[left[in_range]]
            b = right_nodes[right[in_range]]
            hamming_distance = np.bitwise_count((a ^ b).view(np.uint64))
            is_edge = (hamming_distance > 0) & (
                hamming_distance <= settings.max_distance
            )
            yield pa.record_batch(
                list(compute_star_edges(a[is_edge], b[is_edge])), ["node", "parent"]
            )
