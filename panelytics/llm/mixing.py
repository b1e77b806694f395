"""Interleaves all documents by source, at the target weights, until every source is exhausted.

Each source is shuffled and split into blocks, and the mixture is a sequence of slots with one block
each. After any t slots, the block count of a source with weight w differs from w * t by less than
one. An exhausted source's weight is redistributed proportionally, with the same error bound.

With integer weights, the schedule repeats in cycles (laps) until a source is exhausted. Tasks
compute only the distinct cycles, and each document's slot is derived by arithmetic and a lookup.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from panelytics.llm.rows import pack_rows, unpack_rows
from panelytics.llm.timetable import MixtureSchedule
from panelytics.operators.joins import lookup_join
from panelytics.runtime import checkpoint, get_shuffle_partitions

_SLOTS_PER_TASK = 1 << 18
_SLOTS_PER_BATCH = 10_000
_ROWS_PER_RANGE = 10_000
_MIN_RANGE_BITS = 10
# A range only exceeds its target size by this factor because of duplicate keys, not by chance.
_SKEW_FACTOR = 2

Weights = Mapping[str | None, float]


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, source_column: str = "source"
) -> Weights:
    """Compute weights proportional to each source's document count raised to `exponent`.

    An exponent below 1 downweights large sources. Weights are rounded to integers, scaled to a
    maximum of 100 and clamped to a minimum of 1.
    """
    sizes = _count_rows_by_source(
        docs.select(col(source_column).cast("string").alias("source"))
    )
    max_weight = max((size**exponent for size in sizes.values()), default=1)
    return {
        name: max(1, round(100 * size**exponent / max_weight))
        for name, size in sizes.items()
    }


def schedule_mixture(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return every row once per epoch, with its position in the mixture.

    Adds `epoch`, `target_weight`, `block` (within its source), `release`, `deadline`, `slot` and
    `position` (the read order). Weights are proportions of documents. Each block has `block_size`
    documents, except possibly a source's last. A source is exhausted after `epochs` passes, and
    the others continue at their relative weights until all rows are scheduled. `target_weight`
    therefore only applies until the first source is exhausted, and the tail of the mixture
    contains only sources that are large relative to their weight. `slot` and `position` are null
    only for sources with a zero or missing weight.

    A null source is treated as a regular source named None. Weights of sources absent from the
    data are redistributed to the others. Documents are shuffled by a hash of `seed` and
    `key_columns`, which may be null; rows with duplicate keys are ranked consecutively and may
    make up any fraction of the table. Deadline ties are broken by source name. Empty input returns
    an empty result.

    Weights are parsed exactly from their string representation. There is no fixed limit on the
    number of sources, but the driver and each scheduling task hold a few numbers per source.
    Weights that reduce to small integer ratios are cheapest, since their schedule repeats.
    """
    scheduled = _assign_slots(
        docs, weights, block_size, epochs, seed, source_column, key_columns
    )
    added_columns = (
        "epoch",
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
    )
    return unpack_rows(scheduled, *added_columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return all rows of sources with a positive weight, unchanged, in `schedule_mixture` order."""
    scheduled = _assign_slots(
        docs, weights, block_size, epochs, seed, source_column, key_columns
    )
    return unpack_rows(
        scheduled.filter(col("position").isNotNull()).orderBy("position")
    )


def _assign_slots(
    docs: DataFrame,
    weights: Weights,
    block_size: int,
    epochs: int,
    seed: int,
    source_column: str,
    key_columns: Sequence[str],
) -> DataFrame:
    if min(block_size, epochs) < 1 or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "Block size and epochs must be positive, weights finite and not negative."
        )
    rows = pack_rows(
        docs,
        source=col(source_column).cast("string"),
        draw=xxhash64(lit(seed), *key_columns),
    )
    sizes = _count_rows_by_source(rows)
    names = sorted(
        (name for name in sizes if weights.get(name)), key=lambda n: (n is None, n)
    )
    int_weights = _to_integer_weights([weights[name] for name in names])
    block_counts = [-(-epochs * sizes[name] // block_size) for name in names]
    schedule = MixtureSchedule(int_weights, block_counts)
    period = sum(int_weights)
    block_offsets = np.cumsum([0, *block_counts])[:-1]

    sources = {
        "name": pa.array(names, pa.string()),
        "size": np.array([sizes[name] for name in names], np.int64),
        # An integer weight may overflow 64 bits; cap it at the block count, which no cycle exceeds.
        "share": np.array(list(map(min, int_weights, block_counts)), np.int64),
        "target_weight": np.array(
            [weight / period for weight in int_weights], np.float64
        ),
        "first_turn": block_offsets,
    }
    sources = docs.sparkSession.createDataFrame(pa.table(sources))
    cycle = expr("block DIV share")
    rows = (
        _rank_within_source(rows, max(sizes.values(), default=0))
        .join(broadcast(sources), col("source").eqNullSafe(col("name")), "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("rank", expr("epoch * size + rank"))
        .withColumn("block", expr(f"rank DIV {block_size}"))
        .withColumn(
            "repeats",
            cycle - _binary_search_floor(list(schedule.distinct_laps()) or [0], cycle),
        )
        .withColumn("turn", expr("coalesce(first_turn + block - repeats * share, -1)"))
    )
    slot_offset = col("repeats") * col("lap_slots")
    return (
        lookup_join(
            rows,
            _build_block_schedule(docs.sparkSession, schedule, block_offsets),
            ["turn"],
            "left",
        )
        .withColumns(
            {name: col(name) + slot_offset for name in ("release", "deadline", "slot")}
        )
        .withColumn("position", col("slot") * block_size + col("rank") % block_size)
    )


def _build_block_schedule(
    spark: SparkSession, schedule: MixtureSchedule, block_offsets: np.ndarray
) -> DataFrame:
    """Schedule each distinct cycle's blocks. `turn` is a global block index, ordered by source."""
    slot_ranges = _split_slot_ranges(schedule)
    names = ["turn", "release", "deadline", "slot", "lap_slots"]

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch["id"].to_pylist()):
            for start, stop, cycle_length in slot_ranges[task::n_tasks]:
                assignments = schedule.earliest_deadline_first(start, stop)
                while chunk := list(islice(assignments, _SLOTS_PER_BATCH)):
                    source, block, *slots = np.array(chunk, np.int64).T
                    columns = [
                        block_offsets[source] + block,
                        *slots,
                        np.full_like(block, cycle_length),
                    ]
                    yield pa.record_batch(columns, names)

    n_tasks = max(1, min(len(slot_ranges), get_shuffle_partitions(spark)))
    tasks = spark.range(n_tasks, numPartitions=n_tasks)
    return tasks.mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in names)
    )


def _split_slot_ranges(schedule: MixtureSchedule) -> list[tuple[int, int, int]]:
    """Split the distinct cycles into task-sized slot ranges of (start, stop, cycle length)."""
    # A shorter range would spend more time replaying earlier slots than computing its own.
    length = max(_SLOTS_PER_TASK, schedule.longest_wait())
    cycles = schedule.distinct_laps().values()
    return [
        (i, min(i + length, cycle.stop), len(cycle))
        for cycle in cycles
        for i in cycle[::length]
    ]


def _binary_search_floor(sorted_values: Sequence[int], limit: Column) -> Column:
    """Return the largest value that does not exceed `limit`, using binary search."""
    # A single string literal takes one JVM call and is constant-folded into an array.
    values = split(lit(",".join(map(str, sorted_values))), ",").cast("array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])

    def advance(idx: Column, step: Column) -> Column:
        return when(get(values, idx + step) <= limit, idx + step).otherwise(idx)

    return get(values, aggregate(steps, lit(0), advance))


def _count_rows_by_source(rows: DataFrame) -> dict[str | None, int]:
    return dict(rows.groupBy("source").count().collect())


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratio as `weights`."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*[(weight / total).denominator for weight in exact_weights])
    return [int(period * weight / total) for weight in exact_weights]


def _rank_within_source(rows: DataFrame, max_source_size: int) -> DataFrame:
    """Rank each source's rows from 0 by `draw`, without sorting a whole source in one task.

    The hash space is split into equal-width ranges. A row's rank is its row number within its
    range plus the row count of all preceding ranges, which is pre-aggregated.
    """
    bits = max(_MIN_RANGE_BITS, (max_source_size // _ROWS_PER_RANGE).bit_length())
    rows = rows.withColumn(
        "range", struct("source", shiftright("draw", 64 - bits).alias("n"))
    )
    offset = _count_preceding_rows(
        Window.partitionBy("range.source").orderBy("range.n")
    )
    is_skewed = count("*") > _SKEW_FACTOR * _ROWS_PER_RANGE
    ranges = checkpoint(
        rows.groupBy("range").agg(offset.alias("rank"), is_skewed.alias("is_crowded"))
    )
    rows = lookup_join(rows, ranges, ["range"])
    if ranges.filter("is_crowded").isEmpty():
        return _rank_within_partition(rows, "range")
    non_skewed = _rank_within_partition(rows.filter("NOT is_crowded"), "range")
    return non_skewed.unionByName(_rank_skewed_ranges(rows.filter("is_crowded")))


def _rank_skewed_ranges(rows: DataFrame) -> DataFrame:
    """Rank by range like `_rank_within_partition`, for ranges skewed by duplicate `draw` values.

    Hashing cannot separate these rows, so they are split into chunks by physical position. The
    checkpoint pins that assignment, so counting and ranking see the same chunks even after an
    executor is lost.
    """
    chunk_id = expr(f"monotonically_increasing_id() DIV {_ROWS_PER_RANGE}").alias(
        "stretch"
    )
    rows = checkpoint(rows.withColumn("piece", struct("range", "draw", chunk_id)))
    offset = _count_preceding_rows(Window.partitionBy("piece.range").orderBy("piece"))
    rows = lookup_join(
        rows, rows.groupBy("piece").agg(offset.alias("before")), ["piece"]
    )
    rows = rows.withColumn("rank", col("rank") + col("before"))
    return _rank_within_partition(rows, "piece").drop("piece", "before")


def _rank_within_partition(rows: DataFrame, partition_column: str) -> DataFrame:
    """Add each row's zero-based row number to `rank`, which holds its partition's start offset."""
    row_number = (
        F.row_number().over(Window.partitionBy(partition_column).orderBy("draw")) - 1
    )
    return rows.withColumn("rank", col("rank") + row_number)


def _count_preceding_rows(window: WindowSpec) -> Column:
    """Return an aggregate expression for the total row count of all preceding groups."""
    return F.sum(count("*")).over(window) - count("*")
