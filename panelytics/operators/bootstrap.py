"""Block bootstrap: resample whole periods to preserve the dependence between their rows.

Each group has its own random number generator, seeded by a hash of its keys. Samples are therefore
deterministic across runs and task retries, regardless of row order or partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct, xxhash64
from pyspark.sql.types import ArrayType, StructType

from panelytics.operators.ridge import (
    DEFAULT_PENALTY,
    validate_penalties,
    collect_moments,
    apply_solver,
)
from panelytics.operators.ridge_algebra import RegressionSpec, GroupMoments
from panelytics.runtime import repartition_by_keys


@dataclass(frozen=True)
class BootstrapConfig:
    """Replicate count, random seed and confidence interval quantiles."""

    replicates: int = 300
    seed: int = 23
    interval: tuple[float, float] = (0.025, 0.975)

    def __post_init__(self):
        if self.replicates < 1:
            raise ValueError("A bootstrap needs at least one replicate.")


def block_resample(
    df: DataFrame,
    keys: Sequence[str],
    block_column: str,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Sample blocks with replacement, returning one row per group and `replicate`.

    `blocks` is the block count, `drawn` the sampled blocks and `sample_rows` their total row count.
    """
    groups = (
        df.groupBy(*keys, block_column)
        .count()
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(block_column, "count"))).alias("blocks"))
    )
    schema = (
        StructType([df.schema[key] for key in keys])
        .add("replicate", "integer")
        .add("blocks", "integer")
        .add("drawn", ArrayType(df.schema[block_column].dataType))
        .add("sample_rows", "long")
    )
    n_replicates = config.replicates
    replicate_ids = np.arange(n_replicates + 1, dtype=np.int32)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *key, blocks, seed in zip(*batch.columns):
                labels, sizes = blocks.values.flatten()
                n_blocks = np.int32(len(labels))
                draws = np.sort(
                    _sample_block_indices(seed.as_py(), n_replicates, len(labels))
                )
                columns = [
                    *[pa.repeat(value, n_replicates) for value in key],
                    replicate_ids[1:],
                    np.full(n_replicates, n_blocks),
                    pa.ListArray.from_arrays(
                        replicate_ids * n_blocks, labels.take(draws.ravel())
                    ),
                    sizes.to_numpy()[draws].sum(axis=1),
                ]
                yield pa.record_batch(columns, schema.names)

    seeded_groups = repartition_by_keys(groups, keys).withColumn(
        "stream", _group_seed(keys, config)
    )
    return seeded_groups.mapInArrow(resample_partition, schema)


def bootstrap_interval(
    moments: DataFrame,
    keys: Sequence[str],
    spec: RegressionSpec,
    feature: str,
    block_column: str,
    penalty: float = DEFAULT_PENALTY,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute a bootstrap confidence interval for a numeric feature's ridge coefficient.

    Returns `blocks`, `estimate`, `ci_low` and `ci_high` per group. `moments` must be aggregated by
    `keys` and the integer `block_column`. Replicates match those of `block_resample`, but no rows
    are copied: each replicate sums the block moments, weighted by how often each block was drawn.
    """
    validate_penalties([penalty])
    feature_index = spec.numeric.index(feature)
    n_replicates = config.replicates

    def compute_interval(seed: int, cell_moments: np.ndarray) -> list[tuple]:
        group = GroupMoments(spec, cell_moments)
        grams = group.block_grams()[1]
        n_blocks = len(grams)
        flat_indices = (
            _sample_block_indices(seed, n_replicates, n_blocks)
            + n_blocks * np.arange(n_replicates)[:, None]
        )
        draw_counts = np.bincount(
            flat_indices.ravel(), minlength=flat_indices.size
        ).reshape(flat_indices.shape)
        weights = np.vstack([np.ones(n_blocks), draw_counts])
        estimates = group.solve(np.tensordot(weights, grams, axes=1), penalty)[1][
            :, feature_index
        ]
        return [(n_blocks, estimates[0], *np.quantile(estimates[1:], config.interval))]

    schema = "blocks int, estimate double, ci_low double, ci_high double"
    intervals = apply_solver(
        compute_interval, schema, _group_seed(keys, config), "cells"
    )
    return repartition_by_keys(
        collect_moments(moments, keys, block_column), keys
    ).select(*keys, intervals)


def _group_seed(keys: Sequence[str], config: BootstrapConfig) -> Column:
    return xxhash64(lit(config.seed), *keys)


def _sample_block_indices(seed: int, n_replicates: int, n_blocks: int) -> np.ndarray:
    """Sample `n_blocks` block indices with replacement for each replicate.

    Uses the bit generator's raw output, which is stable across NumPy versions.
    """
    raw = np.random.PCG64(int(seed) % 2**64).random_raw((n_replicates, n_blocks))
    return (raw % n_blocks).astype(np.int32)
