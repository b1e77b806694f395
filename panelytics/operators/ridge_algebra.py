"""Local linear algebra for ridge regression, run inside tasks on moments aggregated by Spark.

A cell is a set of rows in a group that share all categorical levels. It is encoded as one vector:
the levels, the row count, the means of the numeric features and the target, their covariances
(omitted for per-row cells), and the cell's block id.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class RegressionSpec:
    """Target and feature columns of a regression.

    `categorical` maps a prefix to an integer column. The levels present in a group are one-hot
    encoded as `<prefix>_<level>`, with the lowest dropped as the reference level.
    """

    target: str
    numeric: tuple[str, ...]
    categorical: Mapping[str, str] = field(default_factory=dict)

    @property
    def measured(self) -> tuple[str, ...]:
        """The numeric feature columns, followed by the target."""
        return (*self.numeric, self.target)

    @property
    def levels(self) -> tuple[str, ...]:
        """The categorical columns."""
        return tuple(self.categorical.values())

    @property
    def covariance_pairs(self) -> list[tuple[int, int]]:
        """Index pairs into `measured` for a cell's covariances, in storage order."""
        num_features = len(self.numeric)
        return [(i, j) for i in range(num_features) for j in range(i, num_features + 1)]


class GroupMoments:
    """Sufficient statistics for one group, used to build the Gram matrix of any subset of its cells.

    Matrices are over (1, features, target), centred on the group's means for numerical stability.
    """

    def __init__(
        self,
        design: RegressionSpec,
        cells: Sequence[np.ndarray],
        drop_lowest: bool = True,
    ):
        cells = np.concatenate(cells).reshape(len(cells), -1)
        # Sort the cells so the floating-point sums, and therefore the model, are deterministic.
        cells = cells[np.lexsort(cells.T)]
        split_indices = np.cumsum([len(design.levels), 1, len(design.measured)])
        levels, counts, means, covariances = np.split(
            cells[:, :-1], split_indices, axis=1
        )

        self.features = list(design.numeric)
        columns = [means[:, :-1]]
        for prefix, level in zip(design.categorical, levels.T):
            encoded_levels = np.unique(level)[1 if drop_lowest else 0 :]
            self.features += [f"{prefix}_{int(value)}" for value in encoded_levels]
            columns.append(level[:, None] == encoded_levels)
        cell_means = np.hstack([*columns, means[:, -1:]])
        self._origin = (counts * cell_means).sum(axis=0) / counts.sum()
        self._centres = np.hstack([np.ones_like(counts), cell_means - self._origin])
        self._counts, self._blocks = counts, cells[:, -1]
        self._scatter = counts * covariances
        pairs = np.array(design.covariance_pairs)[: covariances.shape[1]]
        self._rows, self._columns = np.where(
            pairs == len(design.numeric), -1, pairs + 1
        ).T

    def gram(self, cells: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return the Gram matrix of the selected cells: between-cell plus within-cell scatter."""
        centred_means = self._centres[cells]
        gram = centred_means.T @ (self._counts[cells] * centred_means)
        if len(self._rows):
            gram[self._rows, self._columns] += self._scatter[cells].sum(axis=0)
            gram[self._columns, self._rows] = gram[self._rows, self._columns]
        return gram

    def block_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids of blocks that have training rows, and their Gram matrices."""
        blocks = np.unique(self._blocks[self._counts[:, 0] > 0])
        return blocks.astype(np.int32), np.array(
            [self.gram(self._blocks == b) for b in blocks]
        )

    def solve(self, grams: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Solve each Gram matrix for its intercept (not penalised) and coefficients."""
        regulariser = np.diag([0.0] + [penalty] * len(self.features))
        solution = np.linalg.solve(
            grams[:, :-1, :-1] + regulariser, grams[:, :-1, -1:]
        )[:, :, 0]
        coefficients = solution[:, 1:]
        return (
            solution[:, 0] + self._origin[-1] - coefficients @ self._origin[:-1],
            coefficients,
        )

    def models(self, grams: np.ndarray, penalty: float) -> list[tuple]:
        """Return (penalty, training row count, intercept, features, coefficients) per matrix."""
        return [
            (penalty, round(gram[0, 0]), intercept, self.features, coefficients)
            for gram, intercept, coefficients in zip(grams, *self.solve(grams, penalty))
        ]
