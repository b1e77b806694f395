"""Vector validation, normalization and Arrow/NumPy conversion for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
)


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    has_no_nulls = ~exists(vector, isnull)
    return coalesce((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two. This preserves cosine similarity exactly and prevents
    overflow or underflow when very large or very small components are squared.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector."""
    return np.sqrt((matrix * matrix).sum(axis=-1))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, so squared distance equals 2 - 2 * cosine similarity."""
    return matrix / norms(matrix)[:, None]


def to_arrow_row(**arrays: np.ndarray) -> dict[str, pa.Array]:
    """Flatten each array into a single-row Arrow list column."""
    return {
        name: pa.ListArray.from_arrays([0, a.size], a.ravel())
        for name, a in arrays.items()
    }


def get_row_array(batch: pa.RecordBatch, column: str, row_index: int) -> np.ndarray:
    """Return one row of a list column as a zero-copy NumPy array."""
    return batch[column][row_index].values.to_numpy()
