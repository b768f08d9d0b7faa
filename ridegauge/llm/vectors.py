"""Validate embeddings and normalize them into a matrix of unit vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null, NaN or infinite component."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """L2-normalize vectors in double precision, zero-padding short ones. All input vectors must be valid."""
    matrix = np.zeros((len(vectors), dimensions))
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    # Scale by the largest absolute component first so the norm cannot overflow or underflow to zero.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
