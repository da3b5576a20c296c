"""Vectors in array columns: which can be used, and their entries as a numpy matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither NULL nor NaN nor infinite entries."""
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c.cast("double"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, entry), F.lit(False))


def to_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """One row per vector of an Arrow list array without nulls. Shorter vectors are filled up with zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return entries.reshape(len(vectors), dims)
    matrix = np.zeros((len(vectors), dims), dtype=entries.dtype)
    matrix[np.arange(dims) < lengths[:, None]] = entries
    return matrix
