"""Vector columns: which rows can be used, and their components as integers for exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components count as this many: sums of products stay exact in 64-bit floating point.
LARGEST = 1 << 20


def usable(vector: Column) -> Column:
    """The vector is there, not empty, and all its components are finite numbers."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, broken)


def with_equal_lengths(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """The rows whose usable vector is as long as that of the smallest key, and this length (0: no rows)."""
    kept = rows.filter(F.col(key).isNotNull() & usable(F.col(vector)))
    length = kept.agg(F.min(F.struct(key, F.size(vector).alias("length")))["length"]).first()[0] or 0
    return kept.filter(F.size(vector) == length), length


def integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component of equally long vectors, one row each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).reshape(len(vectors), -1)


def packed(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * width
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def unpacked(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The matrix that `packed` made the values from; there is at least one value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype=dtype).reshape(len(values), -1)
