"""Vectors in Arrow batches: read from list columns, kept as packed doubles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def read(values: list | None) -> np.ndarray | None:
    """A vector as doubles, or None if it is null or holds a null or non-finite component."""
    if values is None:
        return None
    vector = np.array(values, np.float64)  # a null component becomes NaN
    return vector if np.isfinite(vector).all() else None


def unpack(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """A column of packed vectors as the rows of a matrix, shorter ones filled up with zeros."""
    rows = [np.frombuffer(b, dtype) for b in column.to_pylist()]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), dtype)
    for i, row in enumerate(rows):
        matrix[i, :len(row)] = row
    return matrix
