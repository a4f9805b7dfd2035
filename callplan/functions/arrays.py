"""Convert non-null columns between Arrow, NumPy and Python within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_lists(table: pa.Table | pa.RecordBatch, *columns: str) -> list[list]:
    """Convert each column to a Python list via NumPy, which is much faster than ``to_pylist``."""
    return [table[column].to_numpy(zero_copy_only=False).tolist() for column in columns]


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. All lists must have the same length."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
