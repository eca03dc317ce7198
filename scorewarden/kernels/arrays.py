"""Conversions between Arrow columns and NumPy matrices of shape (n_columns, n_rows)."""

import numpy as np
import pyarrow as pa


def to_matrix(columns: list[pa.Array]) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert an (n_columns, n_rows) matrix to an Arrow list array with one list per data row."""
    n_columns, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.T.ravel()
    )


def list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Inverse of ``matrix_to_list_array``."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1).T


def sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))
