"""Passing array columns between Arrow and NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def list_array_to_matrix(
    arrays: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """A column of equally long arrays as a matrix. `width` shapes the result when there are no rows."""
    cells = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return cells.reshape(len(arrays), -1 if len(arrays) else width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_lists(owners: np.ndarray, items: pa.Array, rows: int) -> pa.ListArray:
    """One list per row from 0 to `rows` - 1, holding the items that it owns in their given order."""
    offsets = np.concatenate([[0], np.bincount(owners, minlength=rows).cumsum()])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), items.take(np.argsort(owners, kind="stable"))
    )
