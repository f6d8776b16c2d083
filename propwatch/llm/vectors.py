"""Reading vectors out of Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, values): the rows of a list column that hold ``dims`` finite numbers, and those as doubles."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    own = np.flatnonzero(lengths == dims)
    flat = pc.fill_null(column.take(pa.array(own)).flatten().cast(pa.float64()), np.nan)
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    return own[finite], values[finite]


def list_column(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    rows, dims = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * dims), pa.array(values.reshape(-1)))
