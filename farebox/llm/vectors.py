"""Columns of embeddings as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """Whether a vector has components, and none that is null, NaN or infinite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(F.size(column) > 0, F.lit(False)) & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` numbers per vector; a shorter vector ends in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(column) * width:
        return values.reshape(-1, width)
    sizes = np.array([len(v) for v in column])
    out = np.zeros((len(column), width), values.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of vectors."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), np.ascontiguousarray(rows).ravel())
