"""Helpers for transferring numeric columns to Python workers through Arrow.

Spark's Arrow writer adds overhead for every column of every row, so a single array column
transfers much faster than the same values in separate columns.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, col


def to_double_array(columns: Iterable[Column | str]) -> Column:
    """Pack the columns into a single array of doubles."""
    return array(
        *[(col(c) if isinstance(c, str) else c).cast("double") for c in columns]
    )


def to_column_matrix(vectors: pa.Array, n_cols: int) -> np.ndarray:
    """Convert a batch of double arrays to an ``(n_cols, n_rows)`` matrix, with NaN for null."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols).T.copy()


def to_null_mask(vectors: pa.Array, n_cols: int) -> np.ndarray:
    """Return the null mask for ``to_column_matrix``, to distinguish nulls from actual NaNs."""
    return (
        vectors.flatten().is_null().to_numpy(zero_copy_only=False).reshape(-1, n_cols).T
    )


def group_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield consecutive batches in groups of at least ``min_rows`` rows, then any remainder."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer
