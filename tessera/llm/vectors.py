"""Helpers for blocks of vectors."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import numpy as np


def all_finite(vector: str) -> Column:
    """The vector isn't NULL or empty and all its components are numbers."""
    v = F.col(vector)
    return F.coalesce(v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def dimension(vectors: DataFrame, column: str) -> int:
    """The number of components of most rows; 0 without rows."""
    row = vectors.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return row[0] if row else 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
