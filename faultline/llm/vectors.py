"""Vectors as whole numbers, so that sums and comparisons are exact and alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components are held to this size, so that products of two vectors fit 64 bits.
GREATEST = 1 << 24


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Each component x as floor(``factor`` * x), at most ``GREATEST`` either way."""
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(GREATEST)), F.least(F.lit(float(GREATEST)), F.lit(float(factor)) * x.cast("double")))))


def width(vectors: DataFrame, column: str) -> int:
    """The most components that a vector of the table has."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(lists: pa.ListArray | pa.ChunkedArray, columns: int) -> np.ndarray:
    """One row of 64-bit integers for each vector; a shorter one goes on with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lengths), columns), np.int64)
    rows[np.arange(columns) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows
