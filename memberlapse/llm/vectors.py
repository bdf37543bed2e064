"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps tiny and huge ones exact."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sampled(rows: DataFrame, key: str, vector: str, most: int) -> tuple[np.ndarray, int]:
    """About ``most`` unit vectors chosen by a hash of their key, at the driver, and the number of all rows."""
    number = rows.count()
    share = most / max(number, 1)
    chosen = rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).select(vector).toArrow()
    return (unit(matrix(chosen[vector])) if chosen.num_rows else np.empty((0, 0))), number
