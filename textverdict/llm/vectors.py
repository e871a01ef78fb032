"""Whole numbers from embedding columns, as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The most common length of the vectors, the larger one in a tie; 0 if there are none."""
    found = (vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
             .agg(F.max(F.struct("n", "length")).alias("most")).first())
    return found["most"]["length"] if found["most"] else 0


def whole_numbers(column: pa.Array, length: int, scale: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * entry) of the vectors that can be used, and which those are.

    All vectors must be of the same length. Those with a null, non-finite or
    larger entry than ``limit`` (after scaling, either sign) can't be used.
    """
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    with np.errstate(over="ignore", invalid="ignore"):
        entries = np.floor(entries * scale)
        usable = (np.abs(entries) <= limit).all(axis=1)  # false where an entry is not a number
    return entries[usable].astype(np.int64), usable
