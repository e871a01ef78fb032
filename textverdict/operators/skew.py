"""A join of a large table to a table with one row per key, with null keys set aside.

Null keys all hash to the same partition although they can never match, so rows
with a null key skip the join. The rest is an ordinary join: adaptive execution
broadcasts a small side and splits the partitions of hot keys by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``left.join(right, key, how)`` for ``how`` in ('left', 'inner')."""
    if how not in ("left", "inner"):
        raise ValueError("skew_join supports left and inner joins")
    out_cols = left.columns + [c for c in right.columns if c != key]
    joined = left.where(F.col(key).isNotNull()).join(right, on=key, how=how).select(*out_cols)
    if how == "inner":
        return joined
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
