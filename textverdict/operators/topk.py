"""Exact top-k by count for large k, without a single-task merge.

A take-ordered top-k keeps k rows per task and merges them in one task, which
does not scale when k is large (a 262,144-term vocabulary). Instead:

1. if there are at most k keys, all of them are kept;
2. otherwise the counts are histogrammed (one row per distinct count value);
   only the k + 1 largest count values can matter, so at most that many
   histogram rows reach the driver, which finds the cut-off count t with
   fewer than k keys above it;
3. keys above t are kept, and of the keys at exactly t the first ones in key
   order fill the rest, numbered with the distributed dense ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.operators.numbering import dense_rank_after


def top_k_by_count(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The ``key`` rows of the k largest ``count_col`` values, ties by ``key`` ascending."""
    n_keys = counts.count()
    if n_keys <= k:
        return counts.select(key)
    histogram = (counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc(count_col)).limit(k + 1).collect())
    above = 0
    for row in histogram:
        if above + row["n"] >= k:
            cutoff, room = row[count_col], k - above
            break
        above += row["n"]
    strictly_above = counts.where(F.col(count_col) > F.lit(cutoff)).select(key)
    at_cutoff = dense_rank_after(counts.where(F.col(count_col) == F.lit(cutoff)).select(key), order_by=[key])
    return strictly_above.unionByName(at_cutoff.where(F.col("rank") <= room).select(key))
