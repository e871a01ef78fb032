"""Exact top-k by count against a sort, with ties at the cut-off."""

from __future__ import annotations

import random

import pytest

from textverdict.operators.corpus import term_counts
from textverdict.operators.topk import top_k_by_count


@pytest.mark.parametrize("k", [1, 5, 37, 100, 500])
def test_top_k_matches_a_sort(spark, k):
    rng = random.Random(k)
    rows = [(f"t{i:03d}", rng.choice([1, 1, 1, 2, 2, 3, 5, 8])) for i in range(300)]
    df = spark.createDataFrame(rows, "term string, total long").repartition(6)
    want = {t for t, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k]}
    got = {r["term"] for r in top_k_by_count(df, "term", "total", k).collect()}
    assert got == want


def test_term_counts_keep_only_the_vocabulary(spark):
    # Texts made up for the test: "x" is most frequent, then "y", then the rest once each,
    # so the third vocabulary slot goes to the first of the tied terms, "u".
    texts = [(1, "x x y z"), (2, "x y w"), (3, "x u v")]
    corpus = spark.createDataFrame([(i, "t", x, "REAL") for i, x in texts], "id long, title string, text string, label string")
    rows = sorted((r["id"], r["term"], r["count"]) for r in term_counts(corpus, vocab_size=3).collect())
    assert rows == [(1, "x", 2), (1, "y", 1), (2, "x", 1), (2, "y", 1), (3, "u", 1), (3, "x", 1)]
