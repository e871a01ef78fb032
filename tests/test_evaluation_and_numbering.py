"""ROC areas and dense numbering against brute force on small built rows."""

from __future__ import annotations

import itertools
import random

import pytest

from textverdict.operators.evaluation import roc_areas
from textverdict.operators.numbering import dense_rank_after


def brute_auc(pos, neg):
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_a_small_case_tells_the_metrics_apart(spark):
    pos, neg = [0.9, 0.6, 0.4], [0.7, 0.5, 0.2, 0.1]
    rows = [(1.0, s, 1.0 if s > 0.5 else 0.0) for s in pos] + [(0.0, s, 1.0 if s > 0.5 else 0.0) for s in neg]
    df = spark.createDataFrame(rows, "y double, s double, p double")
    m = roc_areas(df, "y", "s", "p")
    assert (m["tp"], m["fn"], m["fp"], m["tn"]) == (2, 1, 1, 3)
    assert m["auc_hard"] == pytest.approx(17 / 24)
    assert m["auc_score"] == pytest.approx(0.75)


def test_roc_with_ties_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.3), round(rng.random(), 1)) for _ in range(400)]
    df = spark.createDataFrame([(y, s, 1.0 if s > 0.5 else 0.0) for y, s in rows], "y double, s double, p double")
    m = roc_areas(df.repartition(5), "y", "s", "p")
    pos = [s for y, s in rows if y == 1.0]
    neg = [s for y, s in rows if y == 0.0]
    assert m["auc_score"] == pytest.approx(brute_auc(pos, neg))


def test_roc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.0, 0.2, 0.0), (0.0, 0.9, 1.0)], "y double, s double, p double")
    m = roc_areas(df, "y", "s", "p")
    assert m["auc_hard"] is None and m["auc_score"] is None


def test_dense_numbering_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), f"r{i:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "t int, key string").repartition(7)
    out = dense_rank_after(df, ["t", "key"], start=100).collect()
    expected = {key: 101 + i for i, (t, key) in enumerate(sorted(rows))}
    assert {r["key"]: r["rank"] for r in out} == expected


def test_dense_numbering_of_nothing(spark):
    df = spark.createDataFrame([], "t int, key string")
    assert dense_rank_after(df, ["t", "key"], start=5).collect() == []
