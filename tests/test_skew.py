"""The join that sets null keys aside against a plain join, with null and hot keys."""

from __future__ import annotations

import random

import pytest

from textverdict.operators.skew import skew_join


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_equals_a_plain_join(spark, how):
    rng = random.Random(11)
    keys = [1] * 400 + [None] * 300 + [2] * 150 + [rng.randint(3, 400) for _ in range(500)]
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(5)
    right = spark.createDataFrame([(k, f"v{k}") for k in range(1, 300)], "k long, v string")
    got = sorted(map(tuple, skew_join(left, right, "k", how=how).collect()), key=repr)
    want = sorted(map(tuple, left.join(right, "k", how).select("k", "i", "v").collect()), key=repr)
    assert got == want
