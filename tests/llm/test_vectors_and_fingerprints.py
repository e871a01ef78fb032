"""Fingerprint groups, hard negatives and whitening against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, ordered
from textverdict.llm import components, hard_negatives, simhash, whitening
from textverdict.llm.storage import stored

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "vec_id long, embedding array<float>, label int, rank string, component string"


def embeddings(spark, rows=400, length=12, seed=5):
    """Made-up vectors with a third of equal ones, repeated rows, odd entries and clashing columns."""
    rng = np.random.default_rng(seed)
    entries = rng.normal(size=(rows, length)) * np.linspace(1.0, 0.1, length) + 0.3
    entries[::3] = entries[0]
    held = [(i, row, int(rng.integers(0, 3)), "x", "y") for i, row in enumerate(entries.astype(np.float32).tolist())]
    odd = [None, [], [1.0], [None] * length, [float("nan")] * length, [float("inf")] * length, [3e38] * length]
    held += [(10 * (rows + i), vector, 1, None, None) for i, vector in enumerate(odd)]
    return spark.createDataFrame([*held, held[0], held[7], (8, held[8][1], None, None, None)], SCHEMA), entries.astype(np.float32)


@pytest.mark.parametrize(("size", "distance", "segments"), [(3, 3, 2), (5, 5, 3), (2, 1, 2)])
def test_fingerprint_groups_match_a_comparison_of_all_pairs(spark, size, distance, segments):
    docs = documents(spark)
    prints = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = SPACED.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
        prints.append((doc_id, sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))))
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(d for (d, _), h in zip(prints, group, strict=True) if h == g and d is not None) for g in set(group)}
    expected = [(d, f"{p:016x}", least[g]) for (d, p), g in zip(prints, group, strict=True)]
    assert ordered(simhash.near_duplicates(docs, size, distance, segments).collect()) == ordered(expected)


def test_fingerprint_joins_keep_rows_off_the_driver(spark, monkeypatch):
    plans = []

    def recorded(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(simhash, "stored", recorded)
    monkeypatch.setattr(components, "stored", recorded)
    recorded(simhash.near_duplicates(documents(spark)), "result")
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_packed_products_are_exact(spark):
    rng = np.random.default_rng(1)
    for largest in (1, 100, hard_negatives.component_limit(16)):
        vectors, anchors = (rng.integers(-largest, largest + 1, size=(n, 16)) for n in (33, 5))
        vectors[0], anchors[0] = largest, largest
        packed = hard_negatives.PackedCandidates(vectors, int(np.abs(anchors).max()))
        assert (packed.scores(anchors) == anchors @ vectors.T).all()
    assert hard_negatives.PackedCandidates(vectors % 50, 50).fields > 1


@pytest.mark.parametrize("group", [1 << 20, 600])
def test_hard_negatives_match_a_full_ranking(spark, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "_GROUP", group)
    vectors, _ = embeddings(spark)
    rows = {}
    for r in sorted(vectors.where("label is not null and size(embedding) = 12").collect(), key=lambda r: (r["vec_id"], r["label"])):
        if None not in r["embedding"] and np.isfinite(r["embedding"]).all() and max(r["embedding"]) < 1e6:
            rows.setdefault(r["vec_id"], (r["label"], np.floor(np.array(r["embedding"], float) * 256)))
    expected = []
    for anchor in (i for i in rows if i % 20 == 0):
        ranked = sorted((-int(rows[anchor][1] @ vector), i, label) for i, (label, vector) in rows.items() if i != anchor)
        for high, positive, _ in [x for x in ranked if x[2] == rows[anchor][0]][:4]:
            fits = [x for x in ranked if x[2] != rows[anchor][0] and -70 * high <= -100 * x[0] <= -100 * high][:3]
            expected += [(anchor, positive, n + 1, i, -high, -score) for n, (score, i, _) in enumerate(fits)]
    got = hard_negatives.mine_hard_negatives(vectors, 20, 4, 3, 70).collect()
    assert len(got) > 100
    assert ordered(got) == ordered(expected)


def test_whitened_coordinates_match_a_full_decomposition(spark):
    for length, seed in ((12, 5), (50, 6)):
        vectors, entries = embeddings(spark, length=length, seed=seed)
        whole = np.floor(np.concatenate([entries, entries[[0, 7, 8]]]).astype(float) * 1024)
        apart = whole - whole.mean(axis=0)
        values, axes = np.linalg.eigh(apart.T @ apart / len(apart))
        got = whitening.whiten(vectors, components=4, offset=100_000).collect()
        assert len(got) == 4 * len(whole)
        ids = [*range(len(entries)), 0, 7, 8]
        for component in range(1, 5):
            rows = ordered((r["vec_id"], r["whitened"]) for r in got if r["component"] == component)
            plain = apart @ axes[:, -component] / values[-component] ** 0.5
            same = [ordered(zip(ids, (sign * plain).tolist(), strict=True)) for sign in (1, -1)]
            assert min(max(abs(a[1] - b[1]) for a, b in zip(rows, x, strict=True)) for x in same) < 1e-9
            shares = {r["explained"] for r in got if r["component"] == component}
            assert list(shares) == [pytest.approx(values[-component] / values.sum())]
        sums, n = whole.sum(axis=0), len(whole)
        assert {r["vec_id"]: r["deviation"] for r in got} == dict(zip(ids, np.square(n * whole - sums).sum(axis=1), strict=True))
        assert max(r["identity_error"] for r in got) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    vectors, _ = embeddings(spark)
    none, same = vectors.limit(0), vectors.where("vec_id in (3, 6, 9)")
    assert whitening.whiten(none).isEmpty()
    assert whitening.whiten(same).isEmpty()
    assert whitening.whiten(vectors.where("vec_id in (1, 2, 3)")).agg(F.max("component")).first()[0] == 2
    assert hard_negatives.mine_hard_negatives(none).isEmpty()
    assert hard_negatives.mine_hard_negatives(same.withColumn("label", F.lit(None).cast("int"))).isEmpty()
    assert simhash.near_duplicates(documents(spark).limit(0)).isEmpty()
