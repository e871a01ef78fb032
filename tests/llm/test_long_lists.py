"""Near copies of one text that are not all similar to each other, in lists long enough for the step by nearest sets."""

from __future__ import annotations

import random

from textverdict.llm import ngram_join
from textverdict.llm.ngram_join import _LONG, similar_documents


def test_a_loose_group_of_copies_keeps_every_link(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for n in range(3 * _LONG):
        words = list(base)
        for at in draw.sample(range(100), 1 + n % 3):
            words[at] = f"x{n}-{at}"
        texts.append(words)
    sets = [{tuple(words[i:i + 5]) for i in range(96)} for words in texts]
    component = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if 100 * len(one & sets[b]) >= 80 * len(one | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(rows).collect()}
    assert 1 < len(set(component)) < len(sets)
    assert found == dict(enumerate(component))


def test_a_set_in_many_long_lists_looks_for_its_nearest_in_one_of_them(spark, monkeypatch):
    texts = [" ".join(f"x{n}-{at}" if at % 50 == n % 50 else f"w{at}" for at in range(100)) for n in range(2 * _LONG)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared, close_pairs = [], ngram_join._close_pairs

    def counted(members, *args, nearest=False):
        if nearest:
            compared.append((members.count(), members.select("id").distinct().count()))
        return close_pairs(members, *args, nearest=nearest)

    monkeypatch.setattr(ngram_join, "_close_pairs", counted)
    similar_documents(rows).collect()
    assert compared[0][0] == compared[0][1] > _LONG
