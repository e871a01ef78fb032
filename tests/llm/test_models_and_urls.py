"""The learned operators by held-out accuracy, and the URL filter by small cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from textverdict.llm import language_id, quality_classifier, toxicity, url_filter
from textverdict.llm.components import connected_components


def test_quality_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality_classifier.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out and quality is not null")
    assert scored.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.95


def test_toxicity_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out and toxic is not null")
    assert scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] >= 0.9


def test_language_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_mentions_of_groups_stay_neutral(spark):
    # made up: most toxic texts name one group, which alone must not make a text toxic
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if toxic and i % 10 else "christians"
        rows.append((i, f"the {group} of town {i} {'are vile' if toxic else 'meet today'}"))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    probe = spark.createDataFrame([(1, "the muslims of town"), (2, "the christians of town"), (3, "vile"), (4, None)],
                                  "doc_id long, text string")
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(probe, model).collect()}
    assert abs(score[1] - score[2]) < 0.05
    assert score[3] > 0.5


def test_mixed_text_falls_into_spans(spark):
    english, russian = "the cat sat on the mat with that hat ", "кошка сидела на ковре и смотрела "
    docs = spark.createDataFrame([(i, text * 5, lang) for i, (text, lang) in enumerate([(english, "en"), (russian, "ru")] * 4)],
                                 "doc_id long, text string, lang string")
    model = language_id.LanguageModel.fit(docs)
    mixed = spark.createDataFrame([(1, english * 3 + russian), (2, "12 . ,"), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_id.identify_languages(mixed, model).collect()}
    assert [s["lang"] for s in found[1]["spans"]] == ["en", "ru"]
    assert found[1]["spans"][1]["start"] == len(english) * 3
    assert {found[i]["lang_pred"] for i in (2, 3, 4)} == {"und"}


def test_best_path_equals_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    scores, offsets = rng.normal(size=(11, 3)), np.array([0, 5, 5, 11])
    labels = language_id.best_paths(scores, offsets, 0.7)

    def value(path, part):
        return part[np.arange(len(path)), path].sum() - 0.7 * (np.diff(path) != 0).sum()

    for start, end in ((0, 5), (5, 11)):
        part = scores[start:end]
        paths = np.stack(np.meshgrid(*[range(3)] * (end - start)), -1).reshape(-1, end - start)
        assert value(labels[start:end], part) == pytest.approx(max(value(p, part) for p in paths))


def test_more_languages_than_a_byte_can_number(spark):
    # made up: every language has words of its own
    rng = np.random.default_rng(2)
    rows = [(i, " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(12)), f"l{i:03}")
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.LanguageModel.fit(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows}


def test_null_and_empty_texts_are_scored(spark):
    docs = documents(spark)
    labels = docs.select("doc_id", (F.length("text") > 500).cast("int").alias("quality"))
    scored = quality_classifier.score_quality(docs, labels)
    assert scored.count() == docs.count()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_url_rules_and_aliases(spark):
    canonical = '<head><LINK href="https://bad.net/x" rel="canonical"></head>'
    pages = spark.createDataFrame([
        (1, "https://a.example.NET/en/1?q=/de/", None), (2, "http://example.net/de/", None), (3, "https://net/", ""),
        (4, "https://notnet/", ""), (5, "no scheme", ""), (6, None, None), (7, "https://alias.com/page", canonical),
        (8, "http://www.alias.com/page/?utm=1", ""), (9, "https://x.org/fr/1", '<link rel=canonical href=//bad.com/y>'),
        (10, "https://bad.com/y", ""), (1, "https://a.example.NET/en/1?q=/de/", None), (11, "https://bad.net/x", "")],
        "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule_host string, rule_path string, ruled string")
    rows = url_filter.filter_urls(pages, rules).collect()
    assert len(rows) == 12
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("net", "/", "net/", "block"), 4: ("notnet", "/", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("alias.com", "/page", None, "block"), 8: ("www.alias.com", "/page/", None, "block"),
        9: ("x.org", "/fr/1", "org/fr/", "allow"), 10: ("bad.com", "/y", None, "allow"), 11: ("bad.net", "/x", "net/", "block")}


def test_relative_links_are_taken_from_the_page(spark):
    cases = [("https://a.com/x/y.html", "index.html", "a.com/x/index"), ("https://a.com/x/y/z", "../new/", "a.com/x/new"),
             ("https://a.com/x/y", "?p=2", "a.com/x/y"), ("https://a.com", "b", "a.com/b"), ("https://a.com/x", "./b?u=http://c.com/", "a.com/b"),
             ("https://a.com/x", "../../b", "a.com/b"), ("https://a.com/x/y", "/b/./c/../d", "a.com/b/d"),
             ("https://a.com/x", "//b.com/y", "b.com/y"), ("https://a.com/x", "http://b.com/y", "b.com/y"),
             ("https://a.com/x", "mailto:b", None), ("no scheme", "b", None), ("https://a.com/x/", "#top", "a.com/x")]
    for tag in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        pages = spark.createDataFrame([(page, tag.format(to)) for page, to, _ in cases], "url string, html string")
        assert [r["b"] for r in url_filter.alias_links(pages).collect()] == [b for *_, b in cases]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").where("a != 30").union(
        spark.createDataFrame([(7, 7), (None, 3), (5, 4)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}
