"""Repairing the topic, waits until publication, and reports on the model's verdicts."""

from __future__ import annotations

import json

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from textverdict.model.explanation import word_weights
from textverdict.model.pipeline import classifier
from textverdict.operators.extraction import cursor_value
from textverdict.plans import extraction, lookups, model, reference_sql, topic
from textverdict.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_publication_wait_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(topic.publication_wait(spark, data_dir), data_dir, reference_sql("publication_wait"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_republished_articles_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = extraction.republish_missed_articles(spark, data_dir).collect()
    _, want = duckdb_rows(data_dir, reference_sql("republish_missed_articles"))
    assert sorted((r["id"], r["reason"], json.loads(r["value"])["testo"] or "") for r in got) == sorted(
        (i, reason, json.loads(value)["testo"] or "") for i, reason, value in want)


def test_a_repaired_topic_needs_no_second_repair(spark, sf001, tmp_path):
    articles, events = tables.articles(spark, sf001), tables.article_events(spark, sf001)
    mark = cursor_value(tables.extract_marks(spark, sf001))
    first = extraction.republish_articles(spark, articles, events, mark, str(tmp_path / "one"))
    assert first.count() > 0
    repaired = events.unionByName(spark.read.parquet(str(tmp_path / "one")))
    assert extraction.republish_articles(spark, articles, repaired, mark, str(tmp_path / "two")).count() == 0


def test_word_weights_add_up_to_the_log_odds(spark, sf001):
    fitted, _, _ = model.trained_model(spark, sf001)
    rows = tables.articles(spark, sf001).where("titolo is not null and testo is not null").limit(50).select(
        "id", F.col("titolo").alias("title"), F.col("testo").alias("text")).persist()
    totals = {r["id"]: r["w"] for r in word_weights(fitted, rows).groupBy("id").agg(F.sum("weight").alias("w")).collect()}
    raw = fitted.transform(rows).select("id", vector_to_array("rawPrediction")[1].alias("log_odds"))
    for r in raw.collect():
        assert totals.get(r["id"], 0.0) + classifier(fitted).intercept == pytest.approx(r["log_odds"], abs=1e-6)


def test_explained_words_push_towards_the_verdict(spark, sf001):
    rows = model.explain_verdicts(spark, sf001).collect()
    assert rows and all((r["weight"] > 0) == (r["risultato"] == "FAKE") and 1 <= r["rank"] <= 5 for r in rows)
    assert len({(r["id"], r["rank"]) for r in rows}) == len(rows)


def test_exposure_counts_every_served_request(spark, sf001):
    found = {r["day"]: r["n_found"] for r in lookups.lookup_hit_rate_daily(spark, sf001).collect() if r["n_found"]}
    rows = model.fake_exposure_daily(spark, sf001).collect()
    assert {r["day"]: r["n_served"] for r in rows} == found
    assert all(r["n_fake"] + r["n_true"] + r["n_unjudged"] == r["n_served"] for r in rows)


def test_reliability_covers_the_holdout(spark, sf001):
    rows = model.verdict_reliability(spark, sf001).collect()
    whole = model.evaluate_saved_model(spark, sf001).first()
    assert sum(r["n_rows"] for r in rows) == whole["n_test"]
    assert sum(r["n_right"] for r in rows) == whole["tp"] + whole["tn"]
