"""The classifier and the streaming jobs: invariants rather than exact values,
since learned weights have no closed-form reference."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import functions as F

from textverdict.model.pipeline import ModelNotFoundError, load_model, save_model
from textverdict.plans import corpus, extraction, intake, model, streams, topic
from textverdict.plans.model import score_articles, trained_model
from textverdict.sources import tables
from textverdict.sources.article_store import ArticleStore


def test_training_report_adds_up(spark, sf001):
    report = model.train_verdict_model(spark, sf001).first()
    assert report["n_train"] + report["n_test"] == report["n_rows"]
    vocab = corpus.word_vector_vocabulary(spark, sf001)
    assert report["text_vocabulary"] == vocab.where("field = 'text'").count()
    assert report["title_vocabulary"] == vocab.where("field = 'title'").count()
    assert 0.0 <= report["auc_hard"] <= 1.0 and 0.0 <= report["auc_score"] <= 1.0


def test_probability_is_the_sigmoid_of_the_features(spark, sf001):
    fitted = model.fit_classifier(spark, sf001).first()
    features = {r["id"]: r["features"] for r in model.assemble_features(spark, sf001).collect()}
    for row in model.predict_holdout(spark, sf001).limit(25).collect():
        z = fitted["intercept"] + sum(w * x for w, x in zip(fitted["coefficients"], features[row["id"]]))
        sigmoid = 1.0 / (1.0 + math.exp(-z)) if z >= 0 else math.exp(z) / (1.0 + math.exp(z))
        assert row["p_fake"] == pytest.approx(sigmoid, abs=1e-9)
        assert row["prediction"] == (1.0 if row["p_fake"] > 0.5 else 0.0)


def test_unknown_words_dilute_the_embedding(spark, sf001):
    fitted, _, _ = trained_model(spark, sf001)
    w2v = next(s for s in fitted.stages if isinstance(s, Word2VecModel) and s.getOutputCol() == "text_vector")
    known = w2v.getVectors().first()["word"]
    df = spark.createDataFrame([([known],), ([known, "zz-not-a-word"],), (["zz-not-a-word"],), ([],)],
                               "text_words array<string>")
    vecs = [r["text_vector"].toArray() for r in w2v.transform(df).collect()]
    assert vecs[1] == pytest.approx(vecs[0] / 2)
    assert not vecs[2].any() and not vecs[3].any()


def test_save_and_reload_scores_the_same(spark, sf001):
    rows = model.save_and_reload_model(spark, sf001).collect()
    assert rows and all(r["p_fake_before"] == r["p_fake_after"] for r in rows)


def test_missing_model_is_an_error_naming_the_path(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="no-model-"), "absent")
    with pytest.raises(ModelNotFoundError, match="absent"):
        load_model(path)


def test_saving_never_replaces_something_that_is_not_a_model(spark, sf001):
    fitted, _, _ = trained_model(spark, sf001)
    folder = tempfile.mkdtemp(prefix="not-a-model-")
    keep = os.path.join(folder, "keep.txt")
    with open(keep, "w") as fh:
        fh.write("data")
    with pytest.raises(Exception):
        save_model(fitted, folder)
    assert os.path.exists(keep)


def test_saving_replaces_an_earlier_model(spark, sf001):
    fitted, _, _ = trained_model(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    save_model(fitted, path)
    save_model(fitted, path)
    assert len(load_model(path).stages) == len(fitted.stages)


def test_stream_verdicts_equal_batch_verdicts(spark, sf001):
    streamed = streams.score_event_stream(spark, sf001, console_rows=0)
    fitted, _, _ = trained_model(spark, sf001)
    parsed = topic.parse_article_events(spark, sf001).where("parsed AND titolo IS NOT NULL AND testo IS NOT NULL")
    batch = score_articles(fitted, parsed.select(F.col("kafka_offset").alias("id"), "autore", "titolo", "testo"))
    assert streamed.count() == batch.count()
    want = {(r["titolo"], r["testo"]): (r["risultato"], r["Probabilita"]) for r in batch.collect()}
    for r in streamed.collect():
        assert want[(r["titolo"], r["testo"])] == (r["risultato"], r["Probabilita"])
        assert 0.5 <= r["Probabilita"] <= 1.0


def test_published_articles_are_scored_once(spark, sf001):
    run = tempfile.mkdtemp(prefix="published-")
    pending = {r["id"]: r for r in extraction.articles_after_mark(spark, sf001).collect()}
    usable = {i for i, r in pending.items() if r["titolo"] is not None and r["testo"] is not None}
    for _ in range(2):  # the second round finds nothing new
        rows = streams.score_published_articles(spark, sf001, run_dir=run).collect()
        assert sorted(r["id"] for r in rows) == sorted(usable)
    assert all((r["autore"], r["titolo"], r["testo"]) == tuple(pending[r["id"]][1:]) for r in rows)
    assert {r["data"] for r in rows} == {"2024-04-01T00:00:00.000Z"}


def test_length_baseline_needs_a_finite_estimate(spark):
    schema = "label_index double, x1 double, x2 double, x3 double"

    def fit(rows):
        return model.length_baseline(spark.createDataFrame(rows, schema))

    spread = [(float(i % 7), float(i % 5), float(i % 3)) for i in range(60)]
    assert fit([(1.0, *x) for x in spread]) == [None] * 4
    assert fit([(float(x[0] > 3), *x) for x in spread]) == [None] * 4
    # separable but for ties on the border
    assert fit([(float(x[0] > 3 or (x[0] == 3 and i % 2)), *x) for i, x in enumerate(spread)]) == [None] * 4
    assert None not in fit([(float(i % 4 == 0), *x) for i, x in enumerate(spread)])


def test_windowed_stream_counts_cover_every_message(spark, sf001):
    windows = streams.messages_per_window_stream(spark, sf001)
    assert windows.agg(F.sum("n_messages")).first()[0] == tables.article_events(spark, sf001).count()
    hourly = streams.verdicts_per_hour_stream(spark, sf001)
    scored = topic.parse_article_events(spark, sf001).where("parsed AND titolo IS NOT NULL AND testo IS NOT NULL")
    assert hourly.agg(F.sum("n_scored")).first()[0] == scored.count()


def test_a_second_publish_round_publishes_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="publish-")
    tables.extract_marks(spark, sf001).write.parquet(f"{run}/marks")
    articles = tables.articles(spark, sf001)
    first = extraction.publish_round(spark, articles, spark.read.parquet(f"{run}/marks"), f"{run}/topic", f"{run}/marks")
    n_first = first.count()
    assert n_first == extraction.articles_after_mark(spark, sf001).count()
    second = extraction.publish_round(spark, articles, spark.read.parquet(f"{run}/marks"), f"{run}/topic", f"{run}/marks")
    assert second.count() == 0
    history = spark.read.parquet(f"{run}/marks")
    from textverdict.operators.extraction import cursor_value
    assert cursor_value(history) == articles.agg(F.max("id")).first()[0]


def test_intake_commits_whole_versions(spark, sf001):
    store_dir = tempfile.mkdtemp(prefix="store-")
    first = intake.intake_submissions(spark, sf001, store_dir=store_dir)
    n = first.count()
    store = ArticleStore(store_dir)
    v1 = store.current_version(spark)
    intake.intake_submissions(spark, sf001, store_dir=store_dir)
    assert store.current_version(spark) != v1
    assert store.read_articles(spark).count() == n
    assert store.read_rejects(spark).count() == intake.submission_errors(spark, sf001).count()


def test_frequent_terms_match_exact_counts(spark, sf001):
    words = corpus.remove_stop_words(spark, sf001).where("text_words IS NOT NULL").collect()
    counts: dict[str, int] = {}
    for r in words:
        for w in r["text_words"]:
            counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    got = {r["term"]: r["est_count"] for r in corpus.approx_frequent_terms(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[t] >= 0.0005 * n and abs(c - counts[t]) <= 0.0005 * n for t, c in got.items())


def test_distinct_author_estimate_is_within_five_percent(spark, sf001):
    parsed = topic.parse_article_events(spark, sf001).join(
        tables.article_events(spark, sf001).select("kafka_offset", "kafka_ts"), "kafka_offset")
    exact = {r["day"]: r["n"] for r in parsed.where("autore IS NOT NULL").groupBy(
        F.to_date("kafka_ts").alias("day")).agg(F.countDistinct("autore").alias("n")).collect()}
    for r in topic.distinct_authors_per_day_approx(spark, sf001).collect():
        assert abs(r["n_authors"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_edited_articles_are_compared_version_by_version(spark, sf001):
    rows = model.verdicts_changed_by_edits(spark, sf001).collect()
    changed = topic.reconcile_topic_with_table(spark, sf001).where("status = 'changed'").count()
    assert len(rows) <= changed
    for r in rows:
        assert r["verdict_changed"] == (r["published_verdict"] != r["current_verdict"])
        assert 0.5 <= r["published_confidence"] <= 1.0 and 0.5 <= r["current_confidence"] <= 1.0


def test_length_baseline_is_the_maximum_likelihood_fit(spark, sf001):
    import numpy as np

    from textverdict.plans.model import _length_features, _rows

    data = _length_features(_rows(spark, sf001, "train")).collect()
    y = np.array([r["label_index"] for r in data])
    x = np.array([[1.0, r["x1"], r["x2"], r["x3"]] for r in data])
    w = np.zeros(4)
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-x @ w))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-12:
            break
    got = model.fit_length_baseline(spark, sf001).first()
    assert got["n_train"] == len(data)
    assert [got["intercept"], got["w1"], got["w2"], got["w3"]] == pytest.approx(list(w), rel=1e-6, abs=1e-8)


def test_verdict_index_keeps_the_latest_scorable_message_per_article(spark, sf001):
    got = {r["id"]: r["kafka_offset"] for r in streams.verdict_index_by_article(spark, sf001).collect()}
    scorable = topic.parse_article_events(spark, sf001).where(
        "parsed AND id IS NOT NULL AND titolo IS NOT NULL AND testo IS NOT NULL")
    want = {r["id"]: r["m"] for r in scorable.groupBy("id").agg(F.max("kafka_offset").alias("m")).collect()}
    assert got == want


def test_training_refuses_an_empty_corpus(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    data_dir = tempfile.mkdtemp(prefix="empty-corpus-")
    # File bodies made up for the test, all malformed, so no row survives reading.
    bodies = [("a.json", '[{"title": "t", "text": '), ("b.json", "not json"), ("c.json", "[]")]
    pq.write_table(pa.Table.from_pylist([{"file_name": f, "body": b} for f, b in bodies]),
                   os.path.join(data_dir, "corpus_files.parquet"))
    with pytest.raises(ValueError, match="refusing to train"):
        model.train_from_json_files(spark, data_dir)
    empty = spark.createDataFrame([], "title string, text string, label_index double")
    from textverdict.model.pipeline import fit_verdict_model
    with pytest.raises(ValueError, match="empty corpus"):
        fit_verdict_model(empty)


def test_json_file_training_repeats_its_split(spark, sf001):
    first = model.train_from_json_files(spark, sf001, seed=7).first()
    second = model.train_from_json_files(spark, sf001, seed=7).first()
    assert (first["n_rows"], first["n_train"], first["n_test"]) == (second["n_rows"], second["n_train"], second["n_test"])
    assert first["n_train"] + first["n_test"] == first["n_rows"]


def test_hourly_verdict_windows_equal_a_batch_count(spark, sf001):
    from textverdict.functions.events import parse_events, utc_hour
    from textverdict.streaming.scoring import verdicts_of

    fitted, _, _ = trained_model(spark, sf001)
    scored = verdicts_of(fitted, parse_events(tables.article_events(spark, sf001), keep=("kafka_partition", "kafka_offset", "kafka_ts")))
    want = {r["h"]: (r["n"], r["f"]) for r in scored.groupBy(utc_hour(F.col("kafka_ts")).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("risultato") == "FAKE").alias("f")).collect()}
    got = {r["window_start"]: (r["n_scored"], r["n_fake"]) for r in streams.verdicts_per_hour_stream(spark, sf001).collect()}
    assert got == want


def test_an_empty_article_store_has_no_current_table(spark):
    store = ArticleStore(tempfile.mkdtemp(prefix="empty-store-"))
    with pytest.raises(FileNotFoundError, match="no committed article table"):
        store.read_articles(spark)
