"""Answers to documents, gaps in the index, new models over old verdicts and under a running stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textverdict.model.live import MAX_OFFSET, LiveModel
from textverdict.model.pipeline import ModelNotFoundError
from textverdict.model.upkeep import backfill, rejudge
from textverdict.operators.corpus import field_words, modelling_rows
from textverdict.plans import model
from textverdict.plans.intake import answer_documents
from textverdict.plans.streams import index_by_article, run_scoring
from textverdict.sources import tables
from textverdict.sources.article_store import ArticleStore
from textverdict.sources.index_sink import read_documents
from textverdict.sources.topic_source import read_event_stream
from textverdict.streaming.scoring import MESSAGE_KEY, VERDICT_DOC_SCHEMA, index_dir, start_live_scoring


def test_every_document_is_answered(spark, tmp_path):
    # Documents made up for the test; three of them are deliberately broken.
    good = '{"received_at": "2024-01-0%dT00:00:00Z", "titolo": " T ", "testo": "x", "autore": "A"%s}'
    documents = {
        "new": good % (2, ""), "edit": good % (1, ', "id": 7'), "blank": good.replace(" T ", " ") % (1, ""),
        "cut": good[:40], "array": f"[{good % (1, '')}]", "number": "7", "none": None,
    }
    rows = spark.createDataFrame([*documents.items(), ("new", documents["new"])], "request_id string, document string")
    articles = spark.createDataFrame([(7, "B", "old", "old"), (9, "C", "c", "c")], "id long, autore string, titolo string, testo string")
    store, rejects = str(tmp_path / "store"), str(tmp_path / "unreadable")
    stored = {"new": ("stored", None, 10, "at/10"), "edit": ("stored", None, 7, "at/7")}
    for _ in range(2):
        answers = answer_documents(spark, rows, articles, store, rejects, base="at/").collect()
        assert len(answers) == len(documents)
        assert {a["request_id"]: tuple(a)[1:] for a in answers} == stored | {
            "blank": ("invalid", {"titolo": "Inserire titolo"}, None, None),
            **{name: ("unreadable", None, None, None) for name in ("cut", "array", "number", "none")}}
        assert sorted(map(tuple, ArticleStore(store).read_articles(spark).collect())) == [
            (7, "A", "T", "x"), (9, "C", "c", "c"), (10, "A", "T", "x")]
    kept = {(r["request_id"], r["document"]) for r in spark.read.parquet(rejects).collect()}
    assert kept == {(name, documents[name]) for name in ("cut", "array", "number", "none")}


def test_a_backfill_closes_the_gap_and_nothing_else(spark, sf0001, tmp_path):
    fitted, path, _ = model.trained_model(spark, sf0001)
    messages, delivery = tables.article_events(spark, sf0001), str(tmp_path / "delivery")

    def verdicts():
        found = read_documents(spark, index_dir(delivery), MESSAGE_KEY, schema=VERDICT_DOC_SCHEMA).collect()
        return {(r["kafka_partition"], r["kafka_offset"]): r for r in found}

    messages.where("kafka_offset % 3 > 0").write.parquet(str(tmp_path / "topic"))
    run_scoring(spark, str(tmp_path / "topic"), path, delivery, str(tmp_path / "checkpoint"), console_rows=0)
    before = verdicts()
    added = backfill(messages, fitted, delivery).collect()
    after = verdicts()
    assert added and all(r["kafka_offset"] % 3 == 0 for r in added)
    assert len(after) == len(before) + len(added) and before.items() <= after.items()
    assert backfill(messages, fitted, delivery).isEmpty() and verdicts() == after
    assert backfill(messages, fitted, str(tmp_path / "new")).count() == len(after)


def test_a_new_model_judges_the_whole_index(spark, sf0001, tmp_path):
    fitted = model.trained_model(spark, sf0001)[0]
    index = index_by_article(spark, tables.table_path(sf0001, tables.ARTICLE_EVENTS), fitted, str(tmp_path))
    before = sorted(map(tuple, index.read(spark).collect()), key=repr)
    flipped = index.rewrite(spark, lambda documents: documents.withColumn(
        "risultato", F.when(F.col("risultato") == "FAKE", "TRUE").otherwise("FAKE")))
    assert flipped.count() == len(before)
    assert rejudge(spark, index, fitted).where("changed and risultato <> old_risultato").count() == len(before)
    assert sorted(map(tuple, index.read(spark).select(*flipped.columns).collect()), key=repr) == sorted(before, key=repr)
    assert rejudge(spark, index, fitted).where("changed or Probabilita <> old_Probabilita").isEmpty()


def test_offsets_decide_which_model_judges(spark, tmp_path):
    live = LiveModel(str(tmp_path))
    assert live.ranges(spark) == []
    live.promote(spark, "a", 1)
    live.promote(spark, "b", 1, after_offset=50)
    live.promote(spark, "c", 1, after_offset=80)
    assert live.ranges(spark) == [(80, MAX_OFFSET, "c"), (50, 80, "b"), (-1, 50, "a")]
    live.promote(spark, "d", 1, after_offset=60)
    assert live.ranges(spark) == [(60, MAX_OFFSET, "d"), (50, 60, "b"), (-1, 50, "a")]
    live.promote(spark, "e", 1)
    assert live.ranges(spark) == [(-1, MAX_OFFSET, "e")]


def test_a_stream_read_again_keeps_each_message_with_its_model(spark, sf0001, tmp_path):
    path = model.trained_model(spark, sf0001)[1]
    live, topic = LiveModel(str(tmp_path / "live")), tables.table_path(sf0001, tables.ARTICLE_EVENTS)

    def judged_by(name):
        query = start_live_scoring(read_event_stream(spark, topic), live, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        found = read_documents(spark, index_dir(str(tmp_path / name)), MESSAGE_KEY, schema=f"{VERDICT_DOC_SCHEMA}, model STRING")
        return {r["kafka_offset"]: r["model"] for r in found.collect()}

    with pytest.raises(Exception, match=ModelNotFoundError.__name__):
        judged_by("without-model")
    live.promote(spark, path, 1)
    other = live.new_path()
    model.save_model(model.load_model(path), other)
    live.promote(spark, other, 1, after_offset=20)
    first = judged_by("first")
    assert first and all(used == (other if offset > 20 else path) for offset, used in first.items())
    assert judged_by("second") == first


def test_vocabularies_come_from_the_training_rows(spark, sf0001):
    rows = {r["features"]: r for r in model.compare_text_features(spark, sf0001).collect()}
    train = modelling_rows(tables.corpus(spark, sf0001)).where("split = 'train'")
    assert rows["terms"]["n_features"] == field_words(train).select("field", "word").distinct().count()
    assert rows["vectors"]["n_features"] == 110 and rows["trigrams"]["n_features"] > 0
