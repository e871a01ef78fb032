"""Jobs that keep state between runs, run twice, and strict JSON messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textverdict.functions.events import parse_events
from textverdict.plans import extraction, intake, model, streams
from textverdict.sources import tables
from textverdict.sources.article_store import ArticleStore

ARTICLES = "id long, autore string, titolo string, testo string"
SUBMISSIONS = "request_id string, received_at timestamp, id long, titolo string, testo string, autore string"
MARKS = "source string, mark long, updated_at timestamp"


def write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_intakes_build_on_each_other(spark, tmp_path):
    write(spark, [(i, "a", "t", "x") for i in range(1, 51)], ARTICLES, tmp_path, "articles")
    store = str(tmp_path / "store")
    at = spark.sql("select timestamp'2024-01-01' as t").first()["t"]
    for day, expected in (("one", 53), ("two", 56), ("two", 56)):
        write(spark, [(f"{day}{i}", at, None, "t", "x", "a") for i in range(3)], SUBMISSIONS, tmp_path, "submissions")
        assert intake.intake_submissions(spark, str(tmp_path), store_dir=store).count() == expected
    assert ArticleStore(store).read_articles(spark).select("id").distinct().count() == 56


@pytest.mark.parametrize("year", [2023, 2025, 2090])
def test_a_second_round_publishes_only_what_is_new(spark, tmp_path, year):
    data, marks, topic = str(tmp_path), str(tmp_path / "history"), str(tmp_path / "topic")
    write(spark, [(i, "a", "t", "x") for i in range(1, 51)], ARTICLES, data, "articles")
    at = spark.sql(f"select timestamp'{year}-01-01' as t").first()["t"]
    write(spark, [("articoli", 10, at)], MARKS, data, "extract_marks")
    assert extraction.publish_new_articles(spark, data, topic_dir=topic, marks_dir=marks).count() == 40
    assert extraction.publish_new_articles(spark, data, topic_dir=topic, marks_dir=marks).count() == 0
    write(spark, [(i, "a", "t", "x") for i in range(1, 54)], ARTICLES, data, "articles")
    assert extraction.publish_new_articles(spark, data, topic_dir=topic, marks_dir=marks).count() == 3


def test_a_changed_corpus_is_trained_anew(spark, tmp_path):
    # made up: two kinds of texts, enough of each to fit on
    rows = [(i, f"title {i % 2}", f"{'good news' if i % 2 else 'bad rumour'} number {i}", "REAL" if i % 2 else "FAKE")
            for i in range(200)]
    for n in (200, 100):
        write(spark, rows[:n], "id long, title string, text string, label string", tmp_path, "corpus")
        assert model.train_verdict_model(spark, str(tmp_path)).first()["n_rows"] == n


def test_the_trained_model_tells_classes_apart(spark, sf001):
    report = model.trained_model(spark, sf001)[2]
    assert report.auc_score >= 0.6


def test_messages_of_two_partitions_each_get_a_verdict(spark, sf0001, tmp_path):
    events = tables.article_events(spark, sf0001).where("kafka_offset < 40").withColumn("kafka_partition", F.lit(0))
    both = events.unionByName(events.withColumn("kafka_partition", F.lit(1)))
    both.coalesce(1).write.parquet(str(tmp_path / "article_events.parquet"))
    path = model.trained_model(spark, sf0001)[1]
    found = streams.score_event_stream(spark, str(tmp_path), model_path=path, console_rows=0)
    scorable = parse_events(both).where("parsed and titolo is not null and testo is not null")
    assert found.count() == scorable.count() > 0


@pytest.mark.parametrize(("payload", "parsed", "title"), [
    ('{"id":1,"titolo":"a"}', True, "a"), (' {"titolo":"a"}\n', True, "a"), ("{}", True, None),
    ('{"id":1}{"id":2}', False, None), ('{"id":1},{"id":2}', False, None), ('{"id":1} junk }', False, None),
    ("{'id':1}", False, None), ('{"titolo":"a\nb"}', False, None), ('[{"titolo":"a"}]', False, None),
    ('{"titolo":"a","titolo":"b"}', False, None), ("", False, None), (None, False, None), ("1", False, None),
    ('{"titolo":true}', True, None), ('{"titolo":{"a":1}}', True, None), ('{"titolo":[1]}', True, None),
    ('{"titolo":1.50}', True, "1.50"), ('{"titolo": 7}', True, "7"), ('{"x":{"titolo":2},"titolo":1e3}', True, "1e3"),
    ('{"titolo":null}', True, None), ('{"titolo":"1.50"}', True, "1.50")])
def test_messages_are_whole_json_objects(spark, payload, parsed, title):
    row = parse_events(spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary"))).first()
    assert (row["parsed"], row["titolo"]) == (parsed, title)
