"""Column functions on small hand-built rows, odd ones included."""

from __future__ import annotations

import json

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from textverdict.functions.events import EVENT_SCHEMA, is_json_object, parse_events, serialize_event, utc_text
from textverdict.functions.stopwords import ENGLISH_STOP_WORDS
from textverdict.functions.text import fold_author, tokens, trim_outer
from textverdict.operators.corpus import stop_word_free

# Strings made up for the test: doubled, leading and trailing white space, empty
# and blank values, curly apostrophes, control separators and non-ASCII letters.
ODD_TEXTS = ["The  Cat, sat.", " a b  ", "a\n\nb", "", "   ", "a b", "Don't don’t THE the,",
             "x\x0by\x0cz\rw", "\tLead", "ÉCOLE Straße"]


def test_stop_words_are_sparks_english_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_match_the_ml_tokenizer(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    ours = df.select("text", tokens("text").alias("ours"))
    theirs = Tokenizer(inputCol="text", outputCol="ml").transform(ours)
    for row in theirs.collect():
        assert row["ours"] == row["ml"], row["text"]


def test_tokens_and_stop_words_on_odd_values(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "text string")
    rows = {r["text"]: (r["t"], r["w"]) for r in df.select(
        "text", tokens("text").alias("t"), stop_word_free(tokens("text")).alias("w")).collect()}
    assert rows["The  Cat, sat."] == (["the", "", "cat,", "sat."], ["", "cat,", "sat."])
    assert rows[" a b  "] == (["", "a", "b"], ["", "b"])
    assert rows["a\n\nb"] == (["a", "", "b"], ["", "b"])
    assert rows[""] == ([""], [""])
    assert rows["   "] == ([], [])
    assert rows["a b"] == (["a b"], ["a b"])
    assert rows["Don't don’t THE the,"][1] == ["don’t", "the,"]
    assert rows[None] == (None, None)


def test_trim_removes_unicode_outer_space_only(spark):
    # Values made up for the test, with the outer white space submissions carry.
    values = [" An pent　", "\tGlot Sciquuzaint﻿", " ", "\t\n", "a  b", None, " x "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(trim_outer("v")).collect()]
    assert out == ["An pent", "Glot Sciquuzaint", "", "", "a  b", None, "x"]
    twice = [r[0] for r in df.select(trim_outer(trim_outer("v"))).collect()]
    assert twice == out


def test_author_folding_ignores_case_space_and_unicode_form(spark):
    # Author names made up for the test, in several spellings of the same name.
    forms = ["Desk Centrale", " desk centrale\t", "DESK CENTRALE　", "José", "José", " "]
    df = spark.createDataFrame([(v,) for v in forms], "v string")
    keys = [r[0] for r in df.select(fold_author("v")).collect()]
    assert keys[0] == keys[1] == keys[2] == "desk centrale"
    assert keys[3] == keys[4] == "josé"
    assert keys[5] is None


def test_event_parsing_is_lenient_per_field_and_strict_per_message(spark):
    # Payloads made up for the test, covering the malformed shapes a topic can carry.
    payloads = ['{"id":1,"titolo":"x","z":2}', '{"id":"7","titolo":5}', "nope", "", None,
                '{"id":1},', '[{"id":1}]', '{"id":2,"titolo":null,"@timestamp":"2024-01-01T00:00:01.000Z"}']
    df = spark.createDataFrame([(i, p.encode() if p is not None else None) for i, p in enumerate(payloads)],
                               "kafka_offset long, value binary")
    rows = {r["kafka_offset"]: r for r in parse_events(df, keep=("kafka_offset",)).collect()}
    assert (rows[0]["id"], rows[0]["titolo"], rows[0]["parsed"]) == (1, "x", True)
    assert (rows[1]["id"], rows[1]["titolo"], rows[1]["parsed"]) == (None, "5", True)
    for k in (2, 3, 4, 5, 6):
        assert rows[k]["parsed"] is False and rows[k]["id"] is None and rows[k]["titolo"] is None
    assert (rows[7]["id"], rows[7]["titolo"], rows[7]["data"]) == (2, None, "2024-01-01T00:00:01.000Z")


def test_serialized_events_parse_back_to_the_row(spark):
    rows = [(1, "Té", None, " untrimmed\t"), (2, None, "desk", 'quote " and \\ slash')]
    df = spark.createDataFrame(rows, "id long, titolo string, autore string, testo string")
    at = F.lit("2024-01-02 03:04:05.678").cast("timestamp")
    out = df.select("id", serialize_event(F.col("id"), F.col("titolo"), F.col("autore"), F.col("testo"),
                                          utc_text(at, "UTC")).alias("value")).collect()
    for (id_, titolo, autore, testo), row in zip(rows, sorted(out, key=lambda r: r["id"])):
        obj = json.loads(row["value"])
        assert set(obj) == {"id", "titolo", "autore", "testo", "@timestamp"}
        assert (obj["id"], obj["titolo"], obj["autore"], obj["testo"]) == (id_, titolo, autore, testo)
        assert obj["@timestamp"] == "2024-01-02T03:04:05.678Z"
    back = parse_events(spark.createDataFrame(out).withColumn("value", F.col("value").cast("binary")))
    assert sorted((r["id"], r["titolo"], r["autore"], r["testo"]) for r in back.collect()) == rows


def test_json_object_check(spark):
    df = spark.createDataFrame([('{"a":1}',), (' {"a":1} ',), ('{"a":1},',), ('[1]',), ('{"a":',)], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True, True, False, False, False]


def test_confidence_buckets_hold_their_lower_bound(spark):
    from textverdict.functions.labels import confidence_bucket

    values = [0.5, 0.599, 0.6, 0.7, 0.8, 0.9, 0.999, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    assert [r[0] for r in df.select(confidence_bucket(F.col("p"))).collect()] == [0.5, 0.5, 0.6, 0.7, 0.8, 0.9, 0.9, 0.9]
