"""Promotion, tuning, offsets, index compaction and rejects, on small made-up or stored rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from textverdict.functions.text import tokens, trim_outer
from textverdict.model.live import LiveModel, outscores
from textverdict.model.pipeline import ModelNotFoundError, classifier, load_model
from textverdict.model.selection import best_strength
from textverdict.plans import model
from textverdict.sources.submissions import read_submissions
from textverdict.sources.topic_sink import append_to_topic
from textverdict.sources.verdict_index import VerdictIndex


def test_inner_white_space_costs_linear_time(spark):
    spaces = F.repeat(F.lit(" "), F.col("id").cast("int"))
    wide = spark.range(1_000_000, 1_000_001).select(F.concat(F.lit("  a"), spaces, F.lit("b \t ")).alias("v"))
    start = time.monotonic()
    row = wide.select(F.length(trim_outer("v")).alias("trimmed"), F.size(tokens("v")).alias("tokens")).first()
    assert (row["trimmed"], row["tokens"]) == (1_000_002, 1_000_003)
    assert time.monotonic() - start < 20


def test_documents_that_are_no_objects_are_set_aside(spark, tmp_path):
    # Documents made up for the test, three of them deliberately not JSON objects.
    good = ['{"request_id": "a", "titolo": " T ", "id": 7}', '{"testo": "x\\ny", "extra": [1]}']
    bad = ['{"request_id": "b", "titolo": "cut', '[{"request_id": "c"}]', "7"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "documents.json").write_text("\n".join([good[0], *bad, "", good[1]]))
    rows = read_submissions(spark, str(tmp_path / "in"), rejects_dir=str(tmp_path / "rejects"))
    assert sorted((r["request_id"] or "", r["id"], r["titolo"], r["testo"]) for r in rows.collect()) == [
        ("", None, None, "x\ny"), ("a", 7, " T ", None)]
    assert sorted(r["document"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect()) == sorted(bad)


def test_every_message_has_an_offset_of_its_own(spark, tmp_path):
    topic = str(tmp_path / "topic")
    rounds = [[1, 2, 4, 9], [3, 5], [], [10, 11], [2]]
    for ids in rounds:
        append_to_topic(spark.createDataFrame([(i, "{}") for i in ids], "id long, value string"), topic)
    offsets = sorted(r["kafka_offset"] for r in spark.read.parquet(topic).collect())
    assert len(set(offsets)) == sum(map(len, rounds))
    first = append_to_topic(spark.createDataFrame([(1, "{}")], "id long, value string"), topic, after=500)
    assert first == 501 > offsets[-1]


def _verdicts(spark, rows):
    return spark.createDataFrame(
        [(0, offset, None, i, "a", "t", "x", None, verdict, 0.9) for i, offset, verdict in rows],
        "kafka_partition int, kafka_offset long, kafka_ts timestamp, id long, autore string, titolo string, testo string, "
        "data string, risultato string, Probabilita double")


def test_a_compacted_index_equals_the_open_one(spark, tmp_path):
    batches = {"a": [(1, 5, "FAKE"), (2, 6, "TRUE"), (None, 7, "TRUE")], "b": [(1, 3, "TRUE"), (3, 8, "FAKE")], "c": [(2, 9, "FAKE")]}
    expected = [(1, 5, "FAKE", 2), (2, 9, "FAKE", 2), (3, 8, "FAKE", 1)]

    def documents(df):
        return sorted((r["id"], r["kafka_offset"], r["risultato"], r["n_merged"]) for r in df.collect())

    once, often = VerdictIndex(str(tmp_path / "once")), VerdictIndex(str(tmp_path / "often"))
    assert once.read(spark).isEmpty() and once.compact(spark).isEmpty()
    for name, rows in batches.items():
        for index in (once, often):
            index.append(_verdicts(spark, rows), name)
        often.compact(spark)
    once.append(_verdicts(spark, batches["c"]), "c")  # a batch redone after a stop
    assert documents(once.read(spark)) == documents(once.compact(spark)) == documents(often.read(spark)) == expected
    once.append(_verdicts(spark, batches["a"]), "a")
    assert documents(once.compact(spark)) == expected
    assert not any("batch-" in path for path in once.read(spark).inputFiles())


def test_only_a_better_candidate_replaces_the_live_model(spark, sf001, tmp_path):
    live = LiveModel(str(tmp_path / "live"))
    with pytest.raises(ModelNotFoundError):
        live.load(spark)
    for _ in range(2):
        before = live.serving(spark)
        rows = {r["model"]: r for r in model.retrain_and_promote(spark, sf001, live_dir=live.root).collect()}
        won = outscores(rows["candidate"]["auc_score"], rows["live"]["auc_score"])
        assert (rows["candidate"]["serves"], rows["live"]["serves"]) == (won, not won)
        assert live.serving(spark)["n_train"] == rows["candidate" if won else "live"]["n_train"]
        assert won or before is None or live.serving(spark) == before
        live.load(spark)
    assert not outscores(0.7, 0.7) and not outscores(None, 0.1) and not outscores(0.7, None)


def test_the_chosen_strength_is_trained_and_saved(spark, sf0001, tmp_path):
    rows = model.tune_classifier(spark, sf0001, model_path=str(tmp_path / "tuned")).collect()
    chosen = [r["strength"] for r in rows if r["chosen"]]
    assert [r["strength"] for r in rows] == list(model.STRENGTHS) and len(chosen) == 1
    assert chosen[0] == best_strength(model.STRENGTHS, [r["mean_auc"] for r in rows])
    assert classifier(load_model(str(tmp_path / "tuned"))).getRegParam() == chosen[0]
    assert best_strength((0.0, 0.1, 0.2), [None] * 3) == 0.0 and best_strength((0.0, 0.1, 0.2), [0.5, 0.8, 0.8]) == 0.1
