"""Topic streams: files that arrive later, restarts, extra sinks and the options for Kafka."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textverdict.operators.topic import parse_article_events
from textverdict.plans.model import trained_model
from textverdict.plans.streams import score_across_restart
from textverdict.sources import tables
from textverdict.sources.index_sink import read_documents
from textverdict.sources.topic_source import kafka_options, read_event_stream
from textverdict.streaming.scoring import REJECT_SCHEMA, VERDICT_DOC_SCHEMA, index_dir, rejects_dir, start_scoring


def _topic_copy(spark, data_dir: str) -> str:
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(tables.table_path(data_dir, tables.ARTICLE_EVENTS))
    pq.write_table(table, os.path.join(folder, "part-00000.parquet"))
    return folder


def _append_messages(folder: str, first_offset: int, n: int) -> None:
    # Messages made up for the test: new articles published after the stream started.
    rows = []
    for i in range(n):
        body = {"id": 900000 + i, "titolo": f"Late title {i}", "autore": "desk", "testo": f"late body {i} text",
                "@timestamp": "2024-04-01T00:00:00.000Z"}
        rows.append({"kafka_offset": first_offset + i, "kafka_partition": 0,
                     "kafka_ts": pa.scalar(1711929600000000 + i, type=pa.timestamp("us", tz="UTC")).as_py(),
                     "kafka_ts_type": 0, "topic": "articles-feed", "kafka_key": None,
                     "value": json.dumps(body).encode()})
    schema = pq.read_schema(os.path.join(folder, "part-00000.parquet"))
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"part-{first_offset:08d}.parquet"))


def test_a_restart_resumes_after_the_last_committed_message(spark, sf0001):
    folder = _topic_copy(spark, sf0001)
    n_backlog = tables.article_events(spark, sf0001).count()
    next_offset = tables.article_events(spark, sf0001).agg(F.max("kafka_offset")).first()[0] + 1
    model, _, _ = trained_model(spark, sf0001)
    run = tempfile.mkdtemp(prefix="restart-")
    for extra in (0, 2):
        if extra:
            _append_messages(folder, next_offset, extra)
        query = start_scoring(read_event_stream(spark, folder), model, f"{run}/delivery", f"{run}/cp")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    index = spark.read.parquet(index_dir(f"{run}/delivery"))
    rejects = read_documents(spark, rejects_dir(f"{run}/delivery"), "kafka_offset", schema=REJECT_SCHEMA)
    offsets = [r["kafka_offset"] for r in index.select("kafka_offset").collect()]
    assert len(offsets) == len(set(offsets))
    assert len(offsets) + rejects.count() == n_backlog + 2


def test_a_stream_stopped_part_way_scores_every_message_once(spark, sf0001):
    run = tempfile.mkdtemp(prefix="part-way-")
    events = tables.article_events(spark, sf0001)
    events.repartitionByRange(5, "kafka_offset").write.parquet(f"{run}/topic")
    verdicts = score_across_restart(spark, f"{run}/topic", trained_model(spark, sf0001)[1], run, stop_after_batches=2)
    usable = parse_article_events(events).where("parsed AND titolo IS NOT NULL AND testo IS NOT NULL")
    assert sorted(r[0] for r in verdicts.select("kafka_offset").collect()) == \
        sorted(r[0] for r in usable.select("kafka_offset").collect())
    batches = spark.read.parquet(index_dir(f"{run}/delivery")).select("_batch").distinct().count()
    assert batches > 2


def test_kafka_gets_start_and_rate_limit():
    assert kafka_options("broker:9092", "articles", "earliest", 5) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "articles", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5"}
    assert kafka_options("broker:9092", "articles")["startingOffsets"] == "latest"
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092", "articles")


def test_extra_sinks_get_each_batch_of_verdicts(spark, sf0001):
    model, _, _ = trained_model(spark, sf0001)
    seen = []
    run = tempfile.mkdtemp(prefix="sinks-")
    query = start_scoring(read_event_stream(spark, tables.table_path(sf0001, tables.ARTICLE_EVENTS)), model, f"{run}/delivery", f"{run}/cp",
                          extra_sinks=[lambda df, batch: seen.append((batch, df.count()))])
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    index = spark.read.parquet(index_dir(f"{run}/delivery"))
    assert [b for b, _ in seen] == list(range(len(seen)))
    assert sum(n for _, n in seen) == index.count()
