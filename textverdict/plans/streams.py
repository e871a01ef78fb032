"""Streaming jobs over the article topic and the article table.

Each job starts a Structured Streaming query on a stored table (as a topic or
as an append-only file stream), runs it until everything available has been
processed, stops it and returns what its sink holds. Checkpoints and sinks go
to fresh folders below the session's work folder unless paths are given, so a
caller that passes the same checkpoint again resumes where the last run
stopped.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import parse_events
from textverdict.functions.labels import VERDICT_FAKE
from textverdict.model.pipeline import load_model
from textverdict.operators import extraction
from textverdict.operators.intake import DEFAULT_RECEIPT_BASE
from textverdict.plans.extraction import DEFAULT_AT, publish_new_articles, publish_round
from textverdict.plans.intake import intake_submissions
from textverdict.plans.model import trained_model
from textverdict.session import fresh_dir, session_time_zone
from textverdict.sources import tables
from textverdict.sources.index_sink import append_documents, read_documents
from textverdict.sources.topic_sink import read_topic, topic_rows
from textverdict.sources.topic_source import read_event_stream
from textverdict.sources.verdict_index import VerdictIndex
from textverdict.streaming.scoring import (
    MESSAGE_KEY,
    REJECT_SCHEMA,
    VERDICT_DOC_SCHEMA,
    index_dir,
    rejects_dir,
    start_scoring,
    verdicts_of,
)
from textverdict.streaming.windows import open_window_counts, start_window_counts, windowed_counts

#: Allowed lateness of broker time in the windowed counts.
LATENESS = "2 hours"

VERDICT_COLUMNS = ("id", "autore", "titolo", "testo", "data", "risultato", "Probabilita")


def _drain(query) -> None:
    """Run a query until all available input is processed, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _topic_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.ARTICLE_EVENTS)


def _model(spark: SparkSession, data_dir: str, model_path: str | None):
    """The saved model at ``model_path``, or the session's model fitted on this folder."""
    return load_model(model_path) if model_path else trained_model(spark, data_dir)[0]


def run_scoring(spark: SparkSession, topic_path: str, model_path: str, delivery_dir: str, checkpoint: str,
                console_rows: int = 20, max_files_per_trigger: int | None = None,
                stop_after_batches: int | None = None) -> None:
    """Score a topic folder as a stream into a delivery folder (verdict index and rejects);
    optionally stop after some committed batches, or at the topic's end if that comes first."""
    events = read_event_stream(spark, topic_path, max_files_per_trigger)
    query = start_scoring(events, load_model(model_path), delivery_dir, checkpoint, console_rows)
    if stop_after_batches is None:
        _drain(query)
        return
    try:
        while query.isActive:
            progress, status = query.lastProgress, query.status
            if progress is not None and (progress["batchId"] >= stop_after_batches - 1 or not (
                    status["isDataAvailable"] or status["isTriggerActive"])):
                break
            time.sleep(0.05)
        if query.exception() is not None:
            raise query.exception()
    finally:
        query.stop()


def _delivered(spark: SparkSession, delivery_dir: str) -> DataFrame:
    return read_documents(spark, index_dir(delivery_dir), MESSAGE_KEY, schema=VERDICT_DOC_SCHEMA)


def score_event_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       run_dir: str | None = None, console_rows: int = 20) -> DataFrame:
    """Score every message of the topic from its first offset; verdicts to the index and the console."""
    run = run_dir or fresh_dir(spark, "score-stream")
    path = model_path or trained_model(spark, data_dir)[1]
    run_scoring(spark, _topic_path(data_dir), path, f"{run}/delivery", f"{run}/checkpoint", console_rows)
    return _delivered(spark, f"{run}/delivery").select(*VERDICT_COLUMNS)


def score_published_articles(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT,
                             model_path: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Publish the articles above the cursor, then score them from the topic that this wrote.

    With the same ``run_dir`` again, the stored cursor and checkpoint add only what
    was stored since: articles already published get no second message or verdict.
    """
    run = run_dir or fresh_dir(spark, "score-published")
    path = model_path or trained_model(spark, data_dir)[1]
    publish_new_articles(spark, data_dir, at, topic_dir=f"{run}/topic", marks_dir=f"{run}/marks")
    run_scoring(spark, f"{run}/topic", path, f"{run}/delivery", f"{run}/checkpoint", console_rows=0)
    return _delivered(spark, f"{run}/delivery").select(*VERDICT_COLUMNS)


def scoring_rejects(spark: SparkSession, run_dir: str) -> DataFrame:
    """The quarantined messages of a scoring run: ``kafka_partition, kafka_offset, reason``."""
    return read_documents(spark, rejects_dir(f"{run_dir}/delivery"), MESSAGE_KEY, schema=REJECT_SCHEMA)


def score_across_restart(spark: SparkSession, topic_path: str, model_path: str, run_dir: str,
                         stop_after_batches: int = 2) -> DataFrame:
    """Stop the scoring stream after some committed batches of one file each, restart it on the
    same checkpoint and finish; every message's verdict ends up in the index exactly once."""
    args = (spark, topic_path, model_path, f"{run_dir}/delivery", f"{run_dir}/checkpoint")
    run_scoring(*args, console_rows=0, max_files_per_trigger=1, stop_after_batches=stop_after_batches)
    run_scoring(*args, console_rows=0)
    return _delivered(spark, f"{run_dir}/delivery").select("kafka_partition", "kafka_offset", *VERDICT_COLUMNS)


def index_by_article(spark: SparkSession, topic_path: str, model: PipelineModel, run_dir: str) -> VerdictIndex:
    """Score a topic as a stream that also indexes every verdict under its article id.

    A document is only replaced by one from a larger offset (as a search index with
    external versioning does), so replays and restarts overwrite instead of duplicating.
    """
    index = VerdictIndex(f"{run_dir}/by-article")

    def add_batch(verdicts: DataFrame, batch_id: int) -> None:
        index.append(verdicts, str(batch_id))

    _drain(start_scoring(read_event_stream(spark, topic_path), model, f"{run_dir}/delivery", f"{run_dir}/checkpoint",
                         extra_sinks=[add_batch]))
    return index


def verdict_index_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current verdict per article of the topic."""
    index = index_by_article(spark, _topic_path(data_dir), _model(spark, data_dir, None), fresh_dir(spark, "score-by-article"))
    return index.read(spark).select("id", "kafka_offset", "autore", "titolo", "testo", "data", "risultato", "Probabilita")


def _final_windows(spark: SparkSession, stream: DataFrame, rows: DataFrame, width: str,
                   aggregates: dict, schema: str, run: str) -> DataFrame:
    """Run a windowed count in append mode to the end of the input, then add the windows
    the watermark has not passed yet."""
    counts = windowed_counts(stream, width, LATENESS, aggregates)
    _drain(start_window_counts(counts, f"{run}/windows", f"{run}/checkpoint"))
    emitted = spark.read.schema(schema).parquet(f"{run}/windows")
    last = emitted.agg(F.max("window_start").alias("m")).first()["m"]
    return emitted.unionByName(open_window_counts(rows, width, aggregates, last))


def verdicts_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages and fake verdicts per hour of broker time, each hour emitted once final."""
    run = fresh_dir(spark, "verdicts-per-hour")
    model = _model(spark, data_dir, None)
    aggregates = {
        "n_scored": F.count(F.lit(1)),
        "n_fake": F.count_if(F.col("risultato") == VERDICT_FAKE),
    }

    def scored(events: DataFrame) -> DataFrame:
        return verdicts_of(model, parse_events(events, keep=(*MESSAGE_KEY, "kafka_ts")))

    return _final_windows(spark, scored(read_event_stream(spark, _topic_path(data_dir))),
                          scored(tables.article_events(spark, data_dir)), "1 hour", aggregates,
                          "window_start TIMESTAMP, n_scored BIGINT, n_fake BIGINT", run)


def messages_per_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages and payload bytes per ten-minute window of broker time, each window
    emitted once final."""
    run = fresh_dir(spark, "messages-per-window")
    aggregates = {
        "n_messages": F.count(F.lit(1)),
        "n_bytes": F.coalesce(F.sum(F.coalesce(F.length("value"), F.lit(0))), F.lit(0)).cast("long"),
    }
    return _final_windows(spark, read_event_stream(spark, _topic_path(data_dir)),
                          tables.article_events(spark, data_dir), "10 minutes", aggregates,
                          "window_start TIMESTAMP, n_messages BIGINT, n_bytes BIGINT", run)


def publish_articles_stream(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                            checkpoint: str | None = None, trigger_seconds: int = 5) -> DataFrame:
    """Publish the article table as JSON messages, treating it as an append-only file stream.

    The file source's checkpoint replaces the id cursor: a restart publishes
    only files not yet published, and the file sink commits each batch once.
    Each message is stamped with the processing time of its batch.
    """
    run = fresh_dir(spark, "publish-stream")
    topic_dir = topic_dir or f"{run}/topic"
    checkpoint = checkpoint or f"{run}/checkpoint"
    stream = tables.read_table_stream(spark, data_dir, tables.ARTICLES)
    messages = extraction.serialize_articles(stream, F.current_timestamp(), session_time_zone(spark))
    query = (topic_rows(messages).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(processingTime=f"{trigger_seconds} seconds")
             .start(topic_dir))
    _drain(query)
    return read_topic(spark, topic_dir)


def submission_to_verdict(spark: SparkSession, data_dir: str, at=DEFAULT_AT,
                          base: str = DEFAULT_RECEIPT_BASE) -> DataFrame:
    """Intake, one extraction round from the live cursor, then scoring of the published messages.

    Writes the intake rejects and the new table version, the published messages
    and the advanced cursor, and the verdicts to the index. Returns one verdict
    per published article that has a title and a text.
    """
    run = fresh_dir(spark, "submission-to-verdict")
    table_after = intake_submissions(spark, data_dir, store_dir=f"{run}/store", base=base)
    tables.extract_marks(spark, data_dir).write.parquet(f"{run}/marks")
    published = publish_round(spark, table_after, spark.read.parquet(f"{run}/marks"), f"{run}/topic",
                              f"{run}/marks", at)
    model = _model(spark, data_dir, None)
    parsed = parse_events(published.select("id", F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
                                           F.lit(None).cast("timestamp").alias("kafka_ts"), "value"),
                          keep=(*MESSAGE_KEY, "kafka_ts"))
    verdicts = verdicts_of(model, parsed)
    append_documents(verdicts, f"{run}/index", 0)
    docs = read_documents(spark, f"{run}/index", MESSAGE_KEY, schema=VERDICT_DOC_SCHEMA)
    return docs.select("id", "autore", "titolo", "testo", "risultato", "Probabilita")
