"""Jobs of incremental extraction: the cursor, the pending rows and one publish round."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.operators import extraction as ops
from textverdict.session import fresh_dir, session_time_zone
from textverdict.sources import tables
from textverdict.sources.tables import has_files
from textverdict.sources.topic_sink import append_to_topic, read_topic

#: Extraction time used when a job is not given one.
DEFAULT_AT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def _at_column(at: dt.datetime):
    return F.lit(at).cast("timestamp")


def current_extraction_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cursor name: its latest stored value."""
    return ops.current_marks(tables.extract_marks(spark, data_dir))


def articles_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles not yet extracted: id strictly above the live cursor."""
    mark = ops.cursor_value(tables.extract_marks(spark, data_dir))
    return ops.articles_after_mark(tables.articles(spark, data_dir), mark).select("id", "autore", "titolo", "testo")


def next_extraction_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor to store after one round: previous, rows published and next."""
    mark = ops.cursor_value(tables.extract_marks(spark, data_dir))
    return ops.next_mark(tables.articles(spark, data_dir), mark)


def serialize_article_events(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Every article as the JSON message of the topic, stamped with ``at``."""
    return ops.serialize_articles(tables.articles(spark, data_dir), _at_column(at), session_time_zone(spark))


def publish_round(spark: SparkSession, articles: DataFrame, marks: DataFrame, topic_dir: str,
                  marks_dir: str, at: dt.datetime = DEFAULT_AT,
                  source: str = ops.ARTICLES_SOURCE) -> DataFrame:
    """One extraction round from a table and a cursor history.

    Appends the rows above the cursor to the topic, then the new cursor to the history
    at ``marks_dir``, only after the publish succeeded. The new cursor is taken from the messages written, and is
    dated now, or just after the history's latest row if that lies ahead. Returns
    this round's ``id, value`` rows as read back from the topic.
    """
    mark = ops.cursor_value(marks, source)
    pending = ops.articles_after_mark(articles, mark)
    first = append_to_topic(ops.serialize_articles(pending, _at_column(at), session_time_zone(spark)), topic_dir)
    published = read_topic(spark, topic_dir, from_offset=first).select("id", "value")
    new_mark = published.agg(F.coalesce(F.max("id"), F.lit(mark)).alias("mark")).first()["mark"]
    latest = marks.where(F.col("source") == source).agg(F.max("updated_at").alias("at"))
    dated = F.greatest(F.current_timestamp(), F.col("at") + F.expr("INTERVAL 1 MILLISECOND"))
    latest.select(*ops.mark_row(source, F.lit(new_mark), dated)).write.mode("append").parquet(marks_dir)
    return published


def publish_new_articles(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT,
                         topic_dir: str | None = None, marks_dir: str | None = None) -> DataFrame:
    """One extraction round over the stored tables.

    A new cursor history at ``marks_dir`` starts from the stored one; later rounds
    with the same ``marks_dir`` go on from where the last one ended.
    """
    run = fresh_dir(spark, "extract")
    topic_dir = topic_dir or f"{run}/topic"
    marks_dir = marks_dir or f"{run}/marks"
    if not has_files(spark, marks_dir):
        tables.extract_marks(spark, data_dir).write.mode("append").parquet(marks_dir)
    history = spark.read.parquet(marks_dir)
    return publish_round(spark, tables.articles(spark, data_dir), history, topic_dir, marks_dir, at)


def republish_articles(spark: SparkSession, articles: DataFrame, events: DataFrame, mark: int, topic_dir: str,
                       at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Publish every article up to the cursor whose stored version is missing from ``events``.

    One message per article is appended to the topic, behind all that it holds; the
    cursor stays. Returns ``id, reason, value`` of what was published. With these
    messages on the topic, a second run publishes nothing.
    """
    missed = ops.missed_articles(articles, events, mark)
    messages = ops.serialize_articles(articles, _at_column(at), session_time_zone(spark))
    report = f"{fresh_dir(spark, 'republish')}/messages"
    missed.join(messages, "id").select("id", "reason", "value").write.parquet(report)
    published = spark.read.parquet(report)
    last = events.agg(F.max("kafka_offset")).first()[0]
    append_to_topic(published, topic_dir, after=-1 if last is None else last)
    return published


def republish_missed_articles(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AT,
                              topic_dir: str | None = None) -> DataFrame:
    """Repair the topic: publish articles that extraction has passed by, edits included."""
    return republish_articles(
        spark, tables.articles(spark, data_dir), tables.article_events(spark, data_dir),
        ops.cursor_value(tables.extract_marks(spark, data_dir)),
        topic_dir or f"{fresh_dir(spark, 'repair')}/topic", at)
