"""Incremental extraction of the article table into the article topic.

The extraction cursor is the highest article id already published. Its history
is kept as rows ``source, mark, updated_at``; the current value of a source is
its latest row. One extraction round publishes every article with an id strictly
above the cursor as a JSON event, then stores the largest published id as the
new cursor. Rows edited at or below the cursor, or committed late below it, are
never published by such a round; ``missed_articles`` finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textverdict.functions.events import content_digest, parse_events, serialize_event, utc_text

#: Name of the live cursor of the article table.
ARTICLES_SOURCE = "articoli"


def current_marks(marks: DataFrame) -> DataFrame:
    """``source, mark, updated_at``: per source, its row with the latest updated_at.

    Ties on updated_at go to the largest mark, a null mark losing to any value.
    One partial aggregate, so a long history is never gathered in one place.
    """
    latest = F.max(F.struct("updated_at", F.col("mark").isNotNull().alias("has_mark"), "mark")).alias("m")
    return marks.groupBy("source").agg(latest).select("source", "m.mark", "m.updated_at")


def cursor_value(marks: DataFrame, source: str = ARTICLES_SOURCE) -> int:
    """The current cursor of one source as a number; 0 when it has no row or a null mark.

    Only this single value reaches the driver.
    """
    row = current_marks(marks.where(F.col("source") == F.lit(source))).first()
    return int(row["mark"]) if row is not None and row["mark"] is not None else 0


def articles_after_mark(articles: DataFrame, mark: int) -> DataFrame:
    """Articles with an id strictly above the mark; the filter reaches the Parquet scan."""
    return articles.where(F.col("id") > F.lit(mark))


def next_mark(articles: DataFrame, mark: int) -> DataFrame:
    """One row: ``previous, n_published, next`` (next is the largest published id, or previous)."""
    pending = articles_after_mark(articles, mark)
    return pending.agg(
        F.lit(mark).cast("long").alias("previous"),
        F.count(F.lit(1)).alias("n_published"),
        F.coalesce(F.max("id"), F.lit(mark)).cast("long").alias("next"),
    )


def serialize_articles(articles: DataFrame, at: Column, session_tz: str) -> DataFrame:
    """``id, value``: each article as the JSON event of the topic, stamped with ``at`` in UTC."""
    stamp = utc_text(at, session_tz)
    value = serialize_event(F.col("id"), F.col("titolo"), F.col("autore"), F.col("testo"), stamp)
    return articles.select("id", value.alias("value"))


def mark_row(source: str, mark_col: Column, at: Column) -> list[Column]:
    return [F.lit(source).alias("source"), mark_col.cast("long").alias("mark"), at.alias("updated_at")]


def missed_articles(articles: DataFrame, events: DataFrame, mark: int) -> DataFrame:
    """``id, reason`` of the articles up to the cursor whose stored version the topic lacks.

    'missed': no message has the id; 'changed': the latest one differs in title,
    author or text. Digests are compared, so no text is shuffled.
    """
    latest = (parse_events(events, keep=("kafka_offset",)).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max(F.struct("kafka_offset", content_digest("titolo", "autore", "testo").alias("content")))
                                 .getField("content").alias("published")))
    stored = articles.where(F.col("id") <= F.lit(mark)).select("id", content_digest("titolo", "autore", "testo").alias("content"))
    return (stored.join(latest, "id", "left").where(~F.col("content").eqNullSafe(F.col("published")))
            .select("id", F.when(F.col("published").isNull(), "missed").otherwise("changed").alias("reason")))
