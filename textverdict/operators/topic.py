"""Operators over the article topic: parsing, quarantine, replays, versions, audits.

The topic table has Kafka's shape: ``kafka_offset, kafka_partition, kafka_ts,
kafka_ts_type, topic, kafka_key, value``. Every operator here is a projection or
a partial aggregate keyed by what it reports, so hot payloads or hot article
ids are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.functions.events import (content_digest, event_time, is_json_object, parse_events, payload_text,
                                          utc_day, utc_hour)

UNPARSABLE = "(unparsable)"


def parse_article_events(events: DataFrame) -> DataFrame:
    """``kafka_offset, id, titolo, autore, testo, data, parsed`` for every message."""
    return parse_events(events, keep=("kafka_offset",))


def rejection_reason(parsed_events: DataFrame) -> DataFrame:
    """Add ``reason``: 'unparsable', 'no_title' or 'no_text', or null when the message can be scored."""
    return parsed_events.withColumn(
        "reason",
        F.when(~F.col("parsed"), F.lit("unparsable"))
        .when(F.col("titolo").isNull(), F.lit("no_title"))
        .when(F.col("testo").isNull(), F.lit("no_text")),
    )


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """``kafka_offset, reason`` for every message that cannot be scored."""
    return (
        rejection_reason(parse_article_events(events))
        .where(F.col("reason").isNotNull())
        .select("kafka_offset", "reason")
    )


def dedupe_event_replays(events: DataFrame) -> DataFrame:
    """One row per distinct payload: its earliest message and how many carried it.

    Null payloads form one group. ``min`` over ``(offset, ts)`` is combined
    map-side, so a payload sent many times costs one row per map task.
    """
    first = F.min(F.struct("kafka_offset", "kafka_ts")).alias("first")
    return (
        events.groupBy("value")
        .agg(first, F.count(F.lit(1)).alias("n_copies"))
        .select("first.kafka_offset", "first.kafka_ts", "value", "n_copies")
    )


def latest_event_per_article(events: DataFrame) -> DataFrame:
    """Per article id on the topic, its message with the largest offset, and the message count."""
    parsed = parse_article_events(events).where(F.col("id").isNotNull())
    latest = F.max(F.struct("kafka_offset", "titolo", "autore", "testo", "data")).alias("m")
    return (
        parsed.groupBy("id")
        .agg(latest, F.count(F.lit(1)).alias("n_messages"))
        .select("id", "m.kafka_offset", "m.titolo", "m.autore", "m.testo", "m.data", "n_messages")
    )


def reconcile_topic_with_table(articles: DataFrame, events: DataFrame, mark: int) -> DataFrame:
    """Per id in the table or on the topic: ``status, n_messages, below_mark``.

    'unpublished': table only; 'deleted': topic only; 'changed': the latest
    message differs from the table in title, author or text (nulls equal);
    'same' otherwise. One full outer join on id, both sides one row per id, with a
    digest in place of the texts.
    """
    latest = (parse_article_events(events).where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct("kafka_offset", content_digest("titolo", "autore", "testo").alias("content")))
                   .getField("content").alias("published"), F.count(F.lit(1)).alias("n_messages")))
    table = articles.select("id", content_digest("titolo", "autore", "testo").alias("content"))
    joined = table.join(latest, on="id", how="full_outer")
    status = (
        F.when(F.col("published").isNull(), F.lit("unpublished"))
        .when(F.col("content").isNull(), F.lit("deleted"))
        .when(F.col("content") != F.col("published"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "id",
        status.alias("status"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("long").alias("n_messages"),
        (F.col("id") <= F.lit(mark)).alias("below_mark"),
    )


def event_field_audit(events: DataFrame) -> DataFrame:
    """Messages grouped by their set of top-level keys (sorted, comma-joined)."""
    text = payload_text("value")
    keys = F.json_object_keys(text)
    fields = F.when(is_json_object(text), F.array_join(F.array_sort(F.array_distinct(keys)), ",")).otherwise(
        F.lit(UNPARSABLE))
    return (
        events.select(fields.alias("fields"), "kafka_offset")
        .groupBy("fields")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.min("kafka_offset").alias("first_offset"))
    )


def events_per_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: ``n_messages, n_rejected, n_replays``.

    A replay is a message whose payload equals that of a message with a smaller
    offset. Instead of a window over each payload (one task per hot payload), the
    replays of an hour are its non-null messages minus the distinct payloads
    whose first message falls in that hour; both sides are partial aggregates.
    Payloads are grouped by their SHA-256 digest and length, so the shuffle
    carries a few dozen bytes per distinct payload rather than the payload.
    """
    parsed = rejection_reason(parse_events(events, keep=("kafka_offset", "kafka_ts", "value")))
    per_hour = parsed.groupBy(utc_hour(F.col("kafka_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.count_if(F.col("value").isNotNull()).alias("n_valued"),
    )
    firsts = (
        events.where(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("digest"), F.octet_length("value").alias("n_bytes"))
        .agg(F.min(F.struct("kafka_offset", "kafka_ts")).getField("kafka_ts").alias("first_ts"))
        .groupBy(utc_hour(F.col("first_ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    return per_hour.join(firsts, on="hour", how="left").select(
        "hour", "n_messages", "n_rejected",
        (F.col("n_valued") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_replays"),
    )


def publication_wait(inserts: DataFrame, events: DataFrame, mark: int) -> DataFrame:
    """Per UTC day of storing: how many articles were published, wait or were missed, and the wait in seconds.

    An article is published at its earliest valid extraction time, so replays don't
    matter. Without one it waits if its id is above the cursor, else it was missed.
    Messages are reduced to one time per id before they meet the articles.
    """
    extracted = (parse_events(events).where(F.col("id").isNotNull())
                 .groupBy("id").agg(F.min(event_time(F.col("data"))).alias("extracted_at")))
    stored = inserts.where(F.col("inserted_at").isNotNull()).select("id", "inserted_at").join(extracted, "id", "left")
    published = F.col("extracted_at").isNotNull()
    above = F.col("id") > F.lit(mark)
    wait = F.unix_micros("extracted_at") - F.unix_micros("inserted_at")
    return stored.groupBy(utc_day(F.col("inserted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.count_if(published).alias("n_published"),
        F.count_if(~published & above).alias("n_waiting"),
        F.count_if(~published & ~above).alias("n_missed"),
        F.sum(wait.cast("decimal(20,0)")).cast("double").alias("total"),
        F.max(wait).alias("longest"),
    ).select("day", "n_stored", "n_published", "n_waiting", "n_missed",
             (F.try_divide("total", "n_published") / 1e6).alias("avg_wait"), (F.col("longest") / 1e6).alias("max_wait"))
