"""Publishing JSON messages to the article topic.

A message is a ``value`` and nothing else: no key, one message per row. With
a Kafka cluster the rows go through Spark's Kafka sink; without one they are
appended to a Parquet folder that stands for the topic, with the columns that a
broker would add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import EVENT_SCHEMA
from textverdict.sources.version_log import VersionLog


def topic_rows(messages: DataFrame, topic: str = "articles", first_offset: int = 0) -> DataFrame:
    """``id, value`` messages with Kafka's columns.

    The offset is the article's id plus ``first_offset``: ids are unique and grow in
    the order of publishing, so no pass over the rows is needed to number them.
    """
    return messages.select(
        (F.col("id").cast("long") + first_offset).alias("kafka_offset"), F.lit(0).alias("kafka_partition"),
        F.current_timestamp().alias("kafka_ts"), F.lit(0).alias("kafka_ts_type"), F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("kafka_key"), F.col("value").cast("binary").alias("value"))


def offset_log(topic_dir: str) -> VersionLog:
    """The log, beside the topic folder, of the offsets that publishing has taken."""
    return VersionLog(f"{topic_dir.rstrip('/')}-offsets", "first_offset LONG, next_offset LONG")


def append_to_topic(messages: DataFrame, topic_dir: str, after: int = -1) -> int:
    """Append ``id, value`` messages with unique ids to a topic folder; returns their smallest offset.

    Every message gets an offset of its own, above ``after`` and above all that earlier
    calls gave out. A range of offsets is logged as taken before its messages are
    written, so a job that fails in between leaves a gap and never a double.
    """
    spark, log = messages.sparkSession, offset_log(topic_dir)
    last = log.latest(spark)
    first = max(last["next_offset"] if last else 0, after + 1)
    ids = messages.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    low = ids["low"] if ids["low"] is not None else 0
    if ids["low"] is not None:
        log.append(spark, first, first + ids["high"] - low + 1)
    topic_rows(messages, first_offset=first - low).write.mode("append").parquet(topic_dir)
    return first


def append_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append the rows to a Kafka topic (needs Spark's Kafka connector on the classpath)."""
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def read_topic(spark: SparkSession, topic_dir: str, from_offset: int = 0) -> DataFrame:
    """The messages of a topic folder from an offset on, with the article id parsed from each."""
    messages = (spark.read.parquet(topic_dir).where(F.col("kafka_offset") >= from_offset)
                .select(F.col("value").cast("string").alias("value")))
    return messages.select(F.from_json("value", EVENT_SCHEMA).getField("id").alias("id"), "value")
