"""Streaming reads of the article topic.

In production the topic is Kafka and ``read_kafka_stream`` reads it. Without a
broker, a topic is a Parquet folder with Kafka's columns, to which every publish
adds files; Spark's own file stream reads it, and its checkpoint keeps which files
are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textverdict.sources.tables import read_file_stream

TOPIC_COLUMNS = ("kafka_offset", "kafka_partition", "kafka_ts", "kafka_ts_type", "topic", "kafka_key", "value")


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic folder at ``path`` as a stream with Kafka's columns, from its first message."""
    return read_file_stream(spark, path.rstrip("/"), max_files_per_trigger).select(*TOPIC_COLUMNS)


def kafka_options(bootstrap_servers: str, topic: str, starting: str = "latest",
                  max_per_trigger: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source: where a first start begins, and how many messages a micro-batch takes at most."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting}
    if max_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return options


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest",
                      max_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream with the same column names as a topic folder."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, starting, max_per_trigger))
    return reader.load().selectExpr(
        "offset AS kafka_offset", "partition AS kafka_partition", "timestamp AS kafka_ts",
        "timestampType AS kafka_ts_type", "topic", "key AS kafka_key", "value")
