"""Jobs over the article topic: parsing, quarantine, replays, audits and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import event_time, parse_events, utc_day
from textverdict.operators import extraction, topic as ops
from textverdict.sources import tables

#: Relative accuracy asked of the distinct-author estimate (HyperLogLog++).
AUTHOR_COUNT_RSD = 0.01
#: Accuracy of the delay quantiles: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def parse_article_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded into the five event fields, with ``parsed``."""
    return ops.parse_article_events(tables.article_events(spark, data_dir))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be scored, with the reason."""
    return ops.quarantine_bad_events(tables.article_events(spark, data_dir))


def dedupe_event_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per distinct payload, with the number of copies."""
    return ops.dedupe_event_replays(tables.article_events(spark, data_dir))


def latest_event_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent published version of each article on the topic."""
    return ops.latest_event_per_article(tables.article_events(spark, data_dir))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, stale and deleted articles: the table against what the topic published."""
    mark = extraction.cursor_value(tables.extract_marks(spark, data_dir))
    return ops.reconcile_topic_with_table(
        tables.articles(spark, data_dir), tables.article_events(spark, data_dir), mark)


def event_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages grouped by the set of top-level fields they carry."""
    return ops.event_field_audit(tables.article_events(spark, data_dir))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic traffic per UTC hour with its replayed and unusable parts."""
    return ops.events_per_hour(tables.article_events(spark, data_dir))


def distinct_authors_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: messages with an author, and an estimate of distinct authors."""
    parsed = parse_events(tables.article_events(spark, data_dir), keep=("kafka_ts",))
    return (
        parsed.where(F.col("autore").isNotNull())
        .groupBy(utc_day(F.col("kafka_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_messages"),
             F.approx_count_distinct("autore", rsd=AUTHOR_COUNT_RSD).alias("n_authors"))
    )


def publish_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: how long messages took from extraction to the broker (p50, p95, p99)."""
    parsed = parse_events(tables.article_events(spark, data_dir), keep=("kafka_ts",))
    stamped = parsed.select("kafka_ts", event_time(F.col("data")).alias("extracted_at")).where(
        F.col("extracted_at").isNotNull())
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("extracted_at")) / F.lit(1_000_000.0)
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        stamped.groupBy(utc_day(F.col("kafka_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_messages"), quantiles.alias("q"))
        .select("day", "n_messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))
    )


def publication_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long stored articles wait until they are published, per day of storing."""
    mark = extraction.cursor_value(tables.extract_marks(spark, data_dir))
    return ops.publication_wait(tables.article_inserts(spark, data_dir), tables.article_events(spark, data_dir), mark)
