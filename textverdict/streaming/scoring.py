"""Scoring the article topic as a stream.

The model is loaded once, before the query starts, and applied once to the
streaming DataFrame, so each micro-batch only runs the already-planned
scoring. Messages that cannot be scored (not a JSON object, or without a title
or a text) carry a rejection reason; they go through the model on empty
strings, which cannot fail, and are routed to the rejects instead of the index.
One ``foreachBatch`` delivers every batch to all sinks: the verdict index
(keyed, so a redone batch overwrites itself), the rejects folder and,
optionally, the console. Progress is kept in the checkpoint, so a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textverdict.functions.events import parse_events
from textverdict.model.live import LiveModel
from textverdict.model.pipeline import ModelNotFoundError, load_model, score
from textverdict.model.verdicts import with_verdict
from textverdict.operators.topic import rejection_reason
from textverdict.sources.index_sink import append_documents

#: Verdict document columns: the wire names of the index.
VERDICT_DOC_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "id", "autore", "titolo", "testo", "data", "risultato",
                       "Probabilita")
VERDICT_DOC_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, id BIGINT, autore STRING, titolo STRING, "
                      "testo STRING, data STRING, risultato STRING, Probabilita DOUBLE")
REJECT_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, reason STRING"
#: What identifies a message: offsets repeat from partition to partition.
MESSAGE_KEY = ("kafka_partition", "kafka_offset")


def verdicts_of(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Verdict documents for parsed messages that have a title and a text."""
    usable = parsed.where(F.col("parsed") & F.col("titolo").isNotNull() & F.col("testo").isNotNull()).select(
        *MESSAGE_KEY, "kafka_ts", "id", "autore", "titolo", "testo", "data",
        F.col("titolo").alias("title"), F.col("testo").alias("text"))
    return with_verdict(score(model, usable)).select(*VERDICT_DOC_COLUMNS)


def score_events(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """Verdict documents plus ``reason`` for every parsed message (batch or stream).

    Rows with a reason are scored on empty strings and must not be used as
    verdicts; the caller routes them by ``reason``.
    """
    safe = parsed.select(
        *MESSAGE_KEY, "kafka_ts", "id", "autore", "titolo", "testo", "data", "reason",
        F.when(F.col("reason").isNull(), F.col("titolo")).otherwise(F.lit("")).alias("title"),
        F.when(F.col("reason").isNull(), F.col("testo")).otherwise(F.lit("")).alias("text"))
    return with_verdict(score(model, safe)).select(*VERDICT_DOC_COLUMNS, "reason")


def index_dir(delivery_dir: str) -> str:
    """The verdict documents of a delivery folder."""
    return f"{delivery_dir}/kind=verdict"


def rejects_dir(delivery_dir: str) -> str:
    """The quarantined messages of a delivery folder."""
    return f"{delivery_dir}/kind=reject"


VerdictSink = Callable[[DataFrame, int], None]


def deliver_batch(delivery_dir: str, console_rows: int = 0, extra_sinks: Sequence[VerdictSink] = ()):
    """The ``foreachBatch`` function: write one scored batch to every sink.

    Verdicts and rejects leave in a single write job, split into the
    ``kind=verdict`` and ``kind=reject`` subfolders of the delivery folder.
    Each extra sink (for example an Elasticsearch index keyed by partition and offset) is
    called with the batch's verdicts and its id, from the same scored rows.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        kind = F.when(F.col("reason").isNull(), F.lit("verdict")).otherwise(F.lit("reject"))
        if not console_rows and not extra_sinks:
            append_documents(batch.withColumn("kind", kind), delivery_dir, batch_id, partition_by="kind")
            return
        scored = batch.persist()
        try:
            append_documents(scored.withColumn("kind", kind), delivery_dir, batch_id, partition_by="kind")
            verdicts = scored.where(F.col("reason").isNull()).select(*VERDICT_DOC_COLUMNS)
            for sink in extra_sinks:
                sink(verdicts, batch_id)
            if console_rows:
                verdicts.drop("kafka_ts").show(console_rows, truncate=40)
        finally:
            scored.unpersist()

    return deliver


def start_scoring(events: DataFrame, model: PipelineModel, delivery_dir: str, checkpoint: str,
                  console_rows: int = 0, query_name: str | None = None,
                  extra_sinks: Sequence[VerdictSink] = ()) -> StreamingQuery:
    """Start the scoring query over a stream with the topic's columns (a topic table or Kafka)."""
    parsed = rejection_reason(parse_events(events, keep=(*MESSAGE_KEY, "kafka_ts")))
    writer = (score_events(model, parsed).writeStream
              .foreachBatch(deliver_batch(delivery_dir, console_rows, extra_sinks))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_live_scoring(events: DataFrame, live: LiveModel, delivery_dir: str, checkpoint: str) -> StreamingQuery:
    """Start a scoring query that takes up newly promoted models while it runs.

    Every micro-batch looks up which models serve its offsets and loads those it doesn't
    have yet. Documents also carry ``model``, the path of the model that judged them. A
    batch that is redone after a stop gives the same verdicts if promotions name the
    offset after which they hold.
    """
    parsed = rejection_reason(parse_events(events, keep=(*MESSAGE_KEY, "kafka_ts")))
    deliver, loaded = deliver_batch(delivery_dir), {}

    def score_and_deliver(batch: DataFrame, batch_id: int) -> None:
        offset = F.col("kafka_offset")
        first, last = batch.agg(F.min(offset), F.max(offset)).first()
        if first is None:
            return
        ranges = [r for r in live.ranges(batch.sparkSession) if r[0] < last and first <= r[1]]
        if not ranges or ranges[-1][0] >= first:
            raise ModelNotFoundError(live.root)
        models = {path: loaded.get(path) or load_model(path) for _, _, path in ranges}
        loaded.clear()
        loaded.update(models)
        scored = [score_events(models[path], batch.where((offset > above) & (offset <= up_to))).withColumn("model", F.lit(path))
                  for above, up_to, path in ranges]
        deliver(reduce(DataFrame.unionByName, scored), batch_id)

    return parsed.writeStream.foreachBatch(score_and_deliver).option("checkpointLocation", checkpoint).start()
