"""Keeping the verdict indexes complete and up to date.

A scoring stream that lost its checkpoint starts at the newest message and leaves a
gap in the index; ``backfill`` closes it. After a promotion, the index still holds the
former model's verdicts; ``rejudge`` replaces them.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import parse_events
from textverdict.model.pipeline import score
from textverdict.model.verdicts import with_verdict
from textverdict.sources.index_sink import append_documents, read_batch, read_documents
from textverdict.sources.verdict_index import VerdictIndex
from textverdict.streaming.scoring import MESSAGE_KEY, VERDICT_DOC_SCHEMA, index_dir, verdicts_of


def backfill(messages: DataFrame, model: PipelineModel, delivery_dir: str) -> DataFrame:
    """Score the messages without a verdict in a delivery folder, add their verdicts and return these.

    Only keys are compared, before anything is parsed or scored. A backfill's batch number
    is negative, below every number of the stream, so a verdict that the stream delivers
    meanwhile stays. One that was cut short can be run again.
    """
    spark, index = messages.sparkSession, index_dir(delivery_dir)
    judged = read_documents(spark, index, MESSAGE_KEY, schema=VERDICT_DOC_SCHEMA).select(*MESSAGE_KEY)
    missing = messages.join(judged, list(MESSAGE_KEY), "left_anti")
    batch_id = -time.time_ns()
    append_documents(verdicts_of(model, parse_events(missing, keep=(*MESSAGE_KEY, "kafka_ts"))), index, batch_id)
    return read_batch(spark, index, batch_id, VERDICT_DOC_SCHEMA)


def rejudge(spark: SparkSession, index: VerdictIndex, model: PipelineModel) -> DataFrame:
    """Judge every document of the index anew and replace all verdicts at once.

    Returns the documents with ``old_risultato, old_Probabilita`` and ``changed``, which is
    true if the verdict itself is another one.
    """

    def judged(documents: DataFrame) -> DataFrame:
        former = documents.withColumnsRenamed({"risultato": "old_risultato", "Probabilita": "old_Probabilita"})
        scored = with_verdict(score(model, former.withColumns({"title": F.col("titolo"), "text": F.col("testo")})))
        return scored.drop("title", "text", "p_true", "p_fake", "prediction").withColumn(
            "changed", F.col("risultato") != F.col("old_risultato"))

    return index.rewrite(spark, judged)
