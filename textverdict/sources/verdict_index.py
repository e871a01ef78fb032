"""The verdict index by article: batches of verdicts, merged now and then into a snapshot.

Every batch of verdicts is written as a dataset of its own and then logged. Readers
take the last snapshot and the batches since, and keep for each article the verdict of
its message with the largest offset. Compaction writes that as the next snapshot and
logs it together with the names of the batches it merged; from then on nobody reads
those batches, so reading costs as much as there are articles, however often they were
judged.

A batch's name stands for its content, as a streaming query's batch id does. A batch
that is appended again therefore replaces itself, or changes nothing if it is merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.sources.version_log import VersionLog

_PAYLOAD = ("kafka_partition", "autore", "titolo", "testo", "data", "risultato", "Probabilita")
_SCHEMA = ("id BIGINT, kafka_offset BIGINT, kafka_partition INT, autore STRING, titolo STRING, testo STRING, data STRING, "
           "risultato STRING, Probabilita DOUBLE, n_merged BIGINT")


class VerdictIndex:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._log = VersionLog(f"{self.root}/log", "path STRING, batches ARRAY<STRING>, is_snapshot BOOLEAN")

    def append(self, verdicts: DataFrame, batch: str) -> None:
        """Add a batch of verdicts; those without an article id can't be indexed and are left out."""
        path = f"{self.root}/batch-{uuid.uuid4().hex}"
        (verdicts.where(F.col("id").isNotNull()).select("id", "kafka_offset", *_PAYLOAD, F.lit(1).cast("long").alias("n_merged"))
         .write.parquet(path))
        self._log.append(verdicts.sparkSession, path, [batch], False)

    def _state(self, spark: SparkSession) -> tuple[str | None, dict[str, str]]:
        """The last snapshot's path and, by name, those of the batches that no snapshot has merged."""
        snapshot, merged, open_batches = None, set(), {}
        for record in self._log.records(spark):
            if record["is_snapshot"]:
                snapshot = record["path"]
                merged.update(record["batches"])
            else:
                open_batches[record["batches"][0]] = record["path"]
        return snapshot, {name: path for name, path in open_batches.items() if name not in merged}

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per article: its latest verdict, and ``n_merged``, how many messages it was chosen from."""
        snapshot, open_batches = self._state(spark)
        return self._documents(spark, snapshot, open_batches)

    def _documents(self, spark: SparkSession, snapshot: str | None, open_batches: dict[str, str]) -> DataFrame:
        paths = [*([snapshot] if snapshot else []), *open_batches.values()]
        if not paths:
            return spark.createDataFrame([], _SCHEMA)
        documents = spark.read.schema(_SCHEMA).parquet(*paths)
        if not open_batches:
            return documents
        latest = F.max(F.struct("kafka_offset", *_PAYLOAD)).alias("latest")
        return documents.groupBy("id").agg(latest, F.sum("n_merged").alias("n_merged")).select("id", "latest.*", "n_merged")

    def compact(self, spark: SparkSession) -> DataFrame:
        """Merge all batches into a new snapshot and return it."""
        if self._state(spark)[1]:
            self.rewrite(spark, lambda documents: documents)
        return self.read(spark)

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace all documents at once by what ``change`` makes of them, and return that.

        Readers see the old documents until the new ones are complete. Columns that
        ``change`` adds are returned, but are no part of the index.
        """
        snapshot, open_batches = self._state(spark)
        path = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        changed = change(self._documents(spark, snapshot, open_batches))
        changed.write.parquet(path)
        self._log.append(spark, path, list(open_batches), True)
        return spark.read.schema(changed.schema).parquet(path)
