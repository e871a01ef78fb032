"""A log of small records of which the last one counts.

Each record is a JSON dataset of its own, which Spark's job commit makes appear
whole. Whoever reads the log sees the state before a record or after it, so a record
written after the data that it names switches readers from old to new data at once.
One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


class VersionLog:
    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder.rstrip("/"), schema

    def records(self, spark: SparkSession) -> list[Row]:
        """All records in the order of writing; each also has its time of writing, ``seq``."""
        try:
            found = spark.read.schema(f"seq LONG, {self.schema}").json(f"{self.folder}/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(found, key=lambda record: record["seq"])

    def latest(self, spark: SparkSession) -> Row | None:
        found = self.records(spark)
        return found[-1] if found else None

    def append(self, spark: SparkSession, *values) -> None:
        seq = time.time_ns()
        (spark.createDataFrame([(seq, *values)], f"seq LONG, {self.schema}").coalesce(1)
         .write.json(f"{self.folder}/{seq:020d}-{uuid.uuid4().hex}"))
