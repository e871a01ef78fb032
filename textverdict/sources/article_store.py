"""A versioned article table: each intake writes a complete new version.

Layout under the store folder::

    v-<uuid>/articles/     the table (Parquet)
    v-<uuid>/rejects/      what that intake rejected
    v-<uuid>/receipts/     where each accepted submission was stored
    _commits/<n>-<uuid>/   one small JSON dataset per committed version

A version becomes visible only when its commit record is written, after all
its data, and Spark's job commit makes that record appear whole. Readers take
the commit with the highest sequence number, so they see the old table or the
new one, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ArticleStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def new_version_dir(self) -> str:
        return f"{self.root}/v-{uuid.uuid4().hex}"

    def commit(self, spark: SparkSession, version_dir: str) -> None:
        """Make a fully written version the current one."""
        seq = time.time_ns()
        record = spark.createDataFrame([(seq, version_dir)], "seq LONG, version STRING")
        record.coalesce(1).write.json(f"{self.root}/_commits/{seq:020d}-{uuid.uuid4().hex}")

    def current_version(self, spark: SparkSession) -> str:
        try:
            commits = spark.read.schema("seq LONG, version STRING").json(f"{self.root}/_commits/*")
            row = commits.orderBy(F.desc("seq")).limit(1).first()
        except Exception as err:  # Spark reports a store without commits as a missing path
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            row = None
        if row is None:
            raise FileNotFoundError(f"no committed article table under {self.root}")
        return row["version"]

    def has_versions(self, spark: SparkSession) -> bool:
        try:
            self.current_version(spark)
        except FileNotFoundError:
            return False
        return True

    def read_all_receipts(self, spark: SparkSession) -> DataFrame:
        """Receipts of every committed intake."""
        commits = spark.read.schema("seq LONG, version STRING").json(f"{self.root}/_commits/*")
        return spark.read.parquet(*[f"{row['version']}/receipts" for row in commits.collect()])

    def read_articles(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.current_version(spark)}/articles")

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.current_version(spark)}/rejects")

    def read_receipts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.current_version(spark)}/receipts")
