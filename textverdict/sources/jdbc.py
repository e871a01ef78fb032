"""The article table in a relational database, read and written over JDBC.

Reads are split into ranges of the id key so that executors read in parallel
and a filter such as ``id > mark`` is pushed into each range query; writes
append. The JDBC driver of the database must be on the classpath, and
credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE_COLUMNS = ("id", "autore", "titolo", "testo")


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest id, computed by the database (one row comes back)."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_articles_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                       num_partitions: int, bounds: tuple[int, int] | None = None) -> DataFrame:
    """The article table, read as ``num_partitions`` parallel id ranges."""
    lo, hi = bounds or id_bounds(spark, url, table, properties)
    return spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=properties).select(*ARTICLE_COLUMNS)


def append_articles_jdbc(articles: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append article rows to the table."""
    articles.select(*[F.col(c) for c in ARTICLE_COLUMNS]).write.jdbc(url, table, mode="append",
                                                                      properties=properties)
