"""Jobs over article lookups and the stored article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textverdict.operators import lookups as ops
from textverdict.sources import tables


def article_by_id(spark: SparkSession, data_dir: str, article_id: int | None = 1) -> DataFrame:
    """One stored article by id, or no row."""
    return ops.article_by_id(tables.articles(spark, data_dir), article_id)


def lookup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article-by-id request answered with the article or a not-found row."""
    return ops.lookup_articles(tables.lookups(spark, data_dir), tables.articles(spark, data_dir))


def lookup_hit_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and how many found their article."""
    return ops.lookup_hit_rate_daily(tables.lookups(spark, data_dir), tables.articles(spark, data_dir))


def top_requested_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most requested article ids and whether each exists."""
    return ops.top_requested_articles(tables.lookups(spark, data_dir), tables.articles(spark, data_dir), k)


def top_authors_by_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten authors with the most stored articles (ties by name in code-point order)."""
    counts = (
        tables.articles(spark, data_dir)
        .where(F.col("autore").isNotNull())
        .groupBy("autore")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )
    top = counts.orderBy(F.desc("n_articles"), F.asc("autore")).limit(k)
    order = Window.orderBy(F.desc("n_articles"), F.asc("autore"))
    return top.select(F.row_number().over(order).alias("rank"), "autore", "n_articles")
