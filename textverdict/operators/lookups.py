"""Article lookups by id: answering requests and measuring them.

Lookups are heavily skewed (one article may draw a fifth of all requests), so
the per-request answer joins hot ids from a broadcast of their rows, and every
report pre-aggregates requests per id before touching the article table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textverdict.functions.events import utc_day
from textverdict.operators.skew import skew_join


def article_by_id(articles: DataFrame, article_id: int | None) -> DataFrame:
    """The stored row with that id, or no row; the equality reaches the Parquet scan."""
    if article_id is None:
        return articles.select("id", "autore", "titolo", "testo").limit(0)
    return articles.where(F.col("id") == F.lit(article_id)).select("id", "autore", "titolo", "testo")


def lookup_articles(lookups: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per request, repeats kept: the article's fields or a not-found row.

    Null ids skip the join, and the most requested articles are joined from a
    broadcast of just their rows (see ``skew_join``), so no task holds a hot id.
    """
    stored = articles.select(
        F.col("id").alias("article_id"), "autore", "titolo", "testo", F.lit(True).alias("found"))
    return skew_join(lookups, stored, "article_id", how="left").select(
        "requested_at", "article_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "autore", "titolo", "testo",
    )


def _known_ids(articles: DataFrame) -> DataFrame:
    return articles.select(F.col("id").alias("article_id"), F.lit(True).alias("found"))


def lookup_hit_rate_daily(lookups: DataFrame, articles: DataFrame) -> DataFrame:
    """Per UTC day: ``n_requests, n_found, n_not_found``.

    Requests are first counted per (day, id), which collapses popular articles,
    then joined with the id list and summed per day.
    """
    per_id = lookups.groupBy(utc_day(F.col("requested_at")).alias("day"), "article_id").agg(
        F.count(F.lit(1)).alias("n"))
    found = per_id.join(_known_ids(articles), on="article_id", how="left")
    hit = F.coalesce(F.col("found"), F.lit(False))
    return found.groupBy("day").agg(
        F.sum("n").alias("n_requests"),
        F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias("n_found"),
        F.sum(F.when(hit, F.lit(0)).otherwise(F.col("n"))).alias("n_not_found"),
    )


def top_requested_articles(lookups: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested ids (ties: smaller id first) with ``found``.

    Counts are a partial aggregate; the top k is a per-partition take-ordered
    merge. Only the k winners meet the article table, as a broadcast of at most
    k rows.
    """
    counts = (
        lookups.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    top = counts.orderBy(F.desc("n_requests"), F.asc("article_id")).limit(k)
    present = _known_ids(articles).join(F.broadcast(top.select("article_id")), on="article_id", how="left_semi")
    with_found = top.join(present, on="article_id", how="left")
    ranked = with_found.select(
        "article_id", "n_requests", F.coalesce(F.col("found"), F.lit(False)).alias("found"))
    order = Window.orderBy(F.desc("n_requests"), F.asc("article_id"))
    return ranked.select(F.row_number().over(order).alias("rank"), "article_id", "n_requests", "found")
