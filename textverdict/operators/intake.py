"""Intake of submitted articles: dedupe, trim, validate, number, upsert.

A submission carries ``request_id, received_at, id, titolo, testo, autore``. A
collector may deliver a request twice; those copies count once. Values are
trimmed of outer white space first and validated second: a submission is
accepted when title, text and author are all non-empty after trimming. Accepted
submissions with no usable id are new articles and get dense ids above the
current maximum; those naming an existing article replace it, the latest edit
winning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textverdict.functions.text import (
    AUTHOR_MAX_CHARS,
    TEXT_MAX_BYTES,
    code_points,
    is_blank,
    trim_outer,
    utf8_bytes,
)
from textverdict.operators.numbering import dense_rank_after
from textverdict.operators.skew import skew_join

TEXT_FIELDS = ("titolo", "testo", "autore")
ARTICLE_COLUMNS = ("id", "autore", "titolo", "testo")

#: Validation messages, one per required field.
ERROR_MESSAGES = {
    "titolo": "Inserire titolo",
    "testo": "Inserire testo",
    "autore": "Inserire autore",
}

#: Address prefix of a stored article, followed by its decimal id.
DEFAULT_RECEIPT_BASE = "http://localhost:8080/articoli/"


def dedupe_submissions(submissions: DataFrame) -> DataFrame:
    """One row per distinct submission; rows equal in every column count once."""
    return submissions.dropDuplicates()


def trim_submissions(submissions: DataFrame) -> DataFrame:
    """Strip outer white space from title, text and author; other columns copied."""
    out = submissions
    for name in TEXT_FIELDS:
        out = out.withColumn(name, trim_outer(name))
    return out


def _failing(name: str) -> Column:
    return is_blank(F.col(name))


def with_validation(trimmed: DataFrame) -> DataFrame:
    """Add ``accepted``: all three text fields non-empty after trimming."""
    ok = ~_failing("titolo") & ~_failing("testo") & ~_failing("autore")
    return trimmed.withColumn("accepted", ok)


def validated_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct submissions, trimmed, with ``accepted``."""
    return with_validation(trim_submissions(dedupe_submissions(submissions)))


def outlined_submissions(submissions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct submissions with ``accepted``; text fields not in ``keep`` only tell whether they hold anything.

    Copies of a request are equal in every column, so removing them after the
    texts are reduced gives the same requests and shuffles no texts.
    """
    checked = with_validation(trim_submissions(submissions))
    return checked.withColumns({
        name: F.when(~_failing(name), F.lit("filled")) for name in TEXT_FIELDS if name not in keep}).dropDuplicates()


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """``request_id, accepted`` per distinct request."""
    return outlined_submissions(submissions).select("request_id", "accepted")


def error_map(fields: tuple[str, ...] = TEXT_FIELDS) -> Column:
    """A map from each failing field to its message; passing fields are absent."""
    pairs = []
    for name in fields:
        pairs += [F.lit(name), F.when(_failing(name), F.lit(ERROR_MESSAGES[name]))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def submission_errors(submissions: DataFrame) -> DataFrame:
    """``request_id, errors, n_errors`` for every rejected request."""
    checked = outlined_submissions(submissions)
    return (
        checked.where(~F.col("accepted"))
        .select("request_id", error_map().alias("errors"))
        .withColumn("n_errors", F.size("errors"))
    )


def failing_fields(submissions: DataFrame) -> DataFrame:
    """One row per distinct rejected request and failing field: ``request_id, received_at, field``."""
    checked = outlined_submissions(submissions).where(~F.col("accepted"))
    return checked.select(
        "request_id",
        "received_at",
        F.explode(F.map_keys(error_map())).alias("field"),
    )


def _existing_ids(articles: DataFrame) -> DataFrame:
    return articles.select("id").where(F.col("id").isNotNull())


def classify(checked: DataFrame, articles: DataFrame) -> DataFrame:
    """Accepted rows of validated submissions with ``is_edit``: true when their id names a stored article.

    Null and 0 ids never name one and skip the join entirely (most submissions
    are new, and null keys would all land in one task). The others are joined
    to the id list, much-edited articles through a broadcast of their ids.
    """
    accepted = checked.where(F.col("accepted")).drop("accepted")
    ids = _existing_ids(articles).where(F.col("id") != 0).withColumn("is_edit", F.lit(True))
    candidates = accepted.where(F.col("id").isNotNull() & (F.col("id") != 0))
    fresh = accepted.where(F.col("id").isNull() | (F.col("id") == 0)).withColumn("is_edit", F.lit(False))
    matched = skew_join(candidates, ids, "id", how="left").withColumn(
        "is_edit", F.coalesce(F.col("is_edit"), F.lit(False)))
    return matched.unionByName(fresh)


def classify_accepted(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    return classify(validated_submissions(submissions), articles)


def _latest_edits(classified: DataFrame) -> DataFrame:
    """Per edited article id, the trimmed values of its latest accepted edit.

    Latest by received_at, ties by the largest request_id. ``max`` over a struct
    is a partial (map-side) aggregate, so a much-edited article is not a hot task.
    """
    best = F.max(F.struct("received_at", "request_id", "titolo", "testo", "autore")).alias("w")
    return (
        classified.where(F.col("is_edit"))
        .groupBy("id")
        .agg(best)
        .select("id", "w.autore", "w.titolo", "w.testo", F.col("w.request_id").alias("request_id"))
    )


def _upsert(articles: DataFrame, classified: DataFrame) -> DataFrame:
    incoming = _latest_edits(classified).select(
        "id",
        F.col("autore").alias("new_autore"),
        F.col("titolo").alias("new_titolo"),
        F.col("testo").alias("new_testo"),
        F.lit(True).alias("edited"),
    )
    joined = articles.select(*ARTICLE_COLUMNS).join(incoming, on="id", how="left")
    edited = F.coalesce(F.col("edited"), F.lit(False))
    return joined.select(
        "id",
        *[F.when(edited, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ARTICLE_COLUMNS[1:]],
    )


def _new_articles(classified: DataFrame, articles: DataFrame) -> DataFrame:
    start = articles.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    new = classified.where(~F.col("is_edit")).select("request_id", "received_at", "titolo", "testo", "autore")
    numbered = dense_rank_after(new, order_by=["received_at", "request_id"], start=start)
    return numbered.select(F.col("rank").alias("id"), "autore", "titolo", "testo", "request_id")


def assign_article_ids(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """``request_id, id``: dense new ids max+1, max+2, ... in order of received_at, request_id.

    New submissions are accepted ones whose id is null, 0 or absent from the table.
    Numbering is distributed: a range-partitioned sort, a count per partition and
    a running offset (see ``dense_rank_after``), never a single-task window.
    """
    classified = classify(outlined_submissions(submissions), articles)
    return _new_articles(classified, articles).select("request_id", "id")


def latest_edits(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    return _latest_edits(classify_accepted(submissions, articles))


def edit_activity(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per edited article: ``id, n_edits, first_at, last_at, winner``."""
    edits = classify(outlined_submissions(submissions), articles).where(F.col("is_edit"))
    return edits.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max(F.struct("received_at", "request_id")).getField("request_id").alias("winner"),
    )


def upsert_articles(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """Every article, replaced by its latest accepted edit where one exists."""
    return _upsert(articles, classify_accepted(submissions, articles))


def new_articles(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """Accepted new submissions as article rows with their assigned ids, plus request_id."""
    return _new_articles(classify_accepted(submissions, articles), articles)


def accepted_article_ids(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """``request_id, id`` of every accepted request: the existing id of an edit, the new id otherwise."""
    classified = classify(outlined_submissions(submissions), articles)
    edits = classified.where(F.col("is_edit")).select("request_id", "id")
    return edits.unionByName(_new_articles(classified, articles).select("request_id", "id"))


@dataclass
class IntakeResult:
    """The outputs of one intake. They share persisted inputs; call ``release`` once written."""

    table_after: DataFrame
    rejects: DataFrame
    accepted_ids: DataFrame
    _cached: tuple

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def intake(submissions: DataFrame, articles: DataFrame) -> IntakeResult:
    """Run one intake: the table after edits and new articles, the rejects
    (``request_id, errors``) and the article id of every accepted request.

    Deduplication, trimming and the edit/new split are computed once and
    persisted for the three outputs.
    """
    checked = validated_submissions(submissions).persist(StorageLevel.MEMORY_AND_DISK)
    classified = classify(checked, articles).persist(StorageLevel.MEMORY_AND_DISK)
    created = _new_articles(classified, articles)
    table_after = _upsert(articles, classified).unionByName(created.select(*ARTICLE_COLUMNS))
    rejects = checked.where(~F.col("accepted")).select("request_id", error_map().alias("errors"))
    edits = classified.where(F.col("is_edit")).select("request_id", "id")
    accepted_ids = edits.unionByName(created.select("request_id", "id"))
    return IntakeResult(table_after, rejects, accepted_ids, (checked, classified))


def receipts(accepted_ids: DataFrame, base: str = DEFAULT_RECEIPT_BASE) -> DataFrame:
    """``request_id, id, location``: the address of each accepted submission's article."""
    return accepted_ids.select(
        "request_id", "id", F.concat(F.lit(base), F.col("id").cast("string")).alias("location")
    )


def column_limit_violations(submissions: DataFrame) -> DataFrame:
    """Accepted requests whose trimmed values exceed the article table's column limits.

    The author is measured in code points, title and text in UTF-8 bytes.
    """
    accepted = with_validation(trim_submissions(submissions)).where(F.col("accepted"))
    checks = F.array(
        F.struct(F.lit("autore").alias("field"), code_points("autore").cast("long").alias("size"),
                 F.lit(AUTHOR_MAX_CHARS).cast("long").alias("size_limit")),
        F.struct(F.lit("titolo").alias("field"), utf8_bytes("titolo").cast("long").alias("size"),
                 F.lit(TEXT_MAX_BYTES).cast("long").alias("size_limit")),
        F.struct(F.lit("testo").alias("field"), utf8_bytes("testo").cast("long").alias("size"),
                 F.lit(TEXT_MAX_BYTES).cast("long").alias("size_limit")),
    )
    return (
        accepted.select("request_id", "received_at", "id", checks.alias("checks")).distinct()
        .select("request_id", F.explode("checks").alias("c"))
        .where(F.col("c.size") > F.col("c.size_limit"))
        .select("request_id", "c.field", "c.size", "c.size_limit")
    )
