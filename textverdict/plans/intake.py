"""Jobs over submitted articles: cleaning, validation, numbering and intake.

Each job takes a session and the folder holding the tables and returns a
DataFrame; ``intake_submissions`` also writes its outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import utc_day
from textverdict.functions.text import fold_author
from textverdict.operators import intake as ops
from textverdict.session import fresh_dir
from textverdict.sources import tables
from textverdict.sources.article_store import ArticleStore
from textverdict.sources.submissions import SUBMISSION_FIELDS, submission_of


def dedupe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with exact copies collapsed; values untouched."""
    return ops.dedupe_submissions(tables.submissions(spark, data_dir))


def trim_submission_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission row with title, text and author stripped of outer white space."""
    return ops.trim_submissions(tables.submissions(spark, data_dir)).select(
        "request_id", "received_at", "id", "titolo", "testo", "autore")


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request: accepted when title, text and author are non-empty after trimming."""
    return ops.validate_submissions(tables.submissions(spark, data_dir))


def submission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected request: every failing field mapped to its message."""
    return ops.submission_errors(tables.submissions(spark, data_dir))


def assign_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new article ids for accepted new submissions, in arrival order."""
    return ops.assign_article_ids(tables.submissions(spark, data_dir), tables.articles(spark, data_dir))


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table with accepted edits applied (latest edit wins)."""
    return ops.upsert_articles(tables.submissions(spark, data_dir), tables.articles(spark, data_dir))


def article_receipts(spark: SparkSession, data_dir: str,
                     base: str = ops.DEFAULT_RECEIPT_BASE) -> DataFrame:
    """Per accepted request: its article id and the address of the stored article."""
    accepted = ops.accepted_article_ids(tables.submissions(spark, data_dir), tables.articles(spark, data_dir))
    return ops.receipts(accepted, base)


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests with a value over the article table's column limit."""
    return ops.column_limit_violations(tables.submissions(spark, data_dir))


def take_in(spark: SparkSession, submissions: DataFrame, articles: DataFrame, store: ArticleStore,
            base: str = ops.DEFAULT_RECEIPT_BASE) -> None:
    """Run one intake and commit the article table that it leads to, as a whole.

    An intake goes on from the store's current table, or from ``articles`` if the store
    is new. Requests that an earlier intake accepted are left out, so the same
    submissions taken in twice change nothing.

    Writes the rejects (``request_id, errors``) and the receipts beside the table, then
    commits the new version; readers of the store see either the old table or the new
    one, never half of it.
    """
    if store.has_versions(spark):
        articles = store.read_articles(spark)
        submissions = submissions.join(store.read_all_receipts(spark).select("request_id"), "request_id", "left_anti")
    result = ops.intake(submissions, articles)
    version = store.new_version_dir()
    try:
        result.rejects.write.parquet(f"{version}/rejects")
        ops.receipts(result.accepted_ids, base).write.parquet(f"{version}/receipts")
        result.table_after.write.parquet(f"{version}/articles")
    finally:
        result.release()
    store.commit(spark, version)


def intake_submissions(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       base: str = ops.DEFAULT_RECEIPT_BASE) -> DataFrame:
    """Take the stored submissions in (see ``take_in``) and return the new article table."""
    store = ArticleStore(store_dir or fresh_dir(spark, "article-store"))
    take_in(spark, tables.submissions(spark, data_dir), tables.articles(spark, data_dir), store, base)
    return store.read_articles(spark)


def answer_documents(spark: SparkSession, documents: DataFrame, articles: DataFrame, store_dir: str, rejects_dir: str,
                     base: str = ops.DEFAULT_RECEIPT_BASE) -> DataFrame:
    """Take submitted documents in and answer each: ``request_id, outcome, errors, id, location``.

    ``documents`` holds ``request_id, document``, the JSON text as received; copies count
    once. Text that isn't one JSON object is 'unreadable': it is kept at ``rejects_dir``
    and takes no part in the intake. A document with an empty field is 'invalid' and gets
    its errors, any other is 'stored' and gets its article's id and address. A document
    that an earlier intake into the same store accepted gets the same answer again.
    """
    received = f"{fresh_dir(spark, 'received')}/documents"
    (documents.dropDuplicates(["request_id", "document"])
     .select("request_id", "document", submission_of(F.col("document")).alias("submission")).write.parquet(received))
    parsed = spark.read.parquet(received)
    unreadable = parsed.where(F.col("submission").isNull()).select("request_id", "document")
    unreadable.write.mode("append").parquet(rejects_dir)
    readable = parsed.where(F.col("submission").isNotNull())
    store = ArticleStore(store_dir)
    take_in(spark, readable.select("request_id", *[f"submission.{name}" for name in SUBMISSION_FIELDS]), articles, store, base)
    stored = store.read_all_receipts(spark).join(readable.select("request_id"), "request_id", "left_semi")
    answers = [
        unreadable.select("request_id", F.lit("unreadable").alias("outcome")),
        store.read_rejects(spark).select("request_id", F.lit("invalid").alias("outcome"), "errors"),
        stored.select("request_id", F.lit("stored").alias("outcome"), "id", "location"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers).select(
        "request_id", "outcome", "errors", "id", "location")


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per author, with author names folded (case, outer space, Unicode form)."""
    checked = ops.outlined_submissions(tables.submissions(spark, data_dir), keep=("autore",))
    keyed = checked.withColumn("author_key", fold_author(F.col("autore"))).where(F.col("author_key").isNotNull())
    return keyed.groupBy("author_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("accepted")).alias("n_accepted"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edited article: how often it was resubmitted and which edit wins."""
    return ops.edit_activity(tables.submissions(spark, data_dir), tables.articles(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per UTC day and failing field."""
    failing = ops.failing_fields(tables.submissions(spark, data_dir))
    return failing.groupBy(utc_day(F.col("received_at")).alias("day"), "field").agg(
        F.countDistinct("request_id").alias("n_rejected"))
