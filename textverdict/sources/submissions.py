"""Reading submitted articles delivered as JSON.

A submission is a JSON object with the wire names ``titolo``, ``testo`` and
``autore``, an optional ``id`` (an edit of a stored article) and the
collector's ``request_id`` and ``received_at``. The schema is given, never
inferred, so a batch and a stream read the same rows and a wrongly typed field
becomes null instead of changing the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.functions.events import is_json_object

SUBMISSION_SCHEMA = (
    "request_id STRING, received_at TIMESTAMP, id BIGINT, titolo STRING, testo STRING, autore STRING"
)

#: What a submission holds besides the name of its request.
SUBMISSION_FIELDS = ("received_at", "id", "titolo", "testo", "autore")


def submission_of(text: Column) -> Column:
    """The typed submission in a JSON text; null if the text is not one whole JSON object."""
    return F.when(is_json_object(text), F.from_json(text, SUBMISSION_SCHEMA))


def parse_submissions(documents: DataFrame, document: str = "value") -> DataFrame:
    """``document`` and its ``submission``, which is null if the text is not one whole JSON object."""
    return documents.select(F.col(document).alias("document"), submission_of(F.col(document)).alias("submission"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The typed submissions among parsed documents."""
    return parsed.where(F.col("submission").isNotNull()).select("submission.*")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """``document``: the text, as received, of everything that is not a JSON object."""
    return parsed.where(F.col("submission").isNull()).select("document")


def _lines(reader, path: str) -> DataFrame:
    return reader.option("lineSep", "\n").text(path).where(F.col("value").rlike(r"[^ \t\r]"))


def read_submissions(spark: SparkSession, path: str, rejects_dir: str | None = None) -> DataFrame:
    """Submissions from files with one JSON document per line; blank lines are none.

    Documents that are not JSON objects (cut short, an array, a number) give no row.
    With ``rejects_dir`` they are written there as received.
    """
    parsed = parse_submissions(_lines(spark.read, path))
    if rejects_dir:
        rejected_documents(parsed).write.mode("append").parquet(rejects_dir)
    return accepted_rows(parsed)


def read_submission_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents arriving in a folder, one per line, as a stream of ``document, submission``.

    A ``foreachBatch`` sink takes ``accepted_rows`` and ``rejected_documents`` of each batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return parse_submissions(_lines(reader, path))
