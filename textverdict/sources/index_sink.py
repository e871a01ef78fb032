"""The verdict index: documents written by id, where a rewrite replaces a document.

A search index keyed by document id makes delivery idempotent: writing the
same document again overwrites it. With Elasticsearch that is the connector's
``es.mapping.id`` option. Without a cluster, the index is an append-only
Parquet folder where every write carries its micro-batch id, and readers keep
one document per id (the one from the latest batch, ties by the largest
``order_by`` value). A redone micro-batch therefore leaves the index unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_documents(documents: DataFrame, index_dir: str, batch_id: int, partition_by: str | None = None) -> None:
    """Append documents tagged with their batch id; ``partition_by`` splits them into subfolders."""
    writer = documents.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(index_dir)


def append_to_elasticsearch(documents: DataFrame, index: str, doc_id: str, options: dict | None = None) -> None:
    """Index the rows in Elasticsearch under ``doc_id`` (needs the connector on the classpath)."""
    writer = documents.write.format("es").option("es.mapping.id", doc_id).mode("append")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(index)


def read_documents(spark: SparkSession, index_dir: str, doc_id: str | Sequence[str], order_by: str | None = None,
                   schema: str | None = None, version_first: bool = False) -> DataFrame:
    """One row per document id (a column or several): its latest version.

    Latest means the latest batch, ties by the largest ``order_by``; with
    ``version_first`` the ``order_by`` column is an external version and wins
    over the batch order.
    """
    reader = spark.read.schema(schema + ", _batch BIGINT") if schema else spark.read
    try:
        docs = reader.parquet(index_dir)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    ids = [doc_id] if isinstance(doc_id, str) else list(doc_id)
    columns = [c for c in docs.columns if c != "_batch"]
    rank = ["_batch"] + ([order_by] if order_by else [])
    if version_first and order_by:
        rank = [order_by, "_batch"]
    payload = [c for c in columns if c not in ids and c not in rank]
    latest = F.max(F.struct(*rank, *payload)).alias("d")
    kept = [c for c in columns if c not in ids]
    return docs.groupBy(*ids).agg(latest).select(*ids, *[F.col(f"d.{c}").alias(c) for c in kept]).select(*columns)


def read_batch(spark: SparkSession, index_dir: str, batch_id: int, schema: str) -> DataFrame:
    """The documents that one batch appended."""
    return spark.read.schema(schema + ", _batch BIGINT").parquet(index_dir).where(F.col("_batch") == batch_id).drop("_batch")
