"""Intermediate tables on shared storage.

A result that several later steps read is written once as Parquet below the
folder named by ``spark.checkpoint.dir`` and read back: lineage ends there, a
lost executor costs only its unfinished tasks, and the optimizer sees real
sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.session import stored

__all__ = ["documents", "keeps_columns", "stored", "table"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators that return rows of their first argument: its columns come back as they are.

    Columns that no operator uses get names that none uses either, so they can't clash
    with what an operator adds for its own work.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        names = {c: c if c in ("doc_id", "text", "source") else f"_kept_{i}" for i, c in enumerate(docs.columns)}
        hidden = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
        return operator(hidden, *args, **kwargs).select(*[F.col(name).alias(c) for c, name in names.items()])

    return run
