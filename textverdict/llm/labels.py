"""Joining labels, and setting rows aside by a hash of their doc_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """True for rows whose CRC-32 of the written doc_id leaves this remainder; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def training_labels(labels: DataFrame, column: str, parts: int, part: int) -> DataFrame:
    """Columns doc_id and label (0 or 1) of labelled rows that are not set aside.

    A doc_id labelled more than once counts once, with its larger label.
    """
    return (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(parts, part))
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(column).cast("int").alias("label")))
