"""Dense, gap-free numbering of a DataFrame in a given order, at any scale.

A window ``row_number()`` without a partition key runs in one task. Instead the
rows are range-partitioned and sorted by the order key, checkpointed (so a lost
executor cannot re-sample different range bounds and renumber rows), counted
per partition, and numbered as the running total of the earlier partitions plus
the position inside their own partition. Only one count per partition reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textverdict.session import work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_rank_after(df: DataFrame, order_by: list[str], start: int = 0,
                     rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = start + 1, start + 2, ... following ``order_by`` (ties broken by later keys)."""
    spark = df.sparkSession
    work_dir(spark)  # makes sure a reliable checkpoint folder is registered
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.drop("_pid", "_mono").withColumn(rank_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return ordered.withColumn(rank_col, F.lit(start).cast("long") + offset + position + 1).drop("_pid", "_mono")
