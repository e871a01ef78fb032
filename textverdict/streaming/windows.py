"""Windowed counts over the topic stream, emitted when final.

Counts per tumbling window of broker time with a watermark: a message up to the
allowed lateness behind the latest broker time seen still counts, and a
window's count is emitted once, in append mode, when the watermark passes the
window's end. The file sink commits each micro-batch exactly once.

A stream over a finite table ends before the watermark passes its last
windows. ``open_window_counts`` gives those windows, computed from the same
rows with the same aggregates, which is what the stream would emit if the
watermark moved past the end of the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _counts(events: DataFrame, width: str, aggregates: dict[str, Column], time_col: str) -> DataFrame:
    return (
        events.groupBy(F.window(time_col, width).alias("w"))
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
        .select(F.col("w.start").alias("window_start"), *aggregates.keys())
    )


def windowed_counts(events: DataFrame, width: str, lateness: str, aggregates: dict[str, Column],
                    time_col: str = "kafka_ts") -> DataFrame:
    """``window_start`` and the named aggregates per tumbling window of ``time_col`` (a stream)."""
    return _counts(events.withWatermark(time_col, lateness), width, aggregates, time_col)


def start_window_counts(counts: DataFrame, sink_dir: str, checkpoint: str) -> StreamingQuery:
    """Append each window's final counts to a Parquet folder once the watermark passes it."""
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint)
            .start(sink_dir))


def open_window_counts(events: DataFrame, width: str, aggregates: dict[str, Column],
                       after: datetime | None, time_col: str = "kafka_ts") -> DataFrame:
    """Counts of the windows starting after ``after`` (all windows when None), from a batch of rows.

    Only rows at or past the end of the window starting at ``after`` are read;
    the filter is on the time column itself, so it is applied before any
    per-row work such as scoring.
    """
    if after is not None:
        events = events.where(F.col(time_col) >= F.lit(after).cast("timestamp") + F.expr(f"INTERVAL {width}"))
    return _counts(events, width, aggregates, time_col)
