"""Quality rules on single documents and on lines that many documents share.

Two rules look at a document alone: too few words, or too many of them inside
repeated runs. The third looks across documents: a line that several distinct texts
of a host have is boilerplate, however large the host is. Such lines are taken out,
and a document that is depleted by that is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.storage import documents, stored
from textverdict.llm.textarrays import group_sums, long_lists, mix, span_hashes, text_slices
from textverdict.llm.textstats import FormCounts

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def form_rows(docs: DataFrame) -> DataFrame:
    """Per row: the form counts, a 128-bit key of the text, and its distinct lines with their words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                form = FormCounts(part.column("text"))
                lines, words, owner = form.normalised_lines()
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
                offsets = form.texts.offsets
                whole = span_hashes(form.sums, offsets[:-1], offsets[1:])
                in_order = mix(form.word_hashes + mix(np.arange(len(form.word_hashes), dtype=np.uint64)
                               - np.repeat(form.words.offsets[:-1], form.n_words).astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("host"),
                     *[pa.array(getattr(form, name).astype(np.int64)) for name in _COUNTS],
                     pa.array(whole.view(np.int64)),
                     pa.array(group_sums(in_order, form.words.offsets).view(np.int64)),
                     long_lists(lines, bounds), long_lists(words, bounds)],
                    ["doc_id", "host", *_COUNTS, "key1", "key2", "lines", "line_words"])

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select("doc_id", F.col("source").alias("host"), "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, {counts}, "
              "key1 long, key2 long, lines array<long>, line_words array<long>")


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_texts: int = 10,
                  min_left: float = 0.8) -> DataFrame:
    """Columns doc_id, the five counts, base_failed, lost_words and kept for every row of ``docs``.

    A line is boilerplate if at least ``min_texts`` distinct texts of the host
    (``source``) have it; copies of one text count once. ``lost_words`` are the words
    of such lines. A document is rejected if less than ``min_left`` of its words are
    left, or fewer than ``min_words``. A null text has no words and fails; a null
    source is a host of its own; repeated rows get equal verdicts; other columns are
    ignored.
    """
    rows = stored(form_rows(docs).withColumn("host_key", F.xxhash64(F.coalesce("host", F.lit("\0")), "key1")),
                  "form")
    key = ["host_key", "key2"]
    texts = rows.where("n_words > 0").groupBy(*key).agg(
        F.min("host").alias("host"), F.first("lines").alias("lines"), F.first("line_words").alias("line_words"))
    lines = texts.select(*key, "host", F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        *key, "host", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    common = stored(lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts)
                    .select(F.col("host").alias("at_host"), F.col("line").alias("common")), "boilerplate")
    lost = (lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("at_host")))
            .groupBy(*key).agg(F.sum("words").alias("lost_words")))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost_words = F.coalesce("lost_words", F.lit(0)).cast("long")
    left = F.col("n_words") - lost_words
    return (rows.drop("lines", "line_words").join(lost, key, "left")
            .select("doc_id", *_COUNTS, base.alias("base_failed"), lost_words.alias("lost_words"),
                    (~base & (left >= min_words) & (left >= F.lit(min_left) * F.col("n_words"))).alias("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the rules in force."""
    return judge_quality(documents(spark, data_dir))
