"""Exact removal of long passages that occur more than once, anywhere in the corpus.

In a suffix array, positions whose texts go on alike for ``min_bytes`` bytes stand
together. The longest previous factor of a position reaches that length exactly if
a smaller position stands in the same run, so the smallest position of every run is
the first copy and the others are later ones. One suffix array of a whole corpus
can't be divided among tasks, but these runs can: they are groups of equal
``min_bytes`` prefixes, which a shuffle brings together by hash.

Most positions never get that far:

- Every window of ``min_bytes`` is assigned to the least hash among the shorter
  strings in it, its anchor. Equal windows have equal anchors at equal places.
  Neighbouring windows share an anchor and travel as one stretch.
- Stretches whose anchor occurs once in the corpus hold no repeat.
- Equal stretches are repeats as a whole.
- Only stretches with a common anchor but different bytes are compared window by
  window.

Distinct texts are numbered, and only that number travels with stretches and windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textverdict.llm.storage import documents, stored
from textverdict.llm.textarrays import Texts, long_lists, mix, span_hashes, text_slices

_SPANS = "array<struct<start:long,end:long>>"
_TEXT = ["text_key", "n_bytes"]
#: Text that is worked on at once; its windows take some twenty times as much memory.
_SLICE = 512 << 10


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values, from minima inside aligned blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(texts: Texts, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with one anchor: first and last window start, anchor and content hash."""
    size = max(min_bytes // 2, 1)
    nothing = np.zeros(0, np.int64)
    if len(texts.data) < min_bytes:
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    sums = texts.running_hash()
    n = len(texts.data) - size + 1
    starts = np.arange(n)
    # the upper half holds the hash, the lower half the place, so that ties go to the first
    ranked = ((span_hashes(sums, starts, starts + size) >> np.uint64(32)) << np.uint64(32)) | starts.astype(np.uint64)
    anchor = (_window_minima(ranked, min_bytes - size + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    marks = np.zeros(len(texts.data) + 1, np.int64)
    long = np.diff(texts.offsets) >= min_bytes
    np.add.at(marks, texts.offsets[:-1][long], 1)
    np.add.at(marks, texts.offsets[1:][long] - min_bytes + 1, -1)
    valid = np.flatnonzero(np.cumsum(marks)[:len(anchor)] > 0)
    if len(valid) == 0:
        return nothing, nothing, nothing.view(np.uint64), nothing.view(np.uint64)
    at = anchor[valid]
    change = np.flatnonzero((at[1:] != at[:-1]) | (valid[1:] != valid[:-1] + 1)) + 1
    first, last = valid[np.concatenate([[0], change])], valid[np.concatenate([change, [len(valid)]]) - 1]
    place = anchor[first]
    return (first, last, span_hashes(sums, place, place + size),
            mix(span_hashes(sums, first, last + min_bytes) + (last - first).astype(np.uint64)))


def _stretch_rows(docs: DataFrame, min_bytes: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                texts = Texts.of(part.column("text"))
                first, last, anchors, contents = stretches(texts, min_bytes)
                bounds = np.searchsorted(first, texts.offsets)
                base = np.repeat(texts.offsets[:-1], np.diff(bounds))
                data = texts.data.tobytes()
                digests = [hashlib.sha256(data[a:b]).hexdigest()
                           for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(texts.offsets)), pa.array(digests),
                     long_lists(first - base, bounds), long_lists(last - base, bounds), long_lists(anchors, bounds),
                     long_lists(contents, bounds)],
                    ["doc_id", "text_key", "n_bytes", "sha256", "first", "last", "anchor", "content"])

    return _keyed(docs).mapInArrow(
        rows, "doc_id long, text_key long, n_bytes long, sha256 string, first array<long>, last array<long>, "
              "anchor array<long>, content array<long>")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _window_rows(docs: DataFrame, wanted: DataFrame, names: DataFrame, min_bytes: int) -> DataFrame:
    """The hash of every window in the wanted stretches: (no, id, start, window)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                texts = Texts.of(part.column("text"))
                sums = texts.running_hash()
                lists = [part.column(name) for name in ("first", "last")]
                held = np.diff(lists[0].offsets.to_numpy())
                first, last = (x.flatten().to_numpy() for x in lists)
                owner = np.repeat(np.arange(len(texts)), held)
                counts = last - first + 1
                start = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
                at = start + np.repeat(texts.offsets[:-1][owner], counts)
                take = pa.array(np.repeat(owner, counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("no").take(take), part.column("id").take(take), pa.array(start),
                     pa.array(span_hashes(sums, at, at + min_bytes).view(np.int64))], ["no", "id", "start", "window"])

    lists = wanted.groupBy("no", "id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    return _texts_of(docs, lists, names).select("no", "id", "text", "first", "last").mapInArrow(
        rows, "no long, id long, start long, window long")


def _texts_of(docs: DataFrame, lists: DataFrame, names: DataFrame) -> DataFrame:
    """Numbered rows with the text of that number."""
    return (_keyed(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
            .join(lists.join(names, "no"), _TEXT).dropDuplicates(_TEXT))


def repeated_spans(docs: DataFrame, texts: DataFrame, names: DataFrame, min_bytes: int, keep_first: bool) -> DataFrame:
    """Spans of the distinct ``texts`` that are repeats, not merged: no, start, end.

    ``id`` orders the texts where the first copy stays, and is null otherwise.
    """
    every = texts.select("no", "id", F.explode(F.arrays_zip("first", "last", "anchor", "content")).alias("s")).select(
        "no", "id", "s.*")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    kept = stored(every.join(shared, "anchor"), "stretches")
    place = F.struct("id", "no", F.col("first").alias("at"), F.col("last").alias("upto"))
    contents = stored(kept.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("earliest")),
                      "contents")
    known = kept.join(contents.where("n > 1"), ["anchor", "content"])
    if keep_first:
        known = known.where(F.struct("id", "no", "first", "last") != F.col("earliest"))
    whole = known.select("no", F.col("first").alias("start"), (F.col("last") + min_bytes).alias("end"))
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    wanted = contents.join(several, "anchor").select(
        "earliest.no", "earliest.id", F.col("earliest.at").alias("first"), F.col("earliest.upto").alias("last"))
    # counting in place moves each window once
    equal = Window.partitionBy("window")
    again = _window_rows(docs, wanted, names, min_bytes).withColumn("held", F.count("*").over(equal))
    if keep_first:
        position = F.struct("id", "no", "start")
        again = again.withColumn("earliest", F.min(position).over(equal)).where(position != F.col("earliest"))
    again = again.where("held > 1")
    return whole.unionByName(again.select("no", "start", (F.col("start") + min_bytes).alias("end")))


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return list(zip(starts[np.concatenate([[0], gaps])].tolist(),
                    ends[np.concatenate([gaps, [len(ends)]]) - 1].tolist(), strict=True))


def _cut(docs: DataFrame, spans: DataFrame, names: DataFrame) -> DataFrame:
    """What is left of the texts that have spans: their merged spans and the hash of the remaining bytes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends"), strict=True):
                data = text.as_py().encode()
                found = _merged(starts.values.to_numpy(), ends.values.to_numpy())
                left, upto = hashlib.sha256(), 0
                for start, end in found:
                    left.update(data[upto:start])
                    upto = end
                left.update(data[upto:])
                out.append(([{"start": a, "end": b} for a, b in found], left.hexdigest()))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("n_bytes"), pa.array([x for x, _ in out], kind),
                 pa.array([x for _, x in out], pa.string())], [*_TEXT, "spans", "kept_sha256"])

    lists = spans.groupBy("no").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return _texts_of(docs, lists, names).select(*_TEXT, "text", "starts", "ends").mapInArrow(rows, f"text_key long, n_bytes long, spans {_SPANS}, kept_sha256 string")


def remove_repeats(docs: DataFrame, min_bytes: int = 400, keep_first: bool = True) -> DataFrame:
    """Columns doc_id, n_bytes, n_removed, spans and kept_sha256 for every row of ``docs``.

    ``spans`` are the maximal runs of bytes covered by a string of ``min_bytes``
    that also starts elsewhere, in another text or the same one; matches never
    cross texts and are judged on the texts as given. With ``keep_first`` the copy
    with the smallest doc_id, and in it the first, stays. A null text is empty.
    Rows with equal texts are copies of each other, also if they repeat a doc_id;
    with ``keep_first``, all rows of the smallest doc_id stay. Other columns are
    ignored.
    """
    rows = stored(_stretch_rows(docs, min_bytes).withColumn("no", F.monotonically_increasing_id()), "texts")
    long = rows.where(F.col("n_bytes") >= min_bytes).groupBy(*_TEXT)
    known = stored(long.agg(F.count("*").alias("copies"), F.min("doc_id").alias("id"), F.min("no").alias("no")), "names")
    names, copies = known.select("no", *_TEXT), known.where("copies > 1").select(*_TEXT, "copies", "id")
    order = F.col("id") if keep_first else F.lit(None).cast("long")
    texts = rows.join(known.select("no", order.alias("id")), "no")
    spans = repeated_spans(docs, texts, names, min_bytes, keep_first)
    if not keep_first:  # copied texts go as a whole, so their own spans don't matter
        spans = spans.join(known.where("copies > 1").select("no"), "no", "left_anti")
    cut = stored(_cut(docs, spans, names), "cuts")
    is_copy = F.col("copies").isNotNull() & ((F.col("doc_id") > F.col("id")) if keep_first else F.lit(True))
    gone = F.coalesce(is_copy, F.lit(False))
    all_bytes = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    found = F.when(gone, all_bytes).otherwise(F.coalesce("spans", F.array().cast(_SPANS)))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (rows.select("doc_id", *_TEXT, "sha256").join(copies, _TEXT, "left").join(cut, _TEXT, "left")
            .withColumn("kept_sha256", F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")))
            .withColumn("spans", found)
            .select("doc_id", "n_bytes", removed.alias("n_removed"), "spans", "kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes in 400-byte strings that the corpus has more than once."""
    found = remove_repeats(documents(spark, data_dir), min_bytes=400, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
