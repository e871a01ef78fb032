"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

A fingerprint bit is the majority of that bit over the hashes of a text's word
shingles. Fingerprints that differ in at most r bits differ in at most r // m bits of
one of m equal segments. So every fingerprint stands in a table under the exact value
of each segment, and looks up all values in a small Hamming ball around its own; what
it finds there is verified on all 64 bits.

Copies share a fingerprint and count once. A group of near copies has many
fingerprints that are all close to each other, whose pairs would grow with its square.
They are linked to one of the group first, and the lookup then only returns pairs
that are not connected yet.

Every table that is joined here can have as many rows as there are texts, so all joins
merge sorted rows: a broadcast would pass through the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.components import connected_components
from textverdict.llm.storage import documents, stored
from textverdict.llm.textarrays import text_slices

_BITS = 64
_SEED = 42
#: Shingle hashes whose bits are counted at a time.
_HASHES = 1 << 17


def _shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words; of the whole word sequence if it is shorter."""
    from xxhash import xxh64_intdigest
    words = text.encode().lower().split()  # on bytes, both only know ASCII
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    if len(words) <= size:
        return np.array([xxh64_intdigest(joined, _SEED)], np.uint64)
    return np.array([xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in zip(starts, starts[size:], strict=False)], np.uint64)


def fingerprints(texts: list[str], size: int) -> np.ndarray:
    """The 64-bit fingerprint of each text; 0 for a text without words."""
    result = np.zeros(len(texts), np.uint64)
    weights = np.left_shift(np.uint64(1), np.arange(_BITS, dtype=np.uint64))
    for i, text in enumerate(texts):
        hashes = _shingle_hashes(text, size)
        ones = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASHES):
            part = hashes[start:start + _HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        result[i] = weights[2 * ones > len(hashes)].sum(dtype=np.uint64)
    return result


def _with_fingerprint(docs: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = fingerprints(part.column("text").to_pylist(), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        rows, "doc_id long, fingerprint long")


def _ball(width: int, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of ``width`` bits."""
    return [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    edges = [i * _BITS // count for i in range(count + 1)]
    return list(zip(edges, [b - a for a, b in zip(edges, edges[1:], strict=False)], strict=False))


def _segment_values(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(distinct: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``distance`` bits of each other."""
    parts = _segments(segments)
    table = stored(distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), _segment_values(*part).alias("value")) for i, part in enumerate(parts)
    ])).alias("entry")).select("fingerprint", "entry.*"), "segments")

    hubs = table.groupBy("segment", "value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    spokes = (table.join(hubs.hint("merge"), ["segment", "value"]).select(F.col("fingerprint").alias("a"), "b")
              .where((F.col("a") != F.col("b")) & (_differing("a", "b") <= distance)))
    links = stored(spokes, "links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    placed = stored(table.join(groups.hint("merge"), "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")), "segments")

    balls = [_ball(width, distance // segments) for _, width in parts]
    masks = F.element_at(F.array(*[F.array(*[F.lit(mask).cast("long") for mask in ball]) for ball in balls]),
                         F.col("segment") + 1)
    asked = placed.withColumn("mask", F.explode(masks)).select(
        "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), F.col("fingerprint").alias("a"),
        F.col("component").alias("component_a"))
    held = placed.select("segment", "value", F.col("fingerprint").alias("b"), F.col("component").alias("component_b"))
    near = (F.col("component_a") != F.col("component_b")) & (_differing("a", "b") <= distance)
    same = (asked["segment"] == held["segment"]) & (asked["value"] == held["value"])
    return links.unionByName(asked.join(held.hint("merge"), same & near).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, distance: int = 3, segments: int = 2) -> DataFrame:
    """Columns doc_id, fingerprint and component_id for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest doc_id reachable by links, itself included. Words end
    at ASCII white space and ignore the case of A-Z; a repeated shingle counts each
    time. A text of fewer than ``shingle_words`` words is one shingle. A null or blank
    text has the fingerprint 0 and is linked like any other. Rows that repeat a doc_id are
    judged each by its own text; a group without any doc_id has a null component_id.
    Other columns are ignored.
    """
    rows = stored(_with_fingerprint(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = linked_fingerprints(distinct, distance, segments)
    connected = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    groups = stored(distinct.join(connected.hint("merge"), "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")), "groups")
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = groups.join(named.hint("merge"), "component").select("fingerprint", "component_id")
    return (rows.join(placed.hint("merge"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return near_duplicates(documents(spark, data_dir), shingle_words=3)
