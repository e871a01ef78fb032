"""Hard negatives for contrastive training: other labels' vectors that score nearly like a positive.

Scores are integer inner products of an anchor with every vector. Several candidates'
components are biased to be non-negative and packed into separated fields of one wide
integer, so that one multiplication per anchor component serves all of them; the
fields of the sum hold the exact scores. The wide integers stay below 2^53, where
float64 matrix products are exact.

Anchors and candidates are dealt into groups by a hash of their id. Each pair of
groups meets in a task of its own, which keeps only the best few per anchor, so
neither the number of vectors nor equal vectors make a task larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textverdict.llm.storage import stored, table
from textverdict.llm.vectors import vector_length, whole_numbers

#: Components of the anchors, and of the candidates, that meet in one task.
_GROUP = 1 << 20
#: Anchors and candidates that are scored in one step.
_ANCHORS, _CANDIDATES = 256, 2048
_EXACT_BITS = 53
_LOWEST = -(1 << 62)


def component_limit(length: int) -> int:
    """Largest component for which a biased score fits into one field."""
    return int(((1 << (_EXACT_BITS - 3)) / length) ** 0.5)


class PackedCandidates:
    """Candidates' components side by side in fields of wide integers."""

    def __init__(self, vectors: np.ndarray, anchor_bias: int) -> None:
        self.count, length = vectors.shape
        self.bias, self.anchor_bias = int(np.abs(vectors).max(initial=0)), anchor_bias
        self.bits = max(1, (length * 4 * self.bias * anchor_bias).bit_length())
        self.fields = max(1, _EXACT_BITS // self.bits)
        padded = np.zeros((-(-self.count // self.fields) * self.fields, length), np.int64)
        padded[:self.count] = vectors
        places = np.left_shift(1, self.bits * np.arange(self.fields), dtype=np.int64)
        self.wide = np.tensordot(padded.reshape(-1, self.fields, length) + self.bias, places, axes=(1, 0)).T.astype(np.float64)
        self.sums = vectors.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products: a row per anchor, a column per candidate."""
        products = ((anchors + self.anchor_bias).astype(np.float64) @ self.wide).astype(np.int64)
        apart = (products[:, :, None] >> (self.bits * np.arange(self.fields))) & ((1 << self.bits) - 1)
        biased = apart.reshape(len(anchors), -1)[:, :self.count]
        length = anchors.shape[1]
        return (biased - self.bias * anchors.sum(axis=1)[:, None] - self.anchor_bias * self.sums
                - length * self.bias * self.anchor_bias)


class Best:
    """The best candidates so far for every slot: by falling score, then by ascending id."""

    def __init__(self, slots: int, keep: int) -> None:
        self.keep = keep
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, _LOWEST)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[rank < self.keep]
        self.slot, self.score, self.id = slot[rank < self.keep], score[kept], ids[kept]
        last = rank[rank < self.keep] == self.keep - 1
        self.least[self.slot[last]] = self.score[last]


def _prepared(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Usable rows: id, label and components as whole numbers."""
    limit = component_limit(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, usable = whole_numbers(batch.column("embedding"), length, scale, limit)
            kept = batch.filter(pa.array(usable))
            bounds = pa.array(np.arange(len(entries) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"),
                 pa.ListArray.from_arrays(bounds, pa.array(entries.ravel().astype(np.int32)))], ["id", "label", "vector"])

    named = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") == length))
    return (named.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .mapInArrow(rows, "id long, label long, vector array<int>"))


def best_matches(vectors: DataFrame, anchors: DataFrame, length: int, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of ``vectors`` for each slot of each anchor: anchor, slot, id, score.

    ``anchors`` has id, label, vector and slots, an array of (low, high): the scores
    that a slot accepts. Rows of the anchor's label or of other labels are taken; an
    anchor is never its own match.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1, [len(cells)]])
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                if task is None or task.cell != cells[start]:
                    if task is not None:
                        yield task.result()
                    task = _Cell(cells[start], length, same_label, keep)
                task.take(batch.slice(start, end - start))
        if task is not None:
            yield task.result()

    rows_per_group = max(1, _GROUP // length)
    groups, anchor_groups = (max(1, -(-df.count() // rows_per_group)) for df in (vectors, anchors))

    def dealt(df: DataFrame, own: int, other: int, is_anchor: bool) -> DataFrame:
        here = F.pmod(F.xxhash64("id"), F.lit(own))
        there = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("there")
        slots = F.col("slots") if is_anchor else F.lit(None).cast("array<struct<low:long,high:long>>").alias("slots")
        cell = (F.col("here") * other + F.col("there")) if not is_anchor else (F.col("there") * own + F.col("here"))
        return (df.select(here.alias("here"), there, "id", "label", "vector", slots)
                .select(cell.cast("long").alias("cell"), F.lit(0 if is_anchor else 1).alias("kind"), "id", "label", "vector",
                        "slots"))

    cells = dealt(anchors, anchor_groups, groups, True).unionByName(dealt(vectors, groups, anchor_groups, False))
    found = (cells.repartition("cell").sortWithinPartitions("cell", "kind", "id", "label", "vector")
             .mapInArrow(rows, "anchor long, slot int, id long, score long"))
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


class _Cell:
    """One group of anchors against one group of candidates, both arriving in order of their ids."""

    def __init__(self, cell: int, length: int, same_label: bool, keep: int) -> None:
        self.cell, self.length, self.same_label, self.keep = cell, length, same_label, keep
        self.parts: list[pa.RecordBatch] = []
        self.best: Best | None = None
        self.last_id: int | None = None

    def take(self, rows: pa.RecordBatch) -> None:
        at = int(np.searchsorted(rows.column("kind").to_numpy(), 1))
        if at:
            self.parts.append(rows.slice(0, at))
        if at < rows.num_rows:
            if self.best is None:
                self._begin()
            self._compare(rows.slice(at))

    def _distinct(self, rows: pa.RecordBatch, last: int | None) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        """Rows whose id differs from the one before, with their ids, labels and vectors."""
        ids = rows.column("id").to_numpy()
        fresh = np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]])
        rows = rows.filter(pa.array(fresh))
        vectors = rows.column("vector").flatten().to_numpy().reshape(-1, self.length).astype(np.int64)
        return rows, ids[fresh], rows.column("label").to_numpy(), vectors

    def _begin(self) -> None:
        slots = 0
        self.anchors = np.zeros((0, self.length), np.int64)
        self.ids = self.labels = self.low = self.high = np.zeros(0, np.int64)
        if self.parts:
            held = pa.Table.from_batches(self.parts).combine_chunks().to_batches()[0]
            held, self.ids, self.labels, self.anchors = self._distinct(held, None)
            bounds = held.column("slots").flatten()
            self.low, self.high = (bounds.field(i).to_numpy() for i in (0, 1))
            counts = held.column("slots").value_lengths().to_numpy()
            self.owner = np.repeat(np.arange(len(counts)), counts)
            self.first = np.concatenate([[0], np.cumsum(counts)])
            slots = len(self.owner)
        self.parts = []
        self.bias = int(np.abs(self.anchors).max(initial=0))
        self.best = Best(slots, self.keep)

    def _compare(self, rows: pa.RecordBatch) -> None:
        last = self.last_id
        self.last_id = rows.column("id")[-1].as_py()
        _, ids, labels, vectors = self._distinct(rows, last)
        for start in range(0, len(ids), _CANDIDATES):
            part = slice(start, start + _CANDIDATES)
            packed = PackedCandidates(vectors[part], self.bias)
            for begin in range(0, len(self.ids), _ANCHORS):
                end = min(begin + _ANCHORS, len(self.ids))
                scores = packed.scores(self.anchors[begin:end])
                fits = (self.labels[begin:end, None] == labels[part]) == self.same_label
                fits &= self.ids[begin:end, None] != ids[part]
                slots = np.arange(self.first[begin], self.first[end])
                mine = self.owner[slots] - begin
                # ids ascend, so a candidate that only equals the last one kept comes too late
                low = np.maximum(self.low[slots], self.best.least[slots] + 1)
                slot, column = np.nonzero((scores[mine] >= low[:, None]) & (scores[mine] <= self.high[slots][:, None]) & fits[mine])
                if len(slot):
                    self.best.add(slots[slot], scores[mine[slot], column], ids[part][column])

    def result(self) -> pa.RecordBatch:
        if self.best is None:
            self._begin()
        slot = self.best.slot
        owner = self.owner[slot] if len(slot) else slot
        place = slot - self.first[owner] if len(slot) else slot
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[owner] if len(slot) else slot), pa.array(place.astype(np.int32)), pa.array(self.best.id),
             pa.array(self.best.score)], ["anchor", "slot", "id", "score"])


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For anchors and their best positives, the hardest negatives that are not too hard.

    Takes columns vec_id, embedding and label. Components are rounded down to
    floor(scale * entry); a score is the inner product with the anchor. Anchors are the
    vectors whose vec_id is divisible by ``anchor_every``. Their positives are the best
    rows of the same label, their negatives the best of other labels that score at least
    ``least_percent`` of the positive and no more than it. Ties go to the smaller vec_id.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector take no part, nor do vectors of another length
    than the most common one or with a null, non-finite or huge entry (beyond
    ``component_limit`` after scaling, where scores stop being exact). Of rows that repeat
    a vec_id, the one with the smallest label and vector counts. Other columns are ignored.
    """
    length = vector_length(vectors)
    if length == 0:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = stored(_prepared(vectors, length, scale), "vectors")
    anchors = rows.where(F.col("id") % anchor_every == 0)

    def span(low, high):
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    every = anchors.withColumn("slots", F.array(span(F.lit(_LOWEST), F.lit(-_LOWEST))))
    found = stored(best_matches(rows, every, length, True, positives).select(
        "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")
    least = F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)"))
    slots = found.where("positive_score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", span(least, F.col("positive_score")).alias("span")))).alias("slots"))
    asked = anchors.join(slots.withColumn("slots", F.col("slots.span")), "id")
    return (best_matches(rows, asked, length, False, negatives)
            .select("anchor", (F.col("slot") + 1).alias("place"), "rank", F.col("id").alias("negative_id"),
                    F.col("score").alias("negative_score"))
            .join(found.withColumnRenamed("rank", "place"), ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", label))
