"""Benchmark decontamination with a generalised suffix automaton.

All test items go into one automaton over words. A training text is streamed
through it once; after each word the automaton knows the longest run ending there
that occurs in some item. Where that run reaches the window length, or covers a
whole shorter item, the words are a hit. Hit spans can be cut out, and documents
that consist of them too largely are rejected.

The items are a stated set that every document is held against. They are taken in
blocks of bounded size. Tasks build one automaton for each, and no process ever
holds more than one block.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textverdict.llm.storage import documents, keeps_columns, stored, table
from textverdict.llm.textarrays import text_slices

#: Words are runs of digits, letters and everything outside ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLANKED = bytes(b if _WORD.match(bytes([b])) else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_BLANKED).split()


class SuffixAutomaton:
    """Every word run of a set of items, with marks on the runs that count as hits.

    A run counts if it has ``window`` words, or is a whole item of fewer.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.marks: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.steps[state][word]
                if i + 1 >= size:
                    at = self._holder(state, size)
                    names = self.marks.setdefault(at, {}).setdefault(size, set())
                    if name is not None:
                        names.add(name)
        never = 1 << 60
        #: The shortest marked run among a state's suffixes.
        self.shortest = [never] * len(self.link)
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            inherited = self.shortest[self.link[state]] if state else never
            self.shortest[state] = min([inherited, *self.marks.get(state, ())])

    @classmethod
    def of_tables(cls, tables: dict) -> SuffixAutomaton:
        """The automaton whose ``vars()`` these are."""
        automaton = cls.__new__(cls)
        vars(automaton).update(tables)
        return automaton

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a longer run."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state after ``word`` that holds only runs one longer than ``state``'s."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        added = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = added
            last = self.link[last]
        if last >= 0:
            self.link[added] = self._split(last, word)
        return added

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal spans of hit words, and the items they come from."""
        steps, link, length, shortest = self.steps, self.link, self.length, self.shortest
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            after = steps[state].get(word)
            if after is None:
                while after is None and state:
                    state = link[state]
                    after = steps[state].get(word)
                if after is None:
                    matched = 0
                    continue
                matched = length[state]
            matched += 1
            state = after
            if matched >= shortest[state]:
                at, longest = state, 0
                while at > 0:
                    for size, found in self.marks.get(at, {}).items():
                        if size <= matched:
                            longest = max(longest, size)
                            names |= found
                    at = link[at]
                start = i + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, names


class Packed:
    """Pickled data that arrives unpacked where this object is sent."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def block_automata(items: DataFrame, window: int, max_words: int) -> DataFrame:
    """Columns block and tables: the pickled automaton of each block of about ``max_words`` words of items."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0

        def built() -> pa.RecordBatch:
            tables = pickle.dumps(vars(SuffixAutomaton(block, window)), pickle.HIGHEST_PROTOCOL)
            return pa.RecordBatch.from_arrays([pa.array([tables], pa.binary())], ["tables"])

        for batch in batches:
            for name, text in zip(batch.column("item_id"), batch.column("text"), strict=True):
                words = words_of(text.as_py())
                if words:
                    block.append((name.as_py(), words))
                    held += len(words)
                if held > 1.25 * max_words:  # the deal below is even only on average
                    yield built()
                    block, held = [], 0
        if block:
            yield built()

    total = items.select(F.sum(F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+")))).first()[0] or 0
    dealt = items.select(F.col("item_id").cast("string"), "text").repartition(max(1, math.ceil(total / max_words)))
    return stored(dealt.mapInArrow(rows, "tables binary")
                  .select(F.monotonically_increasing_id().alias("block"), "tables"), "automata")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, max_block_words: int = 1_000_000,
                  finish: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """Add ``overlap``: the number of words, the hit spans (word positions) and the items they come from.

    Words ignore the case of A-Z. Null and wordless texts and items overlap with
    nothing. An item without an id gives hits, but adds no name. Every row is judged by its own text; all columns of ``docs`` are kept.
    ``finish`` turns each finished batch into rows of ``docs`` again, in the same pass.
    """
    spark = docs.sparkSession
    kind = T.StructType.fromDDL("n_words long, starts array<long>, ends array<long>, items array<string>")
    held = docs.withColumn("overlap", F.lit(None).cast(kind))
    schema = held.schema

    def scan(automaton: bytes, is_last: bool = True) -> DataFrame:
        tables = spark.sparkContext.broadcast(Packed(automaton))

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton.of_tables(tables.value)
            for batch in (part for whole in batches for part in text_slices(whole, "text", max_bytes=512 << 10)):
                found = []
                for text, before in zip(batch.column("text"), batch.column("overlap"), strict=True):
                    words = words_of(text.as_py())
                    spans, names = automaton.overlaps(words)
                    earlier = before.as_py()
                    if earlier:
                        spans = _merged(spans + list(zip(earlier["starts"], earlier["ends"], strict=True)))
                        names |= set(earlier["items"])
                    found.append({"n_words": len(words), "starts": [a for a, _ in spans],
                                  "ends": [b for _, b in spans], "items": sorted(names)})
                at = batch.schema.get_field_index("overlap")
                done = batch.set_column(at, "overlap", pa.array(found, batch.schema.field(at).type))
                yield finish(done) if finish and is_last else done
        return held.mapInArrow(rows, docs.schema if finish and is_last else schema)

    automata = block_automata(items, window, max_block_words)
    scanned, blocks = None, [row["block"] for row in automata.select("block").collect()]
    for block in blocks:
        if scanned is not None:
            held = stored(scanned, "overlaps")
        scanned = scan(automata.where(F.col("block") == block).first()["tables"], block == blocks[-1])
    return scan(pickle.dumps(vars(SuffixAutomaton([], window)))) if scanned is None else scanned


@keeps_columns
def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.0) -> DataFrame:
    """Training documents without the words they share with test items.

    A document goes as a whole if more than ``max_coverage`` of its words are hit, or
    all of them; from others the hit spans are cut out. Spans shorter than ``window``,
    which come from items of fewer words, are cut but don't count towards the
    coverage. Clean documents stay as they are.
    """
    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, keep = [], []
        for text, overlap in zip(batch.column("text").to_pylist(), batch.column("overlap").to_pylist(), strict=True):
            sizes = [end - start for start, end in zip(overlap["starts"], overlap["ends"], strict=True)]
            hit, copied = sum(sizes), sum(size for size in sizes if size >= window)
            keep.append(copied <= max_coverage * overlap["n_words"] and not 0 < hit == overlap["n_words"])
            texts.append(without_words(text, overlap["starts"], overlap["ends"]) if hit and keep[-1] else text)
        at = batch.schema.get_field_index("text")
        cleaned = batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
        return cleaned.drop_columns(["overlap"]).filter(pa.array(keep, pa.bool_()))

    return with_overlaps(docs, items, window, finish=clean)


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the given spans of words."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, upto = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(data[upto:places[start][0]])
        upto = places[end - 1][1]
    return b"".join([*kept, data[upto:]]).decode()


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark, and of which items."""
    found = with_overlaps(documents(spark, data_dir).select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("overlap.starts", "overlap.ends", lambda a, b: b - a), F.lit(0).cast("long"),
                      lambda total, n: total + n)
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the ten-word windows of the benchmark; those that mostly consist of them go."""
    return decontaminate(docs, table(spark, data_dir, "benchmark"), max_coverage=0.5)
