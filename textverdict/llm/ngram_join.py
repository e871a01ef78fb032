"""Near-duplicate join on word n-grams: a size-aware heavy-light set join.

A document is the set of its distinct word n-grams. Two documents are linked when
the sets' Jaccard similarity reaches a threshold. No linked pair is missed:

- Equal sets are one class, and only a class's smallest document goes on.
- Small (light) sets enumerate fixed-size subsets: a set gives every subset that
  lacks at most d of its elements. Similar small sets share such a subset.
- Large (heavy) sets are found through inverted lists. Elements are dealt by hash
  into more blocks than a similar pair can differ in, so similar sets agree on
  whole blocks; the lists are kept per block, not per single n-gram, which keeps
  them short however common a phrase is.
- The boundary is where listing subsets stops being cheaper than scanning lists.

Each list's sets are first compared with one of them, the hub, which connects
groups of copies without listing their pairs. Each set in long lists is then linked
to its nearest in another component, within the longest of them. Only where a list still
holds several components are its sets compared with each other, by short sketches that
can't overstate a difference, and what passes is compared exactly. Sets take more room
than their texts, so texts are stored and moved, and sets are made again where two meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textverdict.llm.components import connected_components
from textverdict.llm.storage import documents, keeps_columns, stored
from textverdict.llm.textarrays import (Texts, Words, group_sums, long_lists, mix, span_hashes, text_slices,
                                        windows)

#: Bits of an n-gram's hash; the rest of 64 bits tells the texts of a slice apart.
_HASH_BITS = 52
#: How much longer the largest set of a size class is than the smallest.
_CLASS_GROWTH = 1.4
#: Sets of one list that are compared with each other in one step.
_CHUNK = 1024
#: Sets of one list from which on each is first linked to its nearest, which joins most components.
_LONG = 64
#: Bytes of text whose sets are built at once.
_SLICE = 512 << 10
_SALT = np.uint64(0xA0761D6478BD642F)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text and the bounds of each text's part."""
    texts = Texts.of(column, lower=True)
    words = Words.of(texts)
    runs, owners = windows(span_hashes(texts.running_hash(), words.starts, words.ends), words.offsets, size,
                           short_whole=True)
    tagged = np.sort((owners.astype(np.uint64) << np.uint64(_HASH_BITS)) | (runs >> np.uint64(64 - _HASH_BITS)))
    if len(tagged):
        tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])]
    starts = np.searchsorted(tagged, np.arange(len(texts), dtype=np.uint64) << np.uint64(_HASH_BITS))
    bounds = np.append(starts, len(tagged))  # the number of texts itself may not fit above the hash
    return tagged & np.uint64((1 << _HASH_BITS) - 1), bounds


def most_differences(largest: int, percent: int) -> int:
    """In how many elements two sets of at most this size can differ and still be similar."""
    return 2 * largest * (100 - percent) // (100 + percent)


def spare_blocks(differences: np.ndarray) -> np.ndarray:
    """Blocks beyond those that a pair can differ in; every set skips so many of its smallest."""
    return 1 + differences // 4


def light_deletions(percent: int, scan_cost: float) -> int:
    """How many elements subsets may lack while listing them is cheaper than scanning lists."""
    deletions = 0
    while True:
        more = deletions + 1
        largest = _largest_union(more, percent)
        subsets = sum(math.comb(largest, r) for r in range(more + 1))
        if subsets > scan_cost * (most_differences(largest, percent) + 1):
            return deletions
        deletions = more


def _largest_union(deletions: int, percent: int) -> int:
    """The largest union in which similar sets lack at most this many elements."""
    return ((deletions + 1) * 100 - 1) // (100 - percent)


def size_classes(smallest: int, largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower limits of the heavy size classes, and in how many elements pairs of a class can differ."""
    limits = [smallest]
    while limits[-1] <= largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * _CLASS_GROWTH)))
    limits.append(max(limits[-1] + 1, int(limits[-1] * _CLASS_GROWTH)))
    return np.array(limits[:-1]), np.array([most_differences(above - 1, percent) for above in limits[1:]])


def _subset_keys(mixed: np.ndarray, bounds: np.ndarray, deletions: int,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the light sets' subsets, with the set of each key."""
    counts = np.diff(bounds)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in range(1, _largest_union(deletions, percent) + 1):
        sets = np.flatnonzero(counts == n)
        if len(sets) == 0:
            continue
        members = mixed[bounds[sets][:, None] + np.arange(n)]
        total = members.sum(axis=1, dtype=np.uint64)
        for lacking in range(min(deletions, n - 1) + 1):
            if lacking == 0:
                found = total[:, None]
            else:
                out = np.array(list(combinations(range(n), lacking)))
                found = total[:, None] - members[:, out].sum(axis=2, dtype=np.uint64)
            keys.append(mix(found.ravel() ^ _SALT))
            owners.append(np.repeat(sets, found.shape[1]))
    return np.concatenate(keys), np.concatenate(owners)


def _block_keys(elements: np.ndarray, mixed: np.ndarray, bounds: np.ndarray, differences: np.ndarray,
                label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sets' blocks, with the set of each; sets with ``differences`` below 0 have none.

    Of the blocks that two similar sets have in common, the largest is skipped by
    neither, since both order equal blocks alike and skip fewer than they share.
    """
    counts = np.diff(bounds)
    spare = np.where(differences >= 0, spare_blocks(differences), 0)
    blocks = np.where(differences >= 0, differences + 1 + spare, 0)
    set_of = np.repeat(np.arange(len(counts)), counts)
    used = blocks[set_of] > 0
    set_of, elements, mixed = set_of[used], elements[used], mixed[used]
    base = np.concatenate([[0], np.cumsum(blocks)])
    block = ((elements >> np.uint64(20)) * blocks[set_of].astype(np.uint64)) >> np.uint64(32)
    held = np.bincount(base[set_of] + block.astype(np.int64), minlength=base[-1])
    sums = group_sums(mixed, np.concatenate([[0], np.cumsum(held)]))
    owner = np.repeat(np.arange(len(counts)), blocks)
    by_size = np.lexsort((held, owner))  # stable, so equal blocks keep their order
    rank = np.arange(base[-1]) - base[:-1][owner]
    keep = by_size[rank >= spare[owner]]
    place = rank.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + label[owner].astype(np.uint64) * _SALT
    return mix(sums + mix(place))[keep], owner[keep]


def signatures(elements: np.ndarray, bounds: np.ndarray, percent: int,
               scan_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lists that each set belongs to, and their bounds per set."""
    counts = np.diff(bounds)
    mixed = mix(elements + np.uint64(1))
    deletions = light_deletions(percent, scan_cost)
    keys, owners = _subset_keys(mixed, bounds, deletions, percent)
    smallest = -(-percent * (_largest_union(deletions, percent) + 1) // 100)
    limits, differences = size_classes(smallest, int(counts.max(initial=0) * 100 / percent), percent)
    size_class = np.searchsorted(limits, counts, side="right") - 1
    member = size_class >= 0
    parts = [(keys, owners)]
    while member.any():  # a set's own class, then each class of larger sets that may be similar to it
        parts.append(_block_keys(elements, mixed, bounds, np.where(member, differences[size_class], -1), size_class))
        size_class = np.minimum(size_class + 1, len(limits) - 1)
        member = member & (counts * 100 >= percent * limits[size_class])
    keys, owners = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(counts) + 1))


def _set_rows(docs: DataFrame, size: int, percent: int, scan_cost: float | None) -> DataFrame:
    """Per row: number of n-grams, a 128-bit key of the set, and, given a scan cost, the keys of its lists."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                elements, bounds = shingle_sets(part.column("text"), size)
                keys, key_bounds = np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
                if scan_cost is not None:
                    keys, key_bounds = signatures(elements, bounds, percent, scan_cost)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(bounds)),
                    pa.array(group_sums(mix(elements ^ _SALT), bounds).view(np.int64)),
                    pa.array(group_sums(mix(elements + _SALT), bounds).view(np.int64)),
                    long_lists(keys, key_bounds)], ["doc_id", "n_shingles", "key1", "key2", "lists"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, key1 long, key2 long, lists array<long>")


def sketch(elements: np.ndarray) -> bytes:
    """One byte per bin of elements; two sets' sketches differ in no more bins than the sets in elements."""
    bins = 1 << max(6, (len(elements) // 2).bit_length())
    at = (elements >> np.uint64(_HASH_BITS - bins.bit_length() + 1)).astype(np.int64)
    return np.bincount(at, (mix(elements) & np.uint64(255)).astype(float), bins).astype(np.int64).astype(np.uint8).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows, all with as many bins as the shortest."""
    bins = min(map(len, sketches))
    return np.stack([np.frombuffer(x, np.uint8).reshape(bins, -1).sum(axis=1, dtype=np.uint8) for x in sketches])


def _member_texts(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The texts of the wanted documents, with the sizes and sketches of their n-gram sets."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                elements, bounds = shingle_sets(part.column("text"), size)
                sketches = [sketch(elements[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(np.diff(bounds)), pa.array(sketches, pa.binary())],
                    ["doc_id", "text", "size", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
            .mapInArrow(rows, "doc_id long, text string, size long, sketch binary"))


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by their exact intersection."""
    def tagged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        elements, bounds = shingle_sets(column, size)
        counts = np.diff(bounds)
        return np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(_HASH_BITS), counts) | elements, counts

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, "text_a", _SLICE):
                for part in text_slices(half, "text_b", _SLICE):
                    (one, n_one), (other, n_other) = tagged(part.column("text_a")), tagged(part.column("text_b"))
                    both = np.intersect1d(one, other, assume_unique=True) >> np.uint64(_HASH_BITS)
                    common = np.bincount(both.astype(np.int64), minlength=part.num_rows)
                    yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * (n_one + n_other - common)))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(rows, "a long, b long"))


def _close_pairs(members: DataFrame, texts: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs (a, b) of a list's sets in different components whose sketches allow them to be similar.

    With ``nearest``, each set gives only the pair with the fewest differences.
    Long lists are dealt into chunks, and every two chunks meet in a step of their own.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            key = np.stack([held.column(name).to_numpy() for name in ("list", "i", "j")])
            edges = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1])
            yield compared(held.slice(0, edges[-1]), edges)
            rest = held.slice(edges[-1]).combine_chunks()
        if rest is not None:
            yield compared(rest, np.array([0, rest.num_rows]))

    def compared(held: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        ids, components, sizes, chunk, i, j = (held.column(name).to_numpy() for name in
                                               ("id", "component", "size", "chunk", "i", "j"))
        sketches = held.column("sketch").to_pylist()
        found: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            bins = _folded(sketches[start:end])
            for one in range(start, end if nearest else end - 1):
                others = slice(start if nearest else one + 1, end)
                differences = (bins[others.start - start:] != bins[one - start]).sum(axis=1)
                fits = (components[others] != components[one]) & (
                    (sizes[others] + sizes[one]) * (100 - percent) >= differences * (100 + percent))
                if i[start] != j[start]:
                    fits &= chunk[others] != chunk[one]
                near = ids[others][fits]
                if nearest and len(near):
                    near = near[[np.argmin(differences[fits])]]
                found.append(np.stack([np.minimum(near, ids[one]), np.maximum(near, ids[one])]))
        pairs = np.concatenate(found, axis=1)
        pairs = np.unique(pairs, axis=1) if pairs.size else pairs
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    dealt = (members.withColumn("chunks", F.ceil(F.col("held") / _CHUNK)).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .select("list", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk",
                     "id", "component"))
    sketches = texts.select(F.col("doc_id").alias("id"), "size", "sketch")
    return (dealt.join(sketches, "id").repartition("list", "i", "j").sortWithinPartitions("list", "i", "j")
            .mapInArrow(rows, "a long, b long").distinct())


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      scan_cost: float = 8.0) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for every row of ``docs``.

    Sets are linked at a Jaccard similarity of ``percent`` / 100 or more;
    component_id is the smallest doc_id reachable by links, itself included.
    Words end at ASCII white space and ignore the case of A-Z. A text of fewer
    than ``shingle_words`` words is one n-gram. A null or blank text has no
    n-grams and is linked with nothing. Rows that repeat a doc_id are judged each
    by its own text; a row without a doc_id gets the component of its equals, or
    null. Other columns are ignored.
    """
    # the keys of all lists are as large as the texts, so they are made again where they are dealt, not stored
    every = _set_rows(docs, shingle_words, percent, scan_cost)
    rows = stored(_set_rows(docs, shingle_words, percent, None).drop("lists"), "sets")
    key = ["key1", "key2", "n_shingles"]
    has_words = "n_shingles > 0 and doc_id is not null"
    known = rows.where(has_words)
    classes = known.groupBy(*key).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    copied = stored(classes.where("copies > 1").select(*key, "id"), "copies")
    first = every.where(has_words).join(copied, key, "left").where("id is null or doc_id = id")
    listed = first.select(F.col("doc_id").alias("id"), F.explode("lists").alias("list"))
    # nearly all lists hold one set; counting in place moves each entry once
    held = F.count("*").over(Window.partitionBy("list"))
    members = stored(listed.withColumn("held", held).where("held > 1").select("list", "id").distinct(), "lists")
    texts = stored(_member_texts(docs, members.select(F.col("id").alias("doc_id")).distinct(), shingle_words), "texts")

    hubs = members.groupBy("list").agg(F.min("id").alias("b"))
    spokes = members.join(hubs, "list").select(F.col("id").alias("a"), "b").where("a != b").distinct()
    links = stored(_similar(spokes, texts, shingle_words, percent), "links")
    members = stored(_between_components(members, connected_components(links, "a", "b")), "lists")
    longest = (members.where(F.col("held") > _LONG).groupBy("id", "component")
               .agg(F.max(F.struct("held", "list")).alias("longest")).select("id", "component", "longest.*"))
    nearest = _close_pairs(longest, texts, percent, nearest=True)
    links = stored(links.unionByName(_similar(nearest, texts, shingle_words, percent)), "links")
    members = stored(_between_components(members, connected_components(links, "a", "b")), "lists")
    links = links.unionByName(_similar(_close_pairs(members, texts, percent), texts, shingle_words, percent))
    components = connected_components(links, "a", "b")

    named = (classes.select(*key, "id").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(*key, F.coalesce("component", "id").alias("class_component")))
    blank = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (rows.where("n_shingles > 0").select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", F.col("class_component").alias("component_id")).unionByName(blank))


def _between_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the lists that still hold several components, and how many sets each list held."""
    whole = Window.partitionBy("list")
    return (members.select("list", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select("list", "id", F.coalesce("component", "id").alias("component"))
            .select("*", F.count("*").over(whole).alias("held"), F.min("component").over(whole).alias("low"),
                    F.max("component").over(whole).alias("high"))
            .where("low != high").drop("low", "high"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(documents(spark, data_dir), shingle_words=3, percent=90)


@keeps_columns
def first_of_groups(docs: DataFrame) -> DataFrame:
    """Keep the first document of each group of near duplicates (five words, 0.8).

    One row of a group stays, also where rows repeat a doc_id or have none; those
    without come last. Texts without words are in no group and all stay.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return first_of_groups(docs)
