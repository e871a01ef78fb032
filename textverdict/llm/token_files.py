"""Documents as token ids in compressed binary files with random access.

Each file holds one range of doc_id in ascending order. Every document is a
Zstandard frame of its own, compressed with one dictionary trained on token ids,
so a short document costs a few bytes and is read without its neighbours:

    frames ... | index | footer

The index has an entry (doc_id, frame offset, frame length, number of ids) per
document; the footer gives the index's offset, the number of documents and the
first 8 bytes of the dictionary's SHA-256. Numbers are little-endian. A doc_id of
null is stored as the smallest 64-bit integer.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, filterfalse
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.storage import documents
from textverdict.llm.textarrays import text_slices
from textverdict.session import fresh_dir

ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("length", "<i8"), ("n_tokens", "<i8")])
FOOTER = np.dtype([("index_at", "<i8"), ("n_docs", "<i8"), ("dictionary", "<u8")])
NO_ID = -(1 << 63)
#: Pieces that a Python worker remembers (about 200 bytes each) before it keeps only those in use.
_CACHED_PIECES = 1_000_000
#: Pieces that are looked up together, as the lines of one text.
_LINES = 200


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a folder given as a path or URI."""
    if "://" in path or path.startswith("file:"):
        return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return pafs.LocalFileSystem(), path


class IdEncoder:
    """Texts to token ids (32-bit), with the pieces between spaces and newlines looked up once.

    The tokenizer never joins white space to the character before it, and a newline
    between two other characters is a token of its own. So a text may be cut before
    single spaces and newlines and the pieces' ids joined. A text with a piece that
    is empty or has white space at an end is encoded as a whole.

    Texts are cut, and equal pieces found, on whole Arrow columns; only distinct pieces
    become Python objects.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.newline = self._ids(["\n"])[0]
        self.newline_id = int.from_bytes(self.newline, "little")
        #: Ids of marks, which are tokens of their own behind a letter.
        self.marks = dict(zip(",.;:!?", self._ids(list(",.;:!?")), strict=True))
        #: Ids of pieces: a word with the space before it, or a newline and the word after it.
        self.known: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new pieces, looked up as lines of longer texts."""
        known = self.known
        known.update(dict.fromkeys(new))
        for before, after in (("", " "), ("\n", "")):
            words = [x[len(before):] for x in new if x.startswith("\n") == bool(before)]
            apart = [x for x in words if x and not x[0].isspace() and not x[-1].isspace()]
            lines = [apart[start:start + _LINES] for start in range(0, len(apart), _LINES)]
            lead = self.newline if before else b""
            for part, ids in zip(lines, self._ids(["\n".join([after + x for x in part]) for part in lines]), strict=True):
                breaks = np.flatnonzero(np.frombuffer(ids, np.uint32) == self.newline_id) * 4
                spans = zip([0, *(breaks + 4).tolist()], [*breaks.tolist(), len(ids)], strict=True)
                known.update(zip([before + x for x in part], [lead + ids[a:b] for a, b in spans], strict=True))

    def _pieces(self, pieces: list[str]) -> list[bytes | None]:
        """The ids of distinct pieces; None for those that can't be cut off."""
        if len(self.known) > _CACHED_PIECES:
            self.known = {x: self.known[x] for x in pieces if x in self.known}
        known = self.known
        new = set(filterfalse(known.__contains__, pieces))
        marked = {x for x in new if x[-1:] in self.marks and x[-2:-1].isalpha()}
        self._learn((new - marked).union(filterfalse(known.__contains__, [x[:-1] for x in marked])))
        for x in marked:
            ids = known[x[:-1]]
            known[x] = ids and ids + self.marks[x[-1]]
        return list(map(known.__getitem__, pieces))

    def encode(self, texts: pa.Array) -> list[bytes]:
        # a text starts like a line, so it gets a newline in front, whose id is cut off again
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), "")
        cut = pc.split_pattern(lines, " ")
        pieces = cut.flatten().dictionary_encode()
        place, bounds = pieces.indices.to_numpy(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        found = self._pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join([x or b"" for x in found]), np.uint32)
        counts = np.array([len(x) // 4 if x else 0 for x in found], np.int64)
        held = counts[place]
        ends = np.cumsum(held)
        joined = ids[np.arange(held.sum()) + np.repeat((np.cumsum(counts) - counts)[place] - (ends - held), held)]
        edges = np.concatenate([[0], ends])[bounds].tolist()
        lead = len(self.newline) // 4
        result = [joined[a + lead:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        apart = np.array([x is None for x in found])[place]
        if apart.any():
            whole = np.unique(np.searchsorted(bounds, np.flatnonzero(apart), side="right") - 1)
            for i, text_ids in zip(whole.tolist(), self._ids(texts.take(pa.array(whole)).to_pylist()), strict=True):
                result[i] = text_ids
        return result


def worker_encoder(definition: str) -> IdEncoder:
    """The encoder that all tasks of one Python worker share, with the pieces it already knows.

    It is kept in a module made at run time, since the code of this one arrives anew
    with every task.
    """
    held = sys.modules.setdefault("_shared_token_encoder", ModuleType("_shared_token_encoder"))
    if getattr(held, "definition", None) != definition:
        held.definition, held.encoder = definition, IdEncoder(definition)
    return held.encoder


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary for id arrays; the samples themselves where they are too few to train on."""
    import zstandard
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _dictionary(data: bytes):
    import zstandard
    return zstandard.ZstdCompressionDict(data)


def _stamp(dictionary: bytes) -> int:
    return int.from_bytes(hashlib.sha256(dictionary).digest()[:8], "little")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                      sample_docs: int = 500, dictionary_bytes: int = 32 << 10, share_pieces: bool = True) -> list[tuple[str, int, int]]:
    """Write all documents below ``folder``; returns each file's name, documents and ids, in doc_id order.

    ``end_id`` closes every document. A null text is empty, repeated doc_ids are
    kept in the order of their texts, and other columns are ignored. The
    dictionary is trained on ``sample_docs`` documents chosen by a hash of their
    text. A task that is run again writes a file of its own; only files of tasks
    that succeeded are returned.

    With ``share_pieces``, the tasks of a Python worker share the ids of up to a million
    pieces of text, which saves a third of the time but keeps up to 200 MB in each worker
    for as long as it lives. Turn it off where other work follows in the same session.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = rows.select(F.xxhash64("text").alias("place"))
    last = ranked.orderBy("place").limit(sample_docs).agg(F.max("place")).first()[0]
    sample = rows.where(F.xxhash64("text") <= last).select("text").limit(sample_docs).collect() if last is not None else []
    samples = IdEncoder(definition.value).encode(pa.array([row["text"] for row in sample], pa.string()))
    dictionary = train_dictionary([x for x in samples if x], dictionary_bytes)
    files, inner = open_folder(folder)
    files.create_dir(inner)
    with files.open_output_stream(f"{inner}/dictionary") as out:
        out.write(dictionary)
    end = np.array([end_id], "<u4").tobytes()
    slice_bytes = 4 << 20 if share_pieces else 1 << 20

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        encoder = worker_encoder(definition.value) if share_pieces else IdEncoder(definition.value)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        here, base = open_folder(folder)
        index, at, n_tokens = [], 0, 0
        with here.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                for part in text_slices(batch, "text", max_bytes=slice_bytes):
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                           encoder.encode(part.column("text")), strict=True):
                        frame = compressor.compress(ids + end)
                        out.write(frame)
                        index.append((NO_ID if doc_id is None else doc_id, at, len(frame), len(ids) // 4 + 1))
                        at += len(frame)
                        n_tokens += len(ids) // 4 + 1
            out.write(np.array(index, ENTRY).tobytes())
            out.write(np.array([(at, len(index), _stamp(dictionary))], FOOTER).tobytes())
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "n_docs": [len(index)],
                                          "n_tokens": [n_tokens]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "part long, file string, n_docs long, n_tokens long").collect())
    return [(r["file"], r["n_docs"], r["n_tokens"]) for r in sorted(written, key=lambda r: r["part"]) if r["n_docs"]]


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, folder: str, name: str) -> None:
        import zstandard
        files, base = open_folder(folder)
        with files.open_input_stream(f"{base}/dictionary") as stream:
            dictionary = stream.read()
        self.file = files.open_input_file(f"{base}/{name}")
        footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, self.file.size() - FOOTER.itemsize), FOOTER)[0]
        if footer["dictionary"] != _stamp(dictionary):
            raise ValueError(f"{name} was written with another dictionary")
        size = int(footer["n_docs"]) * ENTRY.itemsize
        self.index = np.frombuffer(self.file.read_at(size, int(footer["index_at"])), ENTRY)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, place: int) -> np.ndarray:
        entry = self.index[place]
        frame = self.file.read_at(int(entry["length"]), int(entry["offset"]))
        return np.frombuffer(self.decompressor.decompress(frame), "<u4")


def read_token_files(spark: SparkSession, folder: str, written: list[tuple[str, int, int]]) -> DataFrame:
    """Columns doc_id, start, n_tokens and ids_crc32 of every document in the files.

    ``start`` counts the ids of all documents before it.
    """
    starts = accumulate((n for _, _, n in written), initial=0)
    files = [(name, start) for (name, _, _), start in zip(written, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(folder, name)
                index = file.index
                before = np.concatenate([[0], np.cumsum(index["n_tokens"])])[:-1]
                sums = [zlib.crc32(file.ids(i)) for i in range(len(index))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(index["doc_id"].copy(), mask=index["doc_id"] == NO_ID), pa.array(before + start),
                    pa.array(index["n_tokens"].copy()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str, folder: str | None = None, share_pieces: bool = True) -> DataFrame:
    """Write token files, below the shared work folder unless told otherwise, and report on what they hold."""
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "tokens")
    return read_token_files(spark, folder, write_token_files(docs, tokenizer_file, folder, share_pieces=share_pieces))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back."""
    return encode_documents(documents(spark, data_dir), tokenizer_path())


def tokenized_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode_documents(docs, tokenizer_path(), share_pieces=False)
