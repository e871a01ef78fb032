"""The words of many texts at once, as numpy arrays over an Arrow column.

Python tasks get texts as Arrow columns, whose bytes already lie in one buffer.
Words, 64-bit word hashes and hashes of word windows are computed on that buffer
with whole-array operations, so no Python object is made for a word.

A span's hash is a polynomial in an odd base modulo 2^64 over random values of
its bytes, followed by a bit mixer; equal bytes always give equal hashes, on any
machine. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse modulo 2^64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true inside the given inclusive byte ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low:high + 1] = True
    return flags


#: Bytes of words that end only at ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20,
                max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a bounded amount of text, or one long text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if i > start and (held + n > max_bytes or i - start >= max_rows):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if len(lengths) > start:
        yield batch.slice(start)


@dataclass
class Texts:
    """Bytes of several texts in a row; text i lies in data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        if column.null_count:
            column = column.fill_null("")
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        if len(column) == 0 or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
        return cls(_LOWER[raw] if lower else raw, ends - ends[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self) -> np.ndarray:
        """Sums over prefixes of the data, from which any span's hash follows."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power("up", len(self.data)), out=sums[1:])
        return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end)."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


@dataclass
class Words:
    """Words of several texts; those of text i have the indexes offsets[i]:offsets[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, in_word: np.ndarray = NOT_SPACE) -> Words:
        inside = in_word[texts.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = texts.offsets[1:] > texts.offsets[:-1]
        edges = texts.offsets[:-1][filled]
        first[edges] = inside[edges]
        edges = texts.offsets[1:][filled] - 1
        last[edges] = inside[edges]
        starts = np.flatnonzero(first)
        return cls(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int,
            short_whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each.

    With ``short_whole``, a text of fewer words, but not none, gives its whole
    word sequence as one run.
    """
    n = len(hashes)
    combined = np.zeros(n, np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        combined *= _STEP
        combined += padded[j:j + n]
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(n) + size <= offsets[1:][text]
    runs, owners = mix(combined[whole]), text[whole]
    if not short_whole:
        return runs, owners
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short) == 0:
        return runs, owners
    extra = np.zeros(len(short), np.uint64)
    for j in range(size):
        here = counts[short] > j
        extra[here] = extra[here] * _STEP + hashes[offsets[:-1][short[here]] + j]
    extra = mix(extra + counts[short].astype(np.uint64) * np.uint64(_BASE))
    owners = np.concatenate([owners, short])
    order = np.argsort(owners, kind="stable")
    return np.concatenate([runs, extra])[order], owners[order]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]], also of empty groups."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype != bool else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of long arrays from 64-bit values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))
