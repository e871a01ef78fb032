"""Counts that describe the form of a text, for a whole Arrow column at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from textverdict.llm.textarrays import (NOT_SPACE, Texts, Words, byte_class, group_sums, mix, span_hashes,
                                        windows)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = ~byte_class((0x0A, 0x0A))
_TAG_BITS = 52


def _tagged(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts: the owner's number above 52 bits of hash."""
    return (owners.astype(np.uint64) << np.uint64(_TAG_BITS)) | (hashes >> np.uint64(64 - _TAG_BITS))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:]] |= same
    flags[order[:-1]] |= same
    return flags


def repeat_words(hashes: np.ndarray, offsets: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that the text has twice or more."""
    runs, owners = windows(hashes, offsets, size, short_whole=False)
    counts = np.diff(offsets)
    starts = np.arange(len(runs)) + (np.cumsum(np.minimum(counts, size - 1)) - np.minimum(counts, size - 1))[owners]
    covered = np.zeros(len(hashes) + size, np.int64)
    starts = starts[_repeated(_tagged(runs, owners))]
    for j in range(size):
        covered[starts + j] = 1
    return group_sums(covered[:len(hashes)], offsets)


class FormCounts:
    """Word, character, symbol and repetition counts of the texts of a column (null: empty)."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = texts = Texts.of(column)
        self.words = words = Words.of(texts)
        self.sums = texts.running_hash()
        self.word_hashes = span_hashes(self.sums, words.starts, words.ends)
        data, offsets = texts.data, texts.offsets
        characters = (data & 0xC0) != 0x80
        self.n_words = words.counts()
        self.word_chars = group_sums(characters & NOT_SPACE[data], offsets)
        self.n_symbols = group_sums(_SYMBOLS[data], offsets)
        self.n_repeat_words = repeat_words(self.word_hashes, words.offsets)
        lines = Words.of(texts, _NOT_NEWLINE)
        first_word = np.searchsorted(words.starts, lines.starts)
        after_last = np.searchsorted(words.starts, lines.ends)
        filled = after_last > first_word
        self.line_words = np.stack([first_word[filled], after_last[filled]])
        self.line_text = np.repeat(np.arange(len(texts)), lines.counts())[filled]
        keys = _tagged(span_hashes(self.sums, lines.starts[filled], lines.ends[filled]), self.line_text)
        n_lines = np.bincount(self.line_text, minlength=len(texts))
        distinct = np.unique(keys) >> np.uint64(_TAG_BITS)
        self.n_lines = n_lines
        self.n_dup_lines = n_lines - np.bincount(distinct.astype(np.int64), minlength=len(texts))

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Share of a text's bytes whose flag in a table of 256 is set."""
        return group_sums(flags[self.texts.data], self.texts.offsets) / np.maximum(np.diff(self.texts.offsets), 1)

    def normalised_lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text and distinct line: a hash that ignores white space and the case of A-Z, its words, its text."""
        lowered = Texts(np.where(byte_class((65, 90))[self.texts.data], self.texts.data + 32, self.texts.data)
                        .astype(np.uint8), self.texts.offsets)
        hashes = span_hashes(lowered.running_hash(), self.words.starts, self.words.ends)
        first, after = self.line_words
        counts = after - first
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        word = np.repeat(first, counts) + place
        placed = mix(hashes[word] ^ mix(place.astype(np.uint64)))
        keys = group_sums(placed, np.concatenate([[0], np.cumsum(counts)]))
        _, at = np.unique(_tagged(keys, self.line_text), return_index=True)
        words = np.zeros(len(at), np.int64)
        groups = np.searchsorted(_tagged(keys, self.line_text)[at], _tagged(keys, self.line_text))
        np.add.at(words, groups, counts)
        return keys[at], words, self.line_text[at]
