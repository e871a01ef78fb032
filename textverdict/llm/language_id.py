"""Language identification by spans: word scores and a Viterbi path over them.

A word's script narrows the candidate languages. Each candidate scores the word by
the byte trigrams inside it, learned from labelled texts. The best path through a
text's words pays a penalty for every switch of language, so single odd words
don't break a span and mixed texts fall into spans. A text's language is the one
that most of its letters are labelled with.

The path is found for all texts of a slice in step: one array operation handles
the n-th word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.labels import held_out
from textverdict.llm.storage import documents
from textverdict.llm.textarrays import Texts, Words, byte_class, group_sums, text_slices

UNKNOWN = "und"
_TABLE_BITS = 16
_LETTERS = byte_class((65, 90), (97, 122), (0x80, 0xFF))
_ASCII_LETTERS = byte_class((65, 90), (97, 122))

#: Scripts by the first byte of a letter's UTF-8 form. Latin also takes all of ASCII.
SCRIPTS = [("latin", 0xC2, 0xCA), ("greek", 0xCD, 0xCF), ("cyrillic", 0xD0, 0xD4), ("hebrew", 0xD5, 0xD7),
           ("arabic", 0xD8, 0xDB), ("other", 0xDC, 0xDF), ("south asian", 0xE0, 0xE0), ("east asian", 0xE3, 0xED)]
_SCRIPT_OF_BYTE = np.zeros(256, np.uint8)
for _i, (_, _low, _high) in enumerate(SCRIPTS):
    _SCRIPT_OF_BYTE[_low:_high + 1] = _i


def lowered(texts: Texts) -> np.ndarray:
    """The bytes with ASCII and Latin-1 capitals in lower case."""
    data = texts.data.copy()
    data[byte_class((65, 90))[data]] += 32
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 32
    return data


def word_grams(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words (runs of letters), the trigram number around every byte, and every word's script."""
    words = Words.of(texts, _LETTERS)
    data = np.where(_LETTERS[texts.data], lowered(texts), 32).astype(np.uint32)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint32)
    grams = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    numbers = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)
    scripts = np.maximum.reduceat(_SCRIPT_OF_BYTE[texts.data], words.starts) if len(words.starts) else \
        np.zeros(0, np.uint8)
    return words, numbers, scripts


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each trigram number occurs in each language's words; scripts are counted above them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = Texts.of(part.column("text"))
                words, grams, scripts = word_grams(texts)
                languages = part.column("lang").dictionary_encode()
                codes = languages.indices.to_numpy()
                byte_owner = np.repeat(codes, np.diff(texts.offsets))
                inside = _LETTERS[texts.data]
                word_owner = np.repeat(codes, words.counts())
                for code, language in enumerate(languages.dictionary.to_pylist()):
                    found = np.concatenate([
                        np.bincount(grams[inside & (byte_owner == code)], minlength=1 << _TABLE_BITS),
                        np.bincount(scripts[word_owner == code], minlength=len(SCRIPTS))])
                    totals[language] = totals.get(language, 0) + found
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], ["lang", "number", "n"])

    return (docs.select("lang", "text").mapInArrow(rows, "lang string, number long, n long")
            .groupBy("lang", "number").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Log probabilities of trigram numbers, and the scripts each language is written in."""

    languages: list[str]
    grams: np.ndarray
    written: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.5, least_script_share: float = 0.001) -> LanguageModel:
        """Learn from all rows with a language; at most one count per language and number is gathered."""
        found = gram_counts(docs.where("lang is not null and text is not null")).collect()
        languages = sorted({r["lang"] for r in found})
        counts = np.zeros((len(languages), (1 << _TABLE_BITS) + len(SCRIPTS)))
        for r in found:
            counts[languages.index(r["lang"]), r["number"]] = r["n"]
        grams, scripts = counts[:, :1 << _TABLE_BITS] + smoothing, counts[:, 1 << _TABLE_BITS:]
        return cls(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).T.copy(),
                   (scripts > least_script_share * scripts.sum(axis=1, keepdims=True)).T.copy())

    def word_scores(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """Every word's score in each language; languages not written in its script are out of reach."""
        words, grams, scripts = word_grams(texts)
        scores = np.empty((len(words.starts), len(self.languages)))
        sums = np.zeros(len(grams) + 1)
        for i in range(len(self.languages)):
            np.cumsum(self.grams[:, i][grams], out=sums[1:])
            scores[:, i] = sums[words.ends] - sums[words.starts]
        candidates = self.written[scripts]
        scores[~candidates & candidates.any(axis=1)[:, None]] -= 1e6
        return words, scores


def best_paths(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of every word on each text's best path."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    starts, lengths = offsets[:-1][order], counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with more than t words
    number = np.min_scalar_type(scores.shape[1])  # as wide as the number of languages needs
    labels = np.zeros(len(scores), number)
    came_from = np.zeros(scores.shape, number)
    stay = np.arange(scores.shape[1], dtype=number)
    value = np.zeros((len(lengths), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        here = value[:n]
        if t:
            best = here.argmax(axis=1)
            switched = here[np.arange(n), best][:, None] - penalty
            better = switched > here
            came_from[starts[:n] + t] = np.where(better, best[:, None].astype(number), stay)
            np.maximum(here, switched, out=here)
        here += scores[starts[:n] + t]
    current = value.argmax(axis=1) if scores.shape[1] else np.zeros(len(lengths), int)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return labels


def _has_letter(texts: Texts, column: pa.Array) -> np.ndarray:
    found = group_sums(_ASCII_LETTERS[texts.data], texts.offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(texts.offsets) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Columns doc_id, lang_pred, score and spans for every row of ``docs``.

    ``spans`` lists runs of words in one language as (lang, start, end) in bytes of
    the UTF-8 text. ``score`` is the share of letters in the predicted language.
    A text that is null or has no letter is ``und`` with score 0 and no spans, as
    is every text if nothing was learned. Of languages with equally many letters the
    first in order wins. Other columns are ignored.
    """
    languages = pa.array([*model.languages, UNKNOWN], pa.string())
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", max_bytes=(16 << 20) // max(4, len(model.languages))):
                texts = Texts.of(part.column("text"))
                words, scores = model.word_scores(texts)
                labels = best_paths(scores, words.offsets, penalty)
                letters = words.ends - words.starts
                held = np.stack([group_sums(np.where(labels == i, letters, 0), words.offsets)
                                 for i in range(len(model.languages))] or [np.zeros(len(texts), int)], axis=1)
                known = _has_letter(texts, part.column("text")) & (held.max(axis=1) > 0)
                top = np.where(known, held.argmax(axis=1), len(model.languages))
                share = np.where(known, held.max(axis=1) / np.maximum(held.sum(axis=1), 1), 0.0)
                owner = np.repeat(np.arange(len(texts)), words.counts())
                first = np.ones(len(labels), bool)
                first[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
                first &= known[owner]
                begins = np.flatnonzero(first)
                last = np.append(begins[1:], len(labels)) - 1
                last = np.minimum(last, words.offsets[1:][owner[begins]] - 1)
                at = texts.offsets[owner[begins]]
                found = pa.StructArray.from_arrays(
                    [languages.take(pa.array(labels[begins])), pa.array(words.starts[begins] - at),
                     pa.array(words.ends[last] - at)], fields=list(span))
                bounds = np.searchsorted(owner[begins], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), languages.take(pa.array(top)), pa.array(share),
                     pa.ListArray.from_arrays(pa.array(bounds), found)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all."""
    docs = documents(spark, data_dir)
    model = LanguageModel.fit(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
