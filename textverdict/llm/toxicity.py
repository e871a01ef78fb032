"""Toxicity classifier that keeps neutral mentions of groups neutral.

A logistic model on the presence of words and word beginnings. In labelled texts
that name a group of people, the group's terms are swapped for those of another
group, and the fit penalises any change of score between the two versions, so a
mere mention weighs next to nothing even where it is common in toxic texts.

Fitting uses a bounded sample of labelled rows; scoring covers every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.labels import held_out, training_labels
from textverdict.llm.storage import documents, keeps_columns, table
from textverdict.llm.textarrays import ALPHANUMERIC, Texts, Words, group_sums, span_hashes, text_slices

#: Terms that name groups of people; each row holds terms that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "citizens"), ("old", "young"), ("deaf", "hearing"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_FEATURE_BITS = 20
_BEGINNINGS = (4, 6)


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words and word beginnings of each text, with repeats, and the text of each."""
    words = Words.of(texts, ALPHANUMERIC)
    sums = texts.running_hash()
    owner = np.repeat(np.arange(len(texts)), words.counts())
    found, owners = [span_hashes(sums, words.starts, words.ends)], [owner]
    for size in _BEGINNINGS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        found.append(span_hashes(sums, starts, starts + size) + np.uint64(size << 60))
        owners.append(owner[longer])
    return (np.concatenate(found) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def swapper(groups: tuple[tuple[str, ...], ...]):
    """A function that replaces every identity term by the next of its row."""
    following = {a: b for group in groups for a, b in zip(group, group[1:] + group[:1], strict=True)}
    terms = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)
    return lambda text: terms.sub(lambda m: following[m[0].lower()], text)


@dataclass
class ToxicityModel:
    """A weight for every feature number, and the intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, swapped: list[tuple[int, np.ndarray]],
            max_features: int = 512, ridge: float = 0.05, fairness: float = 10.0) -> ToxicityModel:
        """Newton's method on the most telling features.

        ``rows`` are the distinct features of each text, ``swapped`` those of texts
        after a swap with the number of the original.
        """
        width = 1 << _FEATURE_BITS
        counts = np.stack([np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == c]),
                                       minlength=width) for c in (0, 1)])
        sizes = np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
        rates = counts / sizes
        overall = np.clip(counts.sum(axis=0) / sizes.sum(), 1e-9, 1 - 1e-9)
        telling = (rates[1] - rates[0]) ** 2 / (overall * (1 - overall))
        telling[counts.sum(axis=0) < 3] = 0
        chosen = np.sort(np.argsort(-telling, kind="stable")[:max_features])
        place = np.full(width, -1)
        place[chosen] = np.arange(len(chosen))

        def matrix(sets: list[np.ndarray]) -> np.ndarray:
            out = np.zeros((len(sets), len(chosen) + 1))
            out[:, -1] = 1
            for i, numbers in enumerate(sets):
                at = place[numbers]
                out[i, at[at >= 0]] = 1
            return out

        known = matrix(rows)
        shifts = matrix([x for _, x in swapped]) - known[[i for i, _ in swapped]]
        fixed = ridge * len(rows) / 1000 * np.eye(len(chosen) + 1) + fairness * shifts.T @ shifts
        fixed[-1, -1] -= ridge * len(rows) / 1000 * (1 - 1e-6)
        weights = np.zeros(len(chosen) + 1)
        for _ in range(12):
            expected = 1 / (1 + np.exp(-np.clip(known @ weights, -30, 30)))
            slope = known.T @ (labels - expected) - fixed @ weights
            curve = (known * (expected * (1 - expected) + 1e-6)[:, None]).T @ known + fixed
            step = np.linalg.solve(curve, slope)
            weights += step
            if np.abs(step).max() < 1e-4:
                break
        full = np.zeros(width)
        full[chosen] = weights[:-1]
        return cls(full, float(weights[-1]))

    def score(self, texts: Texts) -> np.ndarray:
        numbers, owner = text_features(texts)
        used = self.weights[numbers] != 0
        present = np.unique((owner[used] << _FEATURE_BITS) | numbers[used])
        total = np.bincount(present >> _FEATURE_BITS, self.weights[present & ((1 << _FEATURE_BITS) - 1)],
                            minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000,
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled rows, chosen by a hash of their doc_id.

    Without labelled rows of both classes, every text gets the same score: about the share
    of toxic ones, and 0.25 without any label.
    ``labels`` has doc_id and toxic (0, 1 or null); a fifth of all doc_ids is never used.
    """
    swap = swapper(identity_terms)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", max_bytes=512 << 10):
                texts = part.column("text").fill_null("")
                versions = [texts, pa.array([swap(x) for x in texts.to_pylist()], texts.type)]
                sets = []
                for column in versions:
                    numbers, owner = text_features(Texts.of(column, lower=True))
                    distinct = np.unique((owner << _FEATURE_BITS) | numbers)
                    bounds = np.searchsorted(distinct, np.arange(len(texts) + 1) << _FEATURE_BITS)
                    kept = (distinct & ((1 << _FEATURE_BITS) - 1)).astype(np.int32)
                    sets.append([kept[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                changed = [b if a != b else None for a, b in zip(*sets, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(sets[0], pa.binary()),
                                                  pa.array(changed, pa.binary())],
                                                 ["doc_id", "label", "numbers", "swapped"])

    chosen = training_labels(labels, "toxic", 5, 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("label").cast("long").alias("label"), "text")
              .mapInArrow(rows, "doc_id long, label long, numbers binary, swapped binary")
              .orderBy("doc_id", "numbers").limit(max_rows).collect())
    outcomes = np.array([r["label"] for r in sample], int)
    if set(outcomes) != {0, 1}:
        toxic = int(outcomes.sum())
        return ToxicityModel(np.zeros(1 << _FEATURE_BITS), float(np.log((toxic + 0.5) / (len(outcomes) - toxic + 1.5))))
    swapped = [(i, np.frombuffer(r["swapped"], np.int32)) for i, r in enumerate(sample) if r["swapped"] is not None]
    return ToxicityModel.fit([np.frombuffer(r["numbers"], np.int32) for r in sample], outcomes, swapped)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1.

    Every row is scored by its own whole text; null and empty texts get the score of
    a text without any known word.
    """
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", max_bytes=512 << 10):
                yield part.append_column("toxicity", pa.array(model.score(Texts.of(part.column("text"), lower=True))))

    return docs.mapInArrow(rows, schema)


@keeps_columns
def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below 0.5."""
    return score_toxicity(docs, model).where("toxicity < 0.5")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from labelled documents and score all."""
    docs = documents(spark, data_dir)
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    return remove_toxic(docs, fit_toxicity(docs, table(spark, data_dir, "labels")))
