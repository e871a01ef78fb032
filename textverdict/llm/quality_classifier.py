"""Quality classifier: regularised quadratic discriminant analysis of a text's form.

Each text becomes a short vector of transformed statistics. Each class is a normal
distribution whose covariance is shrunk towards the pooled one and towards a
multiple of the identity. The score is the posterior of class 1, from Mahalanobis
distances by Cholesky factors that are computed once. Fitting needs only counts,
sums and products per class, which every partition adds up for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.labels import held_out, training_labels
from textverdict.llm.storage import documents, stored, table
from textverdict.llm.textarrays import byte_class, group_sums, text_slices
from textverdict.llm.textstats import FormCounts

_UPPER, _DIGIT = byte_class((65, 90)), byte_class((48, 57))
_MARKS = byte_class((33, 34), (39, 41), (58, 59), (61, 61), (63, 64), (91, 96), (123, 123), (125, 126))


def features(column: pa.Array) -> np.ndarray:
    """Transformed statistics of each text, one row per text; an empty text has its own fixed values."""
    form = FormCounts(column)
    words = np.maximum(form.n_words, 1)
    lengths = form.words.ends - form.words.starts
    spread = np.sqrt(np.maximum(group_sums(lengths.astype(np.int64) ** 2, form.words.offsets) / words
                                - (group_sums(lengths, form.words.offsets) / words) ** 2, 0))
    shares = [form.n_symbols / np.maximum(form.word_chars, 1), form.share(_UPPER), form.share(_DIGIT),
              form.share(_MARKS), form.n_repeat_words / words, form.n_dup_lines / np.maximum(form.n_lines, 1)]
    return np.column_stack([np.log1p(form.n_words), np.log1p(form.word_chars / words), np.log1p(spread),
                            np.log1p(words / np.maximum(form.n_lines, 1)), *[np.sqrt(x) for x in shares]])


@dataclass
class QuadraticDiscriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance, and its log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = 0.1,
            ridge: float = 0.02) -> QuadraticDiscriminant:
        """From each class's number of rows, sum of vectors and sum of outer products."""
        n = np.maximum(counts, 1)[:, None]
        means = sums / n
        own = products / n[:, :, None] - means[:, :, None] * means[:, None, :]
        common = np.einsum("c,cij->ij", counts / max(counts.sum(), 1), own)
        size = sums.shape[1]
        level = max(np.trace(common) / size, 1e-6)
        shrunk = (1 - ridge) * ((1 - pooled) * own + pooled * common) + ridge * level * np.eye(size)
        factors = np.linalg.cholesky(shrunk)
        return cls(np.log((counts + 1) / (counts.sum() + 2)), means, np.linalg.inv(factors),
                   2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior of class 1."""
        density = [prior - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1) - 0.5 * log_det
                   for prior, mean, factor, log_det in
                   zip(self.priors, self.means, self.factors, self.log_dets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def feature_rows(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = features(part.column("text"))
                bounds = np.arange(part.num_rows + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))],
                    ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, features array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float) if len(column) else np.zeros((0, 1))


def fit_quality(labelled: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on rows with ``features`` and ``label``; only one sum per partition and class reaches the driver.

    None without rows of both classes.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, labels = _matrix(batch.column("features")), batch.column("label").to_numpy()
            rows = np.column_stack([np.ones(len(rows)), rows])
            for label in np.unique(labels):
                own = rows[labels == label]
                totals[int(label)] = totals.get(int(label), 0) + own.T @ own
        yield pa.RecordBatch.from_pydict({"label": pa.array(list(totals), pa.int64()), "total": pa.array(
            [x.ravel().tolist() for x in totals.values()], pa.list_(pa.float64()))})

    sums = labelled.select("features", "label").mapInArrow(add_up, "label long, total array<double>").collect()
    if {r["label"] for r in sums} != {0, 1}:
        return None
    size = int(len(sums[0]["total"]) ** 0.5)
    totals = np.array([np.sum([r["total"] for r in sums if r["label"] == c], axis=0) for c in (0, 1)])
    totals = totals.reshape(2, size, size)
    return QuadraticDiscriminant.fit(totals[:, 0, 0], totals[:, 0, 1:], totals[:, 1:, 1:])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Columns doc_id, held_out, score and predicted for every row of ``docs``.

    ``labels`` has doc_id and quality (0, 1 or null). A fifth of all doc_ids, by a
    hash, is never learned from. Null and empty texts are scored like any other;
    rows that repeat a doc_id are scored each by its own text; other columns are
    ignored. Without labelled rows of both classes nothing can be learned, and every
    text scores 0.25.
    """
    rows = stored(feature_rows(docs), "features")
    model = fit_quality(rows.join(training_labels(labels, "quality", 5, 0), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = model is not None and batch.num_rows
            found = model.score(_matrix(batch.column("features"))) if learned else np.full(batch.num_rows, 0.25)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labelled documents and score all."""
    return score_quality(documents(spark, data_dir), table(spark, data_dir, "labels"))
