"""Whitening of embeddings by their leading principal components.

The components are eigenvectors of the covariance V of all vectors. V is never
formed: a pass over the data gives V Q for a thin block Q, as the sum of Xᵀ(X Q)
over blocks of centred vectors X. Each round applies a Chebyshev polynomial of V to
the block, one pass per degree, which damps the part of the spectrum that isn't
wanted. QR and Rayleigh-Ritz then give estimates with their residuals, and rounds
go on until the residuals are at rounding level.

A polynomial damps an interval, so its lower end must lie below the spectrum. One
more column of the first round's passes runs the Lanczos recurrence for that bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textverdict.llm.storage import stored, table
from textverdict.llm.vectors import vector_length, whole_numbers

#: Entries of one stored block of vectors.
_BLOCK = 1 << 18
#: Largest entry after scaling; sums over any corpus of 10^9 vectors then stay exact.
_LIMIT = 1 << 31
#: Passes per round.
_DEGREE = 8
#: Residual, relative to the largest eigenvalue, at which components are certified.
_CERTIFIED = 1e-13


@dataclass
class Components:
    """Unit eigenvectors as columns, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def _blocks(vectors: DataFrame, length: int, scale: int, offset: int) -> DataFrame:
    """The usable vectors in blocks: their ids, and their entries as one binary of 64-bit integers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, max(1, _BLOCK // length)):
                part = batch.slice(start, max(1, _BLOCK // length))
                entries, usable = whole_numbers(part.column(1), length, scale, _LIMIT)
                ids = part.column(0).filter(pa.array(usable))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([(entries + offset).tobytes()], pa.binary())], ["ids", "entries"])

    usable = vectors.where(F.size("embedding") == length).select(F.col("vec_id").cast("long"), "embedding")
    return usable.mapInArrow(rows, "ids array<long>, entries binary")


def _column_sums(blocks: DataFrame, length: int, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of a matrix with ``length`` rows and ``width`` columns that ``part`` makes of each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("entries"):
                found = part(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, length))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), *map(pa.array, np.ascontiguousarray(total.T))],
                                             ["row", *names])

    names = [f"c{j}" for j in range(width)]
    found = (blocks.select("entries").mapInArrow(rows, "row long, " + ", ".join(f"{name} {kind}" for name in names))
             .groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).collect())
    return np.array([row[1:] for row in sorted(found)]).reshape(-1, width)


def _lanczos_bound(diagonal: list[float], beside: list[float]) -> float:
    """A value below the spectrum, from the recurrence's coefficients."""
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_components(blocks: DataFrame, length: int, wanted: int, seed: int = 7) -> Components | None:
    """The leading principal components of all blocks; None without any vector."""
    sums = _column_sums(blocks, length, 2, lambda x: np.stack([x.sum(axis=0), np.full(length, len(x))], axis=1), "long")
    if len(sums) == 0 or sums[0, 1] == 0:
        return None
    n, total = int(sums[0, 1]), sums[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n  # the difference is exact, so nothing cancels

    trace = _column_sums(blocks, length, 1, lambda x: np.square(centred(x)).sum(axis=0)[:, None], "double").sum() / n

    def times_covariance(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ q)
        return _column_sums(blocks, length, q.shape[1], part, "double") / n

    rng = np.random.default_rng(seed)
    width = min(length, 4 * wanted)
    block = np.linalg.qr(rng.normal(size=(length, width)))[0]
    start = rng.normal(size=length)
    chain, diagonal, beside = [start / np.linalg.norm(start)], [], []
    low, before = None, np.inf
    while True:
        image = times_covariance(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        found = min(wanted, int((values > 1e-12 * max(trace, 1e-300)).sum()))
        error = np.linalg.norm(image - block * values, axis=0)[:found].max(initial=0) / max(values[0], 1e-300)
        if error <= _CERTIFIED or (error <= 100 * _CERTIFIED and error > before / 2):
            break
        before = error
        high = max(values[-1], 1e-6 * values[0])
        floor = min(low or 0.0, high / 2)
        half, centre = (high - floor) / 2, (high + floor) / 2
        sigma = half / (values[0] - centre)
        scale = 2 / sigma
        previous, current = block, (image - centre * block) * (sigma / half)
        for _ in range(_DEGREE - 1):
            step = 1 / (scale - sigma)
            extra = [chain[-1][:, None]] if low is None else []
            image = times_covariance(np.concatenate([current, *extra], axis=1))
            if extra:
                following = image[:, -1]
                diagonal.append(float(chain[-1] @ following))
                for _ in range(2):
                    following = following - np.stack(chain, axis=1) @ (np.stack(chain) @ following)
                beside.append(float(np.linalg.norm(following)))
                chain.append(following / max(beside[-1], 1e-300))
            previous, current = current, ((image[:, :width] - centre * current) * (2 * step / half) - sigma * step * previous)
            sigma = step
        low = _lanczos_bound(diagonal, beside) if low is None else low
        block = np.linalg.qr(current)[0]
    vectors, values, image = block[:, :found], values[:found], image[:, :found]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(found)])
    roots = np.sqrt(values)
    covariance = vectors.T @ image / roots / roots[:, None]
    return Components(n, total, vectors * signs, values, float(trace), float(np.abs(covariance - np.eye(found)).max(initial=0)))


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0) -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate.

    Takes columns vec_id and embedding; entries are rounded down to whole numbers
    floor(scale * entry) + offset. Columns: vec_id, component (from 1), n (vectors
    fitted on), deviation (squared distance to the mean, times n squared; null if a
    long can't hold it), whitened, explained (the component's share of the
    variance) and identity_error (how far the whitened coordinates' covariance is
    from the identity).

    Vectors that are null, of another length than the most common one, or hold a
    null, non-finite or huge entry (beyond 2^31 after scaling) take no part. Repeated
    rows and ids, and null ids, count as vectors of their own. Directions without
    variance are no components, so equal vectors and an empty table give no rows.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    length = vector_length(vectors)
    if length == 0:
        return spark.createDataFrame([], schema)
    blocks = stored(_blocks(vectors, length, scale, offset), "vectors")
    fitted = leading_components(blocks, length, components)
    if fitted is None or len(fitted.values) == 0:
        return spark.createDataFrame([], schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fitted.values)
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("entries"), strict=True):
                apart = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, length) * fitted.n - fitted.sums
                held = len(apart)
                if held == 0:
                    continue
                if int(np.abs(apart).max()) ** 2 * length < 1 << 63:
                    deviation = pa.array(np.square(apart).sum(axis=1))
                else:
                    exact = np.square(apart.astype(object)).sum(axis=1)
                    deviation = pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())
                whitened = (apart / fitted.n) @ fitted.vectors / np.sqrt(fitted.values)
                each = pa.array(np.repeat(np.arange(held), count))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), held)),
                     pa.array(np.full(held * count, fitted.n)), deviation.take(each), pa.array(whitened.ravel()),
                     pa.array(np.tile(fitted.values / fitted.trace, held)),
                     pa.array(np.full(held * count, fitted.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their eight leading whitened coordinates."""
    return whiten(table(spark, data_dir, "embeddings"), components=8, scale=1024, offset=100_000)
