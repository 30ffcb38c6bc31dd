"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows form a matrix X.  Each step multiplies it with a direction v
and its transpose with the resulting left vector u, and makes both orthogonal
to all earlier ones, so that X turns into a small bidiagonal matrix.  The
singular values and vectors of that matrix give the components of X and their
deviations.

A left vector has one entry for each row, so it is never stored: every task
works out the entries of its own rows from the directions.  One pass over the
rows makes a step, and returns only sums as long as a row is wide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored, table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
ROWS_AT_ONCE = 4096
# Shares of the largest singular value: smaller ones count as zero, and components this exact are final.
ZERO = 1e-12
FINAL = 1e-14
LARGEST = 2.0**53

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def scaled_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """(vec_id, vector) with each component c made floor(scale * c) + shift.

    Rows whose vector is null, or has a component that is null, infinite or not
    a number, are left out.  Repeated rows and rows without an id stay.  Scaled
    components beyond LARGEST count as that.
    """
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))

    def scaled(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))) + shift

    whole = F.transform("embedding", scaled)
    rows = vectors.filter(F.col("embedding").isNotNull()).filter(real)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


class _Centred:
    """Turns batches of vectors into blocks of rows minus the mean of all vectors."""

    def __init__(self, vectors: DataFrame, shift: int):
        self.shift = shift
        entries = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
        # One row for each dimension.
        total = [int(row["total"]) for row in entries.agg(F.sum((F.col("x") - shift).cast("decimal(38,0)")).alias("total")).orderBy("place").collect()]
        self.n, self.width = vectors.count(), len(total)
        self.whole = np.array([t // self.n for t in total], np.int64)
        self.rest = np.array([t % self.n for t in total], np.int64)

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Ids, and each entry minus the whole part of its dimension's mean."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lists = part.column(1)
                x = np.zeros((part.num_rows, self.width), np.int64)
                filled = np.arange(self.width) < np.diff(lists.offsets.to_numpy())[:, None]
                x[filled] = lists.flatten().to_numpy(zero_copy_only=False) - self.shift
                yield part.column(0), x - self.whole

    def real(self, x: np.ndarray) -> np.ndarray:
        return x - self.rest / self.n


def _sums(vectors: DataFrame, rows: _Centred, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all centred rows of the `size` numbers that `measure` finds in each block."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, x in rows.blocks(batches):
            total += measure(rows.real(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "x"])

    found = vectors.mapInArrow(task, "place long, x double").groupBy("place").agg(F.sum("x").alias("x"))
    out = np.zeros(size)
    for row in found.collect():
        out[row["place"]] = row["x"]
    return out


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of v outside the span of `basis`, taken twice against rounding."""
    for _ in range(2):
        for b in basis:
            v = v - b * (b @ v)
    return v


def _products(v: np.ndarray, right: list[np.ndarray], small: np.ndarray, expected: np.ndarray) -> Callable:
    """What a step sums up: with p = Xv without its expected part, p along the left vectors, X'p and p'p."""
    k = len(right)
    directions = np.array([*right, v]).T
    turn = np.linalg.inv(small)

    def measure(x: np.ndarray) -> np.ndarray:
        along = x @ directions
        u = along[:, :k] @ turn
        p = along[:, k] - u @ expected
        return np.concatenate([p @ u, p @ x, [p @ p]])

    return measure


def principal_components(vectors: DataFrame, rows: _Centred, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors (as columns) and singular values of the centred rows, at most `count`, largest first.

    Directions without any deviation give no component.
    """
    rng = np.random.default_rng(7)
    right: list[np.ndarray] = []
    own: list[int] = []  # the right vectors that gave a left vector
    back: list[np.ndarray] = []  # X'u of each left vector u
    small = np.zeros((0, 0))  # X @ right = left vectors @ small
    v = None
    while len(right) < rows.width:
        k = len(own)
        expected = np.zeros(k)
        if v is None:
            # The space reached so far is closed: go on in a new direction.
            v = _orthogonal(rng.normal(size=rows.width), right)
            v /= np.linalg.norm(v)
        else:
            expected[-1] = size
        measure = _products(v, [right[i] for i in own], small[:, own], expected)
        found = _sums(vectors, rows, measure, k + rows.width + 1)
        more, reached, square = found[:k], found[k:-1], found[-1]
        length = np.sqrt(max(square - more @ more, 0.0))
        right.append(v)
        small = np.column_stack([small, expected + more])
        largest = max(np.linalg.norm(small, 2) if k else 0.0, length)
        if length <= ZERO * largest:
            v = None
            continue
        own.append(len(right) - 1)
        small = np.vstack([small, np.zeros(len(right))])
        small[-1, -1] = length
        for amount, earlier in zip(more, back, strict=True):
            reached = reached - amount * earlier
        back.append(reached / length)
        rest = _orthogonal(back[-1], right)
        size = np.linalg.norm(rest)
        v = rest / size if size > ZERO * largest else None
        left, values, _ = np.linalg.svd(small)
        if k + 1 >= count and np.all(size * np.abs(left[-1, :count]) <= FINAL * values[:count]):
            break
    if not own:
        return np.zeros((rows.width, 0)), np.zeros(0)
    _, values, turned = np.linalg.svd(small, full_matrices=False)
    kept = int((values > ZERO * values[0]).sum())
    return (np.array(right).T @ turned.T)[:, : min(kept, count)], values[: min(kept, count)]


def whiten(vectors: DataFrame, components: int = COMPONENTS, shift: int = SHIFT) -> DataFrame:
    """Each vector's place along the strongest components, in units of their deviation: the columns of RESULT.

    `vectors` has (vec_id, vector of longs); all of them are fitted.  Entries
    are expected near `shift`, and a vector shorter than the longest is filled
    up with it.  explained is a component's share of the whole variance.
    identity_error is the largest difference between the covariance of the
    whitened rows and the identity.  deviation is n * n times the squared
    distance from the mean, an exact number; where it exceeds 64 bits it is
    null.  Components without deviation are left out, so equal vectors, or a
    single one, give no rows.
    """
    spark = vectors.sparkSession
    rows = _Centred(vectors, shift)
    found, values = principal_components(vectors, rows, components) if rows.n else (np.zeros((0, 0)), np.zeros(0))
    k, n = len(values), rows.n
    if not k:
        return spark.createDataFrame([], RESULT)
    unit = found * (np.sqrt(n) / values)
    variance = _sums(vectors, rows, lambda x: np.array([np.einsum("ij,ij->", x, x)]), 1)[0] / n
    explained = values**2 / n / variance

    def products(x: np.ndarray) -> np.ndarray:
        z = x @ unit
        return (z.T @ z).ravel()

    error = float(np.abs(_sums(vectors, rows, products, k * k).reshape(k, k) / n - np.eye(k)).max())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in rows.blocks(batches):
            m = len(x)
            far = np.abs(x).max(initial=0).item() + 1
            if rows.width * (n * far) ** 2 < 2**63:
                apart = pa.array(((x * n - rows.rest) ** 2).sum(axis=1))
            else:
                exact = ((x.astype(object) * n - rows.rest.astype(object)) ** 2).sum(axis=1)
                apart = pa.array([int(d) if d < 2**63 else None for d in exact], pa.int64())
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)),
                    apart.take(pa.array(each)),
                    pa.array((rows.real(x) @ unit).ravel()),
                    pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * k, error)),
                ],
                [field.split()[0] for field in RESULT.split(", ")],
            )

    return vectors.mapInArrow(task, RESULT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their 32 strongest components."""
    return whiten(stored(scaled_vectors(table(spark, root, "embeddings")), "vectors"))
