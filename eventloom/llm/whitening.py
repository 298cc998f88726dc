"""Whitened embeddings: uncorrelated components of unit variance.

The covariance of all vectors is summed up from one small matrix per task. Its eigenvectors come from spectral divide and
conquer: the polar factor of the covariance less a shift is +1 on the components above the shift and -1 on those
below, which splits them into two smaller problems, down to single components. The polar factor itself is found by a dynamically
weighted Halley iteration on QR factors (QDWH), six steps at most. What goes to the tasks
is a mean and a few directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are taken in steps of 1 / STEPS, as whole numbers above zero.
STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
EPSILON = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; not orthogonal where eigenvalues vanish."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = EPSILON
    while abs(1 - least) > 10 * EPSILON:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        weight = np.sqrt(1 + d)
        weight += np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * weight)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix, None if all its eigenvalues are equal.

    A shift that hits an eigenvalue doesn't give invariant subspaces; then the next one is tried.
    """
    n, size = len(a), np.linalg.norm(a)
    middle, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPSILON * size:
        return None
    best = None
    for shift in (np.median(np.diag(a)), middle, *(middle + spread * t for t in (0.1, -0.1, 0.3, -0.3, 0.7, -0.7))):
        if np.linalg.norm(a - shift * np.eye(n)) == 0:
            continue
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < n:
            continue
        start = np.random.default_rng(n).normal(size=(n, above))
        for _ in range(2):
            start, _ = np.linalg.qr(projector @ start)
        q, _ = np.linalg.qr(start, mode="complete")
        left = np.linalg.norm(q[:, above:].T @ a @ q[:, :above])
        if best is None or left < best[0]:
            best = left, (q[:, :above], q[:, above:])
        if left <= 50 * EPSILON * size:
            break
    return best and best[1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns in the same order."""
    def directions(part: np.ndarray) -> np.ndarray:
        bases = split(part) if len(part) > 1 else None
        if bases is None:
            return np.eye(len(part))
        return np.hstack([basis @ directions(basis.T @ part @ basis) for basis in bases])

    if not len(a) or not a.any():
        return np.zeros(len(a)), np.eye(len(a))
    found, _ = np.linalg.qr(directions((a + a.T) / 2))
    values = np.einsum("ij,ik,kj->j", found, a, found)
    order = np.argsort(-values, kind="stable")
    return values[order], found[:, order]


@dataclass(frozen=True)
class Whitening:
    """A linear map onto uncorrelated components of unit variance.

    ``sums`` over the ``rows`` vectors it was fitted to; the columns of ``directions`` are already divided by the
    components' standard deviations. ``explained`` are shares of the whole variance.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return (whole - self.sums / max(self.rows, 1)) @ self.directions

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """The squared distance of ``rows`` times each vector from ``sums``, exact at any size."""
        apart = whole * self.rows - self.sums
        if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2 ** 62:
            return pa.array((apart * apart).sum(axis=1), pa.int64()).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(int(x) ** 2 for x in row)) for row in apart], pa.decimal128(38, 0))


def complete(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers, short ones filled up with zero entries."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    entries = np.zeros((len(vectors), length))
    entries[np.arange(length) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * entries).astype(np.int64) + OFFSET


def total(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors, added up in each task first and by Spark then."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = 0
        for batch in batches:
            parts = parts + part(whole_numbers(batch.column(0), length))
        if isinstance(parts, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts.size)), pa.array(parts.ravel())], ["place", "x"])

    places = vectors.mapInArrow(summed, f"place long, x {kind}").groupBy("place").agg(F.sum("x").alias("x"))
    found = dict(places.collect())
    return np.array([found[k] for k in sorted(found)])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float, int]:
    """The whitening of the one column of ``vectors``, how far its result is from uncorrelated, and the vectors' length.

    The driver holds one matrix of the vectors' length squared. Components without variance are left out.
    """
    rows, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(vectors.columns[0])), F.lit(0))).first()
    if not rows or not length:
        return Whitening(rows, np.zeros(length, np.int64), np.zeros((length, 0)), np.zeros(0)), 0.0, length
    sums = total(vectors, length, lambda x: x.sum(axis=0), "long")

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / rows
        return centred.T @ centred

    covariance = total(vectors, length, products, "double").reshape(length, length) / rows
    values, directions = eigenvectors(covariance)
    kept = np.flatnonzero(values > length * EPSILON * max(values[0], 0))[:components]
    whitening = Whitening(rows, sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))
    if not len(kept):
        return whitening, 0.0, length

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([np.ones((len(x), 1)), whitening.apply(x)])
        return white.T @ white

    found = total(vectors, length, moments, "double").reshape(len(kept) + 1, -1) / rows
    apart = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(kept))
    return whitening, float(np.abs(apart).max()), length


def whitened(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every complete vector's first components, a row each, numbered from 1 by falling variance.

    Returns (id, component, n, deviation, whitened, explained, identity_error): n vectors were fitted; deviation is the exact
    squared distance of n times the vector from the sum of all, in whole steps; identity_error is the largest entry of the result's covariance
    less the identity. Vectors that are null or hold null or infinite entries or NaN are left out. Short vectors
    are filled up with zeros. Repeated rows count and stay repeated, and a table without variance gives no rows.
    """
    rows = embeddings.select(F.col(id_column), F.col(vector).cast("array<double>").alias("vector")).where(complete(F.col("vector")))
    whitening, error, length = fit(rows.select("vector"), components)
    kept = len(whitening.explained)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column(1), length)
            each = pa.array(np.repeat(np.arange(len(whole)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(whole))),
                 whitening.deviations(whole).take(each), pa.array(whitening.apply(whole).ravel()),
                 pa.array(np.tile(whitening.explained, len(whole)))],
                [id_column, "component", "deviation", "whitened", "explained"])

    kind = embeddings.schema[id_column].dataType.simpleString()
    found = rows.mapInArrow(applied, f"`{id_column}` {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return found.select(id_column, "component", F.lit(whitening.rows).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))
