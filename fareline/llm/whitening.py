"""Whiten embeddings along the principal components of their covariance.

The eigenvectors come from spectral divide and conquer. The polar factor of
the shifted covariance, found by dynamically weighted Halley steps (QDWH), is
+1 on the components above the shift and -1 on those below, so it gives a
projector onto either side. Each side is split again until single components
are left. That works on one matrix of ``dimensions ** 2`` numbers, the only
thing that comes to the driver, besides sums and counts. Everything that grows with the table stays on Spark.

Vectors are first rounded down to whole multiples of 1/256, and each distinct
one counts once, so a vector with very many copies weighs no more than others.
Sums of products of such whole numbers are exact and don't depend on the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

STEPS = 256
_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix that isn't zero, by QDWH iteration."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS
    while True:
        # Weights that lift singular values of ``low`` and more as far as one step can.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a_ = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a_ - 1) ** 2 / 4
        c = a_ + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))
        after = b / c * x + (a_ - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (a_ + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(after - x), after
        if moved < n * 10 * _EPS or (1 - low < 10 * _EPS and moved < np.cbrt(_EPS)):
            return x


def _split(a: np.ndarray, noise: float) -> np.ndarray:
    """Orthonormal eigenvectors of the symmetric matrix ``a`` as columns; eigenvalues within ``noise`` are equal."""
    n = len(a)
    shift = np.trace(a) / n
    apart = a - shift * np.eye(n)
    if n == 1 or np.linalg.norm(apart) <= noise:
        return np.eye(n)
    above = (polar_factor(apart) + np.eye(n)) / 2
    size = min(max(round(np.trace(above)), 1), n - 1)
    # The projector's longest columns span its range; two passes leave nothing of the rest.
    basis = above[:, np.argsort(-np.diag(above), kind="stable")]
    for _ in range(2):
        basis, _ = np.linalg.qr(above @ basis[:, :size])
    whole, _ = np.linalg.qr(basis, mode="complete")
    parts = []
    for side in (whole[:, :size], whole[:, size:]):
        inner = side.T @ a @ side
        parts.append(side @ _split((inner + inner.T) / 2, noise))
    return np.hstack(parts)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns; directions without variance are left out."""
    noise = len(covariance) * _EPS * np.linalg.norm(covariance)
    vectors = _split(covariance, noise)
    values = np.einsum("ji,jk,ki->i", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > noise]
    return values[order], vectors[:, order]


def _whole_steps(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a complete, finite vector of ``size`` entries, and these vectors in whole steps."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = entries.reshape(len(rows), size)
    finite = np.isfinite(entries).all(1)
    steps = np.clip(np.floor(entries[finite] * STEPS), -(2.0**63), np.nextafter(2.0**63, 0))
    return rows[finite], steps.astype(np.int64)


def _vectors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, steps = _whole_steps(batch.column(0), size)
        packed = pa.array([row.tobytes() for row in steps], pa.binary())
        yield pa.RecordBatch.from_arrays([packed], ["vector"])


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, size)


def _sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per dimension, sums of the upper and lower halves of all numbers, which can't overflow."""
    high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for x in _unpacked(batches, size):
        high += (x >> 32).sum(0)
        low += (x & 0xFFFFFFFF).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(high), pa.array(low)], ["at", "high", "low"])


def _products(batches: Iterator[pa.RecordBatch], size: int, middle: np.ndarray, turn: np.ndarray):
    """Sums of products of all pairs of columns, of vectors taken from ``middle`` and then turned."""
    total = np.zeros((turn.shape[1],) * 2)
    for x in _unpacked(batches, size):
        turned = (x - middle) @ turn
        total += turned.T @ turned
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])


def _deviations(z: np.ndarray, n: int, rest: list[int]) -> pa.Array:
    """The exact sum of ``(n * z - rest) ** 2`` over the dimensions; NULL if it exceeds a long."""
    bound = n * (abs(int(z.max(initial=0))) + abs(int(z.min(initial=0))) + 1)
    exact = np.int64 if bound**2 * z.shape[1] < 1 << 63 else object
    found = ((z.astype(exact) * n - np.array(rest, exact)) ** 2).sum(1)
    return pa.array([x if x < 1 << 63 else None for x in found.tolist()], pa.int64())


def whitened(vectors: DataFrame, components: int = 4, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's coordinates along the first principal components, each scaled to variance 1.

    Returns ``id, component, n, deviation, whitened, explained, identity_error``,
    one row per vector and component, numbered from 1 by falling variance.
    ``n`` counts the distinct vectors; all means and covariances are over them.
    ``deviation`` is the sum of squares of ``n`` times the vector less the sum
    of all, in steps of 1/256 (NULL beyond 2**63). ``explained`` is the
    component's share of all variance. ``identity_error`` is how far the
    covariance of the result is from the identity.

    Vectors that are NULL or hold NULL, NaN or infinity are left out, and so are
    those of another length than most. Rows may repeat or lack an id; each counts
    as a row of its own. Directions without variance are no components, so a table
    that is empty or holds one vector only gives no rows. Other columns are left out,
    whatever their names.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().filter("size > 0")
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 1
    packed = rows.select("vector").mapInArrow(lambda rows: _vectors(rows, size), "vector binary")
    fitted = stored(packed.distinct(), "distinct-vectors")
    n = fitted.count()
    halves = fitted.mapInArrow(lambda rows: _sums(rows, size), "at long, high long, low long")
    halves = halves.groupBy("at").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    sums = [0] * size
    for r in halves.collect():
        sums[r["at"]] = (int(r["high"]) << 32) + int(r["low"])
    middle = np.array([(2 * s + n) // (2 * n) if n else 0 for s in sums], np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, middle, strict=True)]

    def products(centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
        parts = fitted.mapInArrow(lambda rows: _products(rows, size, centre, turn), "at long, total double")
        total = np.zeros(turn.shape[1] ** 2)
        for r in parts.groupBy("at").agg(F.sum("total").alias("total")).collect():
            total[r["at"]] = r["total"]
        return total.reshape((turn.shape[1],) * 2)

    # Taken from a whole number next to the mean, the products are exact; so is what that leaves to correct.
    around = products(middle, np.eye(size))
    exact = [[(n * int(around[i, j]) - rest[i] * rest[j]) / max(n, 1) ** 2 for j in range(size)] for i in range(size)]
    covariance = np.array(exact)
    variances, directions = principal_components(covariance)
    variances, directions = variances[:components], directions[:, :components]
    found, mean = len(variances), np.array(rest) / max(n, 1)
    turn = directions / np.sqrt(variances)
    explained = variances / max(np.trace(covariance), np.finfo(float).tiny)
    error = float(np.abs(products(middle + mean, turn) / max(n, 1) - np.eye(found)).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, steps = _whole_steps(batch.column(1), size)
            z = steps - middle
            each = pa.array(np.repeat(np.arange(len(kept)), found))
            columns = [
                batch.column(0).take(pa.array(kept)).take(each),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(kept))),
                pa.array(np.full(len(each), n)),
                _deviations(z, n, rest).take(each),
                pa.array(((z - mean) @ turn).ravel()),
                pa.array(np.tile(explained, len(kept))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [rows.schema["id"].dataType.simpleString(), "int", "long", "long", "double", "double", "double"]
    return rows.mapInArrow(projected, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds, strict=True)))
