"""Whitening of embeddings: decorrelated components of unit variance.

Vectors are read as whole numbers of 1/256, so counts and sums are exact. Each
distinct vector counts once in the fit. Tasks add up the centred products of their
vectors; only the sums, whose size depends on the number of dimensions alone, reach the
Spark driver. There a pivoted Cholesky factor of the covariance is rotated by one-sided
Jacobi steps until its columns are orthogonal: their squared lengths are the
eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.stored import store, with_tasks_importing

SCALE = 256
SWEEPS = 40
LONG_MAX = (1 << 63) - 1


@dataclass
class Whitening:
    """What a fit has learned; one column of ``directions`` per component."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors without a null or non-finite entry as rows of whole numbers, and their places in the column."""
    lists = column.cast(pa.large_list(pa.float64()))
    present = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
    lists = lists.drop_null()
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    faults = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(lengths)
    usable = (lengths > 0) & (faults[ends] == faults[ends - lengths])
    if not usable.any():
        return np.zeros((0, 0), np.int64), present[:0]
    width = lengths[usable][0]
    if (lengths[usable] != width).any():
        raise ValueError("vectors of different lengths cannot be whitened together")
    rows = np.floor(values[np.repeat(usable, lengths)].reshape(-1, width) * SCALE)
    return np.clip(rows, -2.0 ** 62, 2.0 ** 62).astype(np.int64), present[usable]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct vectors of a batch as bytes: the size of an entry, then the entries."""
    for batch in batches:
        rows = np.unique(whole_vectors(batch.column(0))[0], axis=0)
        largest = np.abs(rows).max(axis=1) if rows.size else np.zeros(0)
        packed = []
        for size, low, high in ((2, -1, 1 << 15), (4, 1 << 15, 1 << 31), (8, 1 << 31, np.inf)):
            chosen = rows[(largest >= low) & (largest < high)].astype(f"<i{size}")
            packed += [bytes([size]) + row.tobytes() for row in chosen]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["vector"])


def _unpacked(column: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(v, f"<i{v[0]}", offset=1) for v in column.to_pylist()]
    if len({len(row) for row in rows}) > 1:
        raise ValueError("vectors of different lengths cannot be whitened together")
    return np.array(rows, dtype=np.int64)


def _cells(values: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values, kind)],
                                      names=["cell", "total"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the sum of each dimension."""
    for batch in batches:
        if batch.num_rows:
            rows = _unpacked(batch.column(0))
            yield _cells(np.append(len(rows), rows.sum(axis=0)), pa.int64())


def _total(cells: DataFrame) -> np.ndarray:
    rows = cells.groupBy("cell").agg(F.sum("total").alias("total")).toArrow().sort_by("cell")
    return rows.column("total").to_numpy()


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit a whitening to the distinct vectors of the column ``embedding``; None without any."""
    packed = with_tasks_importing(vectors).select("embedding").mapInArrow(_packed, "vector binary").distinct()
    packed = store(packed, "whitening-fit")
    counts = _total(packed.mapInArrow(_sums, "cell int, total long"))
    if not len(counts):
        return None
    n, sums = int(counts[0]), counts[1:]
    mean = sums / n
    upper = np.triu_indices(len(sums))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _unpacked(batch.column(0)) - mean
                total += centred.T @ centred
        yield _cells(total[upper], pa.float64())

    covariance = np.zeros((len(sums), len(sums)))
    covariance[upper] = _total(packed.mapInArrow(scatter, "cell int, total double")) / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, directions = principal_axes(covariance)
    values, directions = values[:components], directions[:, :components]
    spread = directions / np.sqrt(values)
    error = np.abs(spread.T @ covariance @ spread - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, directions, values, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """A factor l with ``l @ l.T == matrix``, taking the largest remaining diagonal entry first.

    In the order of the pivots its rows form a lower triangle. It has as many columns as the matrix has rank.
    """
    rest = matrix.diagonal().copy()
    smallest = len(matrix) * np.finfo(float).eps * max(rest.max(), 0.0)
    factor = np.zeros_like(matrix)
    left = np.ones(len(matrix), dtype=bool)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.where(left, rest, -np.inf)))
        if rest[pivot] <= smallest:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[:, k] = np.where(left, column, 0)
        factor[pivot, k] = np.sqrt(rest[pivot])
        left[pivot] = False
        rest -= factor[:, k] ** 2
    return factor


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues in falling order and their unit eigenvectors (columns)."""
    factor = cholesky_factor(covariance)
    if factor.shape[1] % 2:
        factor = np.pad(factor, ((0, 0), (0, 1)))
    half = factor.shape[1] // 2
    ring = np.arange(2 * half)
    for _ in range(SWEEPS if half else 0):
        worst = 0.0
        for _ in range(2 * half - 1):  # each round turns disjoint pairs; a sweep meets every pair once
            left, right = ring[:half], ring[half:][::-1]
            a, b = factor[:, left], factor[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            skew = np.abs(ab) > 1e-16 * scale
            worst = max(worst, (np.abs(ab[skew]) / scale[skew]).max(initial=0.0))
            slope = (bb - aa) / np.where(skew, 2 * ab, 1)
            tangent = np.where(skew, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            factor[:, left], factor[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            ring[1:] = np.roll(ring[1:], 1)
        if worst < 1e-14:
            break
    lengths = np.linalg.norm(factor, axis=0)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, factor[:, order] / lengths[order]


def deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distances of the vectors from the mean, times n squared, exact; None beyond a 64-bit integer."""
    rough = ((rows * float(n) - sums) ** 2).sum(axis=1)
    exact = ((rows * n - sums) ** 2).sum(axis=1).tolist()
    for k in np.flatnonzero(rough > 2.0 ** 61):
        value = sum((n * x - s) ** 2 for x, s in zip(rows[k].tolist(), sums.tolist()))
        exact[k] = value if value <= LONG_MAX else None
    return exact


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Return one row per vector and component (from 1): ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``whitened`` is the vector's value on the component, with mean 0 and variance 1 over the
    ``n`` distinct vectors. ``deviation`` is n squared times the squared distance from the mean
    (null beyond the range of a long), ``explained`` the component's share of the variance
    and ``identity_error`` how far the whitened covariance is from the identity.

    Vectors that are null or empty or hold a null or non-finite entry are left out; repeated ones
    each get their rows but count once in the fit. Components without variance do
    not exist, so equal vectors or an empty table give an empty result. Vectors of
    different lengths raise an error. Further columns are ignored.
    """
    model = fit(vectors, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = whole_vectors(batch.column("embedding"))
            if model is None or not len(rows):
                continue
            k = len(model.eigenvalues)
            values = (rows - model.sums / model.n) @ model.directions / np.sqrt(model.eigenvalues)
            repeated = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(places[repeated])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(repeated), model.n, dtype=np.int64)),
                pa.array(deviations(rows, model.n, model.sums), pa.int64()).take(pa.array(repeated)),
                pa.array(values.ravel()), pa.array(np.tile(model.explained, len(rows))),
                pa.array(np.full(len(repeated), model.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
