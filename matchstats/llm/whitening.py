"""Whitening embeddings: their leading principal components, each scaled to unit variance.

The covariance is summed over the distinct vectors by Spark. Its leading eigenvalues are
found by slicing the spectrum: the signs of D in the LDLᵀ factorisation of the matrix
minus a shift count the eigenvalues above that shift (the matrix's inertia), which
isolates each of them in an interval of its own. Rayleigh quotient iteration then
converges inside the interval, and two more counts certify the number of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchstats.session import stable

COMPONENTS = 4
# Vector entries are compared and averaged in steps of 1 / SCALE.
SCALE = 256
# Vectors with a larger entry than this are left out, as their sums would not stay exact.
LARGEST_ENTRY = float(1 << 30)
_LARGEST_LONG = float(np.iinfo(np.int64).max)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: the number of fitted vectors, their sums, and the unit components with their variances.

    ``total`` is the variance of all dimensions together, and ``identity_error`` how far the
    covariance of the whitened fitted vectors is from the identity (largest absolute entry).
    """
    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened components of vectors in steps, one row each."""
        return (steps - self.sums / max(1, self.n)) @ self.components / np.sqrt(self.variances)


def scaled_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``steps`` (array of whole steps, rounded down) of the vectors that have finite entries only.

    Null vectors go, as do those with a null, NaN or infinite entry or one above ``LARGEST_ENTRY``.
    """
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    steps = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE).cast("bigint"))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.col(id_col).alias("id"), steps.alias("steps"))


def fit_whitening(scaled: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct vector of ``scaled`` once.

    The driver holds one matrix of dimension x dimension; vectors stay in their tasks.
    Vectors shorter than the longest one count as having zeros at their end. Components
    without variance are left out, so an empty table, or copies of one vector, have none.
    """
    distinct = stable(scaled.select("steps").distinct())
    size = F.size("steps")
    shape = distinct.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(size), F.lit(0)).alias("d")).first()
    sums = np.zeros(shape.d, np.int64)
    totals = distinct.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"))
    for row in totals.collect():
        sums[row.at] = row.total
    centre = sums / max(1, shape.n)
    covariance = _second_moments(distinct, lambda steps: steps - centre, shape.d, shape.d) / max(1, shape.n)
    variances, axes = leading_eigenpairs(covariance, components)
    fitted = Whitening(shape.n, sums, variances, axes, float(np.trace(covariance)))
    whitened = _second_moments(distinct, fitted.apply, shape.d, len(variances)) / max(1, shape.n)
    error = float(np.abs(whitened - np.eye(len(variances))).max(initial=0.0))
    return Whitening(shape.n, sums, variances, axes, fitted.total, error)


def whiten(scaled: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector and component: id, component (from 1), whitened and ``deviation``.

    ``deviation`` is the exact squared distance of n times the vector from the sums of all
    fitted vectors, or null where that exceeds 64 bits.
    """
    count = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column("steps"), len(fitted.sums))
            rough = ((fitted.n * steps.astype(float) - fitted.sums) ** 2).sum(1)
            exact = ((fitted.n * steps - fitted.sums) ** 2).sum(1)
            deviation = pa.array(np.repeat(exact, count), mask=np.repeat(rough > 0.99 * _LARGEST_LONG, count))
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(steps)), count)))
            number = pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(steps)))
            values = pa.array(fitted.apply(steps).reshape(-1))
            yield pa.RecordBatch.from_arrays([ids, number, deviation, values], names=["id", "component", "deviation", "whitened"])

    kind = scaled.schema["id"].dataType.simpleString()
    return scaled.mapInArrow(run, f"id {kind}, component int, deviation bigint, whitened double")


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive entries of D in LDLᵀ = matrix - shift."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(1e-300, np.abs(matrix).max(initial=0.0))
    above = 0
    for k in range(len(rest)):
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else -tiny
        above += pivot > 0
        column = rest[k + 1:, k].copy()
        rest[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    rounding = 4 * len(matrix) * np.finfo(float).eps * reach
    values, vectors = [], np.zeros((len(matrix), 0))
    present = eigenvalues_above(matrix, rounding) if reach else 0
    for number in range(1, min(count, present) + 1):
        low, high, pair = rounding, 2 * reach, None
        while pair is None:
            middle = (low + high) / 2
            if eigenvalues_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
            # Equal eigenvalues are never alone; their interval shrinks to rounding error instead.
            narrow = high - low <= rounding
            if narrow or (eigenvalues_above(matrix, low) == number and eigenvalues_above(matrix, high) == number - 1):
                pair = _iterate(matrix, low, high, vectors, rounding)
            if narrow and pair is None:
                raise ArithmeticError(f"eigenvalue {number} did not converge")
        values.append(pair[0])
        vectors = np.column_stack([vectors, pair[1]])
    return np.array(values), vectors


def _iterate(matrix: np.ndarray, low: float, high: float, known: np.ndarray, rounding: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair in [low, high] by Rayleigh quotient iteration; None if that leaves the interval or the counts disagree."""
    number = known.shape[1] + 1
    vector = np.random.default_rng(number).standard_normal(len(matrix))
    shift, before = (low + high) / 2, np.inf
    for _ in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to the last bit.
            vector = np.linalg.solve(matrix - (shift + rounding) * np.eye(len(matrix)), vector)
        vector /= np.linalg.norm(vector)
        vector -= known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        shift = float(vector @ matrix @ vector)
        if not low - rounding <= shift <= high + rounding:
            return None
        error = float(np.linalg.norm(matrix @ vector - shift * vector))
        if error <= rounding and error >= before / 2:
            break
        before = error
    certified = eigenvalues_above(matrix, shift - rounding) >= number > eigenvalues_above(matrix, shift + rounding)
    return (shift, vector) if certified else None


def _matrix(steps: pa.Array, dimension: int) -> np.ndarray:
    out = np.zeros((len(steps), dimension), np.int64)
    sizes = np.diff(np.asarray(steps.offsets))
    out[np.arange(dimension) < sizes[:, None]] = np.asarray(steps.flatten())
    return out


def _second_moments(distinct: DataFrame, change, dimension: int, width: int) -> np.ndarray:
    """Sum over all vectors of the outer product of ``change(steps)`` with itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            changed = change(_matrix(batch.column("steps"), dimension))
            total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)], pa.list_(pa.float64()))], names=["products"])

    entries = distinct.mapInArrow(run, "products array<double>").select(F.posexplode("products").alias("at", "value"))
    out = np.zeros(width * width)
    for row in entries.groupBy("at").agg(F.sum("value").alias("total")).collect():
        out[row.at] = row.total
    return out.reshape(width, width)
