"""Whitening of embeddings: uncorrelated components of unit variance, by falling variance.

The components are eigenvectors of the covariance of all distinct vectors.
The covariance is never built.  A Jacobi-Davidson iteration only asks for its
products with a few vectors, and each such product is one pass over the
stored vectors, added up in the tasks:

* Rayleigh-Ritz picks the best candidates in a small subspace;
* a candidate that is not exact yet gives a correction equation, projected off
  the candidate and solved roughly by a few steps of MINRES, for all candidates
  in the same passes;
* the corrections extend the subspace, until every residual is down to the
  rounding of double precision.  Candidates that got there are locked: they stay
  in the subspace and get no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.taskcontext import TaskContext

from ledgerlens.llm.batches import stored

# Steps per unit of an entry: vectors are compared and centred as whole numbers of these.
STEPS = 64
INNER_STEPS = 3
MAX_ROUNDS = 200
# Partial results that go to the driver at once; more are first added up in tasks.
PARTIALS = 256

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of ``new`` outside ``basis`` as orthonormal columns; columns without one are left out."""
    columns = list(basis.T)
    for v in new.T:
        size = np.linalg.norm(v)
        for _ in range(2):
            for b in columns:
                v = v - b * (b @ v)
        if np.linalg.norm(v) > 1e-10 * size:
            v = v / np.linalg.norm(v)
            for b in columns:
                v = v - b * (b @ v)
            columns.append(v / np.linalg.norm(v))
    return np.array(columns[basis.shape[1] :]).reshape(-1, len(basis)).T


def minres(product: Product, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``rhs``, which share their passes."""
    before, v, beta = np.zeros_like(rhs), rhs, np.linalg.norm(rhs, axis=0)
    v, left, beta = v / beta, beta, np.zeros_like(beta)
    cos, sin = [np.ones_like(left)] * 2, [np.zeros_like(left)] * 2
    directions, x = [np.zeros_like(rhs)] * 2, np.zeros_like(rhs)
    for _ in range(steps):
        p = product(v) - beta * before
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v
        far, near = sin[0] * beta, cos[0] * beta
        near, corner = cos[1] * near + sin[1] * alpha, cos[1] * alpha - sin[1] * near
        beta = np.linalg.norm(p, axis=0)
        pivot = np.maximum(np.hypot(corner, beta), np.finfo(float).tiny)
        cos, sin = [cos[1], corner / pivot], [sin[1], beta / pivot]
        directions = [directions[1], (v - near * directions[1] - far * directions[0]) / pivot]
        x = x + cos[1] * left * directions[1]
        left = -sin[1] * left
        before, v = v, p / np.maximum(beta, np.finfo(float).tiny)
        if not beta.all():
            break
    return x


def leading_eigenpairs(product: Product, dim: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix and their vectors, by products only."""
    basis = orthonormal(np.random.default_rng(12).normal(size=(dim, min(dim, count + 4))), np.zeros((dim, 0)))
    image = product(basis)
    precision = 16 * np.finfo(float).eps * np.sqrt(dim)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image[:, :count] - basis[:, :count] * values[:count]
        active = np.linalg.norm(residuals, axis=0) > precision * max(values[0], np.finfo(float).tiny)
        if not active.any():
            return values[:count], basis[:, :count]
        if basis.shape[1] + active.sum() > max(6 * count, 32):
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]
        vectors, shifts = basis[:, :count][:, active], values[:count][active]

        def off(w, vectors=vectors):
            return w - vectors * (vectors * w).sum(axis=0)

        def projected(w, shifts=shifts, off=off):
            w = off(w)
            return off(product(w) - shifts * w)

        new = orthonormal(minres(projected, -off(residuals[:, active]), INNER_STEPS), basis)
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
        else:
            # The subspace holds everything: what is left is rounding in its products, so renew them.
            basis = orthonormal(basis, basis[:, :0])
            image = product(basis)
    raise RuntimeError(f"eigenvectors did not settle in {MAX_ROUNDS} rounds")


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dim)


def _sum_over(vectors: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of stored vectors, which it gets as rows of whole numbers."""

    def partial(batches):
        total = None
        for b in batches:
            if b.num_rows:
                value = part(_matrix(b.column("steps"), dim))
                total = value if total is None else total + value
        if total is not None:
            yield row(TaskContext.get().partitionId(), total)

    def merge(batches):
        parts = sorted((p, d) for b in batches for p, d in zip(b.column("part").to_pylist(), b.column("data").to_pylist(), strict=True))
        if parts:
            yield row(parts[0][0], sum(read(d) for _, d in parts))

    def row(number, value):
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([value.dtype.str.encode() + value.tobytes()], pa.binary())], ["part", "data"])

    def read(data):
        return np.frombuffer(data[3:], data[:3].decode())

    schema = "part long, data binary"
    partials = vectors.select("steps").mapInArrow(partial, schema)
    n = vectors.rdd.getNumPartitions()
    if n > PARTIALS:
        partials = partials.repartition(isqrt(n), "part").mapInArrow(merge, schema)
    found = sorted(partials.collect())
    total = sum(read(bytes(r.data)).astype(np.longdouble if b"f" in bytes(r.data[:3]) else np.int64) for r in found)
    return total.astype(float) if total.dtype == np.longdouble else total


@dataclass
class Whitening:
    """Centre and components fitted on ``n`` distinct vectors, in steps."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float


def _centred(sums: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean; its whole part is taken off in whole numbers, so nothing is lost to rounding."""
    whole = sums // n
    rest = (sums - whole * n) / n
    return lambda steps: (steps - whole) - rest


def to_steps(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """Rows with a usable vector, with column ``steps`` (32-bit whole numbers), and the dimension.

    Left out are vectors that are null, empty, or hold null or non-finite
    entries, and those of another length than most (the greater, on ties).
    """
    column = F.col(vector_col)
    usable = vectors.where(column.isNotNull() & (F.size(column) > 0)).where(
        F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    )
    lengths = usable.groupBy(F.size(column).alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim = lengths["dim"] if lengths else 1
    usable = usable.where(F.size(column) == dim)

    def run(batches):
        for b in batches:
            entries = np.floor(STEPS * np.asarray(b.column("entries").flatten(), float))
            if (np.abs(entries) >= 1 << 31).any():
                raise OverflowError("an entry is too large to count in steps")
            rows = entries.astype("<i4").reshape(-1, dim)
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array([r.tobytes() for r in rows], pa.binary())], ["row", "steps"])

    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    rows = usable.select(others.alias("row"), column.cast("array<double>").alias("entries"))
    schema = rows.select("row").schema.add("steps", "binary")
    return rows.mapInArrow(run, schema), dim


def fit(rows: DataFrame, dim: int, components: int) -> Whitening | None:
    """Fit on the distinct ``steps`` of ``rows``; None if there are none.

    Directions without variance have no component, so there may be fewer than asked for.
    """
    distinct = stored(rows.select("steps").distinct(), "distinct-vectors")
    totals = _sum_over(distinct, dim, lambda x: np.concatenate([[len(x)], x.sum(axis=0, dtype=np.int64)])) if not distinct.isEmpty() else [0]
    n, sums = int(totals[0]), np.asarray(totals[1:])
    if not n:
        return None
    centred = _centred(sums, n)

    def product(w: np.ndarray) -> np.ndarray:
        def part(x):
            x = centred(x)
            return (x.T @ (x @ w)).ravel()

        return _sum_over(distinct, dim, part).reshape(w.shape) / n

    total = float(_sum_over(distinct, dim, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    if not total:
        return Whitening(n, sums, np.zeros(0), np.zeros((dim, 0)), 0.0, 0.0)
    values, vectors = leading_eigenpairs(product, dim, min(components, dim))
    real = values > dim * np.finfo(float).eps * 64 * values[0]
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)

    def moments(x):
        z = centred(x) @ scaled
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    found = _sum_over(distinct, dim, moments) / n
    mean, square = found[: len(values)], found[len(values) :].reshape(len(values), -1)
    error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(values))).max())
    return Whitening(n, sums, values, vectors, total, error)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """All columns of each usable row with ``whitened`` (its components) and ``deviation``, and the fit.

    ``deviation`` is the exact sum over dimensions of ``(n * x - S) ** 2``,
    where x counts steps, n the distinct vectors and S adds them up.
    Unusable rows (see ``to_steps``) are left out.  Equal vectors count once in
    the fit and all get a result.  Earlier columns named like results are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    rows, dim = to_steps(vectors, vector_col)
    model = fit(rows, dim, components)
    result = rows.select("row").schema.add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    if model is None:
        return rows.sparkSession.createDataFrame([], result).select("row.*", "whitened", "deviation"), None
    n, sums, centred = model.n, model.sums, _centred(model.sums, model.n)
    scaled = model.vectors / np.sqrt(model.values)

    def run(batches):
        for b in batches:
            if b.num_rows:
                steps = _matrix(b.column("steps"), dim)
                away = n * steps.astype(np.int64) - sums
                if float(np.abs(away).max()) ** 2 * dim >= 2.0**63:
                    raise OverflowError("deviations do not fit into 64 bits")
                whitened = pa.array(list(centred(steps) @ scaled), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([b.column("row"), whitened, pa.array((away * away).sum(axis=1))], ["row", "whitened", "deviation"])

    return rows.mapInArrow(run, result).select("row.*", "whitened", "deviation"), model
