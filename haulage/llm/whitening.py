"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The centred vectors are never multiplied into a covariance matrix, which
would square their condition. Every task reduces its rows to a triangle by
QR, triangles are reduced to one in a tree, and the driver works on that one
alone: Householder reflections make it bidiagonal, differential quotient
difference steps with shifts (dqds) give its singular values to high relative
accuracy, and a twisted factorisation for each value gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EPS = float(np.finfo(float).eps)
#: Steps of one unit of an entry, and what is added so that they are positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries of this size or more count as not finite.
LARGEST = 2.0**40
#: Rows that are reduced at once, and triangles that one task merges.
BLOCK, FAN_IN = 4096, 16


def _steps(lists: pa.Array, size: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length, or that of ``size`` alone: which vectors are whole and finite, and their entries in steps."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(lengths)), lengths)
    bad = np.bincount(row[~(np.abs(flat) < LARGEST)], minlength=len(lengths)) > 0
    found = {}
    for length in np.unique(lengths[~bad]).tolist() if size is None else [size]:
        rows = (lengths == length) & ~bad if length else np.zeros(len(lengths), bool)
        if rows.any():
            found[length] = rows, np.floor(flat[rows[row]] * STEPS).astype(np.int64).reshape(-1, length) + SHIFT
    return found


def householder_bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B and the orthogonal V with A = U B V', for a square A."""
    a, n = a.copy(), len(a)
    v = np.eye(n)

    def reflector(x):
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient difference step; the last list has the remainders, negative if the shift was too large."""
    d = q[0] - shift
    new_q, new_e, rest = [], [], [d]
    for k, off in enumerate(e):
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
        rest.append(d)
    return [*new_q, d], new_e, rest


def dqds_squares(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, largest first."""
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    found = []
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (q[k] + q[k + 1] + shifted)), None)
            if cut is not None and cut < len(e) - 1:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
            elif cut is not None or len(q) == 1:
                found.append(shifted + q.pop())
                e = e[:-1]
            else:
                # The remainders of a step without shift are one over the inverse's diagonal, so the
                # inverse of their inverses' sum is a lower bound of the least value.
                q, e, rest = _qd(q, e, 0.0)
                bound = 1 / sum(1 / d for d in rest) if min(rest) > 0 else 0.0
                while bound > EPS * shifted:
                    tried = _qd(q, e, bound * (1 - 8 * EPS))
                    if min(tried[2]) >= 0:
                        q, e, shifted = *tried[:2], shifted + bound * (1 - 8 * EPS)
                        break
                    bound /= 4
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, square: float) -> np.ndarray:
    """The right singular vector of an upper bidiagonal matrix for a squared singular value.

    B'B - square is factorised from the top and from the bottom; the vector
    follows from where both meet with the smallest pivot.
    """
    n = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    b = np.where(np.abs(diagonal) < tiny * EPS, tiny * EPS, diagonal)
    d, l = b * b, upper / b[:-1]
    top, bottom = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)
    top[0] = -square
    for k in range(n - 1):
        pivot = (top[k] + d[k]) or tiny * tiny
        down[k] = d[k] * l[k] / pivot
        top[k + 1] = down[k] * l[k] * top[k] - square
    bottom[-1] = d[-1] - square
    for k in range(n - 2, -1, -1):
        ratio = d[k] / ((d[k] * l[k] ** 2 + bottom[k + 1]) or tiny * tiny)
        up[k] = l[k] * ratio
        bottom[k] = bottom[k + 1] * ratio - square
    at = int(np.argmin(np.abs(top + bottom + square)))
    z = np.zeros(n)
    z[at] = 1.0
    for k in range(at - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(at, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values above rounding, and their right singular vectors as columns."""
    scale = np.abs(triangle).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(triangle), 0))
    diagonal, upper, v = householder_bidiagonal(triangle / scale)
    squares = dqds_squares(diagonal, upper)
    squares = squares[squares > squares[0] * (len(triangle) * EPS) ** 2][:most]
    b = np.diag(diagonal) + np.diag(upper, 1)
    vectors = np.zeros((len(triangle), len(squares)))
    for k, square in enumerate(squares):
        z = twisted_vector(diagonal, upper, square)
        close = [j for j in range(k) if squares[j] - square < 1e-3 * squares[j]]
        near = vectors[:, close]
        if close and np.abs(near.T @ z).max() > 8 * EPS:  # values too close to part their vectors: inverse iteration beside the others
            z = np.random.default_rng(k).standard_normal(len(triangle))
            shifted = b.T @ b - (square + 256 * EPS * squares[0]) * np.eye(len(triangle))  # off all values by more than rounding
            for _ in range(4):
                z -= near @ (near.T @ z)
                z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                z -= near @ (near.T @ z)
            z /= np.linalg.norm(z)
        vectors[:, k] = z
    return squares * scale**2, v @ vectors


@dataclass
class Whitening:
    """What whitens a vector: ``rows`` and ``sums`` of the fitted vectors in steps, and unit ``directions`` as columns."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def scaled_rows(self, steps: np.ndarray) -> np.ndarray:
        """``rows`` times each centred vector, as whole numbers."""
        return steps * self.rows - self.sums

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return self.scaled_rows(steps) / self.rows @ (self.directions / np.sqrt(self.variances))


def _moments(lists: DataFrame) -> tuple[int, np.ndarray]:
    """The number and the sums of the vectors of the commonest length (the longest of several)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, (_, steps) in _steps(batch.column(0)).items():
                sums[size] = sums.get(size, 0) + np.append(steps.sum(0), len(steps))
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array([*sums.values()], pa.list_(pa.int64()))], names=["size", "sums"])

    parts = lists.mapInArrow(add, "size int, sums array<bigint>").select("size", F.posexplode("sums").alias("at", "part"))
    totals = parts.groupBy("size", "at").agg(F.sum("part").alias("total"))
    # As many rows as vectors have entries, but for stray lengths, of which only the counts are compared.
    counts = totals.where(F.col("at") == F.col("size")).orderBy(F.desc("total"), F.desc("size")).first()
    if counts is None:
        return 0, np.zeros(0, np.int64)
    sums = totals.where((F.col("size") == counts["size"]) & (F.col("at") < F.col("size"))).orderBy("at").collect()
    return counts["total"], np.array([row["total"] for row in sums], np.int64)


def _triangle(blocks: Iterator[np.ndarray], size: int) -> np.ndarray:
    """The square triangle R of all rows together."""
    triangle = np.zeros((size, size))
    for rows in blocks:
        for at in range(0, len(rows), BLOCK):
            triangle = np.linalg.qr(np.vstack([triangle, rows[at : at + BLOCK]]), mode="r")
    return triangle


def fit(lists: DataFrame, most: int) -> Whitening:
    """The whitening of the vectors in the only column of ``lists``."""
    rows, sums = _moments(lists)
    size = len(sums)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))

    def pack(part: int, triangle: np.ndarray) -> dict:
        return {"part": pa.array([part], pa.int64()), "triangle": pa.array([triangle.tobytes()], pa.binary())}

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = (
            (steps * rows - sums) / rows for batch in batches for _, steps in _steps(batch.column(0), size).values()
        )
        yield pa.RecordBatch.from_pydict(pack(TaskContext.get().partitionId(), _triangle(centred, size)))

    def merge(some: pa.Table) -> pa.Table:
        parts = (np.frombuffer(t.as_py()).reshape(size, size) for t in some["triangle"])
        return pa.table(pack(some["part"][0].as_py() // FAN_IN, _triangle(parts, size)))

    schema = "part long, triangle binary"
    triangles, left = lists.mapInArrow(reduce_rows, schema), lists.rdd.getNumPartitions()
    while left > 1:
        triangles, left = triangles.groupBy(F.expr(f"part DIV {FAN_IN}")).applyInArrow(merge, schema), -(-left // FAN_IN)
    triangle = np.frombuffer(triangles.first()["triangle"]).reshape(size, size)
    squares, directions = principal_directions(triangle, most)
    return Whitening(rows, sums, directions, squares / rows, squares / (triangle**2).sum() if len(squares) else squares)


def _identity_error(lists: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors misses the identity."""
    size, width = len(fitted.sums), len(fitted.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for _, steps in _steps(batch.column(0), size).values():
                white = fitted.whiten(steps)
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["products"])

    cells = lists.mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("cell", "part"))
    summed = cells.groupBy("cell").agg(F.sum("part").alias("total")).toArrow().sort_by("cell")["total"].to_numpy()
    total = summed.reshape(width + 1, width) / fitted.rows
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", most: int = 32) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    Entries are taken in steps of 1/64. ``n`` counts the vectors, ``deviation``
    is the exact sum of squares of n times the centred vector (a decimal),
    ``explained`` the component's share of all variance, ``identity_error``
    what the covariance of all whitened vectors misses the identity by.

    NULL vectors, those with a NULL, infinite or NaN entry or one of 2^40 or
    more, and those of another length than most are left out. Repeated
    vectors count each time. Components without variance are left out, so an
    empty table and one of equal vectors give an empty result. Other columns are not read.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    lists = rows.select("vector")
    fitted = fit(lists, most)
    size, width = len(fitted.sums), len(fitted.variances)
    error = _identity_error(lists, fitted) if width else 0.0
    exact = pa.decimal128(38, 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chosen, steps in _steps(batch.column(1), size).values() if width else ():
                scaled = fitted.scaled_rows(steps)
                if size * float(np.abs(scaled).max()) ** 2 < 2.0**62:
                    deviation = pa.array((scaled**2).sum(1)).cast(exact)
                else:
                    deviation = pa.array([Decimal(sum(x * x for x in row)) for row in scaled.tolist()], exact)
                white = pa.array([*fitted.whiten(steps)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(chosen)), deviation, white], names=["key", "deviation", "white"])

    schema = StructType([rows.schema["key"], *StructType.fromDDL("deviation decimal(38,0), white array<double>")])
    explained = F.lit(fitted.explained.tolist()).cast("array<double>")
    return rows.mapInArrow(project, schema).select("key", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
