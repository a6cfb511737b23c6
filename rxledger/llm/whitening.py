"""Whitening of vectors: their principal components, each scaled to variance 1.

Vectors are read on a fine grid of whole numbers, where sums are exact and equal
vectors count once. Spark tasks add up means and covariances; a covariance matrix is as
wide as a vector, whatever the number of rows, and is taken apart by spectral
divide-and-conquer. The polar factor of the covariance, shifted to lie around 0, has
only the eigenvalues 1 and -1, and so gives the projector on the space of all
components above the shift. That space and the rest are split again in the same way,
down to single components. Polar factors come from QDWH iterations: Halley's method
with weights that adapt to the smallest singular value, by QR decompositions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.llm.frames import free_name
from rxledger.session import work_folder

GRID = 64
ORIGIN = 1_000_000
LARGEST = 2.0**48  # on the grid; entries beyond it, over 4e12, count as this
EPS = np.finfo(np.float64).eps


# ------------------------------------------------- components of a matrix


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QDWH iterations."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least, identity = EPS, np.eye(n)
    for _ in range(12):
        d = (4 * (1 - least**2) / least**4) ** (1 / 3) if least < 1 else 0.0
        root = np.sqrt(1 + d)
        w = root + 0.5 * np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - least**2) / (least**2 * root)))
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, identity]))
        after = b / c * x + (w - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        after = (after + after.T) / 2
        least = min(1.0, least * (w + b * least**2) / (1 + c * least**2))
        moved, x = np.linalg.norm(after - x), after
        if moved < 1e-8 * np.sqrt(n) and 1 - least < 1e-8:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the spaces of larger and of smaller eigenvalues of a
    symmetric matrix; nothing if all are equal up to rounding."""
    n, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * EPS * np.linalg.norm(a, 2):
        return None
    random = np.random.default_rng(n)
    for attempt in range(40):
        # an eigenvalue right at the shift belongs to neither side: move away from it
        shift = middle + spread * (attempt + 1) // 2 * (-1) ** attempt / 50 if attempt else middle
        upper = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(upper)))
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < 1e-10 * n:
            q, _ = np.linalg.qr(upper @ random.normal(size=(n, rank)))
            q, _ = np.linalg.qr(np.hstack([upper @ q, random.normal(size=(n, n - rank))]))
            return q[:, :rank], q[:, rank:]
    return None


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns. Spaces of later components are left whole."""
    found, open_spaces = [], [np.eye(len(a))]
    while open_spaces and len(found) < most:
        basis = open_spaces.pop()
        inside = basis.T @ a @ basis
        inside = (inside + inside.T) / 2
        parts = split(inside) if len(inside) > 1 else None
        if parts is None:
            found += [basis[:, i] for i in range(basis.shape[1])]
        else:
            open_spaces += [basis @ parts[1], basis @ parts[0]]
    vectors = np.stack(found, axis=1)[:, :most]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# ------------------------------------------------------- sums over vectors


def grid_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return np.clip(np.floor(GRID * values), -LARGEST, LARGEST).astype(np.int64) + ORIGIN


def added_up(df: DataFrame, column: str, terms: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum, over the batches of a column of arrays, of the matrices that ``terms``
    gives for them. Tasks add up their own; the rows of the sum are then added apart."""
    item = "long" if kind is np.int64 else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = terms(np.asarray(batch.column(column).flatten()).reshape(batch.num_rows, -1))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "terms": list(total.astype(kind))})

    def merged(table: pa.Table) -> pa.Table:
        total = np.asarray(table["terms"].combine_chunks().flatten()).reshape(len(table), -1).sum(axis=0)
        return pa.table({"row": table["row"][:1], "terms": [total]})

    schema = f"row long, terms array<{item}>"
    rows = df.select(column).mapInArrow(partial, schema).groupBy("row").applyInArrow(merged, schema).collect()
    return np.array([r["terms"] for r in sorted(rows, key=lambda r: r["row"])], dtype=kind)


@dataclass
class Whitening:
    """What turns a vector into its whitened components. ``n`` different vectors with
    the sums ``sums`` were seen; ``directions`` has a column for each component, and
    ``explained`` its share of the whole variance. A component without variance has
    the direction 0."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean; whole parts are taken off first, which is exact."""
        return (x - self.sums // self.n).astype(np.float64) - (self.sums % self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n * x - sums)^2, exact, or null where it takes more
        than 63 bits: a sum that fits is right whatever overflows on the way."""
        apart = self.n * x - self.sums
        fits = self.n**2 * (self.centred(x) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~fits)


def usable(vector: str) -> Column:
    """Whether a vector has no null and no non-finite entry, and is not empty."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def with_whitened(vectors: DataFrame, vector: str, name: str, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with the column ``name``: a struct of ``whitened`` (an array with a
    value for each of the first ``components`` components, or for all if there are
    fewer) and ``deviation``, the squared distance from the mean on the grid, times the
    squared number of different vectors. Also returns the components themselves.

    Components are fitted on every different vector once. Vectors that are null, empty
    or hold null or non-finite entries stay out of this and get null; so do vectors of
    another length than most (of two lengths as frequent, the longer counts). If no
    vector is left, all get null and there are no components. A component along which
    the vectors don't differ has null values. ``name`` must not be a column already.
    """
    good = vectors.select(F.when(usable(vector), F.col(vector).cast("array<double>")).alias("vector")).where("vector is not null")
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    added = T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    if sizes is None:
        return vectors.withColumn(name, F.lit(None).cast(added)), None
    size = sizes["size"]

    def on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"x": list(grid_rows(batch.column("vector")))})

    folder = work_folder(vectors.sparkSession, "whitening")
    good.where(F.size("vector") == size).mapInArrow(on_grid, "x array<long>").distinct().write.parquet(folder)
    distinct = vectors.sparkSession.read.parquet(folder)

    n = distinct.count()
    sums = added_up(distinct, "x", lambda x: x.sum(axis=0, keepdims=True), np.int64)[0]
    model = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))

    def covariance(values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        total = added_up(distinct, "x", lambda x: (v := values(x)).T @ v, np.float64) / n
        return (total + total.T) / 2

    whole = covariance(model.centred)
    variances, directions = leading_components(whole, components)
    varied = variances > size * EPS * max(np.trace(whole), 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), 0)
    model.directions = directions * scale
    model.explained = np.where(varied, variances / (np.trace(whole) or 1), 0)
    if varied.any():
        model.identity_error = float(np.abs(covariance(model.whitened) - np.diag(varied.astype(float))).max())

    held, names, fixed = free_name(vectors, "_usable"), [*vectors.columns, name], ~varied

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(np.asarray(batch.column(held).fill_null(False)))
            x = grid_rows(batch.column(vector).take(pa.array(rows))) if len(rows) else np.zeros((0, size), np.int64)
            values = pa.array(model.whitened(x).ravel(), mask=np.tile(fixed, len(rows)))
            ends = pa.array(np.arange(len(rows) + 1) * len(fixed), pa.int32())
            found = pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, values), model.deviation(x)], names=added.names)
            place = np.zeros(batch.num_rows, np.int64)
            place[rows] = np.arange(len(rows))
            place = pa.array(place, mask=~np.isin(np.arange(batch.num_rows), rows))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([held]).columns, found.take(place)], names=names)

    marked = vectors.withColumn(held, usable(vector) & (F.size(vector) == size))
    return marked.mapInArrow(whiten, T.StructType([*vectors.schema.fields, T.StructField(name, added)])), model
