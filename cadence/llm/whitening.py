"""Whitened principal components of embeddings.

Vectors are rounded down to whole multiples of 1/256, so their sums are exact
in any order.  Tasks add up the scatter of the centred distinct vectors; only
that matrix, whose size depends on the dimension alone, reaches the driver.
There it is split into ``L L'`` by Cholesky steps that always take the largest
remaining diagonal entry and stop at the numerical rank.  One-sided Jacobi
rotations then make the columns of ``L`` orthogonal: their norms give the
eigenvalues and their directions the components, to full precision and without
forming a product again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Steps of the grid that entries are rounded down to.
GRID = 256


class Whitening(NamedTuple):
    """Fitted components; their number is at most the rank of the scatter."""

    size: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L L' = matrix``, as many columns as the matrix has rank; rows keep the order of the matrix."""
    rest, columns = matrix.copy(), []
    least = np.finfo(float).eps * len(matrix) * max(matrix.diagonal().max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn together."""
    a = factor.copy()
    ring = np.arange(a.shape[1] + a.shape[1] % 2)
    turned = len(ring) > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            p, q = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            real = np.maximum(p, q) < a.shape[1]
            p, q = p[real], q[real]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            far = np.abs(xy) > 1e-15 * np.sqrt(xx * yy) * len(a) ** 0.5
            if far.any():
                turned = True
                p, q, x, y = p[far], q[far], x[:, far], y[:, far]
                slope = (yy[far] - xx[far]) / (2 * xy[far])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                a[:, p], a[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return a


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact_sums(x: np.ndarray) -> list[int]:
    small = len(x) and int(np.abs(x.astype(float)).max()) * len(x) < 2**62
    return (x if small else x.astype(object)).sum(axis=0).tolist()


def _added(parts: DataFrame) -> np.ndarray:
    """Sum of the rows ``(i, row)`` with equal ``i``, by ``i``; what a task holds depends on the dimension alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch["i"].to_pylist(), _matrix(batch["row"])):
                total[i] = total[i] + row if i in total else row.copy()
        if total:
            yield pa.RecordBatch.from_pydict({"i": pa.array(list(total), pa.int32()), "row": pa.array(list(total.values()), pa.list_(pa.float64()))})

    table = parts.repartition("i").mapInArrow(add, parts.schema).toArrow().sort_by("i")
    return _matrix(table["row"].combine_chunks())


def grid_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with a column ``x``: entries as whole multiples of 1/256, rounded down.

    Rows go whose vector is NULL or holds NULL or non-finite entries.  If
    lengths differ, only vectors of the most frequent one stay (of the longest
    such).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    lengths = kept.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    length = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    kept = kept.where(F.size(vector) == (length["size"] if length else 0))
    return kept.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long")))


def fit_whitening(vectors: DataFrame, components: int = 4, x: str = "x") -> Whitening | None:
    """Fit on each distinct vector once; None for an empty table."""
    tx.bounded_batches(vectors.sparkSession)
    fit = cut_lineage(vectors.select(F.col(x).alias("x")).distinct())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = [str(v) for v in _exact_sums(_matrix(batch["x"]))]
                yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "s": total, "n": [len(batch)] * len(total)})

    added = fit.mapInArrow(sums, "i int, s string, n long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n"))
    by_dimension = added.orderBy("i").collect()
    if not by_dimension:
        return None
    n, totals = by_dimension[0]["n"], [int(r["s"]) for r in by_dimension]
    mean = np.array([s / n for s in totals])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch["x"]) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(mean)), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    matrix = _added(fit.mapInArrow(scatter, "i int, row array<double>"))
    axes = orthogonal_columns(pivoted_cholesky(matrix))
    norms = np.linalg.norm(axes, axis=0)
    best = np.argsort(-norms, kind="stable")[:components]
    model = Whitening(n, totals, (axes[:, best] / norms[best]).T, norms[best] ** 2 / n, float(np.trace(matrix)) / n, 0.0)
    return model._replace(identity_error=_identity_error(fit, model))


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened covariance minus the identity, measured over the fitted vectors."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0
    white = fit.select(F.transform(whitened("x", model), lambda c: c["whitened"]).alias("w")).select(*[F.col("w")[i].alias(f"w{i}") for i in range(k)])
    pairs = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - float(i == j)) for i in range(k) for j in range(i, k)]
    return max(white.agg(*pairs).first())


def whitened(x: str | Column, model: Whitening) -> Column:
    """For each component of a grid vector: its number, the vector's exact deviation and its whitened coordinate.

    The deviation is the sum over dimensions of ``(n x - S)**2``; NULL if it
    exceeds a long.
    """
    n, sums = model.size, model.sums
    mean, scale = np.array([s / n for s in sums]), np.sqrt(model.eigenvalues)

    @F.arrow_udf("array<struct<component:int,deviation:bigint,whitened:double>>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            k, grid = len(scale), _matrix(column) if len(column) else np.zeros((0, len(mean)), np.int64)
            most = float(np.abs(grid.astype(float)).max(initial=0)) * n + max(map(abs, sums))
            kind = np.int64 if most**2 * len(mean) < 2**62 else object
            away = ((grid.astype(kind) * n - np.array(sums, kind)) ** 2).sum(axis=1)
            away = pa.array([v if v < 2**63 else None for v in away.tolist()], pa.int64())
            white = (grid - mean) @ model.components.T / scale
            rows = np.repeat(np.arange(len(grid)), k)
            numbers = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid)))
            values = pa.StructArray.from_arrays([numbers, away.take(pa.array(rows)), pa.array(white.ravel())], ["component", "deviation", "whitened"])
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(grid) + 1) * k, pa.int32()), values)

    return project(F.col(x) if isinstance(x, str) else x)


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Whitened coordinates of all vectors: a row for each vector and component.

    Columns: ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n``
    (distinct vectors), ``deviation``, ``whitened``, ``explained`` (share of
    the variance) and ``identity_error``.  Vectors are left out as in
    :func:`grid_vectors`.  Repeated vectors are fitted once but all returned.
    There are fewer components if the vectors span fewer dimensions, hence no
    rows for an empty table or if all vectors are equal.  Other columns of the
    table play no part.
    """
    grid = grid_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector").select("vec_id", "x")
    model = fit_whitening(grid, components)
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    rows = grid.select("vec_id", F.explode(whitened("x", model)).alias("c"))
    return rows.select(
        "vec_id", "c.component", F.lit(model.size).cast("long").alias("n"), "c.deviation", "c.whitened",
        F.element_at(shares, F.col("c.component")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
