"""Whitening of embeddings by their leading components.

Vectors are put on a grid of whole numbers, so that equal ones are found and
sums are exact. Over the distinct vectors, Spark adds up the centred scatter
matrix. A pivoted Cholesky factorisation splits it into a triangular factor
and its transpose, and one-sided Jacobi rotations make the factor's columns
orthogonal: their squared norms are then the scatter's eigenvalues, and the
columns at length one are the components. The scatter is never squared or
inverted, so small eigenvalues keep their precision.

Only sums the size of that matrix reach Spark's driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep, whole_row, with_fields

#: Grid places from zero at which an entry is held, far beyond those of any embedding.
FAR = 1 << 40


def pivoted_factor(scatter: np.ndarray) -> np.ndarray:
    """A matrix whose product with its transpose is ``scatter``, one column for each rank.

    The largest diagonal entry left is eliminated next. In that order of rows
    the factor is lower triangular.
    """
    rest = scatter.astype(float)
    enough = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    columns = []
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= enough:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(rest)).T


def rotated(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated until each is orthogonal to all others.

    A sweep meets every pair once, in turns of pairs that share no column, so
    that a whole turn is rotated at once.
    """
    own = factor.copy()
    n = own.shape[1] + own.shape[1] % 2
    for _ in range(sweeps):
        order, skew = np.arange(n), 0.0
        for _ in range(n - 1):
            pairs = np.sort(np.c_[order[:n // 2], order[::-1][:n // 2]], axis=1)
            i, j = pairs[pairs[:, 1] < own.shape[1]].T
            a, b = own[:, i], own[:, j]
            across, left, right = (a * b).sum(axis=0), (a * a).sum(axis=0), (b * b).sum(axis=0)
            size = np.sqrt(left * right)
            skew = max(skew, (np.abs(across) / np.where(size > 0, size, 1)).max(initial=0))
            tilt = (right - left) / (2 * np.where(across == 0, 1, across))
            tangent = np.where(tilt < 0, -1, 1) / (np.abs(tilt) + np.hypot(1, tilt))
            tangent[across == 0] = 0
            cosine = 1 / np.hypot(1, tangent)
            own[:, i], own[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
        if skew < 1e-15 * max(1, len(own)):
            break
    return own


def components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and its unit eigenvectors as columns; those of no spread are left out."""
    own = rotated(pivoted_factor(scatter))
    sizes = np.sqrt((own * own).sum(axis=0))
    order = np.argsort(-sizes, kind="stable")
    return sizes[order] ** 2, own[:, order] / sizes[order]


def deviations(grid: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact squared distance of each row from the mean, both taken n times."""
    rough = ((n * grid.astype(float) - np.array(sums, float)) ** 2).sum(axis=1).max(initial=0)
    kind = np.int64 if max(rough, *map(abs, sums)) < 2.0 ** 62 else object
    return ((n * grid.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1).tolist()


def _grid(vector: Column, steps: int) -> Column:
    """Each entry as its place on a grid of ``steps`` to one; null if any entry is null or not finite."""
    place = lambda x: F.greatest(F.lit(-FAR), F.least(F.lit(FAR), F.floor(x.cast("double") * steps)))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, place))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each of their entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("grid"), width)
            yield pa.record_batch([pa.array(range(-1, width), pa.int32()), pa.array([len(own), *own.sum(axis=0).tolist()], pa.int64())],
                                  ["entry", "total"])

    rows = fit.mapInArrow(add, "entry int, total bigint").groupBy("entry").agg(
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).orderBy("entry").collect()
    n, *sums = [int(r["total"]) for r in rows] or [0] * (width + 1)
    return n, sums


def _products(fit: DataFrame, width: int, seen: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the outer product of ``seen`` with itself.

    Each task adds up its own vectors. The tasks' rows of the matrix are dealt
    by their number, so no task or driver holds more than one matrix.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            own = seen(_matrix(batch.column("grid"), width))
            total = total + own.T @ own
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["entry", "products"])

    def add(table: pa.Table) -> pa.Table:
        rows = np.array(table.column("products").to_pylist()).sum(axis=0)
        return pa.table({"entry": table.column("entry")[:1], "products": pa.array([rows])})

    kind = "entry int, products array<double>"
    rows = fit.mapInArrow(multiply, kind).groupBy("entry").applyInArrow(add, kind).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["entry"])])


def whiten(vectors: DataFrame, vector: str = "embedding", carry: list[str] | None = None, most: int = 4,
           steps: int = 256) -> DataFrame:
    """Every usable vector on each of the ``most`` leading components, at unit variance.

    An entry counts by its place on a grid of ``steps`` to one. The components
    come from the distinct vectors, so copies don't weigh more, but each row
    gets its results. Columns: ``row`` (the carried columns, all by default),
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (exact squared distance from the mean, both taken n times),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance, as measured
    over the distinct ones, is from the identity at most).

    Rows whose vector is null, empty or holds a null or non-finite entry give
    nothing, nor do vectors of another length than most. Components without
    any variance are left out, so a table of equal vectors gives no rows.
    """
    placed = vectors.select(whole_row(vectors, carry).alias("row"), _grid(F.col(f"`{vector}`"), steps).alias("grid")).where(
        "size(grid) > 0")
    fit = keep(placed.select("grid").distinct(), "distinct-vectors")
    widths = fit.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    of_width = F.size("grid") == width
    fit = fit.where(of_width)
    n, sums = _sums(fit, width) if width else (0, [])
    mean = np.array([s / n for s in sums])
    scatter = _products(fit, width, lambda x: x - mean) if n else np.zeros((0, 0))
    spread, axes = components(scatter)
    used = min(most, len(spread))
    turn = axes[:, :used] / np.sqrt(spread[:used] / max(n, 1))
    explained = spread[:used] / scatter.trace() if used else spread[:0]
    error = float(np.abs(_products(fit, width, lambda x: (x - mean) @ turn) / n - np.eye(used)).max()) if used else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if used else ():
            own = _matrix(batch.column("grid"), width)
            at, rows = np.repeat(np.arange(len(own)), used), len(own)
            yield pa.record_batch([
                batch.column("row").take(pa.array(at)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * used, n)), pa.array(deviations(own, n, sums), pa.decimal128(38, 0)).take(pa.array(at)),
                pa.array(((own - mean) @ turn).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * used, error))],
                ["row", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return placed.where(of_width).mapInArrow(project, with_fields(
        placed, ["row"], "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"))
