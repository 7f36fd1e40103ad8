"""Whitening of embeddings, so that their leading components are uncorrelated and of equal spread.

Spark adds up the scatter of all vectors about their mean. A Cholesky
factorisation with pivots splits it into a triangular factor times its
transpose, and one-sided Jacobi rotations make the factor's columns orthogonal.
The squared norms of the rotated columns are the eigenvalues of the scatter,
the normalised columns are its components. The scatter itself is never
rotated, which keeps small eigenvalues accurate.

Only sums per dimension and per pair of dimensions leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from leasehold.llm.rows import packed, unpacked, written

CELLS = 1 << 20
FARTHEST = float(1 << 40)


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: sums per dimension, eigenvalues, and unit components as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    spread: float
    scale: float
    shift: int

    @property
    def explained(self) -> list[float]:
        """The share of each component in the whole variance."""
        return (self.values / self.spread).tolist()


def pivoted_cholesky(a: np.ndarray, least: float = 1e-13) -> np.ndarray:
    """``f`` with ``f @ f.T`` equal to ``a``, one column per pivot.

    The largest remaining diagonal entry is the next pivot. Columns end where
    it falls below ``least`` times the first, which is the rank of ``a``. Rows
    stay in place, so ``f`` is triangular once they are put in pivot order.
    """
    left, f, done = a.diagonal().copy(), np.zeros_like(a), []
    floor = least * left.max(initial=0)
    while len(done) < len(a):
        k, p = len(done), int(np.argmax(left))
        if left[p] <= floor:
            break
        f[:, k] = (a[:, p] - f[:, :k] @ f[p, :k]) / np.sqrt(left[p])
        f[done, k], f[p, k] = 0, np.sqrt(left[p])
        left -= f[:, k] ** 2
        done.append(p)
        left[done] = -np.inf
    return f[:, :len(done)]


def orthogonal_columns(f: np.ndarray, close: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``f`` with its columns rotated in pairs until all are orthogonal.

    In each step every column has one partner, and over a sweep every pair meets once.
    """
    f = np.pad(f, ((0, 0), (0, f.shape[1] % 2)))
    ring, half = np.arange(f.shape[1]), f.shape[1] // 2
    for _ in range(sweeps if half else 0):
        worst = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[:half], ring[half:][::-1]
            x, y = f[:, a], f[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            off = np.abs(xy) > close * np.sqrt(xx * yy)
            worst = max(worst, float(np.max(np.abs(xy[off]) / np.sqrt(xx * yy)[off], initial=0)))
            turn = np.where(off, (yy - xx) / (2 * np.where(off, xy, 1)), 0)
            tan = np.where(off, np.where(turn < 0, -1, 1) / (np.abs(turn) + np.hypot(1, turn)), 0)
            cos = 1 / np.hypot(1, tan)
            f[:, a], f[:, b] = cos * (x - tan * y), cos * (tan * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst <= 16 * close:
            break
    return f


def principal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-zero eigenvalues of a scatter matrix, falling, and their unit eigenvectors as columns."""
    f = orthogonal_columns(pivoted_cholesky(a))
    values = (f * f).sum(0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 1e-13 * values.max(initial=0)]
    return values[order], f[:, order] / np.sqrt(values[order])


def _grids(batches: Iterator[pa.RecordBatch], size: int, scale: float, shift: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with their vectors as rows of whole numbers."""
    step = max(1, CELLS // size)
    for batch in batches:
        for i in range(0, batch.num_rows, step):
            piece = batch.slice(i, step)
            x = np.floor(piece.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            yield piece, np.clip(x, -FARTHEST, FARTHEST).astype(np.int64).reshape(-1, size) + shift


def _summed(*grid):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(0) for _, x in _grids(batches, *grid)), np.zeros(grid[0], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(grid[0])), pa.array(total)], names=["cell", "total"])
    return add


def _scattered(centre: np.ndarray, *grid):
    """Sums of products about ``centre``, the upper triangle row by row. They are whole numbers, so their order is no matter."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((grid[0], grid[0]))
        for _, x in _grids(batches, *grid):
            y = (x - centre).astype(float)
            total += y.T @ y
        upper = total[np.triu_indices(grid[0])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper))), pa.array(upper)], names=["cell", "total"])
    return add


def _totals(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    out = np.zeros(size, kind)
    for r in parts.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        out[r["cell"]] = r["total"]
    return out


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False))), F.lit(False))


def fitted_whitening(rows: DataFrame, vector: str = "embedding", components: int = 8, scale: float = 1024,
                     shift: int = 100_000) -> tuple[Whitening | None, int]:
    """The whitening of all usable vectors of ``rows``, and their length.

    Without usable vectors there is none, and with vectors that are all equal
    it has no components.
    """
    vectors = rows.select(rows[vector].alias("vector")).where(usable(F.col("vector")))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = sizes.where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None, 0
    size, n = common["size"], common["n"]
    vectors, grid = vectors.where(F.size("vector") == size), (size, scale, shift)
    sums = _totals(vectors.mapInArrow(_summed(*grid), "cell long, total long"), size, np.int64)
    centre = np.rint(sums / n).astype(np.int64)
    upper = _totals(vectors.mapInArrow(_scattered(centre, *grid), "cell long, total double"), size * (size + 1) // 2, float)
    scatter = np.zeros((size, size))
    scatter[np.triu_indices(size)] = upper
    off = (sums - n * centre) / n
    variance = (scatter + np.triu(scatter, 1).T) / n - np.outer(off, off)
    values, axes = principal(variance)
    return Whitening(n, sums, values[:components], axes[:, :components], float(variance.trace()), scale, shift), size


def _projector(model: Whitening):
    size, centre = len(model.sums), np.rint(model.sums / model.n).astype(np.int64)
    rest = model.sums - model.n * centre
    axes = model.components / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in _grids(batches, size, model.scale, model.shift):
            away = x - centre
            scaled = model.n * away.astype(object) - rest if np.abs(away).max(initial=0) > 2 ** 62 // model.n else model.n * away - rest
            if float(np.abs(scaled).max(initial=0)) ** 2 * size >= 2 ** 62:
                scaled = scaled.astype(object)
            white = (away - rest / model.n) @ axes
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array((scaled * scaled).sum(1).tolist(), pa.decimal128(38, 0)),
                 pa.array(list(white), pa.list_(pa.float64()))], names=["row", "deviation", "whitened"])
    return project


def whitened(rows: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """The rows of ``rows`` with usable vectors, with ``whitened`` and ``deviation``.

    Entries are first put on a grid of whole numbers, ``floor(scale * entry) +
    shift``, so that sums are exact and reruns agree; entries beyond 2**40 on
    it count as 2**40. ``whitened`` is an array with one value per component.
    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared. Rows whose vector is null, has null or non-finite entries, or has
    another length than most, are left out.
    """
    data = packed(rows, vector=rows[vector])
    schema = (StructType().add(data.schema["row"]).add("deviation", DecimalType(38, 0))
              .add("whitened", ArrayType(DoubleType())))
    if model is None:
        return unpacked(rows.sparkSession.createDataFrame([], schema), "deviation", "whitened")
    fit = data.where(usable(F.col("vector")) & (F.size("vector") == len(model.sums)))
    return unpacked(fit.mapInArrow(_projector(model), schema), "deviation", "whitened")


def identity_error(white: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs)), default=0.0)


def whitened_embeddings(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Each embedding's first whitened components, with what they explain and how well they are whitened.

    ``deviation`` is null where it does not fit 64 bits; ``exact_deviation`` always holds it.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model, _ = fitted_whitening(rows, components=components)
    white = written(whitened(rows, model).select("vec_id", "deviation", "whitened"), "whitened")
    known = model.explained if model else []
    error = identity_error(white, len(known)) if known else 0.0
    shares = F.array(*[F.lit(e) for e in known]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))
