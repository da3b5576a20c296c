"""Whiten vectors: project them on the directions in which they vary most, each scaled to variance one.

Entries are held in fixed point, as whole numbers of steps. Their sums are then
exact, so the result doesn't depend on how the table is partitioned. Statistics
are taken over the distinct vectors, so copies don't pull the directions towards
themselves; the copies are combined before the shuffle.

Every task adds up the products of its own vectors, centred before multiplying,
and Spark adds the tasks' sums entry by entry. Only the finished matrix, whose
size depends on the vectors' length alone, reaches the driver. Its eigenvectors
are found in 32-bit precision and then corrected by the iterations of Ogita and
Aishima, which need nothing but matrix products in higher precision. Where
eigenvalues lie too close together for that, the part of the matrix within their
subspace is solved on its own.

Defined cases: vectors that are NULL, or hold NULL or non-finite entries, are
dropped. Shorter vectors count as filled up with zeros. Directions without any
variance have `whitened` NULL. Rows that repeat an id or a vector get a result
each. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.llm.frames import written
from wavespark.llm.vectors import is_finite, to_matrix

#: Steps of the fixed-point numbers in one unit.
STEPS = 256
COMPONENTS = 4
#: Corrections double the number of right digits. They end when so many in a row brought none.
PATIENCE = 3
WIDE = "decimal(38,0)"


def fixed_point(vector: Column, steps: int = STEPS) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def exact(numbers: np.ndarray, largest_result: float) -> np.ndarray:
    """The whole numbers in a type that can hold results of the given size: 64-bit, or Python's unbounded ones."""
    return numbers.astype(np.int64 if largest_result < 2.0**62 else object)


def _sizes(matrix: np.ndarray) -> float:
    return float(np.abs(matrix.astype(float)).max(initial=0))


def _entry_sums(vectors: DataFrame, dims: int) -> list[int]:
    """The sum of all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = to_matrix(batch["x"], dims)
            sums = exact(x, _sizes(x) * len(x)).sum(axis=0).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(map(Decimal, sums), pa.decimal128(38, 0))], ["i", "value"])

    sums = vectors.mapInArrow(run, f"i int, value {WIDE}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return [int(r.value) for r in sorted(sums)]


def _products(vectors: DataFrame, dims: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the products of every two of their prepared entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            y = prepare(to_matrix(batch["x"], dims))
            total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    cells = vectors.mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (cells[c].to_numpy() for c in ("i", "j", "value"))
    out = np.zeros((i.max() + 1,) * 2)
    out[i, j] = out[j, i] = value
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and the eigenvectors as columns, of a symmetric matrix in extended precision."""
    size = np.abs(matrix).max() or np.longdouble(1)
    a = matrix.astype(np.longdouble) / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    best, idle = np.inf, 0
    while idle < PATIENCE:
        skew = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(skew))
        rest = s - np.diag(values)
        off = float(np.abs(rest).max() + np.abs(skew).max())
        idle = idle + 1 if off > best / 2 else 0
        if off < best:
            best, kept = off, (values, x)
        if off < len(a) * np.finfo(np.longdouble).eps:
            break
        close = 2 * (np.linalg.norm(rest.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
        # Divided by a smaller gap, rounding errors would outgrow the correction.
        close = max(close, np.sqrt(np.finfo(np.longdouble).eps))
        gap = values - values[:, None]
        apart = np.abs(gap) > close
        turn = np.where(apart, (s + values * skew) / np.where(apart, gap, 1), 0)
        # Both halves of a turn are equal but for rounding. Made equal, they keep the vectors at right angles.
        x = x + x @ (skew + turn - turn.T) / 2
        # Eigenvalues that follow each other closely share a subspace, which is right by now; within it they are solved anew.
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
            if len(cluster) > 1:
                q = x[:, cluster]
                part = q.T @ (a @ q - q * values[cluster].mean())
                x[:, cluster] = q @ np.linalg.eigh((part / (np.abs(part).max() or 1)).astype(float))[1]
    values, x = kept
    order = np.argsort(-values)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return values[order] * size, x


@dataclass
class Whitening:
    """What was learnt from `n` distinct vectors: their sum, the directions as rows, and the share of variance of each.

    `identity_error` is how far the whitened vectors' covariance is from the identity, at its worst entry.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: list[float | None]
    identity_error: float | None

    def _centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean. The whole part is taken off exactly, so a large mean costs no digits."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole)).astype(float) - np.array(rest, dtype=float) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self._centred(x) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviation(self, x: np.ndarray) -> list[int]:
        """n squared times the squared distance of each vector to the mean, exactly."""
        largest = _sizes(x) * self.n + max(map(abs, self.sums), default=0)
        gaps = exact(x, largest**2 * len(self.sums)) * self.n - exact(np.array(self.sums, dtype=object), largest**2 * len(self.sums))
        return (gaps * gaps).sum(axis=1).tolist()

    def apply(self, vector: Column) -> Column:
        """Struct of each fixed-point vector's `deviation` and its `whitened` entries, one per direction."""
        missing = [None] * (len(self.explained) - len(self.variances))

        @F.arrow_udf(f"deviation {WIDE}, whitened array<double>")
        def run(vectors: pa.Array) -> pa.Array:
            x = to_matrix(vectors, len(self.sums))
            deviation = pa.array(map(Decimal, self.deviation(x)), pa.decimal128(38, 0))
            whitened = pa.array([row + missing for row in self.project(x).tolist()], pa.list_(pa.float64()))
            return pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

        return run(vector)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct fixed-point vectors of the column `x`; None if there are none."""
    listed = written(vectors.select("x").distinct(), "distinct-vectors")
    n, dims = listed.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not dims:
        return None
    found = Whitening(n, _entry_sums(listed, dims), np.zeros((0, dims)), np.zeros(0), [], None)
    near = np.array([round(s / n) for s in found.sums])
    # Centred at the whole number nearest to the mean, products are whole numbers too; what is left of the mean is taken off after.
    left = np.array([s - n * int(m) for s, m in zip(found.sums, near)], dtype=np.longdouble) / n
    covariance = _products(listed, dims, lambda x: (x - near).astype(float)).astype(np.longdouble) / n - np.outer(left, left)
    values, directions = eigenvectors(covariance)
    total = values.sum()
    real = int((values[:components] > total * dims * np.finfo(float).eps).sum())
    found.directions, found.variances = directions.T[:real].astype(float), values[:real].astype(float)
    found.explained = [float(max(v, 0) / total) if total > 0 else None for v in values[:components]]
    if real:
        found.identity_error = float(np.abs(_products(listed, dims, found.project) / n - np.eye(real)).max())
    return found


def whiten(df: DataFrame, vector_col: str = "embedding", steps: int = STEPS, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The rows with a usable vector and a column `white` (see `Whitening.apply`), and what was learnt from them."""
    usable = df.where(is_finite(F.col(vector_col)))
    x = fixed_point(F.col(vector_col), steps)
    found = fit(usable.select(x.alias("x")), components)
    nothing = F.lit(None).cast(f"struct<deviation:{WIDE},whitened:array<double>>")
    return usable.withColumn("white", found.apply(x) if found else nothing), found
