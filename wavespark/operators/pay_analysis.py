"""Explain pay and say how certain a gap is, from sums that Spark adds up in one pass."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Resamples behind an interval.
RESAMPLES = 2000


def moments(rows: DataFrame, answers: dict[str, bool], target: str) -> tuple[list[str], np.ndarray]:
    """Sums of products of every two of: each value of each text answer, each number, the constant 1, the target.

    `answers` says of each answer whether it is text. Rows with equal answers are combined first. Returns the names
    (answer=value, or answer), with "" for the constant and the target's name last, and the matrix.
    """
    cells = rows.groupBy(*answers).agg(F.count("*").cast("double").alias("_n"), F.sum(target).alias("_y"), F.sum(F.col(target) * F.col(target)).alias("_yy"))
    entry = lambda name, value: F.struct(name.alias("name"), value.cast("double").alias("value"))
    own = [entry(F.concat(F.lit(f"{a}="), F.coalesce(F.col(a), F.lit(""))), F.lit(1)) if text else entry(F.lit(a), F.col(a)) for a, text in answers.items()]
    own.append(entry(F.lit(""), F.lit(1)))

    def product(a: Column, b: Column, value: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), value.alias("v"))

    y = F.lit(target)
    pairs = [product(a["name"], b["name"], a["value"] * b["value"] * F.col("_n")) for a in own for b in own]
    pairs += [product(a["name"], y, a["value"] * F.col("_y")) for a in own] + [product(y, y, F.col("_yy"))]
    sums = cells.select(F.explode(F.array(*pairs)).alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.v").alias("v")).collect()
    names = sorted({r.a for r in sums} - {"", target}) + ["", target]
    at = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((len(names),) * 2)
    for r in sums:
        matrix[at[r.a], at[r.b]] = matrix[at[r.b], at[r.a]] = r.v
    return names, matrix


def contributions(names: list[str], matrix: np.ndarray, answers: list[str]) -> dict[str, tuple[float, float]]:
    """Per answer: the share of the target's variance that it explains alone, and its mean rise over all orders of joining."""
    n = matrix[-2, -2]
    centred = (matrix - np.outer(matrix[-2], matrix[-2]) / n)[:, [*range(len(names) - 2), -1]][[*range(len(names) - 2), -1]]
    scale = np.sqrt(np.maximum(np.diag(centred), 0))
    scale[scale <= 1e-9 * np.sqrt(np.maximum(np.diag(matrix)[[*range(len(names) - 2), -1]], 0))] = np.inf
    related = centred / np.outer(scale, scale)
    columns = {a: [i for i, name in enumerate(names[:-2]) if name.split("=", 1)[0] == a] for a in answers}

    def fit(chosen: tuple[str, ...]) -> float:
        own = [i for a in chosen for i in columns[a]]
        with_target = related[own, -1]
        return float(with_target @ np.linalg.pinv(related[np.ix_(own, own)], rcond=1e-9, hermitian=True) @ with_target) if own else 0.0

    fits = {frozenset(s): fit(s) for k in range(len(answers) + 1) for s in combinations(answers, k)}
    out = {}
    for a in answers:
        rises = [(fits[s | {a}] - f) / (len(answers) * comb(len(answers) - 1, len(s))) for s, f in fits.items() if a not in s]
        out[a] = fits[frozenset([a])], max(0.0, sum(rises))
    return out


def resampled_means(rows: DataFrame, groups: list[str], value: str, resamples: int = RESAMPLES) -> DataFrame:
    """Means of every group drawn anew with replacement: the groups, resample (from 0) and mean.

    How often a value is drawn follows a Poisson distribution around its count, so equal values are drawn together
    and no row has to know the others. Draws depend on group and value alone, and sums are in whole hundredths, so
    reruns agree however the rows are partitioned.
    """
    hundredths = F.round(F.col(value) * 100).cast("long")
    counted = rows.groupBy(*groups, hundredths.alias("x")).agg(F.count("*").alias("n")).withColumn("seed", F.xxhash64(*groups, "x"))
    kinds = [f"`{g}` {counted.schema[g].dataType.simpleString()}" for g in groups]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                drawn = np.random.Generator(np.random.Philox(key=row["seed"] % (1 << 64))).poisson(row["n"], resamples)
                total = sums.setdefault(tuple(row[g] for g in groups), np.zeros((2, resamples), dtype=np.int64))
                total += np.array([drawn, drawn * row["x"]])
        for own, (drawn, total) in sums.items():
            columns = [pa.array([v] * resamples, batch.schema.field(g).type) for g, v in zip(groups, own)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(range(resamples), pa.int32()), pa.array(drawn), pa.array(total)], [*groups, "resample", "n", "x"])

    parts = counted.mapInArrow(run, ", ".join([*kinds, "resample int, n long, x long"]))
    return parts.groupBy(*groups, "resample").agg((F.try_divide(F.sum("x"), F.sum("n")) / 100).alias("mean"))
