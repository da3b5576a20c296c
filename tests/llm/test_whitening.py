from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavespark.llm.whitening import eigenvectors, whiten

KIND = "vec_id long, embedding array<float>, label int"


def vectors(seed, n=400, dims=9, offset=0.0):
    """Made-up vectors that vary by a different amount in each of some random directions, a third of them copies."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    x = (rng.normal(size=(n, dims)) * np.geomspace(2, 0.02, dims)) @ turn + offset
    x[: n // 3] = x[0]
    return [(i, row, 0) for i, row in enumerate(x.astype(np.float32).tolist())]


@pytest.mark.parametrize("offset", [0.0, 1000.0])
def test_whitened_vectors_agree_with_a_direct_solution(spark, offset):
    rows = vectors(13, offset=offset)
    done, found = whiten(spark.createDataFrame(rows, KIND).repartition(5))
    got = {r.vec_id: r.white for r in done.collect()}
    x = np.floor(np.array([r[1] for r in rows], dtype=float) * 256).astype(int)
    listed = np.unique(x, axis=0)
    n, sums = len(listed), listed.sum(axis=0)
    centred = listed - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([got[i].whitened for i in range(len(rows))])
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-7
    assert [int(got[i].deviation) for i in range(len(rows))] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert found.n == n and found.identity_error < 1e-9
    assert found.explained == pytest.approx((values[::-1] / values.sum())[:4].tolist(), rel=1e-9)


def residual(matrix, values, x):
    """The largest entry of A x - x values, and of the products of different eigenvectors, in exact arithmetic."""
    exact = np.vectorize(lambda v: Fraction(*np.longdouble(v).as_integer_ratio()), otypes=[object])
    a, q, e = exact(matrix), exact(x), exact(values)
    return max(map(float, np.abs(a @ q - q * e).ravel())), max(map(float, np.abs(q.T @ q - np.eye(len(q), dtype=int)).ravel()))


def test_eigenvectors_of_separate_close_and_equal_eigenvalues():
    rng = np.random.default_rng(3)
    for values in ([9, 5, 4, 1], [7, 7 - 1e-7, 7 - 2e-7, 3, 3 - 1e-11, 1], [2, 2, 2, 1, 1], [1, 0, 0], [5]):
        turn = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
        matrix = turn @ np.diag(np.array(values, dtype=np.longdouble)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, x = eigenvectors(matrix)
        assert found.tolist() == sorted(found.tolist(), reverse=True)
        assert max(residual(matrix, found, x)) < 1e-15
        assert np.abs(found - np.array(values)).max() < 1e-14


def test_close_eigenvalues_get_their_own_directions():
    """Directions whose variances differ by a ten-millionth are told apart far better than 32-bit numbers could."""
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(6, 6)))[0].astype(np.longdouble)
    turn = turn @ (np.eye(6) * 3 - turn.T @ turn) / 2  # orthonormal beyond 64-bit precision
    matrix = turn @ np.diag(np.array([4, 4 - 1e-7, 4 - 2e-7, 2, 1, 1 - 1e-7], dtype=np.longdouble)) @ turn.T
    _, x = eigenvectors(matrix)
    assert np.abs(np.abs(turn.T @ x) - np.eye(6)).max() < 1e-10


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [3.0], None), (None, [0.0, -1.0], 1), (3, [], 0), (4, None, 0), (5, [1.0, None], 0), (6, [nan, 1.0], 0), (7, [-inf, 1.0], 0)]
    done, found = whiten(spark.createDataFrame(rows, KIND).withColumn("white", F.lit("given")), components=4)
    got = done.collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "2", "3", "None"]
    assert found.n == 4 and len(found.explained) == 2 and all(len(r.white.whitened) == 2 for r in got)
    big = [(1, [3e9, 0.0], 0), (2, [-3e9, 1.0], 0)]
    done, found = whiten(spark.createDataFrame(big, KIND))
    x = [[int(np.floor(np.float32(c) * 256.0)) for c in v] for _, v, _ in big]
    assert {int(r.white.deviation) for r in done.collect()} == {(x[0][0] - x[1][0]) ** 2 + 256**2}
    for rows in ([], [(1, None, 0)], [(1, [], 0)]):
        done, found = whiten(spark.createDataFrame(rows, KIND))
        assert found is None and all(r.white is None for r in done.collect())
    done, found = whiten(spark.createDataFrame([(1, [1.0, 5.0], 0)] * 3, KIND))
    assert [r.white.whitened for r in done.collect()] == [[None, None]] * 3 and found.explained == [None, None] and found.identity_error is None
