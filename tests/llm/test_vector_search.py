import numpy as np
import pytest
from pyspark.sql import functions as F

from wavespark.llm import vector_search
from wavespark.llm.small_world import SmallWorld
from wavespark.llm.vector_search import nearest_rows

KIND = "vec_id long, embedding array<float>, label int"


def made_up(seed, n, dims, groups=20):
    """Vectors around some centres, a third of them copies of one."""
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(groups, dims))[rng.integers(groups, size=n)] + rng.normal(size=(n, dims)) * 0.7).astype(np.float32)
    x[rng.permutation(n)[: n // 3]] = x[0]
    return x


def plain_search(ids, x, asked, k=10):
    """Compare every query with every row."""
    out = {}
    for q in asked:
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        nearest = sorted((d, ids[i]) for i, d in enumerate(distance) if i != q)[:k]
        out[ids[q]] = [(i, d) for d, i in nearest]
    return out


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("most_rows", [300, 1 << 20])
def test_nearest_rows_agree_with_comparing_all(spark, monkeypatch, most_rows):
    monkeypatch.setattr(vector_search, "MOST_ROWS", most_rows)
    x = made_up(12, 3000, 24)
    ids = [int(i) for i in np.random.default_rng(1).permutation(9000)[:3000]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in zip(ids, x.tolist())], KIND)
    asked = [q for q, i in enumerate(ids) if i % 50 == 0]
    found, expected = answers(nearest_rows(rows, rows.where("vec_id % 50 = 0"))), plain_search(ids, x, asked)
    assert found.keys() == expected.keys()
    hits = [len(dict(found[q]).keys() & dict(expected[q]).keys()) for q in expected]
    assert sum(hits) / (10 * len(hits)) > 0.95
    true = {q: np.sqrt(((x.astype(float) - x[ids.index(q)].astype(float)) ** 2).sum(axis=1)) for q in expected}
    assert all(score == true[q][ids.index(i)] for q, own in found.items() for i, score in own)
    # The copies are equally near, so the smallest ids stand first.
    copy = next(q for q in asked if (x[q] == x[0]).all())
    assert found[ids[copy]] == expected[ids[copy]]


def test_a_graph_read_from_its_arrays_answers_alike():
    x = made_up(5, 2000, 8)
    built = SmallWorld(x)
    again = SmallWorld(x, built.layers)
    assert len(built.layers) == 2
    assert np.array_equal(built.search(x[:50]), again.search(x[:50]))
    assert (built.search(x[:1], 128) < len(x)).all() and (SmallWorld(x[:5]).search(x[:2])[:, :5] >= 0).all()


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (1, [9.0, 0.0], 1), (2, [1.0], None), (3, [-0.0, 2.0], 0), (4, [0.0, 2.0], 0), (None, [1.0, 1.0], 0)]
    rows += [(5, None, 0), (6, [0.0, 0.0], 0), (7, [], 0), (8, [None, 1.0], 0), (9, [nan, 1.0], 0)]
    table = spark.createDataFrame(rows, KIND).withColumn("score", F.lit("given"))
    assert answers(nearest_rows(table, table)) == {
        1: [(2, 0.0), (3, 5**0.5), (4, 5**0.5)],
        2: [(1, 0.0), (3, 5**0.5), (4, 5**0.5)],
        3: [(4, 0.0), (1, 5**0.5), (2, 5**0.5)],
        4: [(3, 0.0), (1, 5**0.5), (2, 5**0.5)],
    }
    for few in (table.where("vec_id > 4"), table.where("vec_id > 99"), table.where("vec_id = 2")):
        assert nearest_rows(few, few).count() == 0
    assert nearest_rows(table, table.where("vec_id > 99")).count() == 0
