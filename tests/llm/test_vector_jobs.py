import numpy as np
import pyarrow.parquet as pq
import pytest

from wavespark.llm import jobs


@pytest.fixture(scope="module")
def table(data_root):
    vectors = pq.read_table(f"{data_root}/sf0.001/embeddings.parquet").to_pandas()
    return vectors["vec_id"].tolist(), np.stack(vectors["embedding"]).astype(float)


def test_nearest_vectors_of_the_table(spark, data_root, table):
    ids, x = table
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in jobs.nearest_vectors(spark, f"{data_root}/sf0.001").collect()}
    expected = {}
    for q in (q for q, i in enumerate(ids) if i % 100 == 0):
        nearest = sorted((d, ids[i]) for i, d in enumerate(np.sqrt(((x - x[q]) ** 2).sum(axis=1))) if i != q)[:10]
        expected |= {(ids[q], rank): (i, d) for rank, (d, i) in enumerate(nearest, 1)}
    assert found.keys() == expected.keys()
    assert sum(found[k][0] == expected[k][0] for k in expected) > 0.9 * len(expected)


def test_whitened_vectors_of_the_table(spark, data_root, table):
    ids, x = table
    rows = jobs.whitened_vectors(spark, f"{data_root}/sf0.001").collect()
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, c) for i in ids for c in (1, 2, 3, 4))
    white = np.zeros((len(ids), 4))
    for r in rows:
        white[ids.index(r.vec_id), r.component - 1] = r.whitened
    x = np.floor(x * 256)
    assert {r.n for r in rows} == {len(np.unique(x, axis=0))} and {r.identity_error < 1e-9 for r in rows} == {True}
    values, directions = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    expected = (x - np.unique(x, axis=0).mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-8


def test_token_alignment_of_the_table(spark, data_root):
    rows = jobs.token_alignment(spark, f"{data_root}/sf0.001").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == pq.read_metadata(f"{data_root}/sf0.001/documents.parquet").num_rows
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups and r.n_best <= r.n_links <= r.count_sum for r in rows)
    assert all(len(r.groups_sha256) == (64 if r.n_a else 0) for r in rows)
