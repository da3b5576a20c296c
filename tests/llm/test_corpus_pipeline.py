"""The corpus pipeline's stages on odd rows, and the whole of it on a small table and an empty one."""

import corpus_pipeline
import numpy as np
import pytest

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark, odd_docs, tmp_path_factory):
    """A folder with made-up labels, too few to tell what makes document 8 toxic."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 0), (5, 0, 0), (6, 0, 0), (7, 1, 0), (8, 1, 1), (9, 0, 0), (None, 1, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_what_its_predecessor_kept(spark, odd_docs, labelled):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, labelled).checkpoint()
        assert kept.columns == docs.columns, name
        texts = lambda rows: {r.text for r in rows.collect()}
        assert texts(kept) <= texts(docs), name
        docs = kept
    assert docs.count() > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, labelled).collect()
    assert len(encoded) == docs.count()
    assert all(len(np.frombuffer(r.ids, dtype="<u4")) == r.n_tokens for r in encoded)


def test_stages_of_no_documents(spark, no_docs, labelled):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, labelled).count() == 0, name


def test_one_document_of_each_group_of_copies_is_left(spark, data_root):
    """Mixing repeats documents, so a text may stand there twice, but always under one id."""
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    ids = {r.ids: set() for r in encoded}
    for r in encoded:
        ids[r.ids].add(r.doc_id)
    assert encoded and all(len(own) == 1 for own in ids.values())
