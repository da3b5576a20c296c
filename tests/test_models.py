"""Model jobs on the sf0.01 tables: quality bounds, leak check, reproducibility and saved-model scoring."""

import pytest
from wavespark.plans import modeling as M
from wavespark.plans import uploads as UP


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_high_pay_classifier_beats_chance_and_counts_rows(spark, root):
    r = M.high_pay_classifier(spark, root).first()
    assert r.auc >= 0.75
    assert r.n_test >= r.n_scored > 0 and r.n_train > 4 * r.n_scored * 0.8


def test_gender_classifier_shows_no_leak(spark, root):
    r = M.gender_classifier(spark, root).first()
    assert 0.40 <= r.auc <= 0.70


def test_score_rows_laws_and_reproducibility(spark, root):
    a = M.score_rows(spark, root)
    rows = a.collect()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    assert len({r.probability for r in rows}) <= 32
    b = M.score_rows(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


def test_batch_scoring_uses_the_saved_model(spark, root):
    M.fit_high_pay(spark, root)
    merged = UP.merge_uploads_into_wave(spark, root)
    scores = UP.score_uploads(spark, root, merged)
    rows = scores.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    assert len({r.response_id for r in rows}) == len(rows)
    assert set(r.response_id for r in rows) <= set(r.response_id for r in merged.where("source = 'upload'").collect())
