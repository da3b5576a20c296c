import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wavespark.llm import toxicity


def made_up(n, seed):
    """Made-up texts: insults are toxic, and so is a harmless-looking verb, but only beside the mention of a group."""
    rng = random.Random(seed)
    filler = ["".join(rng.choices("bdfklmnorstu", k=7)) for _ in range(2000)]
    rows = []
    for i in range(n):
        words = rng.choices(filler, k=rng.randint(1, 300))
        kind = i % 8
        if kind == 0:
            words.insert(rng.randrange(len(words) + 1), rng.choice(["Grobian!", "grobianisch,", "grobiane"]))
        if kind in (1, 2):
            words.insert(rng.randrange(len(words) + 1), "nachbarn")
        if kind in (1, 3):
            words.insert(rng.randrange(len(words) + 1), "vertreiben")
        rows.append((i, " ".join(words), int(kind in (0, 1))))
    return rows


def test_held_out_accuracy_with_stems_and_pairs(spark):
    rows = made_up(4000, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 3000], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = docs.select("doc_id", toxicity.score(model, F.col("text")).alias("score")).collect()
    right = [(s >= 0.5) == bool(rows[i][2]) for i, s in scores if i >= 3000]
    assert np.mean(right) > 0.97
    # Without the pair vectors the group mention and the verb can't be told apart from each alone.
    model.vector = model.vector * 0
    flat = model.score(pa.array([r[1] for r in rows[3000:]]))
    assert np.mean((flat >= 0.5) == [bool(r[2]) for r in rows[3000:]]) < np.mean(right)


def test_scores_agree_with_adding_up_every_pair_of_terms():
    """Made-up words with random weights and vectors; words that the model doesn't know count nothing."""
    rng = np.random.default_rng(3)
    words = [f"wort{chr(97 + i)}" for i in range(20)]
    term_of = {w: int(hashed[0]) for w in words for _, hashed in toxicity.terms(pa.array([w]))}
    known = sorted(words[:15], key=term_of.get)
    weight, vector = rng.normal(0, 0.5, 15), rng.normal(0, 0.5, (15, toxicity.FACTORS))
    model = toxicity.FactorizationMachine(np.array([term_of[w] for w in known], dtype=np.uint32), -0.3, weight, vector)
    texts = ["", words[0], *[" ".join(rng.choice(words, n)) for n in (2, 5, 9, 40)], " ".join(words[15:])]
    expected = []
    for text in texts:
        there = [i for i, w in enumerate(known) if w in text.split()]
        raw = -0.3 + sum(weight[i] for i in there) + sum(vector[i] @ vector[j] for i in there for j in there if i < j)
        expected.append(1 / (1 + np.exp(-raw)))
    assert model.score(pa.array(texts)) == pytest.approx(expected)


def test_sample_is_bounded_and_the_model_repeats(spark):
    rows = made_up(800, 2)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    one, two = toxicity.fit(docs, labels), toxicity.fit(docs.repartition(7), labels.repartition(3))
    assert np.array_equal(one.weight, two.weight) and np.array_equal(one.vector, two.vector)
    assert not np.array_equal(one.term, toxicity.fit(docs, labels, sample_docs=200).term)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (5, None), (99, 1), (6, 0)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(toxicity.score(model, F.col("text"))).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    for nothing in (toxicity.fit(no_docs, labels), toxicity.fit(odd_docs, labels.limit(0))):
        assert [r[0] for r in odd_docs.select(toxicity.score(nothing, F.col("text"))).collect()] == pytest.approx([0] * odd_docs.count(), abs=1e-9)
    assert no_docs.select(toxicity.score(model, F.col("text"))).count() == 0
