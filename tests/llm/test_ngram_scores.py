import math
import random
from collections import Counter

import pytest

from wavespark.llm import ngram_scores, tally


def plain_scores(texts, order=3, backoff=0.4):
    """Backoff scores word by word, with n-gram counts of all other documents."""
    split = [(t or "").split() for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in split]
    everywhere = sum(grams, Counter())
    total = sum(map(len, split))
    out = []
    for words, own in zip(split, grams):
        count = lambda gram: everywhere[gram] - own[gram]
        logs = []
        for i in range(len(words)):
            for n in range(order, 1, -1):
                gram = tuple(words[i - n + 1 : i + 1])
                if i >= n - 1 and count(gram) and count(gram[:-1]):
                    logs.append(math.log(min(1, count(gram) / count(gram[:-1])) * backoff ** (order - n)))
                    break
            else:
                logs.append(math.log(max(count((words[i],)), 0.5) / total * backoff ** (order - 1)))
        out.append((len(words), sum(logs) / len(logs) if logs else None))
    return out


@pytest.mark.parametrize("chunk_bytes", [1500, 1 << 24])
def test_scores_agree_with_counting_in_one_place(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(tally, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(10)
    texts = [" ".join(rng.choices(["a", "b", "c", "dd", "ee", "fff", f"only{i}"], k=rng.randint(0, 40))) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.score) for r in ngram_scores.score_documents(docs).collect()}
    for i, (n, score) in enumerate(plain_scores(texts)):
        assert found[i][0] == n
        assert found[i][1] == (pytest.approx(score) if n else None)


def test_ordinary_text_scores_above_noise(spark):
    rng = random.Random(11)
    sentence = "the quick brown fox jumps over the lazy dog and runs away".split()
    texts = [" ".join(sentence[i % 5 :] + sentence) for i in range(50)] + [" ".join(rng.sample(sentence, 12)) for _ in range(10)]
    scores = ngram_scores.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert min(r.score for r in scores if r.doc_id < 50) > max(r.score for r in scores if r.doc_id >= 50)


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.collect()
    found = sorted((str(r.doc_id), r.n_words, r.score or 0) for r in ngram_scores.score_documents(odd_docs).collect())
    expected = sorted((str(r.doc_id), n, s or 0) for r, (n, s) in zip(rows, plain_scores([r.text for r in rows])))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])
    assert ngram_scores.score_documents(no_docs).count() == 0
