import random
from collections import Counter

import pytest

from wavespark.llm import tally, window_dedup


def plain_removal(texts, length):
    """Count every window of every text, then drop the words under those counted twice or more."""
    split = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def passages(seed):
    """Made-up texts that share passages, repeat themselves, and hold long runs of one word."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeiorst", k=rng.randint(1, 5)))
    shared = [" ".join(word() for _ in range(n)) for n in (5, 6, 7, 30, 200)]
    made = []
    for _ in range(250):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        parts += rng.choices([*shared, "no " * 9], k=rng.randint(0, 3))
        rng.shuffle(parts)
        made.append(rng.choice([" ", "\n", " \t "]).join(parts))
    return made


@pytest.mark.parametrize("chunk_bytes", [2000, 1 << 24])
def test_words_left_agree_with_counting_every_window(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(tally, "CHUNK_BYTES", chunk_bytes)
    texts = passages(9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in window_dedup.remove_repeats(docs, window_words=6).collect()}
    expected = dict(enumerate(plain_removal(texts, 6)))
    assert found == expected
    assert 0 < sum(n for _, n, _ in expected.values()) < sum(n for n, _, _ in expected.values())


def test_odd_rows(odd_docs, no_docs):
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in window_dedup.remove_repeats(odd_docs).collect())
    rows = odd_docs.collect()
    assert found == sorted((str(r.doc_id), *p) for r, p in zip(rows, plain_removal([r.text for r in rows], 35)))
    assert window_dedup.remove_repeats(no_docs).count() == 0
