import random
import re
from collections import Counter, defaultdict

import pytest

from wavespark.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """Targets by sharing again and again what capped sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    excess = total * sum(sizes.values())
    while excess > 1e-9 and open_:
        share, excess = excess / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                excess += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def made_up(seed, n=1200, sources=8):
    """Documents of very different lengths, a third of them from one source."""
    rng = random.Random(seed)
    names = [None, "Z", "é", *[f"s{i}" for i in range(sources)]]
    return [(i, "w " * int(rng.paretovariate(1.1) * 5), "hot" if rng.random() < 0.33 else rng.choice(names)) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_come_near_their_targets(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = plain_targets(sizes)
    found = mixing.mix_report(docs).collect()
    assert len(found) == len(rows)
    source_of, taken = {i: s for i, _, s in rows}, Counter()
    for r in found:
        s = source_of[r.doc_id]
        assert (r.size, r.source_size) == (len(rows[r.doc_id][1].split()), sizes[s])
        assert r.target == pytest.approx(targets[s])
        assert r.size == 0 or (r.taken % r.size == 0 and r.taken <= 2 * r.size)
        taken[s] += r.taken
    for s in sizes:
        # Only whole copies are taken, so the longest document can leave a gap of half its length.
        longest = max(len(text.split()) for _, text, source in rows if source == s)
        assert abs(taken[s] - targets[s]) <= max(0.01 * targets[s], longest / 2)


def test_reruns_and_other_partitionings_draw_the_same_mix(spark):
    docs = spark.createDataFrame(made_up(4), "doc_id long, text string, source string")
    first = sorted(map(tuple, mixing.mix_report(docs).collect()))
    assert first == sorted(map(tuple, mixing.mix_report(docs.repartition(5)).collect()))
    mixed = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert all(taken == mixed[i] * size for i, size, _, _, taken in first)


def test_inclusion_odds_fall_with_the_root_of_the_length(spark):
    """Of a source that is partly taken, documents of 10 and 160 words are drawn with odds of 4 to 1."""
    rows = [(i, "w " * (10 if i % 2 else 160), "ab"[i % 3 == 0]) for i in range(30_000)]
    drawn = defaultdict(list)
    for r in mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=[1, 3]).collect():
        if r.target / r.source_size % 1:
            drawn[r.target, r.size].append(r.taken / r.size - r.target // r.source_size)
    odds = {k: sum(v) / (len(v) - sum(v)) for k, v in drawn.items()}
    assert odds
    for target in {t for t, _ in odds}:
        assert odds[target, 10] / odds[target, 160] == pytest.approx(4, rel=0.15)


def test_many_sources_are_joined_to_the_same_effect(spark, monkeypatch):
    docs = spark.createDataFrame(made_up(6), "doc_id long, text string, source string")
    few = sorted(map(tuple, mixing.mix_report(docs).collect()))
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    assert sorted(map(tuple, mixing.mix_report(docs).collect())) == few


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix_report(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    sizes = sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect())
    assert sorted(r["size"] for r in rows) == sizes
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r._u for r in mixed.collect()} <= {"u", None}
    assert mixing.mix_report(no_docs).count() == mixing.mix(no_docs).count() == 0
