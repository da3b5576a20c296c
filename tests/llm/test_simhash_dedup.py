import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from wavespark.llm import simhash_dedup
from wavespark.llm.components import components


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near_copies(seed):
    """Made-up texts with copies that differ in a few words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(1, 250))
        for edits in range(6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_agree_with_comparing_every_pair(spark, seed):
    texts = near_copies(seed)
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 100)}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert linked
    expected = {(i, f"{prints[i]:016x}", c) for i, c in reach(prints, linked).items()}
    assert {tuple(r) for r in simhash_dedup.near_duplicate_components(docs).collect()} == expected


def test_every_link_within_four_bits_is_found_and_no_other(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in prints for n in (3, 4, 5)]
    groups = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "rep long, fp long")
    ties = [tuple(r) for r in simhash_dedup.fingerprint_links(groups).collect()]
    linked = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert reach(range(len(prints)), ties) == reach(range(len(prints)), linked)


@pytest.mark.parametrize("max_bits", [3, 4])
def test_midpoints_find_every_link_and_no_other(spark, max_bits):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in prints for n in (2, 3, 4, 5)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash_dedup.midpoint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits).collect()
    ties = [(signed.index(r.low), signed.index(r.high)) for r in found]
    linked = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert reach(range(len(prints)), ties) == reach(range(len(prints)), linked)


def test_a_crowded_key_is_passed_on_without_comparing_its_pairs():
    def batch(bits, fps):
        n = len(fps)
        return pa.RecordBatch.from_arrays([pa.array(fps), pa.array(fps), pa.array([0] * n, pa.int32()), pa.array([bits] * n)], ["rep", "fp", "pair", "bits"])

    crowd = [batch(1, list(range(i, i + 50))) for i in range(0, 1000, 50)]
    found = pa.Table.from_batches(simhash_dedup.compare_keys(iter([batch(0, [5000, 5001]), *crowd, batch(2, [6000, 6001])]), 4, 100))
    rows = found.to_pylist()
    assert sorted(r["fp"] for r in rows if r["b"] is None) == list(range(1000))
    assert [(r["a"], r["b"]) for r in rows if r["b"] is not None] == [(5001, 5000), (6001, 6000)]


def test_links_are_handed_over_in_parts(monkeypatch):
    monkeypatch.setattr(simhash_dedup, "HELD", 500)
    parts = list(simhash_dedup.linked_neighbours(np.zeros(200, dtype=np.int64), np.arange(200, dtype=np.uint64), 8))
    assert sum(len(left) for left, _ in parts) == 200 * 199 // 2
    assert max(len(left) for left, _ in parts) < 700


def test_crowded_and_other_keys_together(spark):
    rng = random.Random(6)
    prints = [*range(0, 1 << 12, 3), *(rng.getrandbits(63) for _ in range(200))]
    prints += [p ^ 0b1011 << 40 for p in prints[-200:]]
    groups = spark.createDataFrame([(f"r{i}", p) for i, p in enumerate(prints)], "rep string, fp long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        ties = [tuple(r) for r in simhash_dedup.fingerprint_links(groups, crowd=200).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    linked = [(f"r{a}", f"r{b}") for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    names = [f"r{i}" for i in range(len(prints))]
    assert reach(names, ties) == reach(names, linked)


def test_components_of_a_long_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (100, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_components(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    by_id = {i: c for i, _, c in rows}
    assert (by_id[1], by_id[2], by_id[4], by_id[5], by_id[7], by_id[None]) == (1, 1, 3, 3, 6, None)
    assert {f for i, f, _ in rows if i in (3, 4, 5)} == {"0" * 16}
    kept = simhash_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "3", "6", "8", "8", "9", "None", "None"]


def test_empty_table(no_docs):
    assert simhash_dedup.near_duplicate_components(no_docs).count() == 0
    assert simhash_dedup.drop_near_duplicates(no_docs).count() == 0
