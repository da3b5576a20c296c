import random
import re
from collections import Counter
from struct import pack

import pytest
import xxhash
from pyspark.sql import functions as F

from wavespark.llm import imatch


def texts(n=300):
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdeilnorst", k=6)) for _ in range(800)]
    return [" ".join(["the", "of", *rng.choices(common, k=rng.choice([8, 60, 400]))]) for _ in range(n)]


def test_copies_near_copies_and_strangers(spark):
    whole = texts()
    rows = []
    for i, text in enumerate(whole):
        words = text.split()
        few = " ".join([*words[: len(words) * 9 // 10], "changed"])
        half = " ".join(words[: len(words) // 2] + whole[i - 1].split()[: len(words) // 2])
        rows.append((i, text, text.upper() + " !", few, half, whole[i - 1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string, few string, half string, other string")
    bits = imatch.lexicon(docs)
    prints = docs.select("doc_id", *[imatch.fingerprint(F.col(c), bits).alias(c) for c in docs.columns[1:]])
    near = prints.select(*[imatch.likeness(F.col("text"), F.col(c)).alias(c) for c in docs.columns[2:]]).toPandas()
    assert (near["same"] == 1).all()
    means = near.mean()
    assert 1 > means["few"] > means["half"] > means["other"]
    assert (near["half"] > near["other"]).mean() > 0.85


def test_half_edited_long_texts_are_nearer_than_strangers(spark):
    """Made-up texts with thousands of distinct terms each."""
    rng = random.Random(5)
    terms = [f"t{i}" for i in range(60_000)]
    whole = [rng.sample(terms, 7_000) for _ in range(12)]
    rows = [(" ".join(w), " ".join(w[:3_500] + whole[i - 1][:3_500]), " ".join(whole[i - 1])) for i, w in enumerate(whole)]
    docs = spark.createDataFrame(rows, "text string, half string, other string")
    bits = imatch.lexicon(docs)
    prints = docs.select(*[imatch.fingerprint(F.col(c), bits).alias(c) for c in docs.columns])
    near = prints.select(*[imatch.likeness(F.col("text"), F.col(c)).alias(c) for c in docs.columns[1:]]).toPandas()
    assert (near["half"] > 0).all()
    assert near["half"].mean() > 2 * near["other"].mean()


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def plain_terms(text):
    return {signed(xxhash.xxh64_intdigest(w, 42)) for w in re.findall(r"[a-z0-9]+", text.lower())}


def plain_fingerprint(terms, chosen):
    """The same subsets, worked out one after the other: at each level the terms whose next bit is 0 go on."""
    left, found = {t for t in terms if t % imatch.BUCKETS in chosen} or terms, []
    for level in range(imatch.LEVELS):
        for number in range(imatch.SLICES):
            members, digest = sorted(t for t in left if (t >> 24) % imatch.SLICES == number), 42
            for t in members:
                digest = xxhash.xxh64_intdigest(pack("<q", t), digest)
            found.append(f"{signed(digest) % 65535 + 1:04x}" if members else "0000")
        left = {t for t in left if not t >> (40 + level) & 1}
    return found


def test_fingerprints_and_likeness_agree_with_working_out_every_subset(spark):
    whole = [*texts(60), "", "?!", "Alone here", "alone; HERE"]
    terms = [plain_terms(t) for t in whole]
    docs_with = Counter(bucket for found in terms for bucket in [t % imatch.BUCKETS for t in found])
    chosen = {b for b, n in docs_with.items() if max(2, 0.001 * len(whole)) <= n <= 0.2 * len(whole)}
    expected = [plain_fingerprint(t, chosen) for t in terms]
    docs = spark.createDataFrame([(i, t, whole[i - 1]) for i, t in enumerate(whole)], "doc_id long, text string, other string")
    bits = imatch.lexicon(docs)
    prints = docs.select("doc_id", *[imatch.fingerprint(F.col(c), bits).alias(c) for c in ("text", "other")])
    for r in prints.select("doc_id", "text", imatch.likeness(F.col("text"), F.col("other")).alias("near")).collect():
        one, other = expected[r.doc_id], expected[r.doc_id - 1]
        assert r.text == "".join(one)
        used = [(a, b) for a, b in zip(one, other) if (a, b) != ("0000", "0000")]
        assert r.near == pytest.approx(sum(a == b for a, b in used) / len(used) if used else 1)


def test_only_terms_within_the_band_count(spark):
    rows = [(i, f"everywhere band{i % 10} single{i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bits = imatch.lexicon(docs)
    prints = [r[0] for r in docs.orderBy("doc_id").select(imatch.fingerprint(F.col("text"), bits)).collect()]
    assert len(set(prints)) == 10
    assert all(prints[i] == prints[i % 10] for i in range(100))


def test_odd_rows(odd_docs, no_docs):
    bits = imatch.lexicon(odd_docs)
    rows = odd_docs.select("text", imatch.fingerprint(F.col("text"), bits).alias("a")).select("text", "a", imatch.likeness(F.col("a"), F.col("a"))).collect()
    assert all(r[2] == 1 for r in rows)
    length = imatch.SLICES * imatch.LEVELS * 4
    assert all((set(r.a) == {"0"}) == (not (r.text or "").strip()) and len(r.a) == length for r in rows)
    assert no_docs.select(imatch.fingerprint(F.col("text"), imatch.lexicon(no_docs))).count() == 0
