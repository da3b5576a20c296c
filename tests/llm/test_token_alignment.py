import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wavespark.llm import token_alignment
from wavespark.llm.bpe import byte_letters
from wavespark.llm.token_alignment import TokenAlignment, last_of_group

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def alignment(spark):
    return TokenAlignment(spark, VOCABULARY, MODEL)


@pytest.fixture(scope="module")
def spans():
    """Both libraries' tokens of a text as (id, first byte, end)."""
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    byte_of = {letter: b for b, letter in byte_letters().items()}

    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode()

    def find(text):
        if not text:
            return [], []
        found = []
        for tokens in (
            [(i, bytes(byte_of[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids],
            [(i, piece(i)) for i in pieces.encode(text)],
        ):
            if b"".join(t for _, t in tokens) != (" " + text).encode():
                return [], []
            at, own = 0, []
            for i, token in tokens:
                own.append((i, at, at + len(token)))
                at += len(token)
            found.append(own)
        return tuple(found)

    return find


def plain_alignment(texts, find):
    """Compare every token of A with every token of B, and count pairs in a dictionary."""
    found = [find(t) for t in texts]
    links = [[(a[0], b[0]) for a in left for b in right if a[1] < b[2] and b[1] < a[2]] for left, right in found]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    out = []
    for (left, right), own in zip(found, links):
        cuts = [0, *sorted({t[2] for t in left} & {t[2] for t in right})]
        groups = ["|".join(",".join(str(t[0]) for t in side if i <= t[1] < j) for side in (left, right)) for i, j in zip(cuts, cuts[1:])]
        sums = len(own), sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own)
        out.append((len(left), len(right), len(groups), ";".join(groups), *sums))
    return out


def aligned(alignment, docs):
    rows = alignment.rate_links(alignment.align(docs)).collect()
    return sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows)


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 24])
def test_groups_and_links_agree_with_comparing_all_tokens(spark, alignment, spans, monkeypatch, chunk_bytes):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(11)
    parts = ["<|endoftext|>", "<s>", "internationalization", " don't ", "Übergrößenträger", "漢字", "😀", "  ", "\n\n", "▁", "ﬁ", "é", "0x3F", "aaaaaaaaa"]
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(40)]
    texts = [rng.choice(["", " "]).join(rng.choice(parts if rng.random() < 0.2 else words) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    expected = plain_alignment(texts, spans)
    assert any(e[0] == 0 for e in expected) and any(e[2] > 20 for e in expected)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert aligned(alignment, docs) == sorted((str(i), *e) for i, e in enumerate(expected))


def test_long_chains_of_overlaps_end_at_their_last_token():
    a, b = np.append(np.arange(2, 2001, 2), 2001), np.append(np.arange(1, 2001, 2), 2001)
    found = last_of_group(np.append(a, 2005), np.append(b, [2003, 2005]))
    assert [set(x[:-1].tolist()) for x in (found[0], found[1][:-1])] == [{1000}, {1000}]
    assert found[0][-1] == found[1][-1] == found[1][-2] == 1002


def test_odd_rows(alignment, odd_docs, no_docs):
    found = aligned(alignment, odd_docs)
    assert len(found) == odd_docs.count()
    rows = {(r.doc_id, r.text): None for r in odd_docs.collect()}
    assert sum(r[1] == 0 for r in found) == sum(not text for _, text in rows)
    # "one two three four five" stands in four rows, one of them with other blanks.
    ones = [r for r in found if r[4].startswith("530|")]
    assert len({r[1:] for r in ones if r[0] != "2"}) == 1
    assert aligned(alignment, no_docs) == []
