import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavespark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


def ids(found):
    return np.frombuffer(found, dtype="<u4").tolist()


def test_ids_and_texts_equal_the_tokenizers_library(library, vocabulary):
    rng = random.Random(4)
    letters = "aaeeiot nrs  \n\t'.,!?0159-_ÄßéñÇ漢字😀  \x00\x1c\x85" + "STRL"
    parts = ["<|endoftext|>", "don't", "we'll", "   ", "\n\n\n", "http://x.y/z?a=1", "internationalization", "aaaaaaaaaaaaaaaa", "<|endoftext"]
    texts = ["".join(rng.choice(parts) if rng.random() < 0.1 else rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    for text, found in zip(texts, vocabulary.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(found) == expected, text
        assert vocabulary.decode(found) == library.decode(expected, skip_special_tokens=False) == text


def test_both_ways_of_merging_agree_with_the_library_on_long_pieces(library, vocabulary):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("aeinrst", k=n)) for n in (1, 2, 7, 60, 128, 129, 700, 3000)]
    expected = [library.encode(piece, add_special_tokens=False).ids for piece in pieces]
    raw = [piece.encode() for piece in pieces]
    assert [*map(ids, vocabulary.merge_short(raw))] == [*map(ids, map(vocabulary.merge_long, raw))] == expected


def test_memory_of_pieces_is_bounded_and_keeps_what_recurs(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    for n in range(500):
        text = f"again {n}"
        assert vocabulary.decode(*vocabulary.encode([text])) == text
        assert "again" in vocabulary.recent
    assert len(vocabulary.recent) + len(vocabulary.older) <= 20


def test_round_trip_of_odd_rows(spark, odd_docs, no_docs):
    pairs = bpe.BytePairs(spark, PATH)

    def coded(docs):
        tokens = docs.select("text", pairs.encode(F.col("text")).alias("ids"))
        return tokens.select("text", bpe.token_count(F.col("ids")).alias("n"), pairs.decode(F.col("ids")).alias("back")).collect()

    rows = coded(odd_docs)
    assert len(rows) == odd_docs.count() and coded(no_docs) == []
    assert all(r.back == (r.text or "") and (r.n > 0) == bool(r.text) for r in rows)
    both = odd_docs.select(pairs.round_trip(F.col("text")).alias("coded")).select("coded.text", bpe.token_count(F.col("coded.ids")).alias("n"))
    assert sorted(both.collect()) == sorted((r.back, r.n) for r in rows)
    assert no_docs.select(pairs.round_trip(F.col("text"))).collect() == []
