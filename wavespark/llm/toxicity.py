"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words (letters only, lower case) and the first
letters of longer words, so that inflected and compound forms share a term.
Each has a weight, and a short vector whose product with another term's vector
is the weight of the two occurring together: an insult beside the mention of a
group can count for more than both alone, which additive weights can't express.

The model is fitted on a bounded sample of labelled documents. Terms whose
share of toxic documents is within chance of the average are left out, so a
long clean text doesn't add up to a high score. Scoring is one pass over all
documents and needs only the few thousand terms of the model.

Defined cases: a NULL text scores like an empty one, by the model's intercept.
Labels that are NULL or belong to no document are not learnt from. Without
labels of both kinds every score is the share of toxic labels (0 if none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.llm.words import BLANK_BYTES, find_words, hash_words, text_chunks

#: Labelled documents learnt from, at most. They are taken in the order of a hash of their id.
SAMPLE_DOCS = 10_000
STEM_BYTES = 5
FACTORS = 4
#: A term is kept if its count of toxic documents is this many standard deviations from the average's.
MIN_DEVIATION = 5.0
MIN_DOCS = 4

_NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)]) | BLANK_BYTES


def terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, term) of every distinct term, a few rows at a time. A term is a 32-bit hash."""
    for at, part in text_chunks(pc.utf8_lower(texts.cast(pa.large_string()))):
        words = find_words(part, _NOT_LETTERS)
        row = np.repeat(np.arange(at, at + len(part)), np.diff(words.first))
        long = words.end - words.start > STEM_BYTES
        stems = words._replace(start=words.start[long], end=words.start[long] + STEM_BYTES)
        hashed = np.concatenate((hash_words(words), ~hash_words(stems))) >> np.uint64(32)
        pairs = np.unique(np.concatenate((row, row[long])).astype(np.uint64) << np.uint64(32) | hashed)
        yield (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)


@dataclass
class FactorizationMachine:
    """Score = logistic(bias + sum of weights + sum over pairs of terms of their vectors' product)."""

    term: np.ndarray
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def raw(self, row: np.ndarray, column: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of n rows that contain the given terms, and the rows' summed vectors."""
        sums = np.stack([np.bincount(row, v[column], n) for v in self.vector.T], axis=1)
        squares = np.bincount(row, (self.vector**2).sum(axis=1)[column], n)
        return self.bias + np.bincount(row, self.weight[column], n) + ((sums**2).sum(axis=1) - squares) / 2, sums

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashed` that are terms of the model, and which terms they are."""
        if not len(self.term):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        column = np.minimum(np.searchsorted(self.term, hashed), len(self.term) - 1)
        known = np.flatnonzero(self.term[column] == hashed)
        return known, column[known]

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, columns = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for row, hashed in terms(texts):
            known, column = self.find(hashed)
            rows.append(row[known])
            columns.append(column)
        return _logistic(self.raw(np.concatenate(rows), np.concatenate(columns), len(texts))[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(row: np.ndarray, hashed: np.ndarray, toxic: np.ndarray, steps: int = 300, seed: int = 5) -> FactorizationMachine:
    """Fit on documents given as (row, term) pairs, by full-batch gradient steps (Adam) with weight decay."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        none = np.zeros(0)
        return FactorizationMachine(none.astype(np.uint32), 30.0 if share else -30.0, none, np.zeros((0, FACTORS)))
    term, column = np.unique(hashed, return_inverse=True)
    docs = np.bincount(column)
    deviation = np.abs(np.bincount(column, toxic[row]) - docs * share) / np.sqrt(docs * share * (1 - share))
    chosen = np.flatnonzero((deviation >= MIN_DEVIATION) & (docs >= MIN_DOCS))
    model = FactorizationMachine(
        term[chosen], float(np.log(share / (1 - share))), np.zeros(len(chosen)), np.random.default_rng(seed).normal(0, 0.05, (len(chosen), FACTORS))
    )
    known, column = model.find(hashed)
    row, n = row[known], len(toxic)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.weight, model.vector)]
    for step in range(1, steps + 1):
        raw, sums = model.raw(row, column, n)
        error = (_logistic(raw) - toxic) / n
        by_term = np.bincount(column, error[row], len(chosen))
        pulls = np.stack([np.bincount(column, (error * s)[row], len(chosen)) for s in sums.T], axis=1)
        gradients = [np.array([error.sum()]), by_term + 1e-5 * model.weight, pulls - by_term[:, None] * model.vector + 1e-4 * model.vector]
        moves = []
        for moment, gradient in zip(moments, gradients):
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
            moves.append(0.05 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(moves[0][0])
        model.weight = model.weight - moves[1]
        model.vector = model.vector - moves[2]
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine:
    """Fit on at most `sample_docs` labelled documents. Copies of one text are learnt from once."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = known.select(id_col, F.col(label_col).cast("int").alias("_toxic")).orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            for row, hashed in terms(texts):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                runs = np.split(hashed, first[1:]) if len(first) else []
                yield pa.RecordBatch.from_arrays([pa.array(toxic[row[first]]), pa.array([r.tobytes() for r in runs], pa.binary())], ["toxic", "terms"])

    # The sample has a fixed greatest size, so it may be broadcast to the documents.
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(F.broadcast(sample), id_col).select("_text", "_toxic")
    found = texts.mapInArrow(run, "toxic int, terms binary").dropDuplicates(["terms"]).toArrow()
    lists = [np.frombuffer(t.as_py(), dtype=np.uint32) for t in found["terms"]]
    order = sorted(range(len(lists)), key=lambda i: lists[i].tobytes())  # the same model whatever order rows arrive in
    row = np.repeat(np.arange(len(lists)), [len(lists[i]) for i in order])
    hashed = np.concatenate([np.zeros(0, dtype=np.uint32), *[lists[i] for i in order]])
    return train(row, hashed, found["toxic"].to_numpy().astype(float)[order])


def score(model: FactorizationMachine, text: Column) -> Column:
    """Double column from 0 to 1; the higher, the likelier toxic."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.fill_null("")))

    return toxicity(text)
