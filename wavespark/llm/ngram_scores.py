"""Language-model scores by stupid backoff, from n-gram counts of the corpus itself.

The score of a word after its predecessors is the share of that context's
occurrences which the word follows. If the corpus never shows the word there,
the context is shortened by a word and the score multiplied by a factor. A
document's score is the mean logarithm over its words: high for ordinary text,
low for noise.

N-grams of every order are counted in tables that are partitioned by hash. The
documents' exploded n-grams, combined per chunk of documents, are joined to
them there, and the counts that come back are summed per document. A document
is no evidence for itself: its own n-grams are subtracted from the counts.

Defined cases: NULL and empty texts have no words and the score NULL. Words
that occur in no other document count as if seen half a time. Rows that repeat
each other are evidence for one another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavespark.llm.tally import MESSAGE, Layout, look_up, read_in_order, totals_in_order
from wavespark.llm.words import find_words, hash_runs, hash_words, text_chunks

ORDER = 3
BACKOFF = 0.4
#: Bits of an n-gram's key. Shorter ones would mix up the counts of different n-grams.
KEY_BITS = 64


def _grams(part: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of every word, and per order the key of the n-gram that ends there (0 where the row is too short)."""
    words = find_words(part)
    row = np.repeat(np.arange(len(part)), np.diff(words.first))
    hashes, keys = hash_words(words), []
    for n in range(1, order + 1):
        found = np.zeros(len(hashes), dtype=np.uint64)
        if len(hashes) >= n:
            runs = hash_runs(hashes, n) + np.uint64(n)
            found[n - 1 :] = np.where(row[n - 1 :] == row[: len(row) - n + 1], np.maximum(runs, np.uint64(1)), np.uint64(0))
        keys.append(found)
    return row, keys


def _distinct(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all n-grams of a chunk's texts, sorted, and how often each occurs there."""
    found = [k for column in texts.chunks for _, part in text_chunks(column) for k in _grams(part, order)[1]]
    keys, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]), return_counts=True)
    return keys[keys > 0], counts[keys > 0]


def _elsewhere(row: np.ndarray, keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each n-gram occurs in other documents."""
    order = np.argsort(keys, kind="stable")  # rows ascend, and so stay together within a key
    key, row = keys[order], row[order]
    new_key = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    new_row = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (row[1:] != row[:-1]))))
    own = np.diff(new_row, append=len(key))
    everywhere = np.repeat(look_up(key[new_key], *known).astype(float), np.diff(new_key, append=len(key)))
    found = np.empty(len(key))
    found[order] = np.where(key > 0, np.maximum(everywhere - np.repeat(own, own), 0), 0)
    return found


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """One row per input row: the id, n_words, and score, the mean natural logarithm of its words' backoff scores."""
    layout = Layout.of(docs, text_col)
    dealt = layout.deal(docs, id_col, text_col)
    corpus_words = float(layout.words)

    def count(table: pa.Table) -> pa.Table:
        return layout.messages(table["chunk"][0].as_py(), *_distinct(table["text"], order), KEY_BITS)

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        keys, total = _distinct(texts["text"], order)[0], read_in_order(counted)
        known = keys[total > 1], total[total > 1]
        texts = texts.combine_chunks()
        sums, lengths = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
        for _, part in text_chunks(texts["text"].chunk(0)) if texts.num_rows else ():
            row, keys = _grams(part, order)
            if len(row):
                seen = [_elsewhere(row, k, known) for k in keys]
                log = np.log(np.maximum(seen[0], 0.5) / corpus_words) + (order - 1) * np.log(backoff)
                for n in range(1, order):
                    # The context of the n-gram that ends at a word is the shorter n-gram that ends at the word before.
                    context = np.concatenate(([0.0], seen[n - 1][:-1]))
                    there = (seen[n] > 0) & (context > 0)
                    log[there] = np.log(np.minimum(1.0, seen[n][there] / context[there])) + (order - 1 - n) * np.log(backoff)
                sums.append(np.bincount(row, log, len(part)))
            else:
                sums.append(np.zeros(len(part)))
            lengths.append(np.bincount(row, minlength=len(part)))
        n_words = np.concatenate(lengths)
        means = np.concatenate(sums) / np.maximum(n_words, 1)
        return pa.table({"id": texts["id"], "n_words": pa.array(n_words), "score": pa.array(means, mask=n_words == 0)})

    by_chunk = dealt.groupBy("chunk")
    counted = totals_in_order(by_chunk.applyInArrow(count, MESSAGE))
    kind = dealt.schema["id"].dataType.simpleString()
    scored = by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(score, f"id {kind}, n_words long, score double")
    return scored.withColumnRenamed("id", id_col)
