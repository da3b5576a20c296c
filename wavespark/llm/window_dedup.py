"""Remove passages that repeat anywhere in the corpus: every word covered by a repeated window of words.

A window is a fixed number of consecutive words of one document. Two passes
find the windows that occur twice or more:

1. A count-min sketch, one row of counters much longer than there are windows.
   Every part of the table counts its own windows, and the parts' sketches are
   added up. A counter is never below the count of any window that falls on it,
   so windows on counters of 1 are known to be unique.
2. The other windows are counted by two independent 64-bit hashes, and are
   repeated if both say so. No repeated window is lost, and unique ones stay even
   in the largest corpus.

Windows are judged on the input, so the first copy of a passage goes like all
others; keep one copy of whole documents by removing exact duplicates before.

Defined cases: NULL and empty texts have no words. Texts shorter than a window
stay as they are. Rows that repeat each other are documents like any others.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavespark.llm.tally import MESSAGE, Layout, known_totals, look_up, totals
from wavespark.llm.words import find_words, hash_runs, hash_words, text_chunks

WINDOW_WORDS = 35
#: The sketch has about 2**SPARE_BITS counters per window.
SPARE_BITS = 5


def _windows(texts: pa.Array, length: int):
    """For each run of rows: its first row, where each row's words begin, the start words of all windows, their hashes
    as two rows, one of each family."""
    for at, part in text_chunks(texts):
        words = find_words(part)
        own = hash_words(words)
        hashes = np.stack([hash_runs(own, length, family) for family in (0, 1)])
        row = np.repeat(np.arange(len(part)), np.diff(words.first))
        start = np.flatnonzero(row[: hashes.shape[1]] == row[length - 1 :]) if hashes.size else np.zeros(0, dtype=np.int64)
        yield at, words.first, start, hashes[:, start]


def _all_hashes(table: pa.Table, length: int) -> np.ndarray:
    found = [h for column in table["text"].chunks for _, _, _, h in _windows(column, length)]
    return np.concatenate([np.zeros((2, 0), dtype=np.uint64), *found], axis=1)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per input row: the id, n_words, n_removed, and text, the words left joined by one space."""
    layout = Layout.of(docs, text_col)
    bits = layout.key_bits(SPARE_BITS)
    cut = np.uint64(64 - bits)
    dealt = layout.deal(docs, id_col, text_col)

    def sketch(table: pa.Table) -> pa.Table:
        counters, counts = np.unique(_all_hashes(table, window_words)[0] >> cut, return_counts=True)
        return layout.messages(table["chunk"][0].as_py(), counters, np.minimum(counts, 2), bits)

    def suspects(texts: pa.Table, sketched: pa.Table) -> pa.Table:
        if not texts.num_rows or not sketched.num_rows:
            return layout.messages(0, np.zeros(0, dtype=np.uint64), np.zeros(0), 64)
        hashes = _all_hashes(texts, window_words)
        windows, counts = np.unique(hashes[:, look_up(hashes[0] >> cut, *known_totals(sketched)) > 1], return_counts=True)
        return layout.messages(texts["chunk"][0].as_py(), windows, np.minimum(counts, 2), 64)

    def remove(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        known = known_totals(repeated)
        texts = texts.combine_chunks()
        kept, counted, removed = [], [], []
        for at, first, start, hashes in _windows(texts["text"].chunk(0), window_words) if texts.num_rows else ():
            begin = start[(look_up(hashes[0], *known) > 1) & (look_up(hashes[1], *known) > 1)]
            edges = np.zeros(first[-1] + 1, dtype=np.int64)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + window_words, -1)
            stays = np.cumsum(edges[:-1]) == 0
            for i, (a, b) in enumerate(zip(first, first[1:]), at):
                own = stays[a:b]
                kept.append(b" ".join(compress(texts["text"][i].as_py().encode().split(), own.tolist())).decode())
                counted.append(b - a)
                removed.append(b - a - int(own.sum()))
        return pa.table({"id": texts["id"], "n_words": pa.array(counted, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    by_chunk = dealt.groupBy("chunk")
    sketched = totals(by_chunk.applyInArrow(sketch, MESSAGE))
    repeated = totals(by_chunk.cogroup(sketched.groupBy("chunk")).applyInArrow(suspects, MESSAGE))
    kind = dealt.schema["id"].dataType.simpleString()
    done = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(remove, f"id {kind}, n_words long, n_removed long, text string")
    return done.withColumnRenamed("id", id_col)
