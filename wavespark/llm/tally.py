"""Count hashed keys over a whole table and tell each part of the table the totals of its own keys.

Documents are dealt into chunks of a few megabytes. A chunk sends its distinct
keys with their counts, one message for each range of keys; a range adds up
what all chunks send, and answers each chunk with the totals of its keys. So a
key that every document holds is sent once per chunk, not once per document,
and no task holds more than one chunk or one range. Both grow in number with
the table, not in size.

Keys within a message are sorted, and stored as compressed differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavespark.llm.words import WORD

CHUNK_BYTES = 16 << 20
MESSAGE = "range long, chunk long, n long, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: all lowest bytes first, then the next higher ones, and so on, compressed."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").reshape(n)


@dataclass
class Layout:
    """How many chunks and key ranges a table is dealt into. Ranges are a power of two, taken from a key's top bits."""

    chunks: int
    range_bits: int
    words: int

    @classmethod
    def of(cls, docs: DataFrame, text_col: str) -> Layout:
        size, words = docs.agg(F.sum(F.octet_length(text_col)), F.sum(F.regexp_count(text_col, F.lit(WORD)))).first()
        chunks = max(1, ceil((size or 0) / CHUNK_BYTES))
        return cls(chunks, ceil(log2(chunks)), max(1, words or 0))

    def key_bits(self, spare: int) -> int:
        """Bits for which two of all words' keys fall together with odds of one in 2**spare."""
        return min(64, ceil(log2(self.words)) + spare)

    def deal(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """(chunk, id, text) of every row."""
        chunk = F.pmod(F.xxhash64(id_col, text_col), F.lit(self.chunks))
        return docs.select(chunk.alias("chunk"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def messages(self, chunk: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
        """One message per key range from a chunk's sorted distinct keys of `bits` bits."""
        ranges = np.arange(1 << self.range_bits, dtype=np.uint64)
        at = [*np.searchsorted(keys, ranges << np.uint64(bits - self.range_bits)), len(keys)] if self.range_bits else [0, len(keys)]
        return _table([(r, chunk, keys[a:b], counts[a:b]) for r, (a, b) in enumerate(zip(at, at[1:])) if b > a])


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.table(
        {
            "range": pa.array(columns[0], pa.int64()),
            "chunk": pa.array(columns[1], pa.int64()),
            "n": pa.array(map(len, columns[3]), pa.int64()),
            "keys": pa.array([pack(np.diff(k, prepend=np.uint64(0))) for k in columns[2]], pa.binary()),
            "counts": pa.array([pack(c) for c in columns[3]], pa.binary()),
        }
    )


def read_messages(messages: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(chunk, keys, counts) of each message."""
    for row in messages.to_pylist():
        yield row["chunk"], np.cumsum(unpack(row["keys"], row["n"]), dtype=np.uint64), unpack(row["counts"], row["n"])


def known_totals(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys that a chunk was answered, sorted, and their totals."""
    found = sorted(read_messages(messages), key=lambda m: int(m[1][0]))
    none = [np.zeros(0, dtype=np.uint64)]
    return np.concatenate(none + [k for _, k, _ in found]), np.concatenate(none + [t for _, _, t in found])


def totals(messages: DataFrame) -> DataFrame:
    """Answers to all messages, in the same layout: each chunk's keys that occur twice or more in the table."""

    def add_up(table: pa.Table) -> pa.Table:
        sent = list(read_messages(table))
        keys, inverse = np.unique(np.concatenate([k for _, k, _ in sent]), return_inverse=True)
        total = np.bincount(inverse, np.concatenate([c for _, _, c in sent])).astype(np.uint64)
        answers, at = [], 0
        for chunk, own, _ in sent:
            mine = total[inverse[at : at + len(own)]]
            at += len(own)
            if (mine > 1).any():
                answers.append((0, chunk, own[mine > 1], mine[mine > 1]))
        return _table(answers)

    return messages.groupBy("range").applyInArrow(add_up, MESSAGE)


def totals_in_order(messages: DataFrame) -> DataFrame:
    """Answers to all messages that hold no keys, only the total of each key sent, in the order of the message.

    A chunk that can list its keys once more needs nothing else, and most totals take less than a byte.
    """
    none = np.zeros(0, dtype=np.uint64)

    def add_up(table: pa.Table) -> pa.Table:
        sent = list(read_messages(table))
        _, inverse = np.unique(np.concatenate([k for _, k, _ in sent]), return_inverse=True)
        total = np.bincount(inverse, np.concatenate([c for _, _, c in sent])).astype(np.uint64)[inverse]
        ends = np.cumsum([len(k) for _, k, _ in sent])
        return _table([(table["range"][0].as_py(), chunk, none, own) for (chunk, _, _), own in zip(sent, np.split(total, ends))])

    return messages.groupBy("range").applyInArrow(add_up, MESSAGE)


def read_in_order(messages: pa.Table) -> np.ndarray:
    """The totals of a chunk's keys, in the keys' order."""
    rows = messages.sort_by("range").select(["n", "counts"]).to_pylist()
    return np.concatenate([np.zeros(0, dtype=np.uint64), *[unpack(r["counts"], r["n"]) for r in rows]])


def look_up(keys: np.ndarray, known: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The total of each key, 0 if it isn't known."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.uint64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, total[at], np.uint64(0))
