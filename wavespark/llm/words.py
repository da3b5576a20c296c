"""Words of whole texts as numpy arrays: offsets and 64-bit hashes for an Arrow batch.

A word is a run of bytes other than blank and the controls tab to carriage
return. Texts are UTF-8, where those bytes never occur inside a character, so
the work is done on the batch's byte buffer without creating a Python object
per word. A hash is a polynomial of the bytes modulo 2**64, passed through a
bit mixer; equal words have equal hashes in every batch and process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

#: Which bytes separate words.
BLANK_BYTES = np.zeros(256, dtype=bool)
BLANK_BYTES[[0x20, *range(0x09, 0x0E)]] = True
#: Texts are hashed in runs of about this many bytes, which bounds the working memory.
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of consecutive texts; those of text i are first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, kept for reuse up to the usual chunk size."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.kept: tuple[np.ndarray, np.ndarray] | None = None

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.kept is not None and len(self.kept[0]) >= n:
            return self.kept[0][:n], self.kept[1][:n]
        made = _powers(self.base, n), _powers(self.inverse, n)
        if n <= 2 * CHUNK_BYTES:
            self.kept = made
        return made


_BYTE_POWERS = _Powers(_BASE)
#: Two families of hashes for runs of words.
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93), _Powers(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split an Arrow string array into runs of rows of about CHUNK_BYTES (one row at least)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def find_words(texts: pa.Array, separators: np.ndarray = BLANK_BYTES) -> Words:
    """Word offsets of a large_string array without nulls; words end at the given bytes."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    begin, stop = int(offsets[0]), int(offsets[-1])
    if stop == begin:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint8), none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=stop)[begin:]
    offsets = offsets - begin
    solid = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1]
    after = np.concatenate((solid[1:], [False])) & ~edge[1:]
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = _BYTE_POWERS.upto(len(words.data) + 1)
    total = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * up[:-1], out=total[1:])
    return mix((total[words.end] - total[words.start]) * down[words.start])


def hash_runs(hashes: np.ndarray, length: int, family: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of `length` consecutive words; run i starts at word i. There are two families, 0 and 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS[family].upto(len(hashes))
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up, out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])
