"""Byte-level BPE: encode whole texts to token ids and decode them, with a published vocabulary.

A text is split into pieces (words with their leading space, numbers, marks,
blanks). A short piece is merged in a contiguous array: it holds the token of
each part and, beside it, the rank of merging that part with the next. The
array is scanned for the smallest rank, the boundary there is deleted, and the
two ranks next to it are looked up anew, until no neighbours can merge. All new
short pieces of a batch take each of these steps together, one row each. Longer
pieces keep their ranks in a heap, so that a text without blanks isn't scanned
once per merge.

Ids are stored as a binary column of little-endian unsigned 32-bit integers,
the layout that training jobs map into memory.

Defined cases: a NULL text encodes like an empty one, to no tokens. The strings
of special tokens encode to their ids wherever they occur.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wavespark.llm.words import text_chunks

#: The vocabulary's split pattern: letters, numbers, contractions, other marks, blanks before a word, other blanks.
PIECES = regex.compile(r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces up to this many bytes are merged by scanning, together with others of a similar length.
SHORT = 128
WIDTHS = (8, 16, 32, 64, SHORT)
#: Encoded pieces kept per process, beside those of the texts at hand: half of them recent, half older.
REMEMBERED = 200_000
#: The rank of neighbours that never merge.
NEVER = np.iinfo(np.int32).max


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next unused one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in printable else next(spare)) for b in range(256)}


class Vocabulary:
    """Token ids by byte and merge, and a bounded memory of pieces already encoded."""

    def __init__(self, content: str):
        file = json.loads(content)
        letters = byte_letters()
        ids = file["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.of_byte = np.array([ids[letters[b]] for b in range(256)], dtype=np.int32)
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        bytes_of = {letter: b for b, letter in letters.items()}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(map(bytes_of.__getitem__, token))
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        # The merges again as arrays: pairs as sorted numbers with their ranks, and the merged token of each rank.
        self.filler = len(self.token_bytes)
        numbers = np.array([self.number(a, b) for a, b in self.merges], dtype=np.int64)
        order = np.argsort(numbers)
        self.numbers = np.append(numbers[order], np.iinfo(np.int64).max)
        found = np.array([*self.merges.values()], dtype=np.int32).reshape(-1, 2)
        self.ranks = np.append(found[order, 0], NEVER).astype(np.int32)
        self.merged = np.zeros(len(pairs), dtype=np.int32)
        self.merged[found[:, 0]] = found[:, 1]
        # Special tokens are remembered under their ids, which no piece of text equals.
        self.fixed = {i: np.array([i], dtype="<u4").tobytes() for i in self.special.values()}
        self.recent: dict[str | int, bytes] = dict(self.fixed)
        self.older: dict[str | int, bytes] = {}

    def number(self, left, right):
        """One number for a pair of tokens, or for each pair of two arrays."""
        return left * (self.filler + 1) + right

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair."""
        numbers = self.number(left.astype(np.int64), right)
        at = np.searchsorted(self.numbers, numbers)
        return np.where(self.numbers[at] == numbers, self.ranks[at], NEVER)

    def learn(self, pieces: set[str | int]) -> None:
        """Make `recent` hold the tokens of all these pieces."""
        if len(self.recent) > REMEMBERED // 2:
            self.recent, self.older = dict(self.fixed), self.recent
        pieces = pieces - self.recent.keys()
        known = pieces & self.older.keys()
        self.recent.update((p, self.older[p]) for p in known)
        new = sorted((p.encode() for p in pieces - known), key=len)
        lengths = [*map(len, new)]
        for a, b in pairwise([0, *(bisect_right(lengths, width) for width in WIDTHS)]):
            if a < b:
                self.recent.update(zip(map(bytes.decode, new[a:b]), self.merge_short(new[a:b])))
        for piece in new[bisect_right(lengths, SHORT) :]:
            self.recent[piece.decode()] = self.merge_long(piece)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece. Row i holds the parts of one piece, filled up with at least one filler."""
        lengths = np.array([*map(len, pieces)])
        parts = np.full((len(pieces), lengths.max() + 1), self.filler, dtype=np.int32)
        parts[np.arange(parts.shape[1]) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        piece = np.arange(len(pieces))
        found = [b""] * len(pieces)
        while len(piece):
            row = np.arange(len(piece))
            i = ranks.argmin(axis=1)
            best = ranks[row, i]
            done = best == NEVER
            if done.any():
                tokens = parts[done]
                real = tokens != self.filler
                ids = tokens[real].astype("<u4").tobytes()
                ends = accumulate((4 * real.sum(axis=1)).tolist(), initial=0)
                for p, (a, b) in zip(piece[done].tolist(), pairwise(ends)):
                    found[p] = ids[a:b]
                go = ~done
                piece, parts, ranks, i, best = piece[go], parts[go], ranks[go], i[go], best[go]
                row = np.arange(len(piece))
            stays = np.ones(parts.shape, dtype=bool)
            stays[row, i + 1] = False
            parts[row, i] = self.merged[best]
            parts = parts[stays].reshape(len(piece), parts.shape[1] - 1)
            ranks = ranks[stays[:, 1:]].reshape(len(piece), ranks.shape[1] - 1)
            # Before the first part, i - 1 means the filler at the end, whose rank is and stays NEVER.
            ranks[row, i - 1] = self.rank(parts[row, i - 1], parts[row, i])
            ranks[row, i] = self.rank(parts[row, i], parts[row, i + 1])
        return found

    def merge_long(self, piece: bytes) -> bytes:
        """The tokens of one piece."""
        parts = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        at = self.merges.get
        # Ordered by rank, then place. An entry is stale unless its pair still stands at its place.
        wait = [(m[0], i, m[1]) for i, pair in enumerate(zip(parts, parts[1:])) if (m := at(pair))]
        heapq.heapify(wait)
        while wait:
            rank, i, merged = heapq.heappop(wait)
            j = after[i]
            if j < 0 or at((parts[i], parts[j])) != (rank, merged):
                continue
            parts[i], parts[j] = merged, -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if m := at((merged, parts[k])):
                    heapq.heappush(wait, (m[0], i, m[1]))
            h = before[i]
            if h >= 0 and (m := at((parts[h], merged))):
                heapq.heappush(wait, (m[0], h, m[1]))
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()

    def split(self, text: str) -> list[str | int]:
        """The pieces of a text, with ids in the place of special tokens."""
        if self.at_special is None or not self.at_special.search(text):
            return PIECES.findall(text)
        runs = self.at_special.split(text)
        return [p for i, run in enumerate(runs) for p in ([self.special[run]] if i % 2 else PIECES.findall(run))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit integers."""
        pieces = [*map(self.split, texts)]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.recent.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def _vocabulary(content: str) -> Vocabulary:
    """One vocabulary per Python process, kept over tasks."""
    return Vocabulary(content)


class BytePairs:
    """Column functions for one vocabulary file, which is read here and sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Binary column of token ids."""
        content = self._content

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(content.value)
            return pa.array([ids for _, run in text_chunks(texts) for ids in vocabulary.encode(run.to_pylist())], pa.binary())

        # Declared so, it runs once for all columns made from its result; else the optimizer repeats it in each.
        return encode.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """String column of the texts that the token ids stand for."""
        content = self._content

        @F.arrow_udf("string")
        def decode(tokens: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(content.value)
            return pa.array([vocabulary.decode(t.as_py() or b"") for t in tokens], pa.string())

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of each text's token ids and the text decoded from them, made in one pass over the texts."""
        content = self._content

        @F.arrow_udf("ids binary, text string")
        def round_trip(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(content.value)
            runs = [pa.array([], pa.struct({"ids": pa.binary(), "text": pa.string()}))]
            for _, run in text_chunks(texts):
                ids = vocabulary.encode(run.to_pylist())
                back = pa.array([vocabulary.decode(i) for i in ids], pa.string())
                runs.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), back], ["ids", "text"]))
            return pa.concat_arrays(runs)

        return round_trip.asNondeterministic()(text)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
