"""Align two tokenizers' tokens of the same text, and say how common each pairing is in the corpus.

The byte-level vocabulary encodes a space and the text, the piece model the
text, before which it puts a space itself; so both cover the same bytes. Every
token points to the token that reaches farthest right among those it overlaps.
Following the pointers with doubled steps ends at the last token of its group:
the smallest runs of tokens on both sides that cover exactly the same bytes.
All texts of a batch take each step together.

Which pairs of tokens overlap often is counted over all documents. Documents are
dealt into chunks of bounded size. A chunk sends one row per pair that it holds,
with the number of its documents; the totals come back to the chunks that sent
them. So a pair that every document holds costs one row a chunk, and the work
for each text stays the same however large the corpus is.

Defined cases: NULL and empty texts have no tokens. Neither have texts that one
of the tokenizers changes (its tokens' bytes are not those of the text). The
strings of special tokens are ordinary text. Rows that repeat each other, or
share an id, are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavespark.llm import bpe
from wavespark.llm.frames import written
from wavespark.llm.words import text_chunks

#: Bytes of links in a chunk.
CHUNK_BYTES = 16 << 20
#: What follows a token in the text form of groups: its neighbour on the same side, the other side, the next group, nothing.
MARKS = (",", "|", ";", "")


def byte_level(content: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder for a byte-level vocabulary file that knows no special tokens, and the bytes of each token."""
    file = bpe.Vocabulary(content)
    special = {*file.special.values()}
    made = [token for _, token in sorted(file.merges.values())]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    ranks = {token: i for i, token in enumerate(file.token_bytes) if token and i not in special}
    return tiktoken.Encoding("byte-level", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={}), file.token_bytes


def piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def ended(ends: np.ndarray) -> np.ndarray:
    """How many tokens have ended at each offset."""
    marks = np.zeros(ends[-1] + 1, dtype=np.int64)
    marks[ends] = 1
    return np.cumsum(marks)


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the token of B that ends its group. Tokens are given by the offsets where they end."""
    n = len(a_end)
    # The token that holds another's last byte reaches farthest. Where both end together, the one of B is last.
    to_b, to_a = ended(b_end)[a_end - 1], ended(a_end)[b_end - 1]
    last = np.concatenate((n + to_b, np.where(a_end[to_a] == b_end, n + np.arange(len(b_end)), to_a)))
    while True:
        farther = last[last]
        if np.array_equal(farther, last):
            return last[:n] - n, last[n:] - n
        last = farther


class Aligner:
    """Both tokenizers in one process, and the alignment of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, a_bytes = byte_level(vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = [piece_bytes(self.b, i) for i in range(self.b.vocab_size())]
        self.a_size, self.b_size = np.array([*map(len, a_bytes)]), np.array([*map(len, self.b_bytes)])
        self.names = max(len(self.a_size), len(self.b_size))
        self.name = np.array([f"{i}{mark}" for mark in MARKS for i in range(self.names)], dtype=object)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The token ids of A and of B; none for a text that one of them changes."""
        none = np.zeros(0, dtype=np.int64)
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            # Tokens of the byte-level vocabulary always spell the text; those of the piece model may not.
            same = text and b"".join(map(self.b_bytes.__getitem__, pieces)) == spaced.encode()
            a.append(self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64) if same else none)
            b.append(np.array(pieces, dtype=np.int64) if same else none)
        return a, b

    def align(self, texts: list[str]) -> dict[str, list]:
        """Columns n_a, n_b, n_groups, groups (in text form) and links (sorted numbers of token pairs) of the texts."""
        a_ids, b_ids = self.tokens(texts)
        a_first, b_first = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        if not len(a):
            return {"n_a": [0] * len(texts), "n_b": [0] * len(texts), "n_groups": [0] * len(texts), "groups": [""] * len(texts), "links": [b""] * len(texts)}
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_last, b_last = last_of_group(a_end, b_end)
        ends_group = b_last == np.arange(len(b))
        groups = np.concatenate(([0], np.cumsum(ends_group)))

        # Tokens in the order of the text form: a group's tokens of A, then those of B. `at` is each token's place there.
        a_stop = np.flatnonzero(np.append(a_last[1:] != a_last[:-1], True))
        a_at = np.arange(len(a)) + np.concatenate(([0], np.flatnonzero(ends_group) + 1))[groups[a_last]]
        b_at = np.arange(len(b)) + a_stop[groups[b_last]] + 1
        a_mark, b_mark = np.zeros(len(a), dtype=np.int64), np.where(ends_group, 2, 0)
        a_mark[a_stop] = 1
        b_mark[b_first[1:][np.diff(b_first) > 0] - 1] = 3
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[a_at], order[b_at] = a + a_mark * self.names, b + b_mark * self.names
        names, begin = self.name[order].tolist(), (a_first + b_first).tolist()

        # Every token of A meets the tokens of B from that with its first byte to that with its last.
        before = ended(b_end)
        first = before[a_end - self.a_size[a]]
        met = before[a_end - 1] - first + 1
        upto = np.cumsum(met)
        other = np.arange(upto[-1]) - np.repeat(upto - met - first, met)
        n_pairs = len(self.a_size) * len(self.b_size)
        row = np.repeat(np.repeat(np.arange(len(texts)), np.diff(a_first)), met)
        links = np.sort(row * n_pairs + np.repeat(a, met) * len(self.b_size) + b[other]) % n_pairs
        cut = np.concatenate(([0], upto))[a_first].tolist()
        packed = links.astype(np.min_scalar_type(n_pairs)).tobytes()
        width = np.min_scalar_type(n_pairs).itemsize
        return {
            "n_a": np.diff(a_first),
            "n_b": np.diff(b_first),
            "n_groups": np.diff(groups[b_first]),
            "groups": ["".join(names[i:j]) for i, j in zip(begin, begin[1:])],
            "links": [packed[width * i : width * j] for i, j in zip(cut, cut[1:])],
        }


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """One aligner per Python process, kept over tasks."""
    return Aligner(vocabulary, model)


def _read_links(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All links of the rows, one after the other, and the row of each."""
    rows = column.to_pylist()
    links = np.frombuffer(b"".join(rows), dtype=kind)
    return links, np.repeat(np.arange(len(rows)), [len(r) // kind.itemsize for r in rows])


class TokenAlignment:
    """The alignment of one byte-level vocabulary file and one piece model, which are read here and sent to each executor once."""

    def __init__(self, spark: SparkSession, vocabulary_path: str, model_path: str):
        with open(vocabulary_path, encoding="utf-8") as vocabulary, open(model_path, "rb") as model:
            files = vocabulary.read(), model.read()
        here = Aligner(*files)
        self._files = spark.sparkContext.broadcast(files)
        self._n_b = len(here.b_size)
        self._kind = np.min_scalar_type(len(here.a_size) * self._n_b)

    def align(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per input row: the id, n_a, n_b, n_groups, groups and links.

        `groups` lists the token ids as `a1,a2|b1;a3|b2,b3`. `links` holds a number for every two tokens that overlap.
        """
        files = self._files

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = _aligner(*files.value)
            for batch in batches:
                for at, texts in text_chunks(batch["text"]):
                    found = aligner.align(texts.to_pylist())
                    yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(at, len(texts)), **found})

        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        kind = rows.schema["id"].dataType.simpleString()
        aligned = rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")
        return aligned.withColumnRenamed("id", id_col)

    def rate_links(self, aligned: DataFrame) -> DataFrame:
        """The rows with three columns in the place of `links`: n_links, n_best and count_sum.

        A link's count is the number of documents that hold its pair of tokens. count_sum adds up the counts of a
        document's links; n_best counts those links whose token of A has no more common partner in the corpus.
        """
        kind, n_b = self._kind, self._n_b
        aligned = written(aligned, "token-links")
        size = aligned.agg(F.sum(F.octet_length("links"))).first()[0] or 0
        chunk = F.pmod(F.xxhash64(*aligned.columns), F.lit(ceil(size / CHUNK_BYTES) or 1))
        chunks = aligned.select(chunk.alias("_chunk"), "*").groupBy("_chunk")

        def count(rows: pa.Table) -> pa.Table:
            links, row = _read_links(rows["links"], kind)
            first = np.ones(len(links), dtype=bool)
            first[1:] = (links[1:] != links[:-1]) | (row[1:] != row[:-1])
            pairs, documents = np.unique(links[first], return_counts=True)
            own = np.full(len(pairs), rows["_chunk"][0].as_py())
            return pa.table({"_chunk": own, "pair": pairs.astype(np.int64), "documents": documents})

        def rate(rows: pa.Table, totals: pa.Table) -> pa.Table:
            links, row = _read_links(rows["links"], kind)
            pairs = totals["pair"].to_numpy()
            order = np.argsort(pairs)
            at = order[np.searchsorted(pairs, links, sorter=order)] if len(links) else np.zeros(0, dtype=np.int64)
            sums = np.zeros((3, rows.num_rows), dtype=np.int64)
            counts = totals["documents"].to_numpy()[at], totals["best"].to_numpy()[at]
            np.add.at(sums[0], row, 1)
            np.add.at(sums[1], row, counts[0] == counts[1])
            np.add.at(sums[2], row, counts[0])
            out = rows.drop(["_chunk", "links"])
            for name, values in zip(("n_links", "n_best", "count_sum"), sums):
                out = out.append_column(name, pa.array(values))
            return out

        sent = chunks.applyInArrow(count, "_chunk long, pair long, documents long")
        totals = sent.groupBy("pair").agg(F.sum("documents").alias("documents"))
        token = F.expr(f"pair div {n_b}").alias("token")
        best = totals.groupBy(token).agg(F.max("documents").alias("best"))
        totals = totals.select("*", token).join(best, "token")
        answers = sent.select("_chunk", "pair").join(totals, "pair").select("_chunk", "pair", "documents", "best")
        kept = [f for f in aligned.schema.fields if f.name != "links"]
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_links long, n_best long, count_sum long"])
        return chunks.cogroup(answers.groupBy("_chunk")).applyInArrow(rate, schema)
