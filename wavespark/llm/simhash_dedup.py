"""Near duplicates by SimHash fingerprints, compared through distance tables to reference fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
XXH64 hashes of its word shingles. Two fingerprints link when they differ in at
most `max_bits` bits.

Fingerprints meet when they agree on a few of their bit blocks: with two blocks
more than bits that may differ, two fingerprints that link agree on two blocks
at least, so joining on every pair of blocks finds every link. Where they meet,
their distances to all reference fingerprints are tabulated once. Two
fingerprints whose distances to one reference differ by more than `max_bits`
cannot link (triangle inequality), so most pairs are discarded from the table
alone, and the rest are verified bit by bit.

Blocks that very many fingerprints agree on are not compared pair by pair. Their
fingerprints meet at midpoints instead: two that differ in four bits are both two
bits away from some third value, so each is listed under every value that near,
and those listed together are tied. That takes the same work for each
fingerprint, however many there are, and spreads over all tasks.

Equal fingerprints are merged before any comparison, and a task passes on only
what ties its fingerprints together (one row each), not the pairs, so a large
group of copies or near copies stays as small as its distinct fingerprints.

Defined cases: NULL and empty texts have the fingerprint zero, which links like
any other. Rows with one id count as one document. Rows with a NULL id get the
component NULL and are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavespark.llm.components import components
from wavespark.llm.frames import stored
from wavespark.llm.groups import join_groups, part, parts_met

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
#: Reference fingerprints; random ones are about 32 bits from most fingerprints, with a wide spread.
REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 12, dtype=np.uint64)

#: Links and labelled fingerprints that a task holds before it folds them or passes them on.
HELD = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text. Repeated shingles count repeatedly; a short text is one shingle."""
    words = (text or "").encode().lower().split()  # of bytes: folds A to Z, splits at blank and tab to carriage return
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every row, as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _block_keys(fp: str, max_bits: int) -> Column:
    """One key per pair of bit blocks: the pair's number and the bits of both blocks."""
    n = max_bits + 2
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), F.col(fp).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def linked_neighbours(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that link, among those with one key, a limited number at a time. `keys` is sorted.

    Row i is compared with row i + 1, then i + 2, and so on while any keys still agree.
    """
    table = np.bitwise_count(fps[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    left, right, held = [], [], 0
    at, step = np.arange(len(fps)), 1
    while True:
        at = at[at < len(fps) - step]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at
        for column in table.T:
            near = near[np.abs(column[near] - column[near + step]) <= max_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[near + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held >= HELD:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
        step += 1
    if held:
        yield np.concatenate(left), np.concatenate(right)


def tie(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node, the smallest node that it reaches over the links and over the labels it had."""
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def flips(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of up to half of `max_bits` bits (rounded up), and whether each is within the half rounded down."""
    masks = [(sum(1 << b for b in bits), n <= max_bits // 2) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(BITS), n)]
    return np.array([m for m, _ in masks], dtype=np.uint64), np.array([inner for _, inner in masks])


def crowd_size(max_bits: int) -> int:
    """Fingerprints under one key from which listing midpoints is less work than comparing every pair."""
    return 4 * sum(comb(BITS, n) for n in range((max_bits + 1) // 2 + 1))


def compare_keys(batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """(a, b, fp) from rows (rep, fp, pair, bits) sorted by key: ties a-b, or a fingerprint of a crowded key, with b NULL.

    Whole keys are worked off as soon as the next key begins. A key with more
    than `crowd` rows waiting is passed on as it comes.
    """

    def members(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["rep"], pa.nulls(rows.num_rows, rows["rep"].type), rows["fp"]], ["a", "b", "fp"])

    def work(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["pair"].to_numpy(), rows["bits"].to_numpy()
        new = np.concatenate(([False], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])))
        # Rows of one fingerprint under several keys are one node.
        _, first, node = np.unique(rows["fp"].to_numpy(), return_index=True, return_inverse=True)
        label = np.arange(len(first))
        for left, right in linked_neighbours(np.cumsum(new), rows["fp"].to_numpy().view(np.uint64), max_bits):
            label = tie(label, node[left], node[right])
        tied = np.flatnonzero(label != np.arange(len(first)))
        rep = rows["rep"].combine_chunks()
        ends = [rep.take(pa.array(first[tied])), rep.take(pa.array(first[label[tied]]))]
        return pa.RecordBatch.from_arrays([*ends, pa.nulls(len(tied), pa.int64())], ["a", "b", "fp"])

    waiting: list[pa.RecordBatch] = []
    last, crowded = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        pair, bits = batch["pair"].to_numpy(), batch["bits"].to_numpy()
        same = 0 if last is None else int(np.count_nonzero((pair == last[0]) & (bits == last[1])))
        if crowded and same:
            yield members(batch.slice(0, same))
            batch, pair, bits = batch.slice(same), pair[same:], bits[same:]
            if not batch.num_rows:
                continue
        begins = int(np.flatnonzero((pair == pair[-1]) & (bits == bits[-1]))[0])
        if begins or (waiting and not same):
            yield work(pa.Table.from_batches([*waiting, batch.slice(0, begins)]))
            waiting = []
        waiting.append(batch.slice(begins))
        last, crowded = (pair[-1], bits[-1]), sum(rows.num_rows for rows in waiting) > crowd
        if crowded:
            yield from map(members, waiting)
            waiting = []
    if waiting:
        yield work(pa.Table.from_batches(waiting))


def midpoint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(low, high): pairs of fingerprints that connect everything that links directly. `fps` has the column fp."""
    masks, inner = flips(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["fp"].to_numpy().view(np.uint64)
            for some in np.array_split(found, len(found) * len(masks) // HELD + 1):
                middle = (some[:, None] ^ masks[None, :]).ravel().view(np.int64)
                columns = [middle, np.tile(~inner, len(some)), np.repeat(some.view(np.int64), len(masks))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["middle", "outer", "fp"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted by midpoint, nearest first. All that share one are tied to its first, if that is near enough.
        ends = np.zeros((2, 0), dtype=np.int64)
        waiting, held, top = [], 0, None

        def folded() -> np.ndarray:
            nodes, at = np.unique(np.concatenate([ends, *waiting], axis=1), return_inverse=True)
            label = tie(np.arange(len(nodes)), *at.reshape(2, -1))
            tied = np.flatnonzero(label != np.arange(len(nodes)))
            return np.stack([nodes[label[tied]], nodes[tied]])

        def passed(pairs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["low", "high"])

        for batch in batches:
            if not batch.num_rows:
                continue
            middle, fp = batch["middle"].to_numpy(), batch["fp"].to_numpy()
            outer = batch["outer"].to_numpy(zero_copy_only=False)
            if top is not None:
                middle, outer, fp = (np.concatenate(([t], c)) for t, c in zip(top, (middle, outer, fp)))
            new = np.concatenate(([True], middle[1:] != middle[:-1]))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            top = middle[first[-1]], outer[first[-1]], fp[first[-1]]
            ties = ~new & ~outer[first]
            waiting.append(np.stack([fp[first[ties]], fp[ties]]))
            held += int(ties.sum())
            if held >= HELD:
                ends, waiting, held = folded(), [], 0
                if ends.shape[1] >= HELD:
                    yield passed(ends)
                    ends = ends[:, :0]
        yield passed(folded())

    listed = fps.mapInArrow(spread, "middle long, outer boolean, fp long")
    return listed.repartition("middle").sortWithinPartitions("middle", "outer").mapInArrow(fold, "low long, high long").distinct()


def fingerprint_links(groups: DataFrame, max_bits: int = MAX_BITS, crowd: int | None = None) -> DataFrame:
    """(a, b): links that connect everything that links directly. `groups` has (rep, fp), one row per fingerprint.

    Keys with more than `crowd` fingerprints are linked through midpoints.
    """
    most = crowd_size(max_bits) if crowd is None else crowd
    keyed = groups.select("rep", "fp", F.explode(_block_keys("fp", max_bits)).alias("key")).select("rep", "fp", "key.pair", "key.bits")
    kind = groups.schema["rep"].dataType.simpleString()
    sorted_keys = keyed.repartition("pair", "bits").sortWithinPartitions("pair", "bits")
    found = stored(sorted_keys.mapInArrow(lambda batches: compare_keys(batches, max_bits, most), f"a {kind}, b {kind}, fp long"))
    ties = found.where("fp IS NULL").select("a", "b")
    crowded = found.where("fp IS NOT NULL").select(F.col("a").alias("rep"), "fp").distinct()
    if crowded.isEmpty():
        return ties
    crowded = stored(crowded)
    # A fixed number of partitions: a few fingerprints make many rows.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = midpoint_links(crowded.select("fp").repartition(tasks, "fp"), max_bits)
    low, high = (crowded.select(F.col("fp").alias(end), F.col("rep").alias(name)) for end, name in (("low", "a"), ("high", "b")))
    return ties.union(pairs.join(low, "low").join(high, "high").select("a", "b"))


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per input row: the id, fingerprint (16 hex digits) and component_id, the smallest id reachable over links."""
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words)).select("id", "fp", part("id"))
    groups = stored(marked.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("rep"), parts_met()))
    # An id that occurs with several fingerprints ties them together.
    several = marked.groupBy("id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high").select("id")
    same_id = marked.join(several, "id").join(groups, "fp").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    found = components(fingerprint_links(groups, max_bits).union(same_id))
    by_fp = groups.join(found, groups["rep"] == found["node"], "left").select("fp", "_parts", F.coalesce("component", "rep").alias("component_id"))
    return join_groups(marked, by_fp, ["fp"], "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The input without documents that are near duplicates of one with a smaller id."""
    marked = near_duplicate_components(docs, id_col, text_col, shingle_words, max_bits)
    dropped = marked.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
