"""Nearest neighbours of many vectors, from an index of one small-world graph per shard.

Rows are dealt into shards by their id, so copies of a vector spread over all
of them; within a shard, equal vectors are one node with several ids. The index
is a table with one row per node: its ids, its vector and its links. It can be
stored and searched again.

A search sends every query to every shard and keeps the nearest that any of them
found. A task reads one shard after the other, each followed by its queries as a
stream, so it never holds more than one graph and one batch of queries. The
number of shards grows with the square root of the table while a graph fits in
a task's memory; so do the searches per query.

Distances are Euclidean, in double precision, between the original vectors.

Defined cases: rows without an id take no part; nor do vectors that are NULL,
all zeros, or hold NULL or non-finite entries. Shorter vectors count as filled
up with zeros. Of queries that share an id, the one with the smallest vector is
answered. A result names each id once, with its nearest vector, and never the
query's own id. Equally near rows are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavespark.llm.frames import written
from wavespark.llm.small_world import PLACES, SmallWorld
from wavespark.llm.vectors import is_finite, to_matrix

#: Rows that one graph may hold, and what the square root of the number of rows is divided by to get that of shards.
MOST_ROWS, ROOT_SHARE = 1 << 20, 32
NEIGHBOURS = 10
#: Queries that a task answers at a time.
ASKED_AT_ONCE = 512


def can_be_compared(vector: Column) -> Column:
    return is_finite(vector) & F.exists(vector, lambda c: c != 0)


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard and distinct vector: shard, node, ids, vector, and links, the node's neighbours in every layer."""
    usable = rows.where(can_be_compared(F.col(vector_col)) & F.col(id_col).isNotNull())
    usable = usable.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double")).alias("vector"))
    n, dims = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(1, ceil(n / MOST_ROWS), ceil(sqrt(n) / ROOT_SHARE))
    kind = usable.schema["id"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        # Adding 0 turns negative zeros into plain ones, so that equal vectors have equal bytes.
        vectors = to_matrix(table["vector"].chunk(0), dims) + 0.0
        _, first, node = np.unique(vectors.view(f"V{8 * dims}")[:, 0], return_index=True, return_inverse=True)
        place = np.random.default_rng(len(first)).permutation(len(first))
        node, distinct = place[node], vectors[first[np.argsort(place)]]
        # Around the mean, the graph's single precision wastes no digits.
        layers = SmallWorld(distinct - distinct.mean(axis=0)).layers
        offsets = np.append(0, np.cumsum(np.bincount(node))).astype(np.int32)
        ids = table["id"].chunk(0).take(pa.array(np.argsort(node, kind="stable")))
        return pa.table(
            {
                "shard": pa.array([table["shard"][0].as_py()] * len(distinct), pa.int32()),
                "node": pa.array(range(len(distinct)), pa.int32()),
                "ids": pa.ListArray.from_arrays(pa.array(offsets), ids),
                "vector": pa.ListArray.from_arrays(pa.array(np.arange(0, distinct.size + 1, dims), pa.int32()), pa.array(distinct.ravel())),
                "links": pa.array([b"".join(layer[i].tobytes() for layer in layers if i < len(layer)) for i in range(len(distinct))], pa.binary()),
            }
        )

    dealt = usable.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "*").repartition(shards, "shard")
    return dealt.groupBy("shard").applyInArrow(build, f"shard int, node int, ids array<{kind}>, vector array<double>, links binary")


class _Shard:
    """One shard of an index in memory."""

    def __init__(self, rows: pa.Table, dims: int):
        rows = rows.combine_chunks()
        self.vectors = to_matrix(rows["vector"].chunk(0), dims)
        ids = rows["ids"].chunk(0)
        self.first, self.ids = np.asarray(ids.offsets) - ids.offsets[0].as_py(), ids.flatten().to_numpy(zero_copy_only=False)
        links = np.frombuffer(b"".join(rows["links"].to_pylist()), dtype=np.int32).reshape(-1, PLACES)
        sizes, levels = SmallWorld.layer_sizes(len(rows)), np.zeros(len(rows), dtype=int)
        for n in sizes:
            levels[:n] += 1
        begin = np.cumsum(levels) - levels
        self.middle = self.vectors.mean(axis=0)
        self.graph = SmallWorld(self.vectors - self.middle, [links[begin[:n] + level] for level, n in enumerate(sizes)])

    def answer(self, names: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query its k nearest ids, as three columns: the query's place, the id, the distance."""
        nodes = self.graph.search(queries - self.middle)
        row, at = np.nonzero(nodes >= 0)
        node = nodes[row, at]
        distance = np.sqrt(((self.vectors[node] - queries[row]) ** 2).sum(axis=1))
        # A node's ids are in order, so its first k and one, which may be the query's own, are enough.
        many = np.minimum(self.first[node + 1] - self.first[node], k + 1)
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        row, distance, found = np.repeat(row, many), np.repeat(distance, many), self.ids[np.repeat(self.first[node], many) + place]
        _, number = np.unique(found, return_inverse=True)
        order = np.lexsort((number, distance, row))
        order = order[found[order] != names[row[order]]]
        # An id that occurs with several vectors counts with the nearest of them.
        pair = row[order] * (number.max(initial=0) + 1) + number[order]
        order = order[np.sort(np.unique(pair, return_index=True)[1])]
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        order = order[rank < k]
        return row[order], found[order], distance[order]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows in order, cut where the shard changes or its queries begin: the shard, whether these are queries, the rows."""
    for batch in batches:
        shard, asks = batch["shard"].to_numpy(), batch["node"].is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shard)]):
            if a < b:
                yield int(shard[a]), bool(asks[a]), batch.slice(a, b - a)


def search(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """For each query its k nearest rows of a stored index: query_id, rank from 1, the id, and score, the distance."""
    asked = queries.where(can_be_compared(F.col(vector_col)) & F.col(id_col).isNotNull())
    asked = asked.groupBy(F.col(id_col).alias("id")).agg(F.min(F.transform(vector_col, lambda c: c.cast("double"))).alias("vector"))
    shards, dims = index.agg(F.max("shard") + 1, F.max(F.size("vector"))).first()
    dims = max(dims or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards = shards or 1
    kind = asked.schema["id"].dataType.simpleString()
    everywhere = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(None).cast("int").alias("node"),
        F.array("id").alias("ids"),
        "vector",
        F.lit(None).cast("binary").alias("links"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, shard = None, [], None
        for number, asks, rows in _runs(batches):
            if number != at:
                at, nodes, shard = number, [], None
            if not asks:
                nodes.append(rows)
                continue
            if nodes:
                shard, nodes = _Shard(pa.Table.from_batches(nodes), dims), []
            for i in range(0, len(rows) if shard else 0, ASKED_AT_ONCE):
                some = rows.slice(i, ASKED_AT_ONCE)
                names = some["ids"].flatten()
                row, found, distance = shard.answer(names.to_numpy(zero_copy_only=False), to_matrix(some["vector"], dims), k)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(row)), pa.array(found, names.type), pa.array(distance)], ["query_id", "id", "score"])

    # Within a shard, nodes come in their order and then the queries.
    lined_up = index.union(everywhere).repartition(shards, "shard").sortWithinPartitions("shard", F.col("node").asc_nulls_last())
    found = lined_up.mapInArrow(run, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_rows(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """Index the rows and search them: see `search`."""
    return search(written(build_index(rows, id_col, vector_col), "vector-index"), queries, id_col, vector_col, k)
