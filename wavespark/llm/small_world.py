"""A hierarchical navigable small-world graph over the vectors of one shard, as flat neighbour arrays.

Nodes stand in random order, and every layer holds the first sixteenth of the
nodes below it. A search compares the few nodes of the top layer, and walks from
the nearest of them down to the base, where it keeps the best candidates seen
so far and follows the links of the nearest that it hasn't followed yet.

All queries of a block take each step together, so the steps are array
operations. Nodes are inserted the same way, in blocks that search the graph
built so far and one another. A node is linked to near nodes that lie in
different directions; when a node's array of links is full, it keeps half.
"""

from __future__ import annotations

import numpy as np

#: Links per node: places in the array, how many a new node starts with, and how many stay when the array is full.
PLACES, FIRST_LINKS, KEPT_LINKS = 48, 16, 24
#: Each layer has this many times the nodes of the one above it; the top layer is compared as a whole.
LAYER_RATIO, TOP_NODES = 16, 64
#: Candidates kept while searching the base: to place a new node, and to answer a query. And on the way down.
BUILD_WIDTH, SEARCH_WIDTH, DOWN_WIDTH = 64, 128, 4
#: Nodes followed in one step, nodes inserted in one block, and bytes of notes on seen nodes for a block of queries.
STRIDE, BLOCK, NOTE_BYTES = 4, 1024, 64 << 20


class SmallWorld:
    """`points` are the nodes' vectors; `layers` their links, from the base up: one row per node, -1 in free places."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None):
        self.points = points.astype(np.float32)
        self.squares = np.einsum("nd,nd->n", self.points, self.points)
        self.layers = layers if layers is not None else [np.full((n, PLACES), -1, dtype=np.int32) for n in self.layer_sizes(len(points))]
        if layers is None:
            for level in reversed(range(len(self.layers))):
                self._fill(level)

    @staticmethod
    def layer_sizes(n: int) -> list[int]:
        """Nodes of each layer that has links, from the base up."""
        sizes = []
        while n > TOP_NODES:
            sizes.append(n)
            n = -(-n // LAYER_RATIO)
        return sizes

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """The nearest nodes found for each query, nearest first, and -1 where there are fewer than `width`."""
        block = max(1, NOTE_BYTES // (2 * len(self.points)))
        return np.concatenate([self._descend(queries[i : i + block].astype(np.float32), 0, width)[0] for i in range(0, len(queries), block)])

    def _descend(self, queries: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Search from the top down to a layer, whose best candidates are returned with their distances."""
        top = -(-len(self.layers[-1]) // LAYER_RATIO) if self.layers else len(self.points)
        distance = self.squares[:top] - 2 * queries @ self.points[:top].T
        nodes = np.argsort(distance, axis=1)[:, : width if level == len(self.layers) else DOWN_WIDTH].astype(np.int32)
        found = nodes, np.take_along_axis(distance, nodes, axis=1)
        for at in reversed(range(level, len(self.layers))):
            found = self._walk(self.layers[at], queries, *found, width if at == level else DOWN_WIDTH)
        return found

    def _walk(self, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, distances: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the given nodes until the `width` nearest seen have all been followed."""
        n = len(queries)
        found, distance = np.full((n, width), -1, dtype=np.int32), np.full((n, width), np.inf, dtype=np.float32)
        k = min(width, nodes.shape[1])
        found[:, :k], distance[:, :k] = nodes[:, :k], distances[:, :k]
        waits = np.isfinite(distance)
        noted = np.full((n, len(links)), -1, dtype=np.int16)
        noted[np.arange(n)[:, None], found[:, :k]] = 0
        place = np.arange(STRIDE * links.shape[1], dtype=np.int16)
        going = np.arange(n)
        while len(going):
            own = distance[going]
            next_ = np.argpartition(np.where(waits[going], own, np.inf), min(STRIDE, width - 1), axis=1)[:, :STRIDE]
            follow = waits[going[:, None], next_]
            waits[going[:, None], next_] = False
            near = np.where(follow[:, :, None], links[found[going[:, None], next_]], -1).reshape(len(going), -1)
            # A node counts once, and in one place only if several of the nodes followed link to it.
            row, at = np.nonzero((near >= 0) & (noted[going[:, None], near] < 0))
            node = near[row, at]
            noted[going[row], node] = place[at]
            once = noted[going[row], node] == place[at]
            row, at, node = row[once], at[once], node[once]
            new = np.full(near.shape, np.inf, dtype=np.float32)
            new[row, at] = self.squares[node] - 2 * np.einsum("kd,kd->k", self.points[node], queries[going[row]])
            both = np.concatenate((own, new), axis=1)
            best = np.argpartition(both, width - 1, axis=1)[:, :width]
            distance[going] = np.take_along_axis(both, best, axis=1)
            found[going] = np.take_along_axis(np.concatenate((found[going], near), axis=1), best, axis=1)
            waits[going] = np.take_along_axis(np.concatenate((waits[going], np.isfinite(new)), axis=1), best, axis=1)
            going = going[waits[going].any(axis=1)]
        order = np.argsort(distance, axis=1)
        distance = np.take_along_axis(distance, order, axis=1)
        return np.where(np.isfinite(distance), np.take_along_axis(found, order, axis=1), -1), distance

    def _fill(self, level: int) -> None:
        """Link the nodes of a layer, in blocks that are never larger than what is linked already."""
        links = self.layers[level]
        if level + 1 < len(self.layers):
            done = len(self.layers[level + 1])
            links[:done] = self.layers[level + 1]
        else:
            done = -(-len(links) // LAYER_RATIO)
            self._link(links, 0, done, np.full((done, 0), -1, dtype=np.int32))
        while done < len(links):
            end = min(len(links), 2 * done, done + BLOCK)
            near, _ = self._descend(self.points[done:end], level, BUILD_WIDTH)
            self._link(links, done, end, near)
            done = end

    def _link(self, links: np.ndarray, begin: int, end: int, near: np.ndarray) -> None:
        """Link the nodes of a block to candidates, to one another, and back."""
        own = self.points[begin:end]
        peers = self.squares[begin:end] - 2 * own @ own.T
        np.fill_diagonal(peers, np.inf)
        k = min(FIRST_LINKS, end - begin - 1)
        nearest = np.argpartition(peers, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((end - begin, 0), dtype=np.int64)
        chosen = self._spread_out(np.arange(begin, end), np.concatenate((near, (nearest + begin).astype(np.int32)), axis=1), FIRST_LINKS)
        links[begin:end, : chosen.shape[1]] = chosen
        source, at = np.nonzero(chosen >= 0)
        target, source = chosen[source, at], (source + begin).astype(np.int32)
        fresh = ~(links[target] == source[:, None]).any(axis=1)
        self._add(links, target[fresh], source[fresh])

    def _add(self, links: np.ndarray, target: np.ndarray, source: np.ndarray) -> None:
        """Add a link from each target to its source."""
        while len(target):
            order = np.argsort(target, kind="stable")
            target, source = target[order], source[order]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            used = (links[nodes] >= 0).sum(axis=1)
            full = used + np.minimum(count, PLACES - KEPT_LINKS) > PLACES
            if full.any():
                kept = self._spread_out(nodes[full], links[nodes[full]], KEPT_LINKS)
                links[nodes[full]] = -1
                links[nodes[full], : kept.shape[1]] = kept
                used[full] = (kept >= 0).sum(axis=1)
            # What doesn't fit at once is added in the next turn.
            rank = np.arange(len(target)) - np.repeat(first, count)
            fits = rank < np.repeat(PLACES - used, count)
            links[target[fits], (np.repeat(used, count) + rank)[fits]] = source[fits]
            target, source = target[~fits], source[~fits]

    def _spread_out(self, nodes: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
        """Up to k candidates per node: first those nearer to the node than to any chosen before, then the nearest others."""
        chosen = []
        for i in range(0, len(nodes), BLOCK):
            own, some = nodes[i : i + BLOCK], near[i : i + BLOCK]
            points = self.points[some]
            distance = self.squares[some] + self.squares[own][:, None] - 2 * np.einsum("nkd,nd->nk", points, self.points[own])
            distance[some < 0] = np.inf
            order = np.argsort(distance, axis=1)
            some, distance = np.take_along_axis(some, order, axis=1), np.take_along_axis(distance, order, axis=1)
            points = np.take_along_axis(points, order[:, :, None], axis=1)
            square = self.squares[some]
            between = square[:, :, None] + square[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
            taken = np.zeros(some.shape, dtype=bool)
            for j in range(some.shape[1]):
                taken[:, j] = np.isfinite(distance[:, j]) & ~(taken[:, :j] & (between[:, :j, j] < distance[:, j, None])).any(axis=1)
            best = np.argsort(~taken, axis=1, kind="stable")[:, :k]
            chosen.append(np.where(np.isfinite(np.take_along_axis(distance, best, axis=1)), np.take_along_axis(some, best, axis=1), -1))
        return np.concatenate(chosen)
