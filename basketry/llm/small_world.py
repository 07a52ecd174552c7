"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy.

Whole batches of vectors are inserted or searched at once: each step expands the best open node of every
search beam together.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16


class SmallWorldGraph:
    """Layers of neighbour lists; layer 0 holds every vector, each next one about a sixteenth of the last."""

    #: The beam that searches for links start with.
    beam = 16

    def __init__(self, vectors: np.ndarray, parts: tuple | None = None, beam: int = 48, seed: int = 11):
        """Build the graph, or take the ``parts`` of one that was built over the same vectors."""
        self.vectors = vectors
        if parts:
            self.entries, layers = parts
            self.layers = [layer.astype(np.int64) for layer in layers]
            return
        n = len(vectors)
        heights = np.random.default_rng(seed).geometric(1 - 1 / DEGREE, n) - 1
        self.layers: list[np.ndarray] = []
        self.entries = np.flatnonzero(heights == heights.max())[:1] if n else np.zeros(0, np.int64)
        for height in range(int(heights.max(initial=0)) + 1):
            self.layers.append(np.full((n, 2 * DEGREE), -1, dtype=np.int64))
            members = np.flatnonzero(heights >= height)
            done = min(len(members), 64)
            self._link(height, members[:done], None, members[:done])
            while done < len(members):
                batch = members[done : done + min(done, 512)]
                near, _ = self._walk(height, self.vectors[batch], np.repeat(members[:1], len(batch)), beam)
                self._link(height, batch, near, batch)
                done += len(batch)

    def parts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Entry node and neighbour lists, to store beside the vectors."""
        return self.entries, [layer.astype(np.int32) for layer in self.layers]

    def _choose(self, nodes: np.ndarray, options: np.ndarray, keep: int) -> np.ndarray:
        """Neighbours in different directions first, then the nearest of the rest."""
        sims = np.einsum("nd,nod->no", self.vectors[nodes], self.vectors[options])
        sims[(options < 0) | (options == nodes[:, None])] = -np.inf
        order = np.argsort(-sims, axis=1, kind="stable")
        options, sims = np.take_along_axis(options, order, 1), np.take_along_axis(sims, order, 1)
        repeated = np.zeros(options.shape, dtype=bool)
        for j in range(1, options.shape[1]):
            repeated[:, j] = (options[:, :j] == options[:, j : j + 1]).any(axis=1)
        sims[repeated] = -np.inf
        between = np.einsum("nad,nbd->nab", self.vectors[options], self.vectors[options])
        spread = np.zeros(options.shape, dtype=bool)
        for j in range(options.shape[1]):
            covered = (spread & (between[:, j] > sims[:, j : j + 1])).any(axis=1)
            spread[:, j] = ~covered & np.isfinite(sims[:, j])
        rank = np.where(np.isfinite(sims), np.arange(options.shape[1]) + np.where(spread, 0, options.shape[1]), 10**9)
        best = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(rank, best, 1) < 10**9, np.take_along_axis(options, best, 1), -1)

    def _link(self, height: int, nodes: np.ndarray, near: np.ndarray | None, peers: np.ndarray) -> None:
        """Link new nodes to what their searches found and to each other, and link back."""
        layer = self.layers[height]
        sims = self.vectors[nodes] @ self.vectors[peers].T
        close = peers[np.argsort(-sims, axis=1)[:, : DEGREE + 1]]
        options = close if near is None else np.concatenate([near, close], axis=1)
        chosen = self._choose(nodes, options, DEGREE)
        layer[nodes, : chosen.shape[1]] = chosen
        source, column = np.nonzero(chosen >= 0)
        target, source = chosen[source, column], nodes[source]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[target], self.vectors[source]), target))
        target, source = target[order], source[order]
        hubs, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        incoming = np.full((len(hubs), 2 * DEGREE), -1, dtype=np.int64)
        fits = place < 2 * DEGREE
        incoming[np.repeat(np.arange(len(hubs)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(hubs), 512):
            some = hubs[at : at + 512]
            links = self._choose(some, np.concatenate([layer[some], incoming[at : at + 512]], axis=1), 2 * DEGREE)
            layer[some] = -1
            layer[some, : links.shape[1]] = links

    def _walk(self, height: int, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes and similarities in each query's beam when all of it is expanded."""
        layer, n = self.layers[height], len(queries)
        rows = np.arange(n)
        nodes, sims = np.full((n, beam), -1, dtype=np.int64), np.full((n, beam), -np.inf)
        is_open = np.zeros((n, beam), dtype=bool)
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        nodes[:, 0], sims[:, 0], is_open[:, 0] = starts, np.einsum("nd,nd->n", queries, self.vectors[starts]), True
        seen[rows, starts] = True
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[rows], sims[rows], -np.inf).argmax(axis=1)
            is_open[rows, best] = False
            found = layer[nodes[rows, best]]
            new = (found >= 0) & ~seen[rows[:, None], found]
            seen[np.repeat(rows, new.sum(axis=1)), found[new]] = True
            value = np.where(new, np.einsum("nd,nfd->nf", queries[rows], self.vectors[found]), -np.inf)
            merged = np.concatenate([sims[rows], value], axis=1)
            top = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
            sims[rows] = np.take_along_axis(merged, top, 1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], found], axis=1), top, 1)
            is_open[rows] = np.take_along_axis(np.concatenate([is_open[rows], new], axis=1), top, 1) & np.isfinite(sims[rows])
        return np.where(np.isfinite(sims), nodes, -1), sims

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``beam`` nearest vectors of each query and their similarities; -1 fills empty places."""
        starts = np.repeat(self.entries, len(queries))
        for height in range(len(self.layers) - 1, 0, -1):
            nodes, sims = self._walk(height, queries, starts, 4)
            starts = nodes[np.arange(len(queries)), sims.argmax(axis=1)]
        return self._walk(0, queries, starts, beam)
