"""A robust-pruned neighbour graph over a few thousand vectors, in numpy.

Every vector points at up to ``DEGREE`` others.  A greedy beam search finds
near vectors; pruning keeps the nearest of them and drops those that a kept one
already leads to, with a factor of slack, so that long edges survive too.
All searches of a block run side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Edges of a vector, vectors that a search keeps, and the slack in pruning.
DEGREE, BEAM, SLACK = 32, 64, 1.2
BLOCK = 256


def repeats(rows: np.ndarray) -> np.ndarray:
    """Which places hold a value that an earlier place of the same row holds."""
    order = np.argsort(rows, axis=1, kind="stable")
    ordered = np.take_along_axis(rows, order, axis=1)
    found = np.zeros(rows.shape, bool)
    np.put_along_axis(found, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
    return found


@dataclass
class VectorGraph:
    """Unused edges of a vector repeat another of its edges."""

    vectors: np.ndarray
    links: np.ndarray

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query and their squared distances, nearest first.

        Where fewer are within reach, the last places are at infinite distance and hold repeats.
        """
        n, rows = len(self.vectors), np.arange(len(queries))[:, None]
        beam = min(beam, n)
        found = np.tile(np.linspace(0, n - 1, beam if n <= 4 * beam else 16).astype(np.int64), (len(queries), 1))
        seen = np.zeros((len(queries), n), bool)
        seen[rows, found] = True

        def distance(to: np.ndarray) -> np.ndarray:
            apart = self.vectors[to] - queries[:, None]
            return np.einsum("qkd,qkd->qk", apart, apart)

        gap = distance(found)
        spread = np.zeros(found.shape, bool)
        while True:
            order = np.argsort(gap, axis=1, kind="stable")[:, :beam]
            found, gap, spread = found[rows, order], gap[rows, order], spread[rows, order]
            if spread.all():
                return found, gap
            nearest = np.argmax(~spread, axis=1)[:, None]
            spread[rows, nearest] = True
            to = self.links[found[rows, nearest][:, 0]]
            new = distance(to)
            new[seen[rows, to] | repeats(to)] = np.inf
            seen[rows, to] = True
            found, gap = np.concatenate([found, to], axis=1), np.concatenate([gap, new], axis=1)
            spread = np.concatenate([spread, np.isinf(new)], axis=1)

    def prune(self, points: np.ndarray, near: np.ndarray) -> None:
        """Links ``points`` to a diverse choice of the candidates ``near`` (nearest first matters not)."""
        rows = np.arange(len(points))
        others = self.vectors[near] - self.vectors[points][:, None]
        gap = (others**2).sum(axis=2)
        gap[near == points[:, None]] = np.inf
        between = np.einsum("qkd,qjd->qkj", others, others)
        norms = np.einsum("qkk->qk", between)
        between = norms[:, :, None] + norms[:, None, :] - 2 * between
        chosen = np.repeat(self.links[points][:, :1], self.links.shape[1], axis=1)
        left = gap.copy()
        for i in range(chosen.shape[1]):
            best = left.argmin(axis=1)
            some = np.isfinite(left[rows, best])
            chosen[some, i:] = near[rows, best][some, None]
            left[SLACK**2 * between[rows, best] <= gap] = np.inf
            left[rows, best] = np.inf
        self.links[points] = chosen


def build(vectors: np.ndarray, passes: int = 2, seed: int = 11) -> VectorGraph:
    rng, n = np.random.default_rng(seed), len(vectors)
    graph = VectorGraph(vectors, rng.integers(0, n, (n, min(DEGREE, max(1, n - 1)))))
    for _ in range(passes if n > 1 else 0):
        order = rng.permutation(n)
        for start in range(0, n, BLOCK):
            points = order[start : start + BLOCK]
            # a vector's edges so far stay candidates: the first ones lead anywhere and join groups that lie far apart
            graph.prune(points, np.concatenate([graph.search(vectors[points])[0], graph.links[points]], axis=1))
        # edges run both ways: offer each vector those that point at it, as far as there is room
        source, target = np.divmod(np.unique(np.arange(n)[:, None] * n + graph.links), n)
        source, target = source[(by := rng.permutation(len(target)))], target[by]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        offered = np.repeat(np.arange(n)[:, None], 2 * DEGREE, axis=1)
        fits = place < offered.shape[1]
        offered[target[fits], place[fits]] = source[fits]
        for start in range(0, n, BLOCK):
            points = np.arange(start, min(n, start + BLOCK))
            graph.prune(points, np.concatenate([graph.links[points], offered[points]], axis=1))
    return graph
