"""A cover tree over vectors of equal length, searched for inner products within given windows.

Vectors get one more component, so that all of them are as long as the longest. Then the inner product with a query depends
on the distance to it alone, and a node's covering radius bounds the products of everything below it from both sides.

The root covers all vectors. On each level a centre keeps the vectors within half the radius so far; of the others, one after
the other becomes a centre of its own and takes those within that radius. Every vector is one node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF = 16  # vectors that hang below their centre without further levels
BATCH = 64  # possible centres whose distances are computed together
ROUNDING = 1e-6  # of the vectors' length, added to every radius


@dataclass(frozen=True)
class CoverTree:
    """Nodes level by level: the children of ``i`` are ``first[i]`` to ``first[i + 1]``, and all below is within ``reach[i]``."""

    order: np.ndarray  # the vector's row in the matrix that the tree was built from
    first: np.ndarray
    reach: np.ndarray
    length: float


def _distances(points: np.ndarray, rows: np.ndarray, others: np.ndarray, length: float) -> np.ndarray:
    products = points[rows] @ points[others].T
    return np.sqrt(np.maximum(2 * (length**2 - products), 0))


def _centres(
    points: np.ndarray, rest: np.ndarray, radius: float, length: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``centre, members, distances``, until each row of ``rest`` is a centre or within ``radius`` of one."""
    while len(rest):
        distances = _distances(points, rest[:BATCH], rest, length)
        free = np.ones(len(rest), bool)
        for i, centre in enumerate(rest[:BATCH]):
            if free[i]:
                free[i] = False
                inside = free & (distances[i] <= radius)
                free &= ~inside
                yield centre, rest[inside], distances[i, inside]
        rest = rest[free]


def build(vectors: np.ndarray, length: float) -> CoverTree:
    """The tree of at least one vector; none is longer than ``length``."""
    vectors = vectors.astype(np.float64)
    added = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    points = np.hstack([vectors, added[:, None]])
    reach, children = np.zeros(len(points)), [[] for _ in points]
    members = np.arange(1, len(points))
    waiting = [(0, members, _distances(points, np.array([0]), members, length)[0])]
    while waiting:
        centre, members, distances = waiting.pop()
        if not len(members):
            continue
        farthest = distances.max()
        reach[centre] = max(reach[centre], farthest)
        if len(members) <= LEAF or farthest <= ROUNDING * length:
            children[centre].extend(members)
            continue
        near = distances <= farthest / 2
        for part in _centres(points, members[~near], farthest / 2, length):
            children[centre].append(part[0])
            waiting.append(part)
        waiting.append((centre, members[near], distances[near]))
    order, first = [0], [1]
    for node in order:
        order.extend(children[node])
        first.append(len(order))
    order = np.array(order)
    return CoverTree(order, np.array(first), reach[order] + ROUNDING * length, length)


class _Window:
    """The k best scores from ``low`` to ``high``; of equal ones those with the smallest ids."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if not inside.any():
            return
        scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.low = max(self.low, self.scores[-1])


def descend(
    tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, valid: np.ndarray, query: np.ndarray,
    windows: list[tuple[float, float]], k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """``scores, ids`` of the ``k`` highest inner products with ``query`` in each window, bounds included.

    ``vectors``, ``ids`` and ``valid`` are in the tree's order; rows that aren't ``valid`` are no results. The node with the
    highest bound comes first. Nodes outside all windows, or below the results so far, are skipped with all they cover.
    """
    found = [_Window(low, high, k) for low, high in windows]
    size = float(np.sqrt(query @ query))

    def look(start: int, end: int) -> None:
        scores = vectors[start:end] @ query
        open_ = valid[start:end] & (scores >= min(w.low for w in found)) & (scores <= max(w.high for w in found))
        if open_.any():
            for window in found:
                window.offer(scores[open_], ids[start:end][open_])
        inner = np.flatnonzero(tree.first[start + 1 : end + 1] > tree.first[start:end])
        if not len(inner):
            return
        reach, scores = tree.reach[start + inner], scores[inner]
        if size and tree.length:
            away = np.sqrt(np.maximum(2 * tree.length * (tree.length - scores / size), 0))
            nearest, farthest = np.maximum(away - reach, 0), away + reach
            highest = size * (tree.length - nearest**2 / (2 * tree.length)) + 1e-6 * size
            lowest = size * (tree.length - farthest**2 / (2 * tree.length)) - 1e-6 * size
        else:
            highest = lowest = np.zeros(len(inner))
        useful = np.any([(highest >= w.low) & (lowest <= w.high) for w in found], axis=0)
        for node in np.flatnonzero(useful):
            heapq.heappush(heap, (-highest[node], lowest[node], start + inner[node]))

    heap: list[tuple[float, float, int]] = []
    look(0, 1)
    while heap:
        highest, lowest, node = heapq.heappop(heap)
        if any(-highest >= w.low and lowest <= w.high for w in found):
            look(tree.first[node], tree.first[node + 1])
    return [(w.scores, w.ids) for w in found]
