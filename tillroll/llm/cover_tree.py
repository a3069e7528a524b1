"""Cover trees over integer vectors, and exact top-k search with two of them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 96


@dataclass
class Node:
    """Rows of a matrix within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree whose nodes' children cover them with balls of about half the radius."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    far = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(far.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = far, np.zeros(len(rows), np.int64)
    count = 1
    # In many dimensions few balls of half the radius hold much, so their number is bounded.
    while nearest.max() > node.radius / 2 and count < 8:
        away = np.sqrt(((points[rows] - points[rows[int(nearest.argmax())]]) ** 2).sum(axis=1))
        owner[away < nearest] = count
        nearest = np.minimum(nearest, away)
        count += 1
    for i in range(count):
        own = rows[owner == i]
        # The ball's centre leads its rows, so that it stays the child's centre.
        lead = int(nearest[owner == i].argmin())
        node.children.append(build_tree(points, np.concatenate([own[lead:lead + 1], np.delete(own, lead)])))
    return node


def most_possible(centre_a, radius_a: float, centre_b, radius_b: float) -> float:
    """An upper bound of the inner product of two vectors from two balls."""
    bound = (centre_a @ centre_b + np.linalg.norm(centre_a) * radius_b + np.linalg.norm(centre_b) * radius_a
             + radius_a * radius_b)
    return float(bound + 1e-9 * abs(bound) + 1e-6)


class Best:
    """The k highest scores per query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int, floor: np.ndarray) -> None:
        self.own, self.floor = queries, floor.astype(np.float64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        """The score below which nothing can enter any of these queries' lists."""
        return float(np.maximum(self.scores[rows, -1], self.floor[rows]).min())

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take the scores of all pairs of queries ``rows`` and candidates ``ids``."""
        scores = np.where(self.own[rows][:, None] == ids[None, :], -np.inf, scores)
        every = np.concatenate([self.scores[rows], scores], axis=1)
        names = np.concatenate([self.ids[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(every, order, axis=1)
        self.ids[rows] = np.take_along_axis(names, order, axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int,
           floor: np.ndarray) -> Best:
    """The k best inner products of each query, apart from scores below its ``floor``.

    Vectors hold whole numbers as doubles; results are exact while products
    stay below 2**53.
    """
    best = Best(query_ids, k, floor)
    stack = [(build_tree(queries), build_tree(data))]
    while stack:
        q, d = stack.pop()
        if most_possible(q.centre, q.radius, d.centre, d.radius) < best.worst(q.rows):
            continue
        if not q.children and not d.children:
            best.add(q.rows, ids[d.rows], queries[q.rows] @ data[d.rows].T)
        elif q.children and (not d.children or q.radius > d.radius):
            stack += [(c, d) for c in q.children]
        else:
            # The most promising part comes last and so is searched first.
            stack += [(q, c) for c in sorted(d.children, key=lambda c: float(c.centre @ q.centre))]
    return best
