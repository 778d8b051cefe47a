"""A cover tree that finds the largest inner products within given bounds, for numpy code inside tasks.

Vectors are lifted by one coordinate onto a sphere, so that all are equally
long and the inner product with a query depends on an angle alone. Each node
covers its members within a measured angle around one of them; that angle
bounds the inner products of all members from above and from below. A query
opens nodes in the order of their upper bounds, never those that lie wholly
outside its bounds, and computes exact products in the leaves.
"""

from __future__ import annotations

import numpy as np

# A node of this many members or fewer is a leaf; larger ones get about two children for each such number.
LEAF = 768
CHILDREN = 64
# Bounds are widened by this share of the largest possible product, far above rounding errors.
SLACK = 1e-6


class CoverTree:
    """Whole-number ``vectors`` with ascending ``ids``; ties between equal products go to the smaller id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0.0)))
        lifted = np.column_stack([vectors.astype(float), np.sqrt(np.maximum(0.0, self.length**2 - squares))])
        self._lifted = lifted / (self.length or 1.0)
        self.centers: list[int] = []
        self.angles: list[float] = []
        self.children: list[np.ndarray] = []
        self.members: list[np.ndarray] = []
        if len(ids):
            self._grow(np.arange(len(ids)), 0)
        self._centers = vectors[self.centers].astype(float)
        self._angles = np.array(self.angles)
        del self._lifted

    def _grow(self, members: np.ndarray, center: int) -> int:
        """Add a node over ``members``, and below it nodes that cover them within half its angle."""
        node = len(self.centers)
        apart = np.arccos(np.clip(self._lifted[members] @ self._lifted[center], -1, 1))
        self.centers.append(center)
        self.angles.append(float(apart.max()))
        self.children.append(np.zeros(0, np.int64))
        self.members.append(members)
        if len(members) <= LEAF or apart.max() == 0:
            return node
        near = np.cos(apart.max() / 2)
        # The centre of the node leads its first child; others are led by what no child covers yet.
        nearest, owner = np.full(len(members), -2.0), np.zeros(len(members), np.int64)
        leaders: list[int] = []
        while len(leaders) < min(CHILDREN, 2 * len(members) // LEAF + 1) and nearest.min() < near:
            leaders.append(center if not leaders else int(members[nearest.argmin()]))
            cosine = self._lifted[members] @ self._lifted[leaders[-1]]
            closer = cosine > nearest
            nearest[closer], owner[closer] = cosine[closer], len(leaders) - 1
        parts = [(members[owner == k], leader) for k, leader in enumerate(leaders)]
        if max(len(part) for part, _ in parts) == len(members):
            return node
        self.children[node] = np.array([self._grow(part, leader) for part, leader in parts if len(part)])
        self.members[node] = members[:0]
        return node

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest product that members of ``nodes`` can have with each query."""
        largest = np.linalg.norm(queries, axis=1)[:, None] * self.length
        cosine = np.divide(queries @ self._centers[nodes].T, largest, out=np.zeros((len(queries), len(nodes))), where=largest > 0)
        angle = np.arccos(np.clip(cosine, -1, 1))
        low = largest * (np.cos(np.minimum(np.pi, angle + self._angles[nodes])) - SLACK)
        high = largest * (np.cos(np.maximum(0.0, angle - self._angles[nodes])) + SLACK)
        return low, high

    def largest(
        self, queries: np.ndarray, own_ids: np.ndarray, own_labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each span of ``low`` to ``high``, the ``count`` largest products of every query that lie in it.

        Only vectors of the query's own label count when ``same``, else only
        those of others; the query's own id never does. ``low`` and ``high``
        have a row per query and a column per span. Returns numbers of queries
        and spans, ids and products, one place in each array per hit.
        """
        n = max(1, len(self.ids))
        limit = int(np.linalg.norm(queries.astype(float), axis=1).max(initial=0.0) * self.length) + 2
        kind = np.int64 if limit * n < 1 << 62 else object
        # Exact in floating point while all products stay below 2 ** 53.
        exact = np.float64 if limit < 1 << 53 else object
        low, high = (np.clip(x, -limit, limit).astype(kind) for x in (low, high))
        low = np.where(low > high, limit, low)
        none = -limit * n - n
        best = np.full((*low.shape, count), none, dtype=kind)
        floats, numbers = queries.astype(float), queries.astype(exact)
        upper = np.full((len(queries), len(self.centers)), -np.inf)
        if len(self.ids) and len(queries):
            upper[:, 0] = np.inf
        ranks = np.arange(len(self.ids))[::-1].astype(kind)
        while upper.size:
            wanted = np.maximum(low, best.min(axis=2) // n).min(axis=1).astype(float)
            chosen = upper.argmax(axis=1)
            active = np.flatnonzero((upper.max(axis=1) >= wanted) & (upper.max(axis=1) > -np.inf))
            if not len(active):
                break
            for node in np.unique(chosen[active]).tolist():
                who = active[chosen[active] == node]
                upper[who, node] = -np.inf
                below = self.children[node]
                if len(below):
                    least, most = self._bounds(floats[who], below)
                    upper[np.ix_(who, below)] = np.where(least <= high[who].max(axis=1).astype(float)[:, None], most, -np.inf)
                    continue
                members = self.members[node]
                keys = (numbers[who] @ self.vectors[members].astype(exact).T).astype(kind) * n + ranks[members]
                fits = ((self.labels[members] == own_labels[who, None]) == same) & (self.ids[members] != own_ids[who, None])
                for span in range(low.shape[1]):
                    inside = fits & (keys >= low[who, span, None] * n) & (keys < (high[who, span, None] + 1) * n)
                    found = np.concatenate([best[who, span], np.where(inside, keys, none)], axis=1)
                    best[who, span] = np.sort(found, axis=1)[:, -count:]
        query, span, place = np.nonzero(best > none)
        keys = best[query, span, place]
        return query, span, self.ids[len(self.ids) - 1 - (keys % n).astype(np.int64)], keys // n
