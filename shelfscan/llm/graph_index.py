"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

The vectors come in random order. Each layer is a graph over a prefix of them, sixteen times
as long as the one above; the smallest layer is searched in full. A search enters a layer at
the best places of the layer above and follows links for many queries at once. An index
without links compares every vector.
"""

from __future__ import annotations

import numpy as np

_FULL_SEARCH = 256
_LAYER_FACTOR = 16
_LINKS = 16
_BUILD_BEAM = 48
_ENTRIES = 8
_EXPANDED = 4
# Queries are searched together as long as their marks of seen vectors fit in so many bytes.
_SEEN_BYTES = 1 << 25


def _best(ids: np.ndarray, scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    if scores.shape[1] > size:
        top = np.argpartition(-scores, size - 1, axis=1)[:, :size]
        ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class GraphIndex:
    def __init__(self, vectors: np.ndarray):
        """``vectors``: float32 rows of length 1 in random order."""
        self.vectors = vectors
        n = len(vectors)
        self.upper = GraphIndex(vectors[:n // _LAYER_FACTOR]) if n > _FULL_SEARCH else None
        if self.upper is None:
            return
        # Half of the places hold a vector's own links, half those that other vectors made to it.
        self.links = np.full((n, 2 * _LINKS), -1, np.int32)
        self._received = np.zeros(n, np.int64)
        known = len(self.upper.vectors)
        self._insert(np.arange(known), *self.upper.search(vectors[:known], _BUILD_BEAM))
        while known < n:
            new = np.arange(known, min(n, known + max(128, known // 4)))
            ids, scores = self.search(vectors[new], _BUILD_BEAM)
            # An exact search, a part at a time: all cosines of the new vectors at once would
            # take memory with the square of their number.
            near, near_scores = self.restore(vectors[new], {}).search(vectors[new], _LINKS)
            self._insert(new, np.concatenate([ids, known + near], axis=1), np.concatenate([scores, near_scores], axis=1))
            known = int(new[-1]) + 1

    def without_links(self) -> GraphIndex:
        """An exact index over the same vectors."""
        return self.restore(self.vectors, {})

    def arrays(self) -> dict[str, np.ndarray]:
        """The links of every layer, by name."""
        return {} if self.upper is None else {f"links_{len(self.vectors)}": self.links} | self.upper.arrays()

    @classmethod
    def restore(cls, vectors: np.ndarray, arrays: dict[str, np.ndarray]) -> GraphIndex:
        """The index over ``vectors`` with the links that ``arrays`` gave, if any."""
        index = cls.__new__(cls)
        index.vectors, index.upper = vectors, None
        if f"links_{len(vectors)}" in arrays:
            index.links = arrays[f"links_{len(vectors)}"]
            index.upper = cls.restore(vectors[:len(vectors) // _LAYER_FACTOR], arrays)
        return index

    def _insert(self, new: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Link each new vector to near ones that are nearer to it than to each other."""
        scores = np.where((ids == new[:, None]) | (ids < 0), -np.inf, scores)
        ids, scores = _best(ids, scores, _BUILD_BEAM)
        for part in range(0, len(new), 512):
            i, s = ids[part:part + 512], scores[part:part + 512]
            near = self.vectors[i]
            between = near @ near.transpose(0, 2, 1)
            chosen = np.zeros(i.shape, bool)
            for c in range(i.shape[1]):
                covered = (np.where(chosen, between[:, c], -np.inf) > s[:, c, None]).any(axis=1)
                chosen[:, c] = ~covered & np.isfinite(s[:, c]) & (chosen.sum(axis=1) < _LINKS)
            row, column = np.nonzero(chosen)
            self.links[new[part + row], chosen.cumsum(axis=1)[row, column] - 1] = i[row, column]
            target, source = i[row, column], new[part + row]
            order = np.argsort(target, kind="stable")
            target, source = target[order], source[order]
            nth = np.arange(len(target)) - np.searchsorted(target, target)
            self.links[target, _LINKS + (self._received[target] + nth) % _LINKS] = source
            np.add.at(self._received, target, 1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors that were found for each query, best first: numbers
        (-1 where there are fewer) and cosines."""
        beam = min(beam, len(self.vectors))
        # Comparing all vectors takes a cosine and a number for each, not only a mark.
        search, size = (self._compare, 16) if self.upper is None else (self._follow, 1)
        step = max(1, min(1024, _SEEN_BYTES // (size * max(1, len(self.vectors)))))
        found = [search(queries[part:part + step], beam) for part in range(0, len(queries), step)]
        if not found:
            return np.zeros((0, beam), np.int32), np.zeros((0, beam), np.float32)
        return np.concatenate([ids for ids, _ in found]), np.concatenate([scores for _, scores in found])

    def _compare(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        scores = queries @ self.vectors.T
        return _best(np.broadcast_to(np.arange(len(self.vectors), dtype=np.int32), scores.shape), scores, beam)

    def _follow(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        row = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column is for no link
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int32)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        first, first_scores = self.upper.search(queries, min(_ENTRIES, beam))
        ids[:, :first.shape[1]], scores[:, :first.shape[1]] = first, first_scores
        seen[row, first] = True
        done = ids < 0
        active = np.arange(len(queries))
        while len(active):
            at = np.argsort(done[active], axis=1, kind="stable")[:, :_EXPANDED]  # the best open ones
            usable = ~np.take_along_axis(done[active], at, 1)
            from_ids = np.where(usable, np.take_along_axis(ids[active], at, 1), -1)
            done[active[:, None], at] = True
            new = np.where(from_ids[..., None] >= 0, self.links[from_ids], -1).reshape(len(active), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            near = np.einsum("qd,qnd->qn", queries[active], self.vectors[new])
            near = np.where(new >= 0, near, -np.inf)
            all_ids = np.concatenate([ids[active], new], axis=1)
            all_scores = np.concatenate([scores[active], near], axis=1)
            all_done = np.concatenate([done[active], new < 0], axis=1)
            top = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            ids[active] = np.take_along_axis(all_ids, top, 1)
            scores[active] = np.take_along_axis(all_scores, top, 1)
            done[active] = np.take_along_axis(all_done, top, 1)
            active = active[~done[active].all(axis=1)]
        return ids, scores
