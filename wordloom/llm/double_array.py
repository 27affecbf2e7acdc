"""Double-array tries: a child is found by one addition and one comparison.

The child of node ``s`` by id ``c`` is node ``t = BASE[s] + c`` if ``CHECK[t] == s``. The ids
should be dense, that is numbered without large gaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ROOT, FREE = 0, -1
# Free places tried for a node with several children before they go to the end.
TRIES = 16


def dense_ids(elements: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Numbers for the elements of sorted sequences, by first appearance: first elements first, then second ones."""
    by_depth = np.argsort(np.arange(len(elements)) - np.repeat(np.cumsum(lengths) - lengths, lengths), kind="stable")
    ids = np.empty(len(elements), np.int64)
    ids[by_depth] = elements.take(pa.array(by_depth)).dictionary_encode().indices.to_numpy()
    return ids


class DoubleArray:
    """A trie of sequences of ids, packed level by level.

    ``ids`` holds the sequences one after another, ``lengths`` the length of each. Sequences
    with a common beginning must be neighbours, as in sorted order. ``nodes`` tells the node
    that each element of ``ids`` leads to. The arrays stay short if most nodes have children with
    neighbouring ids; :func:`dense_ids` gives such ids.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(len(ids) + 2, np.int64)
        self.check = np.full(len(ids) + 2, FREE)
        self.check[ROOT] = ROOT
        # The lowest place that may be free, and the one from which all are.
        self._lowest = self._end = ROOT + 1
        self.nodes = np.zeros(len(ids), np.int64)
        starts = np.cumsum(lengths) - lengths
        alive, at, depth = np.flatnonzero(lengths > 0), np.full(len(lengths), ROOT), 0
        while len(alive):
            places = starts[alive] + depth
            parent, by = at[alive], ids[places]
            new = np.flatnonzero((np.diff(parent, prepend=-1) != 0) | (np.diff(by, prepend=-1) != 0))
            self._insert(parent[new], by[new])
            at[alive] = self.nodes[places] = self.follow(parent, by)
            depth += 1
            alive = alive[lengths[alive] > depth]

    def follow(self, nodes: np.ndarray, by: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by the ids ``by``, ``FREE`` where there is none."""
        found = self.base[nodes] + by
        within = (found > ROOT) & (found < len(self.check))
        return np.where(within & (self.check[found * within] == nodes), found, FREE)

    def _free(self, count: int) -> np.ndarray:
        """The lowest ``count`` free places, searched in parts of growing length."""
        length = 4 * count + 64
        while True:
            free = self._lowest + np.flatnonzero(self.check[self._lowest : self._lowest + length] == FREE)
            if len(free) >= count:
                self._lowest = int(free[0])
                return free[:count]
            if self._lowest + length >= len(self.check):
                self._grow(len(self.check) + count)
            length *= 2

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, len(self.check) * 5 // 4) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def _insert(self, parent: np.ndarray, by: np.ndarray) -> None:
        """Add children to nodes that have none yet; those of one node are neighbours."""
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        count = np.diff(first, append=len(parent))
        for start, size in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            away = by[start : start + size] - by[start : start + size].min()
            span = int(away.max()) + 1
            places = self._free(TRIES)
            self._grow(int(places[-1]) + span)
            fits = (self.check[places[:, None] + away] == FREE).all(axis=1)
            place = int(places[fits.argmax()]) if fits.any() else self._end
            self._grow(place + span)
            self.base[parent[start]] = place + away[0] - by[start]
            self.check[place + away] = parent[start]
            self._end = max(self._end, place + span)
        single = first[count == 1]
        if len(single):
            places = self._free(len(single))
            self.base[parent[single]] = places - by[single]
            self.check[places] = parent[single]
            self._end = max(self._end, int(places[-1]) + 1)
