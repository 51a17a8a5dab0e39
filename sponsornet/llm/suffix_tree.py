"""Suffix trees of integer sequences, and the longest common extension of any two positions."""

from __future__ import annotations

import numpy as np


def build(sequence: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's suffix tree of ``sequence``, whose last item must occur once.

    Returns, per node, its children by first item (none for a leaf) and where
    its label starts and ends in ``sequence``. Node 0 is the root.
    """
    n = len(sequence)
    children: list[dict[int, int] | None] = [{}]
    starts, ends, links = [0], [0], [0]
    node = edge = length = pending = 0
    for i, item in enumerate(sequence):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            below = children[node]
            child = below.get(sequence[edge])
            if child is None:
                below[sequence[edge]] = len(starts)
                children.append(None)
                starts.append(i)
                ends.append(n)
                links.append(0)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                start = starts[child]
                span = min(ends[child], i + 1) - start
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if sequence[start + length] == item:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                fork = len(starts)
                below[sequence[edge]] = fork
                children += ({sequence[start + length]: child, item: fork + 1}, None)
                starts += (start, i)
                ends += (start + length, n)
                links += (0, 0)
                starts[child] = start + length
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return children, starts, ends


class CommonExtensions:
    """Suffix ranks of a sequence, and common extensions in constant time each.

    An Euler tour of the suffix tree visits the leaves in the order of their
    suffixes; between two neighbouring leaves only the shallowest node matters
    for lowest common ancestors, so the tour keeps that one's depth. A table of
    minima over powers of two then answers every query with two lookups.
    """

    def __init__(self, sequence: list[int]):
        """``sequence`` must end in an item that occurs nowhere else in it."""
        n = len(sequence)
        children, starts, ends = build(sequence)
        leaves, between = [], []
        shallowest = 0
        ahead = [(0, 0, 0)]  # a node, its depth, and its parent's depth
        while ahead:
            node, depth, above = ahead.pop()
            shallowest = min(shallowest, above)
            below = children[node]
            if below is None:
                leaves.append(n - depth)
                between.append(shallowest)
                shallowest = n
            else:
                for item in sorted(below, reverse=True):
                    child = below[item]
                    ahead.append((child, depth + ends[child] - starts[child], depth))
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[leaves] = np.arange(n)
        self._minima = [np.array(between, dtype=np.int32)]
        width = 1
        while 2 * width <= n:
            last = self._minima[-1]
            self._minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far the sequence reads alike from each position of ``a`` and of ``b`` (pairwise different)."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            table = self._minima[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k)) + 1])
        return out
