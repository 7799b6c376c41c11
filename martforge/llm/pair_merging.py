"""Byte-pair merging of many pieces of text at once with a table of ranked pairs."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

_BITS = 20
_MASK = (1 << _BITS) - 1
_NONE = np.iinfo(np.int64).max
#: Longer pieces are merged one by one through a heap, whose work grows as n log n.
_LONG = 256


class PairTable:
    """Pairs of token ids, the rank of their merge and the id it gives."""

    def __init__(self, pairs: Iterable[tuple[int, int, int, int]]):
        """``pairs`` holds (left id, right id, rank, merged id); a smaller rank merges first."""
        table = np.array(sorted((a << _BITS | b, rank << _BITS | merged)
                                for a, b, rank, merged in pairs), np.int64).reshape(-1, 2)
        self._keys, self._merges = np.ascontiguousarray(table.T)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << _BITS | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._merges[at], _NONE)

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """All merges of the pieces that follow each other in ``ids``, ``sizes`` ids each.

        Returns every piece's ids as little-endian unsigned 32-bit integers.  In
        each round a piece merges its lowest-ranked pair, the leftmost of equals;
        pieces without a pair left leave the arrays.
        """
        ends = np.cumsum(sizes)
        long = np.flatnonzero(sizes > _LONG)
        apart = {k: self._merge_long(ids[ends[k] - sizes[k]:ends[k]]) for k in long.tolist()}
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ids = ids.astype(np.int64)
        if apart:
            short = np.repeat(sizes <= _LONG, sizes)
            ids, owner = ids[short], owner[short]
        finished, owners = [], []
        merges = np.full(len(ids), _NONE)
        merges[:-1] = np.where(owner[:-1] == owner[1:], self._lookup(ids[:-1], ids[1:]), _NONE)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(merges, first), counts)
            open_ = best != _NONE
            finished.append(ids[~open_])
            owners.append(owner[~open_])
            at = np.flatnonzero((merges == best) & open_)
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])[:len(at)]]
            ids[at] = merges[at] & _MASK
            open_[at + 1] = False
            place = np.cumsum(open_) - 1
            ids, owner, merges, at = ids[open_], owner[open_], merges[open_], place[at]
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(ids) - 1)
                merges[left] = np.where((owner[left] == owner[right]) & (right > left),
                                        self._lookup(ids[left], ids[right]), _NONE)
        owner = np.concatenate([*owners, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        merged = np.concatenate([*finished, np.zeros(0, np.int64)])[order].astype("<u4").tobytes()
        cuts = (4 * np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes))))).tolist()
        pieces = [merged[a:b] for a, b in zip(cuts, cuts[1:])]
        for k, piece in apart.items():
            pieces[k] = np.array(piece, "<u4").tobytes()
        return pieces

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        ids = piece.astype(np.int64)
        merges = self._lookup(ids[:-1], ids[1:])
        heap = [(int(merges[i]), i) for i in np.flatnonzero(merges != _NONE)]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict[tuple[int, int], int] = {}

        def merge_of(a: int, b: int) -> int:
            if (a, b) not in known:
                known[a, b] = int(self._lookup(np.array([a]), np.array([b]))[0])
            return known[a, b]

        while heap:
            value, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right >= n or merge_of(ids[at], ids[right]) != value:
                continue
            ids[at], ids[right] = value & _MASK, -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n:
                    value = merge_of(ids[left], ids[after[left]])
                    if value != _NONE:
                        heapq.heappush(heap, (value, left))
        return [i for i in ids if i >= 0]
