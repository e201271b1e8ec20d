"""Token ids of distinct words, worked out once and looked up afterwards.

Encoding a word costs a hundred times more than finding it in a table, and
most words of a text have been seen before.  The table lives as long as the
Python worker, so later tasks find what earlier ones encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LIMIT = 1_000_000  # words held at most; beyond that the table starts anew
AT_ONCE = 4_096  # words encoded at a time, as encodings take far more memory than ids


class PieceTable:
    """Ids of words by their hash; ``encode`` gives the ids of a list of words."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep_ids: bool = True, limit: int = LIMIT):
        self.encode, self.keep_ids, self.limit = encode, keep_ids, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, where its ids begin in ``self.ids`` and how many there are."""
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            spans = np.stack([starts[sample[new]], ends[sample[new]]], axis=1)
            begin = count = np.zeros(0, np.int64)
            for i in range(0, len(spans), AT_ONCE):
                found = self.encode([data[s:e].tobytes().decode() for s, e in spans[i:i + AT_ONCE].tolist()])
                n = np.fromiter(map(len, found), np.int64, len(found))
                begin, count = np.append(begin, self.used + np.cumsum(n) - n), np.append(count, n)
                if self.keep_ids:
                    self._keep(np.fromiter((i for ids in found for i in ids), np.uint32, int(n.sum())))
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.begin = np.insert(self.begin, at[new], begin)
            self.count = np.insert(self.count, at[new], count)
            at = np.searchsorted(self.hashes, distinct)
        at = at[inverse]
        return self.begin[at], self.count[at]

    def _keep(self, ids: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(self.used, len(ids)) + len(ids), np.uint32)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)


def gather(values: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs values[begin:begin + count], one after the other."""
    shift = begin - (np.cumsum(count) - count)
    return values[np.repeat(shift, count) + np.arange(int(count.sum()))]
