"""A cuckoo filter: an approximate set of keys that can also forget them."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Times that a fingerprint may push another one out before the filter counts as full.
MOST_PUSHES = 500
MIXER = np.uint64(0x9E3779B97F4A7C15)


class FilterFull(Exception):
    """No slot could be freed for a key; the filter must not be used any more."""


class CuckooFilter:
    """Holds a 16-bit fingerprint of every key in one of the two buckets that the key may use.

    Keys are rows of two random 64-bit integers.  ``contains`` is never wrong about a key
    that was added, and right about 999 of 1,000 others.  ``remove`` may only be
    called for keys that were added.
    """

    def __init__(self, table: np.ndarray):
        self._table = table

    @classmethod
    def for_keys(cls, keys: int) -> CuckooFilter:
        """An empty filter that is at most two thirds full with so many keys."""
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, keys) * 1.5 / SLOTS))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self._table.astype("<u2").tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (keys[:, 0] % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
        return marks, (keys[:, 1] % np.uint64(len(self._table))).astype(np.int64)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        jumps = (marks.astype(np.uint64) * MIXER >> np.uint64(32)).astype(np.int64)
        return buckets ^ (jumps & (len(self._table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        here = (self._table[buckets] == marks[:, None]).any(axis=1)
        return here | (self._table[self._other(buckets, marks)] == marks[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Fills free slots for all keys at once, one key per bucket and turn, and makes room for the rest."""
        marks, buckets = self._places(keys)
        for _ in range(2):
            for _ in range(SLOTS):
                _, turn = np.unique(buckets, return_index=True)
                free = self._table[buckets[turn]] == 0
                fits = free.any(axis=1)
                placed = turn[fits]
                self._table[buckets[placed], free[fits].argmax(axis=1)] = marks[placed]
                marks, buckets = np.delete(marks, placed), np.delete(buckets, placed)
            buckets = self._other(buckets, marks)
        for mark, bucket in zip(marks, buckets):
            self._push(mark, bucket)

    def _push(self, mark: np.uint16, bucket: np.int64) -> None:
        for turn in range(MOST_PUSHES):
            free = np.flatnonzero(self._table[bucket] == 0)
            slot = free[0] if len(free) else (turn * 7 // 3) % SLOTS
            mark, self._table[bucket, slot] = self._table[bucket, slot], mark
            if len(free):
                return
            bucket = self._other(np.array([bucket]), np.array([mark]))[0]
        raise FilterFull

    def remove(self, keys: np.ndarray) -> None:
        marks, buckets = self._places(keys)
        for mark, *places in zip(marks, buckets, self._other(buckets, marks)):
            bucket = next(bucket for bucket in places if mark in self._table[bucket])
            self._table[bucket, np.flatnonzero(self._table[bucket] == mark)[0]] = 0
