"""A wavelet matrix: counts any symbol before any place of a sequence, in one step per bit of a symbol."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits in 64-bit words, with the number of ones before every word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        """Ones among the first ``places`` bits, for every one of ``places``."""
        words, rest = places >> 6, (places & 63).astype(np.uint64)
        below = (np.uint64(1) << rest) - np.uint64(1)
        return self._before[words] + np.bitwise_count(self._words[words] & below)


class WaveletMatrix:
    """Holds symbols from 0 to ``2 ** bits - 1``, one row of bits for every bit of a symbol, the highest first.

    Below a row, symbols with a 0 there stand before those with a 1, in their old order.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._rows = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self._rows.append((bit, BitRanks(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands among the first ``places`` symbols, for every one of ``places``."""
        first, end = np.zeros_like(places), places
        for bit, ranks, zeros in self._rows:
            if symbol >> bit & 1:
                first, end = zeros + ranks.ones(first), zeros + ranks.ones(end)
            else:
                first, end = first - ranks.ones(first), end - ranks.ones(end)
        return end - first
