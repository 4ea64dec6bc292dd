"""Weighted shingle sets of texts and their consistent weighted samples, in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20_240_501)
#: One random 64-bit value per byte; 0 marks the bytes between words.
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0
_BASE = 0x9E3779B97F4A7C15
PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)

#: The random draws of improved consistent weighted sampling, looked up by hash bits.
_DRAWS = 1 << 16
_R = _RANDOM.gamma(2.0, 1.0, _DRAWS)
_LOG_C = np.log(_RANDOM.gamma(2.0, 1.0, _DRAWS))
_BETA = _RANDOM.random(_DRAWS)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2^64, and of its inverse."""
    factors = np.ones((2, length + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word, in order; words are runs of ASCII letters and digits and other characters, in lower case."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    values = _BYTES[data]
    power, inverse = _powers(1 << max(14, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[: len(data)], dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], values != 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of five words, in order; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.zeros(count, np.uint64)
    for place in range(min(SHINGLE_WORDS, len(words))):
        total += words[place : place + count] * PLACES[place]
    return mixed(total)


def weighted_shingles(text: str, common: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order, and for each its count times its weight.

    ``common`` has the shingles that weigh less than 1, ascending, with their ``weights``.
    """
    shingles, counts = np.unique(shingle_hashes(text), return_counts=True)
    counts = counts.astype(np.float64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        counts *= np.where(common[at] == shingles, weights[at], 1.0)
    return shingles, counts


def weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 if either side is empty."""
    if not len(left[0]) or not len(right[0]):
        return 0.0
    _, here, there = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][here], right[1][there]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


@cache
def _seeds(size: int) -> np.ndarray:
    return mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE))


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, size: int, block: int = 4096) -> np.ndarray:
    """``size`` samples of a weighted set: two sets agree in each with the chance of their weighted Jaccard similarity.

    Every (shingle, sample) pair draws r, c and beta from its hash.  The shingle's
    log weight is rounded down to a grid of step r and offset beta, and the pair
    with the smallest resulting value is the sample.  Value and pair are packed
    into one integer, the value in the upper half.
    """
    best = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), block):
        draws = mixed(shingles[at : at + block, None] ^ _seeds(size))
        index = (draws >> np.uint64(48)).astype(np.int64)
        log_weight = np.log(weights[at : at + block])
        values = _UNIT_VALUES[index]
        other = np.flatnonzero(log_weight)
        if len(other):
            r, beta = _R[index[other]], _BETA[index[other]]
            step = np.floor(log_weight[other, None] / r + beta)
            values[other] = _sortable(_LOG_C[index[other]] - r * (step - beta) - r)
            draws[other] ^= mixed(step.astype(np.int64).astype(np.uint64))  # a step of 0 changes nothing
        packed = (values.astype(np.uint64) << np.uint64(32)) | (draws & np.uint64(0xFFFFFFFF))
        best = np.minimum(best, packed.min(axis=0))
    return best


def _sortable(values: np.ndarray) -> np.ndarray:
    """32-bit unsigned integers in the order of the floating-point values."""
    bits = values.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


#: For weight 1 the grid step is 0, so the value depends on the draw alone.
_UNIT_VALUES = _sortable(_LOG_C + _R * _BETA - _R)
