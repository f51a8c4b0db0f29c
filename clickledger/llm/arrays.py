"""Ragged arrays in NumPy: a flat array of values, split into runs by an array of offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# An odd base for polynomial hashing modulo 2**64, and a multiplier for the final bit mixing.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last item."""
    boundaries = find_run_offsets(to_offsets(weights)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


class RangeHashes:
    """64-bit polynomial hashes of arbitrary ranges of a sequence, each computed in constant time.

    Ranges with equal contents have the same hash, regardless of position or source sequence.
    """

    def __init__(self, values: np.ndarray):
        self._sums = self._powers(_HASH_BASE, len(values) + 1)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._unshift = self._powers(pow(_HASH_BASE, -1, 2**64), len(values) + 1)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        return np.cumprod(powers, out=powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for every (start, end) pair."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        hashes ^= hashes >> 32
        hashes *= _MIX_MULTIPLIER
        hashes ^= hashes >> 32
        return hashes
