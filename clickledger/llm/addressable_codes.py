"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 1 stores the low-order bits of every value. A bitmap of continuation flags marks the values
that have more bits; level 2 stores the next bits of only those values, and so on. A value's index
in the next level is its rank (the number of set flags before it), which a rank directory provides
in constant time. This allows random access to any value without decoding its neighbours.

The encoding is a sequence of little-endian 32-bit words::

    number of levels, then (chunk width, number of chunks) for each level
    for each level: its chunks, bit-packed LSB first and padded to a multiple of 32 chunks
                    and, except for the last: its bitmap, padded to 256-bit blocks,
                                              then the number of set flags before each block
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

WORD_DTYPE = np.dtype("<u4")

_BLOCK_WORDS = 8
_BLOCK_BITS = 32 * _BLOCK_WORDS

# Storage cost of one continuation flag, including its amortized share of the rank directory.
_FLAG_OVERHEAD_BITS = 1 + 32 / _BLOCK_BITS


def choose_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk width of each level, chosen to minimize the encoded size."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_plans = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 2**low) if low else len(values)
        best_plans[low] = min(
            (
                num_chunks * (high - low + (high < max_bits) * _FLAG_OVERHEAD_BITS)
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_plans.items()
        )
    return best_plans[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    lanes = np.pad(chunks, (0, -len(chunks) % 32)).reshape(-1, 32).T.copy()
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values as an array of 32-bit words. There must be fewer than 2**32 values."""
    values = values.astype(WORD_DTYPE, copy=False)
    widths = choose_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & (2**width - 1), width))
        if level < len(widths):
            has_more = values >= 2**width
            flags = np.pad(has_more, (0, -len(values) % _BLOCK_BITS))
            bitmap = np.packbits(flags, bitorder="little").view(WORD_DTYPE)
            counts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            sections += [bitmap, (np.cumsum(counts) - counts).astype(WORD_DTYPE)]
            values = values.compress(has_more) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(indices * self.width, 32)
        low, high = (
            self.packed.take(word + i, mode="clip").astype(np.int64) for i in (0, 1)
        )
        return ((high << 32 | low) >> shift & (2**self.width - 1)).astype(WORD_DTYPE)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return self.bitmap[indices // 32] >> (indices % 32) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        prefix_bits = np.clip(bit_offset[:, None] - 32 * np.arange(_BLOCK_WORDS), 0, 32)
        flags = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & ((1 << prefix_bits) - 1)
        return self.directory[block] + np.bitwise_count(flags).sum(
            axis=1, dtype=np.int64
        )

    def all_chunks(self) -> np.ndarray:
        words = self.packed.reshape(-1, self.width).T.copy()
        lanes = np.empty((32, words.shape[1]), WORD_DTYPE)
        for lane, values in enumerate(lanes):
            word, shift = divmod(lane * self.width, 32)
            values[:] = words[word] >> shift
            if shift + self.width > 32:
                values |= words[word + 1] << (32 - shift)
            values &= 2**self.width - 1
        return lanes.T.ravel()[: self.count]


class AddressableCodes:
    """A zero-copy view over encoded words that decodes values on demand."""

    def __init__(self, words: np.ndarray):
        shapes = words[1 : 1 + 2 * words[0]].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * len(shapes) :]
        self._levels = []
        for level, (width, count) in enumerate(shapes, 1):
            num_blocks = ceil(count / _BLOCK_BITS) if level < len(shapes) else 0
            sizes = [ceil(count / 32) * width, num_blocks * _BLOCK_WORDS, num_blocks]
            *sections, remaining = np.split(remaining, np.cumsum(sizes))
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions, reading only a few words per value."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"There are {len(self)} values")
        values = np.zeros(len(indices), WORD_DTYPE)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            shift += level.width
            if level is not self._levels[-1]:
                has_more = level.goes_on(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
        return values

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(
                bool
            )
            high_bits = values << level.width
            values = level.all_chunks()
            values[np.flatnonzero(flags)] |= high_bits
        return values
