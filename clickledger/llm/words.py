"""Vectorized word splitting for batches of texts, using flat arrays instead of Python strings."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm.arrays import RangeHashes, to_run_indices, concat_ranges
from clickledger.llm.batches import to_string_buffers

SPACE = ord(" ")

_GRAM_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Byte translation tables that map word separators to spaces.
WHITESPACE_TABLE = _make_translation_table(string.whitespace)
ASCII_LOWER_TABLE = WHITESPACE_TABLE.lower()
_PUNCTUATION_TABLE = _make_translation_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space, ``starts`` the byte offsets of the words in
    ``data``, and ``first`` the word offsets of the texts.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return RangeHashes(self.data).of(self.starts[:-1], self.starts[1:])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return to_run_indices(counts), concat_ranges(self.first[:-1], counts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range, joined by single spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        bounds = zip(self.starts[starts].tolist(), (self.starts[ends] - 1).tolist())
        return (data[start:end] for start, end in bounds)

    def subwords(
        self, ngram_sizes: range, hash_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and a ``hash_bits``-bit hash of every word's character n-grams.

        Each word is padded with a leading and a trailing space. The minimum n-gram size is 2.
        """
        padded = (b" " + self.data.tobytes()).decode(errors="replace")
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        word_idx = np.cumsum(code_points[:-1] == SPACE) - 1
        text_idx = to_run_indices(self.counts)[word_idx]
        hashes = code_points * _GRAM_MULTIPLIER
        text_indices, ngram_hashes = [], []
        for size in range(2, ngram_sizes.stop):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _GRAM_MULTIPLIER
            if size in ngram_sizes:
                within_word = np.flatnonzero(
                    word_idx[: len(hashes)] == word_idx[size - 2 :]
                )
                text_indices.append(text_idx[within_word])
                ngram_hashes.append(hashes[within_word] >> (64 - hash_bits))
        return np.concatenate(text_indices), np.concatenate(ngram_hashes).view(np.int64)


def split_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> WordBatch:
    """Split texts on ASCII whitespace after translating their bytes. Null texts have no words."""
    raw, offsets = to_string_buffers(texts)
    terminated = np.insert(raw, offsets[1:], SPACE)
    data = np.frombuffer(terminated.tobytes().translate(table), np.uint8)
    keep_mask = data != SPACE
    ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[ends] = True
    data = data[keep_mask]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return WordBatch(
        data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
    )


def split_normalized_words(texts: pa.Array) -> WordBatch:
    """Lowercase texts and split them on ASCII whitespace and punctuation."""
    return split_words(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
