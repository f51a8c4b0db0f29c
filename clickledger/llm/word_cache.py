"""A per-word tokenization cache. Most words in a corpus are repeats of recently seen words."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from clickledger.llm.arrays import RangeHashes
from clickledger.llm.batches import from_string_buffers, to_string_buffers

MAX_BYTES = 96 * 2**20

_SLOT_BITS = 23

T = TypeVar("T")

# A flat array of uint32 token ids, and the offsets of each word's or text's ids within it.
Tokens = tuple[np.ndarray, np.ndarray]


class _BinaryStore:
    """An append-only list of binary values, backed by a data buffer and an offsets buffer."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        data = np.frombuffer(self._data, np.uint8)
        offsets = np.frombuffer(self._offsets, np.int64)
        return from_string_buffers(data, offsets).take(indices)


class WordCache:
    """Caches ``encode`` results for non-empty words, and resets after exceeding ``max_bytes``.

    Lookups compare the stored word's bytes, so a hash collision is treated as a cache miss.
    """

    def __init__(
        self, encode: Callable[[pa.Array], Tokens], max_bytes: int = MAX_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._words, self._ids = _BinaryStore(), _BinaryStore()

    def tokens(self, data: np.ndarray, word_offsets: np.ndarray) -> Tokens:
        """Return the token ids of the words in ``data``, delimited by ``word_offsets``."""
        if self._words.size + self._ids.size > self._max_bytes:
            self._clear()
        words = from_string_buffers(data, word_offsets)
        slots = (
            RangeHashes(data).of(word_offsets[:-1], word_offsets[1:])
            >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            ids, offsets = self._encode(new_words.dictionary)
            entries[misses] = self._slots[slots[misses]] = (
                new_words.indices.to_numpy() + len(self._words)
            )
            self._words.extend(*to_string_buffers(new_words.dictionary))
            self._ids.extend(ids, 4 * offsets)
        ids, offsets = to_string_buffers(self._ids.take(entries))
        return ids.view(np.uint32), offsets // 4


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that caches ``factory()`` per Python worker for this job."""
    # Each worker loads its own copy of a broadcast value once, and releases it when later tasks
    # no longer use it.
    holder = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create
