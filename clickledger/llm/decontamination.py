"""Benchmark decontamination using size-partitioned MinHash containment search (based on Zhu
et al., "LSH Ensemble", 2016).

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, and for each partition a document is split
into windows of that size. If a document contains a fraction ``t`` of an item's ``q`` shingles,
contiguous or not, then each MinHash of the item equals that of some window of ``w`` shingles with
probability at least ``t q / (q + w)``. This bound sets the number of MinHashes per partition.
Candidates are then verified against the actual shingles. Items shorter than one shingle use exact
phrase matching. The index is shipped to the executors to avoid shuffling the documents.
"""

from collections.abc import Iterator
from heapq import merge
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    RangeHashes,
    to_run_indices,
    concat_ranges,
    find_run_offsets,
    to_offsets,
)
from clickledger.llm.batches import apply_text_udf
from clickledger.llm.corpus import (
    checkpoint,
    document_key,
    shuffle_hash_join,
    sanitized_text,
)
from clickledger.llm.words import WordBatch, split_normalized_words
from clickledger.operators.grouping import union_all

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Maximum bytes of item text per index. Larger benchmarks need one document scan per index.
INDEX_BYTES = 2**22

# False negative probability for an item whose containment is exactly at the threshold.
MISS_PROBABILITY = 1e-9

_SMALLEST_WINDOW = 8
_MIN_SCREEN_BITS = 22
_MATCH_DTYPE = np.dtype(
    [("text", np.int64), ("item", np.int64), ("containment", float)]
)
_LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"


def _hash_shingles(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of all shingles and each text's offset into that array."""
    _, starts = words.windows(width)
    hashes = RangeHashes(words.data).of(
        words.starts[starts], words.starts[starts + width]
    )
    return hashes.astype(np.uint32), to_offsets(np.maximum(words.counts - width + 1, 0))


def _build_shingle_set(words: WordBatch, text_idx: int, width: int) -> set[bytes]:
    starts = np.arange(words.first[text_idx], words.first[text_idx + 1] - width + 1)
    return set(words.phrases(starts, starts + width))


class _SizePartition:
    """MinHash index of the items that fit in ``window`` shingles but not in half as many."""

    def __init__(
        self, window: int, item_hashes: dict[int, np.ndarray], threshold: float
    ):
        sizes = np.array([len(hashes) for hashes in item_hashes.values()])
        self.window = window
        self.least_shared = int(threshold * sizes.min())
        collision_prob = threshold * sizes.min() / (sizes.min() + window)
        num_perm = ceil(log(MISS_PROBABILITY) / log(1 - collision_prob))
        # Multiplying by an odd number permutes the 32-bit hashes.
        self.factors = (
            np.random.default_rng(window).integers(2**32, size=num_perm, dtype="u4") | 1
        )
        signatures, item_idx = self._signatures(
            np.concatenate([*item_hashes.values()]), to_offsets(sizes)
        )
        keys = (
            signatures.astype(np.int64) | np.arange(num_perm)[:, None] << 32
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.array(list(item_hashes), np.int32)[item_idx][
            order % len(item_idx)
        ]

    def _signatures(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's MinHash signature (a column) and text index, skipping short texts."""
        sizes = np.diff(offsets)
        counts = -(-sizes // self.window) * (sizes >= self.least_shared)
        text_idx = to_run_indices(counts)
        starts = offsets[text_idx] + self.window * concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = starts + np.arange(self.window)[:, None]
        windows = hashes[np.minimum(positions, offsets[text_idx + 1] - 1)]
        return (
            np.stack([(windows * factor).min(axis=0) for factor in self.factors]),
            text_idx,
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, prefilter: np.ndarray
    ) -> np.ndarray:
        """Return ``text_idx << 32 | item_idx`` for each window and item that share a MinHash."""
        signatures, text_idx = self._signatures(hashes, offsets)
        perm_idx, window_idx = np.nonzero(
            prefilter.take(signatures & (len(prefilter) - 1))
        )
        keys = perm_idx << 32 | signatures[perm_idx, window_idx]
        lo, hi = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        # Deduplicate hits so that a phrase repeated within a text is looked up only once.
        _, unique_idx = np.unique(
            (text_idx[window_idx] << 32 | lo)[hi > lo], return_index=True
        )
        unique_idx = np.flatnonzero(hi > lo)[unique_idx]
        counts = (hi - lo)[unique_idx]
        return (
            np.repeat(text_idx[window_idx[unique_idx]], counts) << 32
            | self.items[concat_ranges(lo[unique_idx], counts)]
        )


class _ShortItemIndex:
    """Exact-match index of the items with exactly ``width`` words, each treated as one shingle."""

    def __init__(self, words: WordBatch, width: int):
        items = np.flatnonzero(words.counts == width)
        starts = words.first[items]
        ends = words.first[items + 1]
        self.width, self.items = width, {}
        self.hashes = np.unique(
            RangeHashes(words.data).of(words.starts[starts], words.starts[ends])
        )
        for item, phrase in zip(items.tolist(), words.phrases(starts, ends)):
            self.items.setdefault(phrase, []).append(item)

    def search(self, words: WordBatch) -> list[tuple[int, int, float]]:
        """Return (text index, item index, containment) for each exact match, sorted by text."""
        texts, starts = words.windows(self.width)
        hashes = RangeHashes(words.data).of(
            words.starts[starts], words.starts[starts + self.width]
        )
        is_indexed = (
            self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip")
            == hashes
        )
        phrases = words.phrases(starts[is_indexed], starts[is_indexed] + self.width)
        hits = set(zip(texts[is_indexed].tolist(), phrases))
        return sorted(
            (text, item, 1.0)
            for text, phrase in hits
            for item in self.items.get(phrase, ())
        )


class ContainmentIndex:
    """Containment search index over items, partitioned by their number of distinct shingles."""

    def __init__(self, texts: pa.Array, width: int, threshold: float):
        self._words = split_normalized_words(texts)
        self._width = width
        self._threshold = threshold
        hashes, offsets = _hash_shingles(self._words, width)
        distinct_hashes = [
            np.unique(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        self._hashes = np.concatenate([hashes[:0], *distinct_hashes])
        self._offsets = to_offsets(np.array(list(map(len, distinct_hashes)), np.int64))
        self._most_missing = np.ceil((1 - threshold) * np.diff(offsets))

        sizes = np.unique(self._words.counts).tolist()
        self._short = [
            _ShortItemIndex(self._words, size) for size in sizes if 0 < size < width
        ]
        items_by_window = {}
        for item, item_hashes in enumerate(distinct_hashes):
            if len(item_hashes):
                window = max(2 ** (len(item_hashes) - 1).bit_length(), _SMALLEST_WINDOW)
                items_by_window.setdefault(window, {})[item] = item_hashes
        self._partitions = [
            _SizePartition(*entry, threshold) for entry in items_by_window.items()
        ]
        # A bitmap prefilter cheaply rejects most document MinHashes that match no item.
        num_keys = sum(len(partition.keys) for partition in self._partitions)
        self._screen = np.zeros(
            2 ** max(_MIN_SCREEN_BITS, num_keys.bit_length() + 4), bool
        )
        for partition in self._partitions:
            self._screen[partition.keys & (len(self._screen) - 1)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for each match."""
        words = split_normalized_words(texts)
        return merge(
            self._search_shingles(words),
            *(index.search(words) for index in self._short),
        )

    def _search_shingles(self, words: WordBatch) -> Iterator[tuple[int, int, float]]:
        hashes, offsets = _hash_shingles(words, self._width)
        pairs = (
            partition.candidates(hashes, offsets, self._screen)
            for partition in self._partitions
        )
        text_indices, items = np.divmod(
            np.unique(np.concatenate([offsets[:0], *pairs])), 2**32
        )
        for start, end in pairwise(find_run_offsets(text_indices)):
            text_idx = text_indices[start]
            candidates = self._likely(
                items[start:end], hashes[offsets[text_idx] : offsets[text_idx + 1]]
            )
            text_shingles = (
                _build_shingle_set(words, text_idx, self._width)
                if len(candidates)
                else set()
            )
            for item in candidates:
                item_shingles = _build_shingle_set(self._words, item, self._width)
                if (
                    containment := len(item_shingles & text_shingles)
                    / len(item_shingles)
                ) >= self._threshold:
                    yield text_idx, item, containment

    def _likely(self, items: np.ndarray, text_hashes: np.ndarray) -> np.ndarray:
        """Drop candidates with too many missing hashes, e.g. those that only share a preamble."""
        sizes = self._offsets[items + 1] - self._offsets[items]
        is_missing = ~np.isin(
            self._hashes[concat_ranges(self._offsets[items], sizes)], text_hashes
        )
        return items[
            np.bincount(to_run_indices(sizes), is_missing) <= self._most_missing[items]
        ]


def _find_leaks(items: pa.Table, width: int, threshold: float) -> Column:
    """Return the ``item_id`` and ``containment`` of each item found in a row's ``text``."""
    item_ids = items["item_id"].combine_chunks()
    index = ContainmentIndex(items["text"].combine_chunks(), width, threshold)

    def search(texts: pa.Array) -> pa.ListArray:
        matches = np.fromiter(index.search(texts), _MATCH_DTYPE)
        leaks = {
            "item_id": item_ids.take(matches["item"]),
            "containment": matches["containment"],
        }
        offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(leaks).to_struct_array()
        )

    return apply_text_udf(search, F.col("text"), _LEAKS_TYPE)


def _search_benchmark_indexes(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    index_bytes: int,
) -> DataFrame:
    """Return each row's ``leaks``, along with ``passthrough_col`` aliased as ``carried``.

    The first index is searched inline. Each additional index needs a separate scan, and only the
    matches from those scans have to be joined back to the rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("Needs shingle_words >= 1 and 0 < min_containment <= 1")
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text())
    items = items.dropna(subset="text").distinct()
    num_shards = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // index_bytes + 1
    key = document_key().alias("key")

    def find_shard_leaks(shard: int) -> Column:
        in_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        return _find_leaks(items.filter(in_shard).toArrow(), width, threshold)

    def scan_with_shard(shard: int) -> DataFrame:
        return checkpoint(
            docs.select(key, F.explode(find_shard_leaks(shard)).alias("leak"))
        )

    rows = docs.select(
        key, passthrough_col.alias("carried"), find_shard_leaks(0).alias("leaks")
    )
    if num_shards == 1:
        return rows
    extra_leaks = union_all(map(scan_with_shard, range(1, num_shards)))
    extra_leaks = extra_leaks.groupBy("key").agg(F.collect_set("leak").alias("further"))
    all_leaks = F.concat("leaks", F.coalesce("further", F.array()))
    return shuffle_hash_join(rows, extra_leaks, "left").withColumn("leaks", all_leaks)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``containment`` and ``item_ids``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A document is contaminated if it
    contains at least ``min_containment`` of an item's distinct shingles; ``containment`` is the
    highest such fraction, or 0 if no item matches. Case, whitespace and ASCII punctuation are
    ignored.

    An item with fewer than ``shingle_words`` words is a single shingle: a document must contain all
    its words consecutively. A text that is null or has no words never matches, on either side. Null
    ids and duplicate rows are allowed; an item with a null id still flags a document but is omitted
    from ``item_ids``. If the benchmark is empty, no document is contaminated.
    """
    doc_id = F.col("doc_id").cast("long")
    leaks = F.col("leaks")
    return _search_benchmark_indexes(
        docs, doc_id, benchmark, shingle_words, min_containment, index_bytes
    ).select(
        F.col("carried").alias("doc_id"),
        (F.size(leaks) > 0).alias("contaminated"),
        F.coalesce(F.array_max(leaks.containment), F.lit(0.0)).alias("containment"),
        F.sort_array(F.array_distinct(F.array_compact(leaks.item_id))).alias(
            "item_ids"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    rows = _search_benchmark_indexes(
        docs, F.struct("*"), benchmark, shingle_words, min_containment, index_bytes
    )
    return rows.filter(F.size("leaks") == 0).select("carried.*")
