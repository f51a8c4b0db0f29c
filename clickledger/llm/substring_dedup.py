"""Exact substring deduplication with sharded Aho-Corasick automata.

Each window of words has an *anchor*: its short phrase with the minimum hash (Schleimer et al.,
"Winnowing", 2003). Adjacent windows with the same anchor form a *segment*, and a *variant* is a
distinct segment text. Identical windows always have the same anchor, so no duplicate is missed:

1. Count anchors by hash. Segments with a unique anchor cannot contain a duplicate.
2. Fetch up to two occurrences of each remaining variant and compare them word by word with others
   of the same anchor. Spans in which every window is duplicated are the verified passages.
3. Split the corpus into shards. Each shard compiles the passages that can occur in it into one
   automaton and streams its documents through it to locate every occurrence.

Three or more rows with the same id and text form a *duplicate group*. Steps 1 and 2 use only two
rows per group, and step 3 distributes the group across as many shards as its size requires.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    RangeHashes,
    to_run_indices,
    concat_ranges,
    find_run_offsets,
)
from clickledger.llm.batches import (
    Batches,
    Columns,
    from_string_buffers,
    list_lengths,
    map_batches,
    map_text_batches,
    rebatch_by_text_size,
    whole_groups,
)
from clickledger.llm.corpus import (
    checkpoint,
    checkpoint_with_cleanup,
    get_shuffle_partitions,
    sanitized_text,
)
from clickledger.llm.words import WordBatch, split_words
from clickledger.operators.joins import join_lookup

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
SHARD_BYTES = 2**21

# Anchors with more variants are treated as skewed: their windows are compared across the cluster
# instead of in a single task.
ANCHOR_VARIANTS = 1024

# Added to each row's text size so that empty texts also count towards the shard size.
_ROW_OVERHEAD_BYTES = 32

_WORD_WITH_WHITESPACE_PATTERN = re.compile(r"[^ \t-\r]+[ \t-\r]*")


class _Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    variant: np.ndarray


def _split_into_segments(words: WordBatch, window: int) -> _Segments:
    """Split the texts into segments so that every window belongs to exactly one."""
    anchor_width = min(ANCHOR_WORDS, window)
    hashes = RangeHashes(words.hashes())
    positions = np.arange(max(len(words) - anchor_width + 1, 0))
    phrase_hashes = hashes.of(positions, positions + anchor_width).view(np.int64)
    # The position in the low bits identifies the minimum phrase and breaks ties to the left.
    rolling_min = phrase_hashes >> 32 << 32 | positions
    rolling_width = 1
    while step := min(rolling_width, window - anchor_width + 1 - rolling_width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        rolling_width = rolling_width + step
    text_idx, window_starts = words.windows(window)
    anchor_positions = rolling_min[window_starts] & (2**32 - 1)
    runs = find_run_offsets(anchor_positions)
    start = window_starts[runs[:-1]]
    end = window_starts[runs[1:] - 1] + window
    variant = hashes.of(start, end).view(np.int64)
    return _Segments(
        text_idx[runs[:-1]],
        start,
        end,
        phrase_hashes[anchor_positions[runs[:-1]]],
        variant,
    )


def _plan_shards_and_duplicate_groups(
    texts: DataFrame, shard_bytes: int
) -> tuple[int, DataFrame]:
    """Return the shard count and each duplicate group's ``document`` and ``spread`` in shards."""
    size = F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    doc_sizes = checkpoint(
        texts.groupBy("document").agg(F.count("*").alias("copies"), size)
    )
    num_shards = (doc_sizes.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    shards_per_group = F.least("copies", F.ceil(F.col("size") / shard_bytes)).alias(
        "spread"
    )
    return num_shards, checkpoint(
        doc_sizes.filter("copies > 2").select("document", shards_per_group)
    )


def _limit_to_two_copies(texts: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Limit each duplicate group to two rows, which is enough to detect its duplicate windows."""
    other_rows, group_rows = (
        join_lookup(texts, duplicate_groups, ["document"], how)
        for how in ("anti", "semi")
    )
    capped_copies = F.array_repeat("text", F.least("count", F.lit(2)).cast("int"))
    copy_counts = checkpoint(group_rows.groupBy("document", "text").count())
    return other_rows.unionByName(
        copy_counts.select("document", F.explode(capped_copies).alias("text"))
    )


def _list_segments(batch: pa.RecordBatch, window: int) -> Columns:
    segments = _split_into_segments(split_words(batch["text"]), window)
    return batch["document"].take(segments.text), segments.anchor, segments.variant


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``document``, ``anchor`` and ``variant`` of segments with a duplicate anchor."""
    schema = "document long, anchor long, variant long"
    segments = checkpoint(
        map_text_batches(texts, partial(_list_segments, window=window), schema)
    )
    duplicate_anchors = checkpoint(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return segments.join(duplicate_anchors, "anchor", "semi")


def _extract_occurrences(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract from each text the first two occurrences of each of its ``wanted`` variants."""
    words = split_words(batch["text"])
    segments = _split_into_segments(words, window)
    requested = batch["wanted"]
    keys = segments.variant + segments.text
    selected = np.flatnonzero(
        np.isin(
            keys,
            requested.flatten().to_numpy() + to_run_indices(list_lengths(requested)),
        )
    )
    selected = selected[np.argsort(keys[selected], kind="stable")]
    runs = find_run_offsets(keys[selected])
    selected = np.sort(selected[concat_ranges(runs[:-1], np.minimum(np.diff(runs), 2))])
    texts = list(words.phrases(segments.start[selected], segments.end[selected]))
    return segments.anchor[selected], segments.variant[selected], texts


def _verify_duplicate_passages(batch: pa.RecordBatch, window: int) -> Columns:
    """Return the maximal spans in which every window occurs at least twice in the batch."""
    words = split_words(batch["text"])
    word_ids = (
        from_string_buffers(words.data, words.starts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_idx, window_starts = words.windows(window)
    hashes = RangeHashes(word_ids.view(np.uint32)).of(
        window_starts, window_starts + window
    )
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = window_starts[order[hash_matches]]
    right = window_starts[order[hash_matches + 1]]
    is_equal = np.ones(len(hash_matches), bool)
    for offset in range(window):
        is_equal &= word_ids[offset:][left] == word_ids[offset:][right]
    duplicate_starts = np.union1d(left[is_equal], right[is_equal])

    text_idx = text_idx[np.searchsorted(window_starts, duplicate_starts)]
    runs = find_run_offsets(
        duplicate_starts - np.arange(len(duplicate_starts)) + text_idx
    )
    passages = words.phrases(
        duplicate_starts[runs[:-1]], duplicate_starts[runs[1:] - 1] + window
    )
    distinct = dict.fromkeys(
        zip(batch["variant"].take(text_idx[runs[:-1]]).to_pylist(), passages)
    )
    return [variant for variant, _ in distinct], [passage for _, passage in distinct]


def _find_duplicate_windows(occurrences: DataFrame, window: int) -> DataFrame:
    """Find the same duplicates as ``_verify_duplicate_passages``, but as individual windows.

    The comparison is distributed, so it scales to any number of occurrences.
    """
    words = occurrences.select("variant", F.split("text", " ").alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - window + 1))
    text = F.array_join(F.slice("words", F.col("start"), window), " ")
    windows = words.withColumn("start", starts).select("variant", text.alias("text"))
    duplicates = checkpoint(windows.groupBy("text").count().filter("count > 1"))
    return windows.join(duplicates, "text", "semi")


def _passages(
    texts: DataFrame, candidates: DataFrame, window: int, max_variants: int
) -> DataFrame:
    """Return the ``text`` of each verified duplicate passage and the ``variant`` containing it."""
    min_max_docs = F.array_distinct(F.array(F.min("document"), F.max("document")))
    variants = checkpoint(
        candidates.groupBy("anchor", "variant").agg(min_max_docs.alias("documents"))
    )
    variant_counts = variants.groupBy("anchor").count()
    skewed_anchors = checkpoint(
        variant_counts.filter(F.col("count") > max_variants).select("anchor")
    )
    variant_docs = variants.select("variant", F.explode("documents").alias("document"))
    variants_by_doc = variant_docs.groupBy("document").agg(
        F.collect_list("variant").alias("wanted")
    )
    occurrences = map_text_batches(
        texts.join(variants_by_doc, "document"),
        partial(_extract_occurrences, window=window),
        "anchor long, variant long, text string",
    )

    def verify_by_anchor(rows: DataFrame) -> DataFrame:
        return map_batches(
            rows.repartition("anchor").sortWithinPartitions("anchor"),
            lambda batches: (
                _verify_duplicate_passages(batch, window)
                for batch in whole_groups(batches, "anchor")
            ),
            "variant long, text string",
        )

    if skewed_anchors.isEmpty():
        return verify_by_anchor(occurrences)
    occurrences = checkpoint(occurrences)
    non_skewed, skewed = (
        join_lookup(occurrences, skewed_anchors, ["anchor"], how)
        for how in ("anti", "semi")
    )
    return verify_by_anchor(non_skewed).unionByName(
        _find_duplicate_windows(skewed, window)
    )


def _hash_words_to_symbols(words: WordBatch) -> str:
    """Hash each word to one of 64 symbols so the automaton has a state per word, not per byte."""
    return ((words.hashes() >> 58).astype(np.uint8) + ord("0")).tobytes().decode()


class PassageAutomaton:
    """Aho-Corasick matcher for whole-word passages. Matches are verified byte by byte."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._passages = set()

    def add(self, passages: pa.Array) -> None:
        """Add passages to the automaton. Each passage must be non-empty."""
        words = split_words(passages)
        symbols = _hash_words_to_symbols(words)
        self._passages.update(words.phrases(words.first[:-1], words.first[1:]))
        for start, end in pairwise(words.first.tolist()):
            self._automaton.add_word(symbols[start:end])

    def locate(self, words: WordBatch) -> list[list[tuple[int, int]]]:
        """Return the disjoint word ranges covered by matching passages in each text."""
        if not self._passages:
            return [[] for _ in words.counts]
        if self._automaton.kind != ahocorasick.AHOCORASICK:
            self._automaton.make_automaton()
        symbols = _hash_words_to_symbols(words)
        data = words.data.tobytes()
        spans_by_text = []
        for text_start, text_end in pairwise(words.first.tolist()):
            offsets = words.starts[text_start : text_end + 1]
            spans = []
            for last_idx, length in self._automaton.iter(symbols[text_start:text_end]):
                start, end = last_idx + 1 - length, last_idx + 1
                if data[offsets[start] : offsets[end] - 1] in self._passages:
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
            spans_by_text.append(spans)
        return spans_by_text


def _remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    words = _WORD_WITH_WHITESPACE_PATTERN.findall(text)
    bounds = [0, *(bound for span in spans for bound in span), None]
    remaining = (
        "".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    return text[: text.index(words[0])] + "".join(remaining)


def _build_shard_inputs(
    rows: DataFrame,
    candidates: DataFrame,
    passages: DataFrame,
    duplicate_groups: DataFrame,
    num_shards: int,
) -> DataFrame:
    """Assign passages and documents to shards.

    ``turn`` encodes shard and phase: ``2 * shard`` for passages, ``2 * shard + 1`` for documents.
    """
    skewed_groups = checkpoint(duplicate_groups.filter("spread > 1"))
    shards_per_group = F.coalesce("spread", F.lit(1))
    shard = (
        F.pmod("document", F.lit(num_shards)) + F.col("origin") % shards_per_group
    ) % num_shards
    shard_passages = (
        join_lookup(candidates, skewed_groups, ["document"])
        .withColumn("origin", F.explode(F.sequence(F.lit(0), shards_per_group - 1)))
        .select("variant", (2 * shard).alias("turn"))
        .distinct()
        .join(passages, "variant")
    )
    # Salt by input partition id: it is all that distinguishes the rows of a duplicate group, and it
    # is stable across task retries.
    salted_rows = join_lookup(
        rows.withColumn("origin", F.spark_partition_id()), skewed_groups, ["document"]
    )
    return shard_passages.select("text", "turn").unionByName(
        salted_rows.select("doc_id", "text", (2 * shard + 1).alias("turn")),
        allowMissingColumns=True,
    )


def _split_batches_by_phase(batches: Batches) -> Batches:
    """Split batches into slices that each have a single ``turn`` value."""
    for batch in rebatch_by_text_size(batches):
        yield from (
            batch[start:end]
            for start, end in pairwise(find_run_offsets(batch["turn"].to_numpy()))
        )


def _stream_shards(batches: Batches) -> Iterator[Columns]:
    for _, shard_batches in groupby(
        _split_batches_by_phase(batches), lambda rows: rows["turn"][0].as_py() // 2
    ):
        automaton = PassageAutomaton()
        for rows in shard_batches:
            if rows["turn"][0].as_py() % 2 == 0:
                automaton.add(rows["text"])
                continue
            words = split_words(rows["text"])
            spans_by_text = automaton.locate(words)
            texts = list(map(_remove_spans, rows["text"].to_pylist(), spans_by_text))
            removed_counts = [
                sum(end - start for start, end in spans) for spans in spans_by_text
            ]
            yield rows["doc_id"], texts, words.counts, removed_counts, spans_by_text


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    anchor_variants: int = ANCHOR_VARIANTS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a document. Returns each
    row's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed``, and the half-open
    word ranges in ``removed``. Words are split on ASCII whitespace and compared without
    normalization. Each word is removed with its trailing whitespace; other whitespace is preserved.

    Null texts stay null and have zero words, and texts shorter than the window are unchanged.
    Every row is a separate document regardless of its id, so repeated rows count as duplicates.
    Empty input gives an empty result. ``shard_bytes`` and ``anchor_variants`` never affect the
    result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    doc_hash = F.xxhash64("doc_id", "text").alias("document")
    rows = docs.select(F.col("doc_id").cast("long"), doc_hash, sanitized_text())
    num_shards, duplicate_groups = _plan_shards_and_duplicate_groups(rows, shard_bytes)
    texts = _limit_to_two_copies(rows.drop("doc_id"), duplicate_groups)
    candidates = checkpoint_with_cleanup(
        docs.sparkSession, lambda: _find_candidate_segments(texts, window)
    )
    passages = checkpoint_with_cleanup(
        docs.sparkSession, lambda: _passages(texts, candidates, window, anchor_variants)
    )

    shard_inputs = _build_shard_inputs(
        rows, candidates, passages, duplicate_groups, num_shards
    )
    num_partitions = min(num_shards, get_shuffle_partitions(docs))
    partitioned = shard_inputs.repartitionById(
        num_partitions, (F.shiftright("turn", 1) % num_partitions).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("turn"),
        _stream_shards,
        "doc_id long, text string, n_words long, n_removed long,"
        " removed array<struct<start: int, end: int>>",
    )
