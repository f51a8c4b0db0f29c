"""Near-duplicate detection with SimHash (Charikar, 2002).

Identical fingerprints are merged first. Two distinct fingerprints within Hamming distance ``r``
agree on at least one of ``r + 1`` disjoint sets of bits, so they share a bucket keyed by those
bits, where ``bit_planes`` compares them. Oversized buckets are split recursively in the same way on
their remaining bits. No matching pair is missed, and no bucket exceeds ``bucket_rows`` rows.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickledger.llm.arrays import to_run_indices, concat_ranges, find_run_offsets
from clickledger.llm.batches import Columns, map_batches, map_text_batches, whole_groups
from clickledger.llm.bit_planes import (
    BITS,
    find_pairs_within_radius,
    label_connected_components,
)
from clickledger.llm.corpus import (
    KEY_TYPE,
    checkpoint,
    shuffle_hash_join,
    doc_id_from_key,
    select_keyed_rows,
    select_keyed_texts,
)
from clickledger.llm.words import ASCII_LOWER_TABLE, split_words
from clickledger.operators.components import find_connected_components
from clickledger.operators.joins import join_lookup

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
BUCKET_ROWS = 2048
SEED = 42


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's fingerprint from the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle, and
    a text with no words has fingerprint zero.
    """
    words = split_words(texts, ASCII_LOWER_TABLE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = to_run_indices(shingle_counts)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.first[text_idx + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
    )

    # Deriving bit counts from byte histograms takes an eighth of the work of counting each bit.
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view(np.int64)


def _refine_masks(mask: Column, num_parts: int) -> Column:
    """Return ``num_parts`` masks, each extending ``mask`` with a disjoint set of its unset bits."""
    unset_bits = F.filter(
        F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.getbit(mask, bit) == 0
    )

    def set_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    def extend_mask(part: int) -> Column:
        return F.aggregate(
            F.filter(unset_bits, lambda _, index: index % num_parts == part),
            mask,
            set_bit,
        )

    return F.array(*map(extend_mask, range(num_parts)))


def _assign_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign each node to several buckets so that any two within ``radius`` share a ``bucket``."""
    initial_masks = nodes.sparkSession.range(1).select(
        _refine_masks(F.col("id"), radius + 1)
    )
    masks = F.lit(initial_masks.first()[0]).cast("array<long>")
    pending = nodes.withColumn("mask", F.explode(masks))
    finalized = []
    while True:
        pending = pending.withColumn(
            "bucket", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes = pending.groupBy("bucket", "mask").count()
        oversized = checkpoint(
            bucket_sizes.filter(F.col("count") > bucket_rows).hint("rebalance")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending).drop("mask")
        finalized.append(join_lookup(pending, oversized, ["bucket", "mask"], "anti"))
        refined_masks = oversized.withColumn(
            "finer", F.explode(_refine_masks(F.col("mask"), radius + 1))
        )
        split_rows = join_lookup(pending, refined_masks, ["bucket", "mask"], "inner")
        pending = checkpoint(
            split_rows.select(*nodes.columns, F.col("finer").alias("mask")).distinct()
        )


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> Columns:
    """Return edges that connect the near duplicates in each bucket, at most one edge per row."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    pairs = find_pairs_within_radius(
        fingerprints, find_run_offsets(batch["bucket"].to_numpy()), radius
    )
    node_order = np.lexsort(
        [batch["node"].field(name).to_numpy() for name in ("digest", "id")]
    )
    rank = np.argsort(node_order)
    roots = label_connected_components(
        len(batch), ((rank[left], rank[right]) for left, right in pairs)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    return batch["node"].take(node_order[non_roots]), batch["node"].take(
        node_order[roots[non_roots]]
    )


def _cluster_by_simhash(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root``, the smallest key in its group."""
    if shingle_words < 1 or radius < 0 or bucket_rows < 2**radius:
        raise ValueError(
            "Needs shingle_words >= 1 and 1 <= 2**max_distance <= bucket_rows"
        )
    fingerprints = checkpoint(
        map_text_batches(
            select_keyed_texts(docs),
            lambda batch: (
                batch["key"],
                compute_simhashes(batch["text"], shingle_words),
            ),
            f"key {KEY_TYPE}, fingerprint long",
        )
    )
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
    )
    buckets = _assign_bounded_buckets(nodes.drop("copies"), radius, bucket_rows)
    find_edges = partial(_find_spanning_edges, radius=radius)
    edges = map_batches(
        buckets.repartition("bucket").sortWithinPartitions("bucket"),
        lambda batches: map(find_edges, whole_groups(batches, "bucket")),
        f"node {KEY_TYPE}, neighbour {KEY_TYPE}",
    )
    duplicate_roots = (
        nodes.join(find_connected_components(edges), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    clustered = join_lookup(fingerprints, checkpoint(duplicate_roots), ["fingerprint"])
    return clustered.withColumn("root", F.coalesce("root", "key"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Rows are connected when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other text. Rows with a null id are included; a group
    of only such rows has a null ``component_id``. Duplicate rows are preserved, and empty input
    gives an empty result. ``bucket_rows`` affects load balancing but never the result.
    """
    groups = _cluster_by_simhash(docs, shingle_words, max_distance, bucket_rows)
    return groups.select(
        doc_id_from_key("key").alias("doc_id"),
        "fingerprint",
        doc_id_from_key("root").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep only the full row with the smallest id in each ``find_near_duplicate_groups`` group.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    groups = _cluster_by_simhash(docs, shingle_words, max_distance, bucket_rows)
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("root")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT stays OR count > 1"))
    keyed_rows = select_keyed_rows(docs)
    repeated_root_keys = duplicate_keys.filter("stays")
    deduplicated = shuffle_hash_join(keyed_rows, duplicate_keys, "anti")
    if not repeated_root_keys.isEmpty():
        root_copies = join_lookup(keyed_rows, repeated_root_keys, ["key"], "semi")
        deduplicated = deduplicated.unionByName(root_copies.dropDuplicates(["key"]))
    return deduplicated.select("row.*")
