"""Hamming distance search over 64-bit fingerprints using bit-sliced comparison.

Fingerprints are stored transposed: plane ``b`` holds bit ``b`` of a block of 64 fingerprints in one
machine word. One XOR then compares a bit of a query with the whole block, and carry-save adders
update all 64 distances at once. A block is pruned once all of its distances exceed the radius.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from clickledger.llm.arrays import split_by_weight, concat_ranges

BITS = LANES = 64

_ALL_LANES_MASK = 2**LANES - 1
_BLOCKS_PER_BATCH = 2**15
_PLANES_BETWEEN_CHECKS = 8

IndexPairs = tuple[np.ndarray, np.ndarray]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _mask_lanes_below(limits: np.ndarray) -> np.ndarray:
    masks = np.array([2**num_lanes - 1 for num_lanes in range(LANES + 1)], np.uint64)
    return masks[np.clip(limits, 0, LANES)]


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> IndexPairs:
    """Compare each query with its block's ``active`` lanes and return matching (query index, lane) pairs."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    bias_planes = np.array(
        [_ALL_LANES_MASK * (bias >> i & 1) for i in range(width)], np.uint64
    )
    counters, query_indices = np.repeat(
        bias_planes[:, None], len(active), axis=1
    ), np.arange(len(active))
    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[b][blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        half_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | half_sum & counters[0]
        counters[0] ^= half_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        active = active & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active)
            query_indices, queries, blocks, active = (
                x[remaining] for x in (query_indices, queries, blocks, active)
            )
            counters = counters.take(remaining, axis=1)
    matches, lanes = np.nonzero(_unpack_bits(active))
    return query_indices[matches], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> Iterator[IndexPairs]:
    """Yield batches of same-bucket index pairs ``i < j`` with Hamming distance at most ``radius``.

    ``bucket_offsets`` holds the bucket boundaries within ``fingerprints``.
    """
    planes = to_bit_planes(fingerprints)
    ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    rows = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (rows + 1) // LANES
    block_counts = (ends[rows] - 1) // LANES - first_blocks + 1
    for batch in split_by_weight(block_counts, _BLOCKS_PER_BATCH):
        row = np.repeat(rows[batch], block_counts[batch])
        block = concat_ranges(first_blocks[batch], block_counts[batch])
        active = _mask_lanes_below(ends[row] - LANES * block) & ~_mask_lanes_below(
            row + 1 - LANES * block
        )
        query_indices, lanes = _find_lanes_within_radius(
            planes, fingerprints[row], block, active, radius
        )
        yield row[query_indices], LANES * block[query_indices] + lanes


def label_connected_components(
    num_nodes: int, edges: Iterable[IndexPairs]
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    for left, right in edges:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
