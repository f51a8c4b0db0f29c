from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clickledger.llm.bit_planes import (
    find_pairs_within_radius,
    label_connected_components,
)
from clickledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, collect_tuples
from tests.support import assert_same_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_brute_force(rows, radius=2):
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {simhash: {simhash} for simhash in fingerprints}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= radius:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [
        (row[0], simhash)
        for row, simhash in zip(rows, fingerprints)
        if row[0] is not None
    ]
    return [
        (
            row[0],
            simhash,
            min(
                (
                    doc_id
                    for doc_id, other in rows_with_id
                    if other in components[simhash]
                ),
                default=None,
            ),
        )
        for row, simhash in zip(rows, fingerprints)
    ]


def make_near_duplicate_chain(count):
    """Return rows in which each text differs from the previous one by a single word."""
    words = generate_text(1, 2000).split()
    return [(count - n, " ".join(["edit"] * n + words[n:])) for n in range(count)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_finds_exactly_the_pairs_within_hamming_radius_per_bucket(radius):
    bit_flips = np.random.default_rng(radius).random((330, 64)) < 0.012 * (radius + 1)
    fingerprints = np.packbits(bit_flips).view(np.uint64) ^ np.uint64(
        0xF00DFACE12345678
    )
    bucket_offsets = np.array([0, 1, 64, 66, 260, 330])
    actual = [
        pair
        for batch in find_pairs_within_radius(fingerprints, bucket_offsets, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = (
        pair
        for bounds in pairwise(bucket_offsets)
        for pair in combinations(range(*bounds), 2)
    )
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert expected and sorted(actual) == expected


def test_connected_components_merge_across_edge_batches():
    edge_batches = [
        (np.array([5, 3]), np.array([4, 2])),
        (np.array([4]), np.array([3])),
    ]
    assert label_connected_components(7, edge_batches).tolist() == [0, 1, 2, 2, 2, 2, 6]


@pytest.mark.parametrize("bucket_rows", [2048, 6])
def test_groups_match_brute_force_regardless_of_bucket_size(
    spark, no_broadcast, bucket_rows
):
    rows = (
        make_near_duplicate_chain(60)
        + EDGE_CASE_ROWS
        + [(920, "Two WORDS"), (921, "two\nwords"), (922, "É")]
    )
    actual = find_near_duplicate_groups(
        documents(spark, rows), bucket_rows=bucket_rows
    ).collect()
    expected = cluster_by_brute_force(rows)
    assert_same_rows(
        ((doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in actual),
        expected,
    )
    assert len({row[2] for row in expected[:60]}) < len(
        {row[1] for row in expected[:60]}
    )


def test_keeps_exactly_one_complete_row_per_group(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [(2, first), (1, first), (None, first), (3, second), (3, second), (2, third)]
    docs = documents(spark, [*rows, (None, None), (None, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, first), (3, second), (2, third), (None, None)]
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
