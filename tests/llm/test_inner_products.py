import numpy as np
import pytest

from clickledger.llm.inner_products import NormSortedBlock, find_top_inner_products
from tests.llm.support import get_physical_plan, add_conflicting_columns
from tests.support import assert_same_rows, values


def make_vectors_df(spark, rows, element_type="long"):
    return add_conflicting_columns(
        spark.createDataFrame(rows, f"id long, vector array<{element_type}>")
    )


def top_k_by_brute_force(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-np.dot(query, item).item(), item_id)
            for item_id, item in items
            if item_id != query_id
        )
        yield from (
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("block_values", [2**22, 100])
def test_integer_search_matches_brute_force_with_many_ties(spark, block_values):
    matrix = np.random.default_rng(1).integers(-2, 3, (300, 6))
    matrix[::3], matrix[7] = matrix[0], 0
    items = list(enumerate(matrix.tolist()))
    input_dfs = make_vectors_df(spark, items[::7]), make_vectors_df(spark, items)
    result_df = find_top_inner_products(
        *input_dfs, k=5, skip_own_id=True, block_values=block_values
    )
    assert_same_rows(result_df.collect(), top_k_by_brute_force(items[::7], items, 5))


def test_float_search_matches_brute_force(spark):
    items = list(enumerate(np.random.default_rng(2).normal(size=(400, 20)).tolist()))
    non_finite_rows = [(-1, [float("nan")] * 20), (-2, [float("inf")] * 20)]
    input_dfs = (
        make_vectors_df(spark, rows + non_finite_rows, "double")
        for rows in (items[:9], items)
    )
    result_df = find_top_inner_products(
        *input_dfs, k=3, skip_own_id=True, block_values=3000
    )
    assert_same_rows(result_df.collect(), top_k_by_brute_force(items[:9], items, 3))


def test_low_norm_items_outrank_misaligned_high_norm_items(spark):
    rng = np.random.default_rng(4)
    matrix = rng.integers(0, 4, (200, 5)) * 2 ** rng.integers(0, 20, (200, 1))
    items = list(
        enumerate([*np.pad(matrix, ((0, 0), (0, 1))).tolist(), [0, 0, 0, 0, 0, 1]])
    )
    queries = [*items[::9], (-1, [-1] * 6), (-2, [0] * 6), (-3, [0, 0, 0, 0, 0, 7])]
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, items)
    result_df = find_top_inner_products(
        *input_dfs, k=4, skip_own_id=True, block_values=36
    )
    assert_same_rows(result_df.collect(), top_k_by_brute_force(queries, items, 4))


def test_prunes_low_norm_blocks_that_cannot_reach_top_k(spark):
    items_df = make_vectors_df(spark, [(n, [2**n, 1]) for n in range(20)])
    result_df = find_top_inner_products(
        make_vectors_df(spark, [(0, [1, 0])]), items_df, k=2, block_values=8
    )
    assert values(result_df, "rank", "item_id") == [(1, 19), (2, 18)]
    assert "CoGroups" not in get_physical_plan(result_df)


def test_handles_k_larger_than_block_size_with_all_zero_items(spark):
    items_df = make_vectors_df(spark, [(n, [0]) for n in range(12)])
    result_df = find_top_inner_products(
        make_vectors_df(spark, [(0, [3])]), items_df, k=7, block_values=2
    )
    assert values(result_df) == [(0, n + 1, n, 0) for n in range(7)]


def test_bounds_prune_most_multiplications():
    rng = np.random.default_rng(3)
    items = (
        rng.normal(size=(5000, 32))
        * 0.8 ** np.arange(32)
        * rng.lognormal(size=(5000, 1))
    )
    block = NormSortedBlock(
        np.arange(5000), items, np.linalg.svd(items, False)[2].T, head=6
    )
    _, ids, _ = block.search(items[:40], 5, None)
    assert (ids.reshape(40, 5) == np.argsort(-items[:40] @ items.T)[:, :5]).all()
    assert block.multiplied < 0.02 * 40 * 5000


def test_edge_case_vectors_are_padded_deduplicated_or_dropped(spark):
    invalid_rows = [(4, None), (5, [1, None]), (None, [9, 9]), (6, [2**40, 0])]
    items_df = make_vectors_df(
        spark, [(1, [2, 3]), (1, [2, 3]), (2, [-4]), (3, []), *invalid_rows]
    )
    result_df = find_top_inner_products(
        make_vectors_df(spark, [(1, [1, 1, 1]), *invalid_rows]), items_df, k=5
    )
    assert values(result_df) == [(1, 1, 1, 5), (1, 2, 3, 0), (1, 3, 2, -4)]


def test_empty_input_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for input_dfs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert find_top_inner_products(*input_dfs, k=2, skip_own_id=True).count() == 0
