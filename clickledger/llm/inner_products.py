"""Exact top-k inner products by norm-sorted search (Li et al., "FEXIPRO", 2017).

Items are scanned in descending norm order, so a query terminates once ``|q| |x|`` falls below its
k-th best score. Both sides are first rotated onto the items' singular vectors. The leading
coordinates give a partial sum, Cauchy-Schwarz bounds the rest, and the full inner product is only
computed for pairs whose upper bound reaches the k-th best score.

Spark partitions queries and items into blocks of bounded size, with items ordered by norm. The
block with the largest norms is searched first to give each query a score threshold. A query is then
shuffled only to blocks whose norms can reach that threshold, and the per-block top k are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickledger.llm.arrays import concat_ranges, find_run_offsets, to_offsets
from clickledger.llm.batches import Batches, Columns, list_lengths, map_batches
from clickledger.llm.corpus import checkpoint, get_shuffle_partitions

# Maximum vector components per block. Item blocks shrink, down to one panel, for parallelism.
BLOCK_VALUES = 2**22

# Fraction of the items' total squared norm covered by the partial sums.
HEAD_ENERGY = 0.85

# Bounds are relaxed by this fraction of |q| |x|, well above the rotation's rounding error.
_PRUNING_TOLERANCE = 1e-9
_PANEL_SIZE = 1024
_VALUES_PER_BATCH = 2**20

# Items are assigned to blocks using a histogram of norm buckets, which avoids a global sort.
_NUM_NORM_BUCKETS = 512
_NORM_BUCKETS_PER_OCTAVE = 32


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _compute_svd_rotation(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, dominant first, and how many cover ``HEAD_ENERGY``."""

    def compute_partial_gram(batches: Batches) -> list[Columns]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            total += matrix.T @ matrix
        return [(np.arange(total.size), total.ravel())]

    partials = map_batches(
        items.select("vector"), compute_partial_gram, "cell long, value double"
    )
    gram = partials.groupBy("cell").sum("value").toArrow().sort_by("cell")
    _, energy, axes = np.linalg.svd(gram[1].to_numpy().reshape(dim, dim))
    return (
        axes.T,
        int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1,
    )


def _bounding(
    vectors: np.ndarray, rotation: np.ndarray, head: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms, and reduced vectors whose inner products upper-bound the exact ones."""
    rotated = vectors @ rotation
    norms, tail_norms = (
        np.linalg.norm(part, axis=1) for part in (rotated, rotated[:, head:])
    )
    return norms, np.column_stack(
        [rotated[:, :head], tail_norms, _PRUNING_TOLERANCE**0.5 * norms]
    )


def _compute_inner_products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    num_batches = len(i) * left.shape[1] // _VALUES_PER_BATCH + 1
    pairs = zip(np.array_split(i, num_batches), np.array_split(j, num_batches))
    return np.concatenate([np.einsum("ij,ij->i", left[a], right[b]) for a, b in pairs])


class NormSortedBlock:
    """A searchable block of items sorted by norm. ``multiplied`` counts the unpruned pairs."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, head: int
    ):
        norms, bound_vectors = _bounding(vectors, rotation, head)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        self._bounding = bound_vectors[order]
        self._axes = rotation
        self._head = head
        self.multiplied = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        thresholds: np.ndarray | float = -np.inf,
    ) -> list[np.ndarray]:
        """Return the query indices, item ids and scores of each query's top k items.

        Scores below a query's threshold are excluded.
        """
        norms, bound_vectors = _bounding(queries, self._axes, self._head)
        thresholds = np.full(len(queries), thresholds, float)
        top_k = [np.empty(0, dtype) for dtype in (np.int64, np.int64, queries.dtype)]
        start = 0
        while start < len(self._ids):
            active = np.flatnonzero(
                norms * self._lengths[start] * (1 + _PRUNING_TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            # Start with small panels to establish a threshold before evaluating many pairs.
            stop = start + min(max(start, k + 1), _PANEL_SIZE)
            bounds = bound_vectors[active] @ self._bounding[start:stop].T
            query_idx, item_idx = np.nonzero(bounds >= thresholds[active, None])
            query_idx = active[query_idx]
            item_idx = item_idx + start
            start = stop
            scores = _compute_inner_products(
                queries, query_idx, self._vectors, item_idx
            )
            self.multiplied += len(scores)
            is_candidate = scores >= thresholds[query_idx]
            if excluded_ids is not None:
                is_candidate &= excluded_ids[query_idx] != self._ids[item_idx]
            candidates = (
                query_idx[is_candidate],
                self._ids[item_idx[is_candidate]],
                scores[is_candidate],
            )
            query_idx, ids, scores = map(np.concatenate, zip(top_k, candidates))
            order = np.lexsort((ids, -scores, query_idx))
            offsets = find_run_offsets(query_idx[order])
            kth_idx = order[offsets[:-1][np.diff(offsets) >= k] + k - 1]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_idx = order[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
            ]
            top_k = [query_idx[top_idx], ids[top_idx], scores[top_idx]]
        return top_k


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Return distinct rows with an id and a null-free vector whose products cannot overflow."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    rows = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    limit = 2.0**62 if element_type == "long" else 1e200
    valid_rows = rows.filter(
        F.col("id").isNotNull() & (squared_norm < limit)
    ).distinct()
    derived_cols = {"length": F.sqrt(squared_norm), "digest": F.xxhash64("vector")}
    return checkpoint(valid_rows.withColumns(derived_cols))


class _NormPartitioner:
    """Partitions items into blocks of about ``block_rows`` rows, in descending norm order."""

    def __init__(self, items: DataFrame, max_norm: float, block_rows: int):
        self._longest = max_norm
        self._block_rows = block_rows
        counts = dict(items.groupBy(self._band(F.col("length"))).count().collect())
        starts = to_offsets(
            [counts.get(bucket, 0) for bucket in range(_NUM_NORM_BUCKETS)]
        )
        self._starts = F.expr(
            "array({})".format(",".join(f"{start}L" for start in starts))
        )

    def _band(self, norm: Column) -> Column:
        """Return the norm's bucket index. Null and non-positive norms map to the last bucket."""
        bucket = F.floor(
            -F.log2(F.try_divide(norm, F.lit(self._longest))) * _NORM_BUCKETS_PER_OCTAVE
        )
        return F.greatest(F.least(bucket, F.lit(_NUM_NORM_BUCKETS - 1)), F.lit(0)).cast(
            "int"
        )

    def block(self) -> Column:
        """Return an item's block, hashing within its bucket to avoid skew from equal vectors."""
        bucket = self._band(F.col("length"))
        start = self._starts[bucket]
        end = self._starts[bucket + 1]
        return F.floor(
            (start + F.pmod(F.xxhash64("id", "digest"), end - start)) / self._block_rows
        )

    def last_block(self, min_norm: Column) -> Column:
        """Return the last block that may contain an item with a norm of at least ``min_norm``."""
        return F.floor((self._starts[self._band(min_norm) + 1] - 1) / self._block_rows)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("id", "digest").orderBy(F.desc("score"), "item_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def find_top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank``, ``item_id`` and ``score``.

    Both inputs have an ``id`` and a ``vector``. Scores are exact longs if both have integer vectors,
    and doubles otherwise. Ties are broken by the smaller id. Vectors with fewer dimensions,
    including empty ones, are zero-padded. Duplicate rows count once, while different vectors with
    the same id are ranked separately. A row is ignored if its id, its vector or any component is
    null, or if its norm is not finite or is so large (2**31 for integers) that scores could
    overflow. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, items)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, items = _filter_valid_vectors(queries, score_type), _filter_valid_vectors(
        items, score_type
    )
    (n_queries, query_dim, _), (n_items, item_dim, max_norm) = (
        df.agg(F.count("*"), F.max(F.size("vector")), F.max("length")).first()
        for df in (queries, items)
    )
    if not n_queries or not n_items:
        schema = f"query_id long, rank int, item_id long, score {score_type}"
        return items.sparkSession.createDataFrame([], schema)
    dim = max(query_dim, item_dim, 1)
    rotation, head = _compute_svd_rotation(items, dim)

    n_query_blocks, n_item_blocks = (
        ceil(count * dim / block_values) for count in (n_queries, n_items)
    )
    n_item_blocks = max(
        n_item_blocks,
        min(get_shuffle_partitions(items) // n_query_blocks, n_items // _PANEL_SIZE),
    )
    partitioner = _NormPartitioner(items, max_norm, ceil(n_items / n_item_blocks))
    queries = queries.withColumn(
        "row", F.pmod(F.hash("id", "digest"), F.lit(n_query_blocks))
    )
    items = items.withColumn("column", partitioner.block())

    def search_block_pair(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        query_matrix, item_matrix = (
            _to_matrix(t["vector"].combine_chunks(), dim)
            for t in (query_table, item_table)
        )
        block = NormSortedBlock(
            item_table["id"].to_numpy(), item_matrix, rotation, head
        )
        results = []
        min_scores = query_table["floor"].fill_null(-np.inf).to_numpy()
        for batch_idx in np.array_split(
            np.arange(len(query_table)), len(query_table) // _PANEL_SIZE + 1
        ):
            excluded_ids = (
                query_table["id"].to_numpy()[batch_idx] if skip_own_id else None
            )
            query_idx, ids, scores = block.search(
                query_matrix[batch_idx], k, excluded_ids, min_scores[batch_idx]
            )
            columns = [
                *query_table.select(["id", "digest"])
                .take(batch_idx[query_idx])
                .columns,
                ids,
                scores,
            ]
            results.append(pa.table(columns, ["id", "digest", "item_id", "score"]))
        return pa.concat_tables(results)

    def search_blocks(
        query_df: DataFrame, first_block: int, last_block: int
    ) -> DataFrame:
        """Search item blocks ``first_block`` to ``last_block``, up to each query's ``reach``."""
        replicated_queries = query_df.withColumn(
            "column", F.explode(F.sequence(F.lit(first_block), "reach"))
        )
        query_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
        replicated_items = items.filter(
            F.col("column").between(first_block, last_block)
        ).withColumn("row", query_block_ids)
        cogrouped = replicated_queries.groupBy("row", "column").cogroup(
            replicated_items.groupBy("row", "column")
        )
        return cogrouped.applyInArrow(
            search_block_pair, f"id long, digest long, item_id long, score {score_type}"
        )

    initial_queries = queries.selectExpr("*", "double(NULL) AS floor", "0L AS reach")
    top_k = checkpoint(_rank_top_k(search_blocks(initial_queries, 0, 0), k))
    thresholds = top_k.filter(F.col("rank") == k).selectExpr(
        "id", "digest", "double(score) AS floor"
    )
    min_item_norm = F.try_divide("floor", F.col("length") * (1 + _PRUNING_TOLERANCE))
    pending_queries = (
        queries.join(thresholds, ["id", "digest"], "left")
        .withColumn("reach", partitioner.last_block(min_item_norm))
        .filter("reach > 0")
    )
    if max_block := pending_queries.agg(F.max("reach")).first()[0]:
        top_k = _rank_top_k(
            top_k.drop("rank").unionByName(
                search_blocks(pending_queries, 1, max_block)
            ),
            k,
        )
    return top_k.select(F.col("id").alias("query_id"), "rank", "item_id", "score")
