"""A skew-tolerant lookup join, with helpers for broadcasting and hot-key detection."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.sources.folders import materialize

# Bounds on the bucket count used for hot-key detection. A key is hot if its row count exceeds
# total rows / buckets, so there are always fewer hot keys than buckets.
MIN_SALT_BUCKETS = 256
MAX_SALT_BUCKETS = 65_536

# Maximum size of a broadcast DataFrame, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key: inner, left, semi or anti.

    ``condition`` is an additional join predicate. Spark broadcasts the lookup if it is small
    enough, and otherwise splits skewed partitions across tasks. However, it skips skew handling
    when a join shares its partitioning with an upstream or downstream aggregation. To avoid that,
    both sides are joined on derived copies of the keys that no other operator uses.
    """

    def copy_keys(side: str) -> dict[str, Column]:
        return {f"_{side}_{key}": F.greatest(key, key) for key in keys}

    left_keys = copy_keys("rows")
    right_keys = copy_keys("lookup")
    eq_op = "<=>" if nulls_match else "="
    predicates = [
        F.expr(f"`{left}` {eq_op} `{right}`")
        for left, right in zip(left_keys, right_keys)
    ]
    if condition is not None:
        predicates.append(condition)
    right_df = lookup.withColumns(right_keys).drop(*keys)
    return (
        rows.withColumns(left_keys)
        .join(right_df, reduce(and_, predicates), how)
        .drop(*left_keys, *right_keys)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Triggers a Spark job to measure it."""
    (size_bytes,) = rows.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit.

    Spark estimates an aggregate's size from its input. By the time runtime statistics are
    available, it may already have shuffled the large side of the join.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with too many rows for one task. Counts the rows eagerly."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(max(4 * num_partitions, MIN_SALT_BUCKETS), MAX_SALT_BUCKETS)
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("key_hash")).count()
    threshold = counts.agg(F.ceil(F.sum("count") / num_buckets)).scalar()
    return key_hash.isin(
        counts.filter(F.col("count") > threshold).toArrow()["key_hash"].to_pylist()
    )
