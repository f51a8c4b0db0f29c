"""Aggregations shared across jobs. All use map-side partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import lowest


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending, nulls last), dropping other columns."""
    first_rows = df.groupBy(*keys).agg(lowest(*order_by).alias("_picked"))
    return first_rows.select(*keys, *(f"_picked.{name}" for name in order_by))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns. A sum over only nulls is null."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def union_and_sum(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Sum the measures of several DataFrames per key, adding a ``has_<side>`` flag for each.

    Equivalent to aggregating each side and combining the results with a null-safe full outer join,
    but needs only one shuffle and no sort regardless of the number of sides.
    """
    combined = union_all(
        df.withColumn("_side", F.lit(side)) for side, df in sides.items()
    )
    measures = [name for name in combined.columns if name not in (*keys, "_side")]
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures),
        *(F.max(F.col("_side") == side).alias(f"has_{side}") for side in sides),
    )
