"""Skew-tolerant window computations for groups of any size.

A plain window puts a whole group into one task. These split each group into ordered buckets, run
the window within each bucket, and combine them with another window over one or two rows per bucket.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import log_bucket
from clickledger.functions.periods import time_bucket
from clickledger.operators.joins import join_lookup

NEIGHBOUR_BUCKET_SIZES = (timedelta(seconds=1), timedelta(days=1))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    **measures: Column,
) -> DataFrame:
    """Add each measure's running total within its group, and the group total as ``all_<name>``.

    ``bucket`` splits a group into ranges and must be non-decreasing in ``order_col``.
    """
    bucketed = rows.withColumn("_band", F.struct(*keys, bucket.alias("_number")))
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    preceding_buckets = group_window.orderBy("_band._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_window = (
        Window.partitionBy("_band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    bucket_totals = bucketed.groupBy("_band").agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    offsets = bucket_totals.select(
        "_band",
        *(
            F.sum(name).over(preceding_buckets).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
    )
    running_totals = {
        name: F.sum(measure).over(bucket_window)
        + F.coalesce(f"_before_{name}", F.lit(0))
        for name, measure in measures.items()
    }
    result = bucketed.join(offsets, "_band").withColumns(running_totals)
    return result.drop("_band", *(f"_before_{name}" for name in measures))


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank in its group, with gaps after ties. Null keys form groups."""
    value_counts = (
        rows.groupBy(*keys, value_col).count().withColumn("_order", -F.col(value_col))
    )
    cumulative = with_running_totals(
        value_counts, keys, "_order", log_bucket("_order"), so_far=F.col("count")
    )
    rank = (F.col("so_far") - F.col("count") + 1).cast("int").alias(output_col)
    return join_lookup(
        rows,
        cumulative.select(*keys, value_col, rank),
        [*keys, value_col],
        nulls_match=True,
    )


def with_lag_and_lead(
    events: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add the ``previous`` and ``next`` value per key, ordered by time and then value.

    Events must be distinct and contain no nulls. Lag and lead are computed per second, then per
    day, then over all time, and only a bucket's first and last events move to the coarser level. A
    window partition thus holds one second's events, two per second of a day, or two per day.
    """
    buckets = [time_bucket(time_col, size) for size in NEIGHBOUR_BUCKET_SIZES] + [
        F.lit(0).cast("long")
    ]
    window = Window.partitionBy(key, "_slot").orderBy(time_col, value_col)
    neighbours = {
        "previous": F.lag(value_col).over(window),
        "next": F.lead(value_col).over(window),
    }
    is_resolved = F.col("previous").isNotNull() & F.col("next").isNotNull()

    finest_bucket, *coarser_buckets = (
        F.array(F.lit(level), bucket) for level, bucket in enumerate(buckets)
    )
    events = events.withColumn("_slot", finest_bucket).withColumns(neighbours)
    for bucket in coarser_buckets:
        events = events.withColumn(
            "_slot", F.when(is_resolved, F.col("_slot")).otherwise(bucket)
        )
        events = events.withColumns(
            {name: F.coalesce(name, neighbours[name]) for name in neighbours}
        )
    return events.drop("_slot")


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], until: date | None = None
) -> DataFrame:
    """Zero-fill missing days in time series that have one row per key and ``day``.

    Each series runs from its first day to its last, or to ``until``, which no day may exceed.
    """
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    gap_end = F.coalesce(
        F.date_sub(next_day, 1), F.lit(until) if until else F.col("day")
    )
    measures = [name for name in daily_df.columns if name not in (*keys, "day")]
    is_observed = F.col("_day") == F.col("day")
    return (
        daily_df.withColumn("_gap_end", gap_end)
        .withColumn("_day", F.explode(F.sequence("day", "_gap_end")))
        .select(
            *keys,
            F.col("_day").alias("day"),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
