"""Build user journeys: each user's ordered touches up to their first payment."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.grouping import union_all
from clickledger.operators.joins import is_hot_key, join_lookup
from clickledger.operators.ordering import with_lag_and_lead

# Spark sizes tasks by compressed bytes, but touches take many times more memory during a sort.
TOUCHES_PER_TASK = 250_000


def get_first_payments(user_meta: DataFrame) -> DataFrame:
    """Return one row per paying user, with the earliest payment time as ``paid_at``."""
    payments_by_user = user_meta.dropna(subset="transfer_date").groupBy("user_id")
    return payments_by_user.agg(F.min("transfer_date").alias("paid_at"))


def _label_touches(touches: DataFrame, **labels: Column) -> DataFrame:
    keys = ["user_id", "touched_at"]
    return touches.dropna(subset=keys).withColumns(labels).select(*keys, *labels)


def _filter_until_payment(events: DataFrame) -> DataFrame:
    return events.filter("paid_at IS NULL OR touched_at <= paid_at")


def journey_touches(
    touches: DataFrame, user_meta: DataFrame, **labels: Column
) -> DataFrame:
    """Return labelled touches at or before each user's ``paid_at``, or all touches if it is null."""
    events = _label_touches(touches, **labels)
    return _filter_until_payment(
        join_lookup(events, get_first_payments(user_meta), ["user_id"])
    )


def _deduplicate_with_next_state(events: DataFrame) -> DataFrame:
    """Deduplicate and add ``next``. Sorted duplicates are adjacent, so no hash table is needed."""
    user_window = Window.partitionBy("user_id").orderBy("touched_at", "state")
    lead_cols = {
        "next": F.lead("state").over(user_window),
        "_next_at": F.lead("touched_at").over(user_window),
    }
    is_duplicate = F.expr("touched_at <=> _next_at AND state <=> next")
    return events.withColumns(lead_cols).filter(~is_duplicate).drop("_next_at")


def build_journey_steps_by_skew(
    touches: DataFrame, user_meta: DataFrame, state: Column
) -> list[DataFrame]:
    """Return the ``build_journey_steps`` rows in two parts: regular users and hot-key users.

    For regular users, one shuffle serves the join, deduplication, ordering and any downstream
    per-user operations. Only the few hot-key users need the slower bucketed windows.
    """
    events = _label_touches(touches, state=state)
    payments = get_first_payments(user_meta)
    is_hot = is_hot_key(events, ["user_id"])
    parallelism = touches.sparkSession.sparkContext.defaultParallelism
    repartition_args = (
        max(ceil(touches.count() / TOUCHES_PER_TASK), parallelism),
        "user_id",
    )

    regular_df = events.filter(~is_hot).repartition(*repartition_args)
    regular_df = regular_df.join(
        payments.repartition(*repartition_args), "user_id", "left"
    )
    regular_df = _deduplicate_with_next_state(_filter_until_payment(regular_df))

    # Safe to broadcast: the number of hot keys is bounded and each has at most one payment.
    hot_df = events.filter(is_hot).join(
        F.broadcast(payments.filter(is_hot)), "user_id", "left"
    )
    hot_df = with_lag_and_lead(
        _filter_until_payment(hot_df).distinct(), "user_id", "touched_at", "state"
    )

    parts = (regular_df, hot_df.drop("previous"))
    return [
        part.withColumn("paid", F.isnotnull("paid_at")).drop("paid_at")
        for part in parts
    ]


def build_journey_steps(
    touches: DataFrame, user_meta: DataFrame, state: Column
) -> DataFrame:
    """Return each user's distinct (time, state) steps, with the ``next`` state and a ``paid`` flag."""
    return union_all(build_journey_steps_by_skew(touches, user_meta, state))


def step_counts(steps: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_journey_steps`` into Markov chain transition counts."""
    is_payment = (F.col("paid") & F.isnull("next")).alias("paid")
    return steps.groupBy("state", "next", is_payment).agg(F.count("*").alias("n"))
