"""Streaming jobs for touches: hourly monitoring, payment attribution and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.periods import seconds_between, time_bucket, to_day
from clickledger.operators.joins import join_lookup
from clickledger.operators.touches import (
    is_paid_touch,
    parse_paid_touches,
    tracking_columns,
)
from clickledger.schemas import LONG, TEXT, TIME, schema
from clickledger.session import run_concurrently
from clickledger.settings import ATTRIBUTION_DAYS
from clickledger.sources.folders import materialize
from clickledger.sources.tables import partitions_in, partitions_since
from clickledger.streaming.runner import (
    StreamSourceConfig,
    StreamRunner,
    upsert_batch_totals,
    append_batch,
    merge_batch,
    union_with_origin,
)

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(days=ATTRIBUTION_DAYS)

_CLICK_FIELDS = dict(touched_at=TIME, engine=TEXT, campaign_id=LONG, adgroup_id=LONG)
CLICKS = schema(user_id=LONG, **_CLICK_FIELDS, period=LONG)
PAYMENTS = schema(user_id=LONG, transfer_date=TIME, period=LONG)
CLICK_PAYMENT_PAIRS = schema(
    user_id=LONG, transfer_date=TIME, **_CLICK_FIELDS, lag_seconds=LONG
)
SESSIONS = schema(
    user_id=LONG, session_start=TIME, session_end=TIME, n_touches=LONG, n_paid=LONG
)
HOURLY_COUNTS = schema(hour_start=TIME, engine=TEXT, n_touches=LONG, n_untracked=LONG)

# Deduplication key: rows that match on all of these columns are the same touch.
SEEN_TOUCHES = schema(
    user_id=LONG, touched_at=TIME, source=TEXT, campaign=TEXT, content=TEXT
)


def count_hourly_touches(paid_touches: DataFrame) -> DataFrame:
    """Count total and untracked (no valid campaign ID) paid touches per clock hour and engine."""
    hour_offset = F.make_dt_interval(hours=F.hour("touched_at"))
    hour_start = to_day("touched_at").cast(TIME) + hour_offset
    untracked_count = F.count_if(F.isnull("campaign_id"))
    return (
        paid_touches.withColumns(tracking_columns())
        .groupBy(hour_start.alias("hour_start"), "engine")
        .agg(F.count("*").alias("n_touches"), untracked_count.alias("n_untracked"))
    )


def stream_hourly_touches(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Maintain total and untracked counts of distinct paid touches per hour and engine.

    Duplicates can arrive arbitrarily late, so no watermark could evict ``dropDuplicates`` state.
    Seen touches are stored in a table instead, and each batch reads only its own date partitions.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "hourly_touches")
    seen_table = runner.warehouse.table("seen", SEEN_TOUCHES, "day", "DATE(touched_at)")
    counts_table = runner.warehouse.table(
        "counts", HOURLY_COUNTS, "year", "year(hour_start)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_table.read(partitions_in(seen_table.partitions_of(batch_df)))
        new_df = materialize(batch_df.distinct().subtract(seen_df))
        # Update the counts first: once the touches are marked as seen, a replay finds no new rows.
        upsert_batch_totals(
            counts_table,
            batch_id,
            count_hourly_touches(new_df),
            ["hour_start", "engine"],
        )
        append_batch(seen_table, batch_id, new_df)

    paid_touches = (
        runner.read("touches").filter(is_paid_touch()).dropna(subset="touched_at")
    )
    runner.for_each_batch(paid_touches.select(*SEEN_TOUCHES.names), process_batch)
    return counts_table.read()


def join_payments_to_prior_clicks(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each payment to the same user's clicks in the preceding ``ATTRIBUTION_WINDOW``."""
    touched_at = F.col("touched_at")
    paid_at = F.col("transfer_date")
    in_window = paid_at.between(touched_at, touched_at + ATTRIBUTION_WINDOW)
    # Collapse duplicate payments into a count to reduce the rows per user in the join.
    payments = payments.groupBy("user_id", "transfer_date").count()
    return (
        join_lookup(clicks, payments, ["user_id"], "inner", condition=in_window)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn(
            "lag_seconds", F.floor(seconds_between(touched_at, paid_at)).cast("long")
        )
        .select(*CLICK_PAYMENT_PAIRS.names)
    )


def stream_touch_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Join payments to paid touches from the preceding ten days, regardless of arrival order.

    Lateness is unbounded, so a stream-stream join could never evict its state, and a shared login
    would skew a single task. Instead, both sides are stored in ten-day partitions, and new rows
    are joined to the same and the adjacent partition of the other side.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "touch_payments")
    clicks_table = runner.warehouse.table("clicks", CLICKS, "period")
    payments_table = runner.warehouse.table("payments", PAYMENTS, "period")
    pairs_table = runner.warehouse.table(
        "pairs", CLICK_PAYMENT_PAIRS, "month", "trunc(transfer_date, 'month')"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_clicks = batch_df.filter("origin = 'clicks'").select(*CLICKS.names)
        new_payments = batch_df.filter("origin = 'payments'").select(*PAYMENTS.names)
        click_periods = clicks_table.partitions_of(new_clicks)
        payment_periods = payments_table.partitions_of(new_payments)
        old_clicks = clicks_table.read(
            partitions_in(payment_periods | {period - 1 for period in payment_periods})
        )
        old_payments = payments_table.read(
            partitions_in(click_periods | {period + 1 for period in click_periods})
        )
        new_click_pairs = join_payments_to_prior_clicks(
            new_clicks, old_payments.union(new_payments)
        )
        old_click_pairs = join_payments_to_prior_clicks(old_clicks, new_payments)
        # Write the pairs first: the joins depend on the pre-batch state of both tables.
        append_batch(pairs_table, batch_id, new_click_pairs.union(old_click_pairs))
        run_concurrently(
            spark,
            lambda: append_batch(clicks_table, batch_id, new_clicks),
            lambda: append_batch(payments_table, batch_id, new_payments),
        )

    def assign_period(
        df: DataFrame, timestamp_col: str, columns: list[str]
    ) -> DataFrame:
        period = time_bucket(timestamp_col, ATTRIBUTION_WINDOW)
        return (
            df.dropna(subset=["user_id", timestamp_col])
            .withColumn("period", period)
            .select(*columns)
        )

    events_df = union_with_origin(
        clicks=assign_period(
            parse_paid_touches(runner.read("touches")), "touched_at", CLICKS.names
        ),
        payments=assign_period(
            runner.read("user_meta"), "transfer_date", PAYMENTS.names
        ),
    )
    runner.for_each_batch(events_df, process_batch)
    return pairs_table.read()


def build_single_touch_sessions(touches: DataFrame) -> DataFrame:
    """Create one session per touch, dropping touches with a null user ID or timestamp."""
    return touches.dropna(subset=["user_id", "touched_at"]).select(
        "user_id",
        F.col("touched_at").alias("session_start"),
        F.col("touched_at").alias("session_end"),
        F.lit(1).alias("n_touches"),
        F.when(is_paid_touch(), 1).otherwise(0).alias("n_paid"),
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    grouped = sessions.withColumn("group", group_key).groupBy("user_id", "group")
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("n_touches", "n_paid")),
    ).drop("group")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions that are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge. Pre-aggregating them
    limits each user's window partition to one row per bucket, regardless of the touch count.
    """
    bucketed_df = _aggregate_sessions(sessions, time_bucket("session_start", gap))
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "is_new", F.col("session_start") > previous_end + gap
    )
    return _aggregate_sessions(flagged_df, F.count_if("is_new").over(user_window))


def find_merge_candidates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return existing sessions sharing a user and date with a gap-padded incoming session."""

    def explode_days(sessions: DataFrame, margin: timedelta) -> DataFrame:
        start = F.col("session_start") - margin
        end = F.col("session_end") + margin
        days = F.sequence(start.cast("date"), end.cast("date"))
        return sessions.withColumn("day", F.explode(days))

    join_keys = ["user_id", "day"]
    incoming_keys_df = (
        explode_days(incoming_df, SESSION_GAP).select(*join_keys).distinct()
    )
    return (
        join_lookup(
            explode_days(existing_df, timedelta(0)), incoming_keys_df, join_keys, "semi"
        )
        .drop("day")
        .distinct()
    )


def stream_touch_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Sessionize each user's incoming touches to detect repeated paid clicks within a visit.

    Spark's session windows cannot reopen once finalized, but a late touch must still be able to
    merge two sessions. Sessions are therefore partitioned by end date, and each batch recomputes
    its merge candidates and rewrites only the affected partitions.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "touch_sessions")
    table = runner.warehouse.table(
        "sessions", SESSIONS, "last_day", "CAST(session_end AS DATE)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if earliest_start := batch_df.agg(F.min("session_start")).first()[0]:
            existing_df = table.read(
                partitions_since((earliest_start - SESSION_GAP).date())
            )
            candidates_df = materialize(find_merge_candidates(existing_df, batch_df))
            affected_df = candidates_df.unionByName(batch_df)

            def rebuild_partitions(partitions_df: DataFrame) -> DataFrame:
                unchanged_df = join_lookup(
                    partitions_df, candidates_df, ["user_id", "session_start"], "anti"
                )
                return unchanged_df.unionByName(merge_sessions(affected_df))

            merge_batch(
                table,
                batch_id,
                partitions_in(table.partitions_of(affected_df)),
                None,
                rebuild_partitions,
            )

    runner.for_each_batch(
        build_single_touch_sessions(runner.read("touches")), process_batch
    )
    return table.read()
