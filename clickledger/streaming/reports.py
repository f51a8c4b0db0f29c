"""Streaming jobs that incrementally update user counts and the main report."""

from datetime import date
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.periods import lookback_period
from clickledger.operators.facts import to_adgroup_facts
from clickledger.operators.names import NAME_COLUMNS
from clickledger.operators.summaries import count_new_users
from clickledger.operators.touches import attribute_touches, is_credited, is_paid_touch
from clickledger.operators.visits import attribute_visits
from clickledger.plans.loading import store_quality_facts, store_slot_facts
from clickledger.plans.reports import restate_main_summary
from clickledger.plans.views import Views
from clickledger.schemas import DATE, LONG, TEXT, schema
from clickledger.session import run_concurrently
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    SUMMARY_DAYS,
    BusinessRules,
)
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import partitions_in
from clickledger.streaming.runner import (
    StreamSourceConfig,
    StreamRunner,
    upsert_batch_totals,
    merge_batch,
    union_with_origin,
)
from clickledger.streaming.spend import restate_batch

NEW_USERS = schema(
    day=DATE, device=TEXT, engine=TEXT, **dict.fromkeys(NAME_COLUMNS, TEXT), mnu=LONG
)


def stream_visit_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Attribute incoming paying users by their first visit and upsert daily new-user counts."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "visit_attribution")
    counts_table = runner.warehouse.table("new_users", NEW_USERS, "day")
    inputs = Inputs(spark, data_dir)
    *key_columns, _ = NEW_USERS.names

    def process_batch(visits_df: DataFrame, batch_id: int) -> None:
        counts_df = count_new_users(
            attribute_visits(visits_df, inputs.read("ad_elements"), rules=rules)
        )
        upsert_batch_totals(
            counts_table, batch_id, counts_df.toDF(*NEW_USERS.names), key_columns
        )

    runner.for_each_batch(runner.read("first_visits"), process_batch)
    return counts_table.read()


def stream_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Incrementally update the main report for a run date as spend loads and touches arrive.

    A newer load retracts earlier values, which streaming aggregations don't support. Instead, each
    micro-batch updates the stored facts and attribution, then re-aggregates the affected days.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, f"summary_{run_date}")
    views = Views(spark, data_dir, rules=rules)
    warehouse = runner.warehouse
    payment_period = lookback_period(run_date, SUMMARY_DAYS)
    spend_period = payment_period.onwards()
    payers_df, *_ = run_concurrently(
        spark,
        lambda: materialize(views.payers(payment_period)),
        lambda: store_slot_facts(views, warehouse),
        lambda: store_quality_facts(views, warehouse),
    )

    def merge_spend(staged_df: DataFrame, batch_id: int) -> set[date]:
        facts_df = to_adgroup_facts(staged_df, views.read("fx_rates"), rules)
        return restate_batch(warehouse.adgroup_facts, facts_df, batch_id)

    def merge_attribution(touches_df: DataFrame, batch_id: int) -> set[date]:
        attribution_df = materialize(
            attribute_touches(touches_df, payers_df, views.read("ad_elements"))
        )
        payment_days = warehouse.attribution_v2.partitions_of(attribution_df)
        merge_batch(
            warehouse.attribution_v2,
            batch_id,
            partitions_in(payment_days),
            attribution_df,
            methodcaller("distinct"),
        )
        return payment_days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spend_days, payment_days = run_concurrently(
            spark,
            lambda: merge_spend(batch_df.filter("origin = 'spend'"), batch_id),
            lambda: merge_attribution(batch_df.filter("origin = 'touches'"), batch_id),
        )
        restate_main_summary(warehouse, partitions_in(spend_days | payment_days))

    spend_stream = runner.read("adgroup_stage").filter(spend_period.has_day())
    touches_stream = runner.read("touches").filter(is_paid_touch() & is_credited())
    runner.for_each_batch(
        union_with_origin(spend=spend_stream, touches=touches_stream), process_batch
    )
    return warehouse.summary_v2.read()
