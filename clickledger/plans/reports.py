"""Jobs that publish the reports and compute their intermediate aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.periods import before, lookback_period
from clickledger.operators import summaries
from clickledger.plans.attribution import (
    store_touch_attribution,
    store_visit_attribution,
)
from clickledger.plans.coverage import get_catch_up_days, coverage_after_run
from clickledger.plans.loading import (
    store_adgroup_facts,
    store_quality_facts,
    store_slot_facts,
)
from clickledger.plans.views import Views
from clickledger.session import run_concurrently
from clickledger.settings import (
    ATTRIBUTION_DAYS,
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    SUMMARY_DAYS,
    VALUE_REPORT_DAYS,
    BusinessRules,
)
from clickledger.sources.tables import PartitionFilter, Progress, partitions_since
from clickledger.sources.warehouse import Warehouse


def recent_days_filter(run_date: date, days: int) -> PartitionFilter:
    """Return a filter for the day partitions that a report with this lookback recomputes."""
    return partitions_since(lookback_period(run_date, days).first)


def get_touch_lookback_days(warehouse: Warehouse, run_date: date) -> int:
    """Return the lookback, in days, used by ``update_touch_attribution``."""
    return max(
        get_catch_up_days(warehouse.attribution_v2, run_date, SUMMARY_DAYS),
        SUMMARY_DAYS,
    )


def update_touch_attribution(
    views: Views, warehouse: Warehouse, elements_df: DataFrame, run_date: date
) -> None:
    """Recompute touch attribution for the main report's lookback and any earlier missed days.

    Touches are scanned once regardless of the lookback, and refreshing names and lifetime values
    would require rewriting these partitions anyway.
    """
    table = warehouse.attribution_v2
    lookback_days = get_touch_lookback_days(warehouse, run_date)
    store_touch_attribution(views, table, elements_df, run_date, lookback_days)


def publish_visit_summary(warehouse: Warehouse, run_date: date, days: int) -> None:
    """Recompute the first-visit summary's lookback window from stored facts and attribution."""
    table = warehouse.summary_v1
    partition_filter = recent_days_filter(run_date, days)
    facts_df = warehouse.adgroup_facts.read(partition_filter)
    attribution_df = warehouse.attribution_v1.read(partition_filter)
    report_df = summaries.build_visit_summary(facts_df, attribution_df)
    table.replace(
        partition_filter, report_df, coverage_after_run(table, run_date, days)
    )


def restate_main_summary(
    warehouse: Warehouse,
    partition_filter: PartitionFilter,
    progress: Progress | None = None,
) -> None:
    """Recompute the selected partitions of the main report from stored facts and attribution."""
    report_df = summaries.main_summary(
        warehouse.adgroup_facts.read(partition_filter),
        warehouse.attribution_v2.read(partition_filter),
        warehouse.quality_facts.read(partition_filter),
        warehouse.slot_facts.read(partition_filter),
    )
    warehouse.summary_v2.replace(partition_filter, report_df, progress)


def publish_main_summary(warehouse: Warehouse, run_date: date) -> None:
    """Recompute the main report's full lookback window."""
    coverage = coverage_after_run(warehouse.summary_v2, run_date, SUMMARY_DAYS)
    restate_main_summary(
        warehouse, recent_days_filter(run_date, SUMMARY_DAYS), coverage
    )


def publish_value_report(
    warehouse: Warehouse, user_ltv_df: DataFrame, partition_filter: PartitionFilter
) -> None:
    """Overwrite the value report using the selected partitions of stored facts and attribution."""
    facts_df = warehouse.adgroup_facts.read(partition_filter)
    attribution_df = warehouse.attribution_v1.read(partition_filter)
    warehouse.campaign_ltv.overwrite(
        summaries.build_value_report(facts_df, attribution_df, user_ltv_df)
    )


def summary_v1(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = ATTRIBUTION_DAYS,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Load spend, attribute first visits and publish daily spend and new users per ad group."""
    views = Views(spark, data_dir, rules=rules)
    warehouse = Warehouse(spark, warehouse_dir)
    elements_df = warehouse.all_loads(views, "ad_elements")
    run_concurrently(
        spark,
        lambda: store_adgroup_facts(views, warehouse),
        lambda: store_visit_attribution(
            views, warehouse.attribution_v1, elements_df, run_date, days
        ),
    )
    publish_visit_summary(warehouse, run_date, days)
    return warehouse.summary_v1.read()


def summary_v2(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Load all facts, attribute touches and publish the last 60 days of the main daily report."""
    views = Views(spark, data_dir, rules=rules)
    warehouse = Warehouse(spark, warehouse_dir)
    elements_df = warehouse.all_loads(views, "ad_elements")
    run_concurrently(
        spark,
        lambda: update_touch_attribution(views, warehouse, elements_df, run_date),
        lambda: store_adgroup_facts(views, warehouse),
        lambda: store_slot_facts(views, warehouse),
        lambda: store_quality_facts(views, warehouse),
    )
    publish_main_summary(warehouse, run_date)
    return warehouse.summary_v2.read()


def campaign_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = VALUE_REPORT_DAYS,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Publish recent campaign cost with new-user revenue and costs under two LTV models."""
    views = Views(spark, data_dir, rules=rules)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.attribution_v1
    elements_df = warehouse.all_loads(views, "ad_elements")
    catch_up_days = get_catch_up_days(table, run_date, days)
    run_concurrently(
        spark,
        lambda: store_adgroup_facts(views, warehouse),
        lambda: store_visit_attribution(
            views, table, elements_df, run_date, catch_up_days
        ),
    )
    publish_value_report(
        warehouse, views.read("user_ltv"), recent_days_filter(run_date, days)
    )
    return warehouse.campaign_ltv.read()


def preview_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compute the main daily report directly from the inputs, without publishing any table."""
    return Views(spark, data_dir, rules=rules).main_summary(run_date)


def daily_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Sum spend, weighted position and impression share by day, device and ad-group name."""
    return summaries.sum_spend(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts()
    )


def daily_quality(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum scored impressions and weighted quality score by day, device and ad-group name."""
    return summaries.sum_quality(Views(spark, data_dir, warehouse_dir).quality_facts())


def daily_top_slot(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Sum top-of-page traffic and cost by day, device and ad-group name."""
    return summaries.sum_top_slot(
        Views(spark, data_dir, warehouse_dir, rules).slot_facts()
    )


def daily_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Count new paying users by day, device and ad-group name, using first-visit attribution."""
    attribution_df = Views(spark, data_dir, warehouse_dir, rules).visit_attribution(
        before(run_date)
    )
    return summaries.count_new_users(attribution_df)


def daily_credited_users(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Sum touch-attributed new users and their lifetime value by day, device and ad-group name."""
    attribution_df = Views(spark, data_dir, warehouse_dir).touch_attribution(
        before(run_date)
    )
    return summaries.sum_credited_users(attribution_df)


def campaign_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Sum the last 45 days of clicks, cost and conversions by campaign name and device."""
    period = lookback_period(run_date, VALUE_REPORT_DAYS).onwards()
    views = Views(spark, data_dir, warehouse_dir, rules)
    return summaries.sum_campaign_spend(views.adgroup_facts(period))


def campaign_value(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Sum the last 45 days of new-user value by campaign and device, with or without spend."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    attribution_df = views.visit_attribution(
        lookback_period(run_date, VALUE_REPORT_DAYS)
    )
    return summaries.sum_campaign_value(attribution_df, views.read("user_ltv"))
