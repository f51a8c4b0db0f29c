"""The end-to-end daily pipeline, from export files to published reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.plans import loading, reports
from clickledger.plans.attribution import repair_names, store_visit_attribution
from clickledger.plans.coverage import get_catch_up_days
from clickledger.plans.feeds import Feed, FeedRegistry, stage_feeds
from clickledger.plans.reports import recent_days_filter
from clickledger.plans.views import Views
from clickledger.session import run_concurrently
from clickledger.settings import (
    ATTRIBUTION_DAYS,
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    VALUE_REPORT_DAYS,
    BusinessRules,
)
from clickledger.sources.warehouse import Warehouse


def get_daily_feeds(registry: FeedRegistry) -> list[Feed]:
    """Return the feeds for a daily run, which together cover all nine export types."""
    return [
        *registry.google_week(),
        registry.app_backfill(),
        registry.bing_adgroups(),
        registry.keyword_quality(),
        registry.slots(),
        registry.geo(),
        registry.google_elements(),
        registry.bing_elements(),
        registry.app_elements(),
    ]


def _attribute_users(views: Views, warehouse: Warehouse, run_date: date) -> None:
    loading.store_elements(views, warehouse)
    elements = warehouse.elements.read()
    visit_table = warehouse.attribution_v1

    def update_visit_attribution() -> None:
        lookback_days = get_catch_up_days(visit_table, run_date, VALUE_REPORT_DAYS)
        store_visit_attribution(views, visit_table, elements, run_date, lookback_days)
        repair_names(visit_table, elements)

    run_concurrently(
        views.spark,
        update_visit_attribution,
        lambda: reports.update_touch_attribution(views, warehouse, elements, run_date),
    )


def run_day(views: Views, warehouse: Warehouse, run_date: date) -> None:
    """Run the pipeline for ``run_date``, incrementally updating the existing warehouse tables."""
    spark = views.spark
    stage_feeds(views, warehouse, get_daily_feeds(FeedRegistry(views)))
    run_concurrently(
        spark,
        lambda: _attribute_users(views, warehouse, run_date),
        lambda: loading.store_adgroup_facts(views, warehouse),
        lambda: loading.store_slot_facts(views, warehouse),
        lambda: loading.store_quality_facts(views, warehouse),
        lambda: loading.store_geo_facts(views, warehouse),
    )
    visit_lookback_days = get_catch_up_days(
        warehouse.summary_v1, run_date, ATTRIBUTION_DAYS
    )
    value_report_filter = recent_days_filter(run_date, VALUE_REPORT_DAYS)
    run_concurrently(
        spark,
        lambda: reports.publish_main_summary(warehouse, run_date),
        lambda: reports.publish_visit_summary(warehouse, run_date, visit_lookback_days),
        lambda: reports.publish_value_report(
            warehouse, views.read("user_ltv"), value_report_filter
        ),
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Stage all exports, load the facts, attribute users and publish the three reports.

    Returns the main report. Each step commits its table atomically and checkpoints the input it has
    processed, so the job can safely be rerun after any failure.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_day(Views(spark, data_dir, rules=rules), warehouse, run_date)
    return warehouse.summary_v2.read()
