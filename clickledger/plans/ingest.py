"""Jobs that clean exported reports and load them into staging tables.

Each job quarantines malformed lines, writes the cleaned report as CSV, appends its rows to a
warehouse table and returns the rows added by this run. Each file is loaded at most once.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.periods import Period
from clickledger.plans.feeds import Feed, FeedRegistry, stage_feeds
from clickledger.settings import APP_BACKFILL_FIRST_DAY, APP_BACKFILL_LAST_DAY
from clickledger.sources.inputs import Inputs
from clickledger.sources.warehouse import Warehouse


def _ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    select_feeds: Callable[[FeedRegistry], Sequence[Feed]],
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = select_feeds(FeedRegistry(inputs))
    target_table = getattr(warehouse, feeds[0].target)
    previous_version = target_table.published().version
    stage_feeds(inputs, warehouse, feeds)
    return target_table.read(after_version=previous_version).select(
        *feeds[0].columns.names
    )


def ingest_google_adgroups(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the previous day's metrics from each daily Google ad-group export."""
    return _ingest(
        spark,
        data_dir,
        warehouse_dir,
        lambda registry: [registry.google_adgroups(days=1)],
    )


def ingest_app_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date = APP_BACKFILL_FIRST_DAY,
    last_day: date = APP_BACKFILL_LAST_DAY,
) -> DataFrame:
    """Backfill app-campaign spend for a date range into the ad-group staging table."""
    period = Period(first_day, last_day)
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.app_backfill(period)]
    )


def ingest_google_week(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the last seven days of Google's ad-group and app-campaign exports."""
    return _ingest(spark, data_dir, warehouse_dir, FeedRegistry.google_week)


def ingest_bing_adgroups(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the previous day's metrics from each daily Bing export, normalizing device labels."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.bing_adgroups()]
    )


def ingest_keyword_quality(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage keyword quality scores, weighted by impressions and summed per ad group."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.keyword_quality()]
    )


def ingest_slots(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage ad-group spend split into top-of-page and all other slots."""
    return _ingest(spark, data_dir, warehouse_dir, lambda registry: [registry.slots()])


def ingest_geo(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage spend by country with country codes; in strict mode, fail on unknown country IDs."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.geo(strict)]
    )


def ingest_google_elements(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the names and IDs of active Google ads to the name lookup."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.google_elements()]
    )


def ingest_bing_elements(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the names and IDs of Bing ads to the name lookup."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.bing_elements()]
    )


def ingest_app_elements(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the names and IDs of app campaigns with clicks to the name lookup."""
    return _ingest(
        spark, data_dir, warehouse_dir, lambda registry: [registry.app_elements()]
    )
