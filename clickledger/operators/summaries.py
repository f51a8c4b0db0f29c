"""The three published reports and their underlying aggregations.

Spend and users are joined on names, not ids, and null names never match. Each input is aggregated
to the report's keys before the join. This leaves one row per key, which prevents join skew, and
co-partitions the inputs, so the joins need no additional shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.labels import (
    TOP_SLOT,
    UNKNOWN,
    classify_device,
    classify_platform,
)
from clickledger.functions.measures import weight_by_impressions
from clickledger.functions.periods import to_day
from clickledger.operators.joins import join_lookup
from clickledger.operators.touches import is_credited
from clickledger.operators.values import LTV_COLUMNS, pivot_ltv_models
from clickledger.schemas import (
    AMOUNT_SUM,
    MAIN_SUMMARY,
    MONEY_SUM,
    PAID_AT,
    VALUE_REPORT,
    VISIT_SUMMARY,
    conform_schema,
)

ADGROUP_DAY_KEYS = ["day", "device", "engine", "account", "campaign", "adgroup"]
CAMPAIGN_DEVICE_KEYS = ["engine", "account", "campaign", "device"]


def keyed_facts(facts: DataFrame) -> DataFrame:
    """Normalize ``device`` so that facts can be grouped by the report keys."""
    return facts.withColumn("device", classify_device(F.col("device")))


def with_attribution_report_keys(attribution: DataFrame) -> DataFrame:
    """Derive the report key columns for first-visit or touch attribution rows."""
    renames = {f"{level}_name": level for level in ("account", "campaign", "adgroup")}
    keys = {
        "day": to_day(PAID_AT),
        "device": classify_platform(F.col("creation_platform")),
    }
    return attribution.withColumnsRenamed(renames).withColumns(keys)


def _sum_amount(value: Column | str) -> Column:
    return F.sum(value).cast(AMOUNT_SUM)


def _sum_money(name: str) -> Column:
    return F.sum(name).cast(MONEY_SUM)


def sum_spend(adgroup_facts: DataFrame) -> DataFrame:
    """Sum daily traffic, cost, weighted position (``wpos``) and weighted impression share (``wis``)."""
    grouped = keyed_facts(adgroup_facts).groupBy(ADGROUP_DAY_KEYS)
    return grouped.agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        _sum_amount("cost_gbp").alias("cost"),
        _sum_amount("conversions").alias("conversions"),
        _sum_amount(weight_by_impressions("avg_pos")).alias("wpos"),
        _sum_amount(weight_by_impressions("impression_share")).alias("wis"),
    )


def sum_quality(quality_facts: DataFrame) -> DataFrame:
    """Sum daily impressions and weighted quality score (``wqs``) for scored keywords."""
    grouped = keyed_facts(quality_facts).groupBy(ADGROUP_DAY_KEYS)
    return grouped.agg(
        F.sum("impressions").alias("impressions_qs"), F.sum("wqs").alias("wqs")
    )


def sum_top_slot(slot_facts: DataFrame) -> DataFrame:
    """Sum daily traffic, cost and weighted position for top-of-page ads."""
    grouped = keyed_facts(slot_facts.filter(F.col("slot") == TOP_SLOT)).groupBy(
        ADGROUP_DAY_KEYS
    )
    return grouped.agg(
        F.sum("impressions").alias("top_page_impressions"),
        F.sum("clicks").alias("top_page_clicks"),
        _sum_amount("cost").alias("top_page_cost"),
        _sum_amount("conversions").alias("top_page_conversions"),
        _sum_amount("position").alias("top_page_wpos"),
    )


def count_new_users(visit_attribution: DataFrame) -> DataFrame:
    """Count attributed visits (``mnu``) by payment date."""
    return (
        with_attribution_report_keys(visit_attribution)
        .groupBy(ADGROUP_DAY_KEYS)
        .agg(F.count("user_id").alias("mnu"))
    )


def sum_credited_users(touch_attribution: DataFrame) -> DataFrame:
    """Sum attribution credit by payment date. Business flags and LTV amounts are summed unweighted."""
    credited = with_attribution_report_keys(touch_attribution.filter(is_credited()))
    grouped = credited.fillna(UNKNOWN, ADGROUP_DAY_KEYS).groupBy(ADGROUP_DAY_KEYS)
    return grouped.agg(
        F.sum("first_paid_touch").alias("new_users"),
        F.sum("business").alias("business_users"),
        *(_sum_money(name).alias(name) for name in LTV_COLUMNS),
    )


def build_visit_summary(
    adgroup_facts: DataFrame, visit_attribution: DataFrame
) -> DataFrame:
    """Left join daily spend to first-visit user counts, which are null where there is no match."""
    joined = sum_spend(adgroup_facts).join(
        count_new_users(visit_attribution), ADGROUP_DAY_KEYS, "left"
    )
    return conform_schema(joined, VISIT_SUMMARY)


def main_summary(
    adgroup_facts: DataFrame,
    touch_attribution: DataFrame,
    quality_facts: DataFrame,
    slot_facts: DataFrame,
) -> DataFrame:
    """Join daily spend, credited users, quality and top-of-page metrics per ad group and device.

    Every output row has spend or users. Quality and top-of-page metrics describe spend, so they
    are joined only to rows with spend. Missing measures are filled with 0.
    """
    joined = (
        sum_spend(adgroup_facts)
        .join(sum_quality(quality_facts), ADGROUP_DAY_KEYS, "left")
        .join(sum_top_slot(slot_facts), ADGROUP_DAY_KEYS, "left")
        .join(sum_credited_users(touch_attribution), ADGROUP_DAY_KEYS, "full")
    )
    return conform_schema(joined.fillna(0), MAIN_SUMMARY)


def sum_campaign_spend(adgroup_facts: DataFrame) -> DataFrame:
    """Sum clicks, cost and conversions per campaign and device."""
    amount_aggs = (
        _sum_amount(name).alias(name) for name in ("cost_gbp", "conversions")
    )
    grouped = keyed_facts(adgroup_facts).groupBy(CAMPAIGN_DEVICE_KEYS)
    return grouped.agg(F.sum("clicks").alias("clicks"), *amount_aggs)


def sum_campaign_value(visit_attribution: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Aggregate attributed visits and both LTV models' revenue and costs per campaign and device."""
    visits_with_ltv = join_lookup(
        visit_attribution, pivot_ltv_models(user_ltv, visit_attribution), ["user_id"]
    )
    grouped = with_attribution_report_keys(visits_with_ltv).groupBy(
        CAMPAIGN_DEVICE_KEYS
    )
    return grouped.agg(
        F.count("user_id").alias("new_users"),
        _sum_money("standard_ltr").alias("ltr12"),
        _sum_money("responsive_ltr").alias("ltrres12"),
        _sum_money("standard_costs").alias("costs_12m"),
        _sum_money("responsive_costs").alias("costs_12m_resp"),
    )


def build_value_report(
    adgroup_facts: DataFrame, visit_attribution: DataFrame, user_ltv: DataFrame
) -> DataFrame:
    """Left join campaign spend to attributed user value, which is null where there is no match."""
    campaign_value = sum_campaign_value(visit_attribution, user_ltv)
    joined = sum_campaign_spend(adgroup_facts).join(
        campaign_value, CAMPAIGN_DEVICE_KEYS, "left"
    )
    return conform_schema(joined, VALUE_REPORT)
