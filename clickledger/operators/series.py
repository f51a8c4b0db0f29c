"""Spend aggregations keyed by id rather than name, used by the analyses and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import total, sum_amount
from clickledger.functions.periods import Period
from clickledger.operators.facts import convert_currency
from clickledger.settings import BusinessRules

CAMPAIGN_KEYS = ("engine", "campaign_id")
ADGROUP_KEYS = (*CAMPAIGN_KEYS, "adgroup_id")
REGION_KEYS = ("country", "region_id")


def spend_aggregates() -> list[Column]:
    """Return sum expressions for the four additive ad-group measures, treating nulls as 0."""
    counts = [total(name).alias(name) for name in ("impressions", "clicks")]
    return counts + [
        sum_amount(name).alias(name) for name in ("conversions", "cost_gbp")
    ]


def campaign_days(adgroup_facts: DataFrame) -> DataFrame:
    """Aggregate spend to at most one row per campaign and day, dropping null campaign keys."""
    return (
        adgroup_facts.dropna(subset=CAMPAIGN_KEYS)
        .groupBy(*CAMPAIGN_KEYS, "day")
        .agg(*spend_aggregates())
    )


def sum_by_adgroup(adgroup_facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate spend and any ``extra_aggs`` per ad group, dropping null ad-group keys."""
    return (
        adgroup_facts.dropna(subset=ADGROUP_KEYS)
        .groupBy(*ADGROUP_KEYS)
        .agg(*spend_aggregates(), *extra_aggs)
    )


def aggregate_by_region_day(
    spend: DataFrame,
    users: DataFrame,
    fx_rates: DataFrame,
    period: Period,
    rules: BusinessRules,
) -> tuple[DataFrame, DataFrame]:
    """Return two aggregates by region and day: GBP ``cost`` and ``charges`` per engine, and ``new_users``.

    ``charges`` counts the rows with a positive cost, even if same-day credits offset that cost.
    """
    converted = convert_currency(spend.filter(period.has_day()), fx_rates, rules)
    cost_aggs = sum_amount("cost_gbp").alias("cost"), F.count_if(
        F.col("cost") > 0
    ).alias("charges")
    grouped_users = users.filter(period.has_day()).groupBy(*REGION_KEYS, "day")
    return (
        converted.groupBy(*REGION_KEYS, "engine", "day").agg(*cost_aggs),
        grouped_users.agg(total("new_users").alias("new_users")),
    )
