"""Join coverage checks between spend, the name lookup and users, where reports drop rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import safe_divide, sum_amount
from clickledger.functions.periods import before, to_day
from clickledger.operators.cleaning import NO_ADGROUP_ID
from clickledger.operators.grouping import union_and_sum
from clickledger.operators.joins import join_lookup
from clickledger.operators.names import join_names, build_name_lookup
from clickledger.operators.series import ADGROUP_KEYS, CAMPAIGN_KEYS
from clickledger.operators.summaries import (
    ADGROUP_DAY_KEYS,
    keyed_facts,
    with_attribution_report_keys,
)
from clickledger.operators.touches import parse_paid_touches
from clickledger.plans.views import Views
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    MANAGED_ENGINES,
    BusinessRules,
)
from clickledger.sources.folders import materialize

# Keys used to join users to spend for each match outcome, ordered from best match to worst.
JOIN_KEYS_BY_OUTCOME = {
    "reported": ADGROUP_DAY_KEYS,
    "other_device": [key for key in ADGROUP_DAY_KEYS if key != "device"],
    "other_names": ["day", *ADGROUP_KEYS],
}


def summarize_match_outcomes(
    adgroup_facts: DataFrame, visit_attribution: DataFrame
) -> DataFrame:
    """Count attributed users per day, engine and first matching ``JOIN_KEYS_BY_OUTCOME`` entry.

    Unmatched users are ``unnamed`` if their account, campaign or ad-group name is null, and
    ``no_spend`` otherwise.
    """
    keys = [*ADGROUP_DAY_KEYS, "campaign_id", "adgroup_id"]
    spend_keys = materialize(keyed_facts(adgroup_facts).select(*keys).distinct())
    joined = user_counts = materialize(
        with_attribution_report_keys(visit_attribution).groupBy(*keys).count()
    )
    for outcome, join_keys in JOIN_KEYS_BY_OUTCOME.items():
        outcome_lookup = (
            spend_keys.select(*join_keys).distinct().withColumn(outcome, F.lit(outcome))
        )
        joined = join_lookup(joined, outcome_lookup, join_keys)
    has_null_name = F.isnull("account") | F.isnull("campaign") | F.isnull("adgroup")
    outcome = F.coalesce(
        *JOIN_KEYS_BY_OUTCOME, F.when(has_null_name, "unnamed").otherwise("no_spend")
    )
    grouped = joined.groupBy("day", "engine", outcome.alias("outcome"))
    return grouped.agg(F.sum("count").alias("n_users"))


def unreported_users(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report how many attributed users are missing from the first-visit summary, and why."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = before(run_date)
    return summarize_match_outcomes(
        views.adgroup_facts(period), views.visit_attribution(period)
    )


def find_unmapped_spend(adgroup_facts: DataFrame, elements: DataFrame) -> DataFrame:
    """Return ad groups and app campaigns that have spend but no account name in the lookup."""
    spend = (
        adgroup_facts.dropna(subset=ADGROUP_KEYS)
        .groupBy(*ADGROUP_KEYS)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            sum_amount("cost_gbp").alias("cost_gbp"),
        )
    )
    element_type = F.when(F.col("adgroup_id") == NO_ADGROUP_ID, "app").otherwise(
        "adgroup"
    )
    spend_with_names = join_names(
        materialize(spend),
        build_name_lookup(elements, ("adgroup", "app")),
        element_type,
    )
    return spend_with_names.filter(F.isnull("account_name")).select(*spend.columns)


def unlisted_adgroups(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """List ad groups with spend but no lookup entry, whose attributed users get null names."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return find_unmapped_spend(views.adgroup_facts(), views.loads("ad_elements"))


def compute_click_tracking_rates(
    adgroup_facts: DataFrame, touches: DataFrame
) -> DataFrame:
    """Compute billed clicks, tracked paid touches and their ratio per campaign and day."""
    keys = [*CAMPAIGN_KEYS, "day"]
    touch_columns = {"day": to_day("touched_at"), "touches": F.lit(1)}
    paid_touches = parse_paid_touches(touches).withColumns(touch_columns)
    totals = union_and_sum(
        keys,
        billed=adgroup_facts.select(*keys, "clicks"),
        arrived=paid_touches.select(*keys, "touches"),
    )
    return (
        totals.filter(F.col("engine").isin(*MANAGED_ENGINES))
        .dropna(subset=keys)
        .fillna(0)
        .select(
            *keys,
            "clicks",
            "touches",
            safe_divide("touches", "clicks").alias("tracked_share"),
        )
    )


def click_tracking_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compare billed clicks with tracked touches on each complete day to detect broken tracking."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = before(run_date)
    touches = views.read("touches").filter(period.has_time("touched_at"))
    return compute_click_tracking_rates(views.adgroup_facts(period), touches)
