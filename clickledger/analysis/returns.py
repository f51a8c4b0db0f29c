"""Return on ad spend: cost compared with the users credited by touch attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.labels import fill_unknown
from clickledger.functions.measures import safe_divide
from clickledger.functions.periods import before, lookback_period, to_day
from clickledger.operators.cleaning import NO_ADGROUP_ID
from clickledger.operators.grouping import union_and_sum
from clickledger.operators.series import ADGROUP_KEYS, CAMPAIGN_KEYS, sum_by_adgroup
from clickledger.operators.touches import is_credited
from clickledger.plans.views import Views
from clickledger.schemas import AMOUNT_SUM, PAID_AT
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    SUMMARY_DAYS,
    VALUE_REPORT_DAYS,
    BusinessRules,
)

# Maps each scorecard rate to its (numerator, denominator) columns in the main report.
SCORECARD_RATES = {
    "ctr": ("clicks", "impressions"),
    "cpc": ("cost", "clicks"),
    "cost_per_user": ("cost", "new_users"),
    "avg_position": ("wpos", "impressions"),
    "impression_share": ("wis", "impressions"),
    "quality_score": ("wqs", "impressions_qs"),
    "top_share": ("top_page_impressions", "impressions"),
    "ltv_to_cost": ("ltv_12m", "cost"),
}


def _get_credited_touches(touch_attribution: DataFrame) -> DataFrame:
    credit_columns = {"day": to_day(PAID_AT), "new_users": F.col("first_paid_touch")}
    return touch_attribution.filter(is_credited()).withColumns(credit_columns)


def _compute_cost_per_user(
    keys: tuple[str, ...], spend: DataFrame, users: DataFrame
) -> DataFrame:
    """Sum the measures for every key in either input, fill nulls with 0 and add cost per user."""
    totals = union_and_sum(keys, spend=spend, users=users)
    measures = [name for name in spend.columns + users.columns if name not in keys]
    return (
        totals.withColumns({name: F.zeroifnull(name) for name in measures})
        .withColumn("cost_gbp", F.col("cost_gbp").cast(AMOUNT_SUM))
        .withColumn("cost_per_user", safe_divide("cost_gbp", "new_users"))
    )


def join_spend_and_users_by_id(
    adgroup_facts: DataFrame, touch_attribution: DataFrame
) -> DataFrame:
    """Join daily spend and credited users by ad group ID; ``side`` shows which inputs had the key."""
    keys = ("day", *ADGROUP_KEYS)

    def select_by_id(df: DataFrame, *measures: str) -> DataFrame:
        df = df.dropna(subset=CAMPAIGN_KEYS).fillna({"adgroup_id": NO_ADGROUP_ID})
        return df.select(*keys, *measures)

    spend = select_by_id(adgroup_facts, "clicks", "cost_gbp")
    users = select_by_id(_get_credited_touches(touch_attribution), "new_users")
    side = (
        F.when(~F.col("has_users"), "spend_only")
        .when(~F.col("has_spend"), "users_only")
        .otherwise("both")
    )
    combined = _compute_cost_per_user(keys, spend, users)
    return combined.select(
        *spend.columns, "new_users", side.alias("side"), "cost_per_user"
    )


def summary_by_id(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Join daily spend to credited users on IDs, so that renames don't break the match."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = lookback_period(run_date, SUMMARY_DAYS)
    return join_spend_and_users_by_id(
        views.adgroup_facts(period.onwards()), views.touch_attribution(period)
    )


def compute_campaign_rates(main_summary: DataFrame) -> DataFrame:
    """Compute ``SCORECARD_RATES`` per campaign name as ratios of sums, not averages of ratios."""
    rates = (
        safe_divide(F.sum(numerator), F.sum(denominator)).alias(name)
        for name, (numerator, denominator) in SCORECARD_RATES.items()
    )
    return main_summary.groupBy("engine", "account", "campaign").agg(
        F.sum("cost").alias("cost"), F.sum("new_users").alias("new_users"), *rates
    )


def campaign_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compute each campaign's CTR, cost, position and quality metrics from the main report."""
    return compute_campaign_rates(
        Views(spark, data_dir, warehouse_dir, rules).main_summary(run_date)
    )


def find_uncredited_adgroups(
    adgroup_facts: DataFrame, touch_attribution: DataFrame
) -> DataFrame:
    """Find ad groups with spend but no credited touch, and count their assisted users."""
    spend = sum_by_adgroup(adgroup_facts, F.count_distinct("day").alias("active_days"))
    # App spend has no ad group, so every touch also counts towards its campaign's NO_ADGROUP_ID row.
    adgroup_ids = F.explode(F.array("adgroup_id", F.lit(NO_ADGROUP_ID)))
    touch_stats = (
        touch_attribution.withColumn("adgroup_id", adgroup_ids)
        .groupBy(*ADGROUP_KEYS)
        .agg(
            F.max(is_credited()).alias("credited"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return (
        spend.filter("cost_gbp > 0")
        .join(touch_stats, list(ADGROUP_KEYS), "left")
        .filter("credited IS NOT TRUE")
        .withColumn("assisted_users", F.zeroifnull("users"))
        .select(*ADGROUP_KEYS, "clicks", "cost_gbp", "active_days", "assisted_users")
    )


def wasted_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """List the ad groups with spend but no credited users in the last 45 days."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = lookback_period(run_date, VALUE_REPORT_DAYS)
    return find_uncredited_adgroups(
        views.adgroup_facts(period), views.touch_attribution(period)
    )


def compute_cost_by_country(
    geo_facts: DataFrame, touch_attribution: DataFrame
) -> DataFrame:
    """Aggregate Google spend and credited users per country, for months with country-level spend."""
    keys = ("month", "country")

    def select_by_month_and_country(
        df: DataFrame, date_col: str, country_col: str, *measures: str
    ) -> DataFrame:
        key_columns = {
            "month": F.trunc(date_col, "month"),
            "country": fill_unknown(country_col),
        }
        return df.withColumns(key_columns).select(*keys, *measures)

    google_users = _get_credited_touches(touch_attribution).filter(
        F.col("engine") == "google"
    )
    spend = select_by_month_and_country(
        geo_facts, "month", "code3", "clicks", "cost_gbp"
    )
    users = select_by_month_and_country(
        google_users, "day", "profile_country", "new_users"
    )
    return (
        _compute_cost_per_user(keys, spend, users)
        .withColumn("has_spend", F.max("has_spend").over(Window.partitionBy("month")))
        .filter("has_spend")
        .drop("has_spend", "has_users")
    )


def country_acquisition_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compare monthly Google spend with the users credited to Google in each country."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return compute_cost_by_country(
        views.geo_facts(), views.touch_attribution(before(run_date))
    )


def compute_weighted_payback(
    adgroup_facts: DataFrame, touch_attribution: DataFrame
) -> DataFrame:
    """Compute each campaign's payback: attribution-weighted lifetime value divided by cost."""
    spend = adgroup_facts.dropna(subset=CAMPAIGN_KEYS).select(
        *CAMPAIGN_KEYS, "cost_gbp"
    )
    users = (
        _get_credited_touches(touch_attribution)
        .dropna(subset=CAMPAIGN_KEYS)
        .selectExpr(
            *CAMPAIGN_KEYS,
            "new_users",
            "new_users * business AS business_users",
            "new_users * ltv_12m AS weighted_ltv",
        )
    )
    combined = _compute_cost_per_user(CAMPAIGN_KEYS, spend, users).drop(
        "has_spend", "has_users"
    )
    return combined.withColumn("payback", safe_divide("weighted_ltv", "cost_gbp"))


def campaign_payback(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compare 45 days of campaign cost with lifetime value, without double-counting shared users."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = lookback_period(run_date, VALUE_REPORT_DAYS)
    return compute_weighted_payback(
        views.adgroup_facts(period), views.touch_attribution(period)
    )
