"""Coverage and agreement metrics for the two attribution methods and their weight models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.labels import fill_unknown
from clickledger.functions.measures import lowest, safe_divide, total
from clickledger.functions.periods import before, to_day
from clickledger.operators.touches import is_credited
from clickledger.operators.visits import is_app_install
from clickledger.plans.views import Views
from clickledger.schemas import PAID_AT
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    MANAGED_ENGINES,
    BusinessRules,
)

MODEL_USER_COLUMNS = {
    "first_paid_users": "first_paid_touch",
    "even_users": "even_weights",
    "first_team_users": "first_team_touch",
}


def summarize_name_resolution(visit_attribution: DataFrame) -> DataFrame:
    """Count rows per payment day, engine and name lookup outcome (resolved, or the failure reason)."""
    outcome = (
        F.when(F.col("account_name").isNotNull(), "named")
        .when(is_app_install(), "app_no_country")
        .when(~fill_unknown("engine").isin(*MANAGED_ENGINES), "no_lookup")
        .when(F.isnull("campaign_id") & F.isnull("creative_id"), "no_ids")
        .when(F.isnotnull("campaign_id") & F.isnull("adgroup_id"), "no_adgroup_id")
        .otherwise("lookup_miss")
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy("day", "engine"))
    return (
        visit_attribution.groupBy(
            to_day(PAID_AT).alias("day"), "engine", outcome.alias("outcome")
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", safe_divide("n_rows", total_rows))
    )


def attribution_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report the name lookup coverage of first-visit attribution, with failure reasons."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return summarize_name_resolution(views.visit_attribution(before(run_date)))


def compare_attributed_engines(
    visit_attribution: DataFrame, touch_attribution: DataFrame
) -> DataFrame:
    """Count users by the engine of their earliest visit row and of their highest-weighted touch."""

    def select_first_per_user(df: DataFrame, sort_key: Column, side: str) -> DataFrame:
        grouped = df.withColumn("preference", sort_key).groupBy("user_id")
        return grouped.agg(lowest("preference", "engine", "campaign_id").alias(side))

    def engine_label(side: str) -> Column:
        label = F.when(F.isnull(side), "NONE").otherwise(fill_unknown(f"{side}.engine"))
        return label.alias(f"{side}_engine")

    by_visit = select_first_per_user(visit_attribution, F.col(PAID_AT), "v1")
    by_touch = select_first_per_user(
        touch_attribution.filter(is_credited()), -F.col("first_paid_touch"), "v2"
    )
    is_same_campaign = F.expr(
        "v1.engine = v2.engine AND v1.campaign_id = v2.campaign_id"
    )
    return (
        by_visit.join(by_touch, "user_id", "full")
        .groupBy(engine_label("v1"), engine_label("v2"))
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(is_same_campaign).alias("same_campaign"),
        )
    )


def attribution_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compare first-visit and touch attribution for each user."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    period = before(run_date)
    return compare_attributed_engines(
        views.visit_attribution(period), views.touch_attribution(period)
    )


def compare_attribution_models(touch_attribution: DataFrame) -> DataFrame:
    """Aggregate users per campaign name: credited under each weight model, touched and assisted.

    An assisted user was touched by the campaign but not credited to it.
    """
    key_columns = {
        "engine": "engine",
        "account": "account_name",
        "campaign": "campaign_name",
    }
    campaign_keys = [
        fill_unknown(column).alias(name) for name, column in key_columns.items()
    ]
    user_weights = touch_attribution.groupBy(*campaign_keys, "user_id").agg(
        F.max(is_credited()).alias("credited"),
        *(F.sum(weight).alias(weight) for weight in MODEL_USER_COLUMNS.values()),
    )
    return user_weights.groupBy(*key_columns).agg(
        *(total(weight).alias(name) for name, weight in MODEL_USER_COLUMNS.items()),
        F.count("*").alias("touched_users"),
        F.count_if(~F.col("credited")).alias("assisted_users"),
    )


def attribution_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compare each campaign's credit under the three stored weight models."""
    views = Views(spark, data_dir, warehouse_dir)
    return compare_attribution_models(views.touch_attribution(before(run_date)))
