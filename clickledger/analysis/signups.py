"""Paid-search signup analyses: landing page conversion, weekly cohorts and LTV model comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import log_bucket, safe_divide, total
from clickledger.functions.periods import seconds_between, to_day
from clickledger.functions.text import landing_page
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import with_running_totals
from clickledger.operators.series import CAMPAIGN_KEYS
from clickledger.operators.values import pivot_ltv_models
from clickledger.operators.visits import URL_COLUMN, parse_paid_visits
from clickledger.schemas import MONEY_SUM, PAID_AT
from clickledger.sources.inputs import Inputs

COHORT_HORIZON_DAYS = (1, 10, 45)
MIN_USERS_FOR_CORRELATION = 3


def compute_conversion_rate_by_page(first_visits: DataFrame) -> DataFrame:
    """Compute distinct signups, payers and conversion rate per engine and landing page."""
    return (
        parse_paid_visits(first_visits)
        .groupBy("engine", landing_page(F.col(URL_COLUMN)).alias("page"), "id_user")
        .agg(F.min(PAID_AT).alias("paid_at"))
        .groupBy("engine", "page")
        .agg(F.count("*").alias("n_users"), F.count("paid_at").alias("n_payers"))
        .withColumn("pay_rate", safe_divide("n_payers", "n_users"))
    )


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid-search landing pages by signup-to-payment conversion rate."""
    return compute_conversion_rate_by_page(Inputs(spark, data_dir).read("first_visits"))


def compute_payment_lags(first_visits: DataFrame) -> DataFrame:
    """Compute payers within each horizon and the median payment lag per signup week and engine.

    The median is exact. It is derived from cumulative counts, because Spark's built-in median would
    hold all of a cohort's lags in one task.
    """
    cohort_keys = ["signup_week", "engine"]
    signup_at = F.min("date_user_created")
    paid_at = F.min(PAID_AT)
    lag_seconds = F.when(paid_at < signup_at, 0).otherwise(
        seconds_between(signup_at, paid_at)
    )
    lag_counts = (
        parse_paid_visits(first_visits.dropna(subset="date_user_created"))
        .groupBy("id_user", "engine")
        .agg(signup_at.alias("signup"), lag_seconds.alias("wait"))
        .groupBy(
            F.trunc(to_day("signup"), "week").alias("signup_week"), "engine", "wait"
        )
        .agg(F.count("*").alias("users"), F.count("wait").alias("payers"))
    )
    cumulative_counts = with_running_totals(
        lag_counts, cohort_keys, "wait", log_bucket("wait"), paid=F.col("payers")
    )
    is_median_row = F.expr("2 * (paid - payers) <= all_paid AND all_paid <= 2 * paid")

    def count_payers_within(days: int) -> Column:
        return total(F.when(F.col("wait") <= days * 86_400, F.col("payers")))

    return cumulative_counts.groupBy(*cohort_keys).agg(
        F.sum("users").alias("n_users"),
        F.sum("payers").alias("n_payers"),
        *(
            count_payers_within(days).alias(f"paid_{days}d")
            for days in COHORT_HORIZON_DAYS
        ),
        (F.avg(F.when(is_median_row, F.col("wait").cast("double"))) / 3600).alias(
            "median_lag_hours"
        ),
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid-search users' time to first payment per signup week and engine."""
    return compute_payment_lags(Inputs(spark, data_dir).read("first_visits"))


def compare_value_models(first_visits: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Compare the two LTV models' predicted revenue per campaign, for users scored by both."""
    model_columns = ["standard_ltr", "responsive_ltr"]
    scored_users = (
        pivot_ltv_models(user_ltv)
        .select(F.col("user_id").alias("id_user"), *model_columns)
        .dropna()
    )
    campaign_users = (
        parse_paid_visits(first_visits).select("id_user", *CAMPAIGN_KEYS).distinct()
    )

    standard, responsive = map(F.col, model_columns)
    both_have_variance = (F.min(standard) < F.max(standard)) & (
        F.min(responsive) < F.max(responsive)
    )
    correlation = safe_divide(
        F.covar_pop(*model_columns), F.stddev_pop(standard) * F.stddev_pop(responsive)
    )
    is_correlation_defined = both_have_variance & (
        F.count("*") >= MIN_USERS_FOR_CORRELATION
    )
    return (
        join_lookup(campaign_users, scored_users, ["id_user"], "inner")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("n_users"),
            *(F.sum(name).cast(MONEY_SUM).alias(name) for name in model_columns),
            safe_divide(F.sum(F.abs(standard - responsive)), F.count("*")).alias(
                "mean_abs_gap"
            ),
            F.when(is_correlation_defined, correlation).alias("correlation"),
        )
    )


def ltv_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference between the two lifetime-value models for each campaign's users."""
    inputs = Inputs(spark, data_dir)
    return compare_value_models(inputs.read("first_visits"), inputs.read("user_ltv"))
