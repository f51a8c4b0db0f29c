"""Spend response curves, conversion rate smoothing and budget optimization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import log_bucket, safe_divide
from clickledger.functions.periods import before, lookback_period
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import with_running_totals
from clickledger.operators.series import (
    ADGROUP_KEYS,
    CAMPAIGN_KEYS,
    sum_by_adgroup,
    campaign_days,
)
from clickledger.plans.views import Views
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    VALUE_REPORT_DAYS,
    BusinessRules,
)
from clickledger.sources.folders import materialize

MIN_CURVE_DAYS = 14

# Bounds on a new budget, as multiples of the ad group's historical spend.
MIN_BUDGET_RATIO = 0.5
MAX_BUDGET_RATIO = 2.0


def fit_click_elasticities(
    adgroup_facts: DataFrame, min_days: int = MIN_CURVE_DAYS
) -> DataFrame:
    """Regress log clicks on log cost per campaign, using days when both are positive."""
    log_cols = (F.log("clicks"), F.log("cost_gbp"))
    both_vary = F.expr("min(cost_gbp) < max(cost_gbp) AND min(clicks) < max(clicks)")
    return (
        campaign_days(adgroup_facts)
        .filter("clicks > 0 AND cost_gbp > 0")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.count("*").alias("n_days"),
            F.regr_intercept(*log_cols).alias("intercept"),
            F.regr_slope(*log_cols).alias("elasticity"),
            F.regr_r2(*log_cols).alias("r_squared"),
            both_vary.alias("both_vary"),
        )
        .filter(F.col("both_vary") & (F.col("n_days") >= min_days))
        .drop("both_vary")
    )


def spend_response_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Fit each campaign's daily click response to spend, to identify diminishing returns."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return fit_click_elasticities(views.adgroup_facts(before(run_date)))


def smoothed_rates(adgroup_facts: DataFrame) -> DataFrame:
    """Shrink each ad group's conversion rate towards its engine's rate (empirical Bayes).

    Ad groups with fewer clicks are shrunk more. The prior strength is estimated from the variance
    of the engine's rates in excess of sampling noise. If there is no excess variance, every ad
    group gets the engine's rate.
    """
    adgroups = sum_by_adgroup(adgroup_facts).filter("clicks > 0")
    raw_rate = safe_divide("conversions", "clicks").alias("raw_rate")
    adgroups = materialize(
        adgroups.select(*ADGROUP_KEYS, "clicks", "conversions", raw_rate)
    )

    total_clicks = F.sum("clicks")
    mean = safe_divide(F.sum("conversions"), total_clicks)
    variance = F.expr("sum(clicks * raw_rate * raw_rate)") / total_clicks - mean * mean
    excess_var = variance - mean * F.count("*") / total_clicks
    priors = adgroups.groupBy("engine").agg(
        mean.alias("prior_rate"),
        F.when((mean > 0) & (excess_var > 0), safe_divide(mean, excess_var)).alias(
            "prior_clicks"
        ),
    )
    posterior_rate = F.expr(
        "(conversions + prior_clicks * prior_rate) / (clicks + prior_clicks)"
    )
    with_priors = join_lookup(adgroups, priors, ["engine"], "inner")
    return with_priors.withColumn(
        "smoothed_rate", F.coalesce(posterior_rate, "prior_rate")
    )


def smooth_conversion_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Estimate stable conversion rates for ad groups that have few clicks."""
    return smoothed_rates(Views(spark, data_dir, warehouse_dir, rules).adgroup_facts())


def optimize_budgets(
    adgroup_facts: DataFrame,
    min_ratio: float = MIN_BUDGET_RATIO,
    max_ratio: float = MAX_BUDGET_RATIO,
) -> DataFrame:
    """Reallocate each engine's spend across its ad groups to maximize conversions.

    Conversions are assumed to grow with the square root of spend. The optimal budget is then
    ``level * weight`` clipped to the ad group's bounds, where weight is conversions squared over
    cost. Total spend is piecewise linear in the level, with a breakpoint wherever an ad group
    leaves or reaches a bound, so running totals over the breakpoints give the exact level without
    an iterative search.
    """
    adgroups = sum_by_adgroup(adgroup_facts).filter("cost_gbp > 0 AND conversions > 0")
    adgroups = materialize(adgroups.select(*ADGROUP_KEYS, "cost_gbp", "conversions"))
    cost = F.col("cost_gbp").cast("double")
    conversions = F.col("conversions").cast("double")
    weight = conversions * conversions / cost
    min_budget = cost * min_ratio
    max_budget = cost * max_ratio

    # In descending level order, spend exceeds cost by all_excess + offset + slope * level.
    # Ascending order would add and subtract the largest weights first, losing the small ones to
    # floating-point error.
    breakpoints = adgroups.select(
        "engine",
        F.stack(
            F.lit(2),
            *(max_budget / weight, weight, -max_budget, max_budget - cost),
            *(min_budget / weight, -weight, min_budget, F.lit(0.0)),
        ).alias("level", "d_slope", "d_offset", "d_excess"),
    ).withColumn("descent", -F.col("level"))
    deltas = {name: F.col(f"d_{name}") for name in ("slope", "offset", "excess")}
    max_feasible_levels = (
        with_running_totals(
            breakpoints, ["engine"], "descent", log_bucket("descent"), **deltas
        )
        .filter("all_excess + offset + slope * level <= 0")
        .groupBy("engine")
        .agg(F.max("level").alias("level"))
    )

    budget = F.greatest(min_budget, F.least(max_budget, F.col("level") * weight))
    is_unclipped = (min_budget / weight <= F.col("level")) & (
        F.col("level") < max_budget / weight
    )
    level_adjustment = safe_divide(
        F.sum(cost - budget), F.sum(F.when(is_unclipped, weight))
    )
    levels = (
        join_lookup(adgroups, materialize(max_feasible_levels), ["engine"], "inner")
        .groupBy("engine")
        .agg((F.max("level") + F.zeroifnull(level_adjustment)).alias("level"))
    )
    return join_lookup(adgroups, levels, ["engine"], "inner").select(
        *adgroups.columns,
        budget.alias("budget_gbp"),
        (conversions * F.sqrt(budget / cost)).alias("expected_conversions"),
    )


def allocate_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Reallocate each engine's spend over the last 45 days to its best-converting ad groups."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return optimize_budgets(
        views.adgroup_facts(lookback_period(run_date, VALUE_REPORT_DAYS))
    )
