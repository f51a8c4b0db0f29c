"""Estimate the effect of regional advertising pauses, using unpaused regions as controls."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import safe_divide, total
from clickledger.functions.periods import before
from clickledger.operators.grouping import sum_by
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import fill_missing_days
from clickledger.operators.series import REGION_KEYS, aggregate_by_region_day
from clickledger.settings import CURRENT_RULES, DEFAULT_RUN_DATE, BusinessRules
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs

MIN_PAUSE_DAYS = 14
BASELINE_DAYS = 28

_SERIES_KEYS = [*REGION_KEYS, "engine"]
_MARKET_KEYS = ["country", "engine"]
_PERIOD_KEYS = [*_MARKET_KEYS, "pause_start", "pause_end"]
_MEASURES = ("new_users", "cost")


def _segment_daily_series(
    spend: DataFrame, users: DataFrame, last_day: date
) -> DataFrame:
    """Return one row per series and day since it was first active, labeled with its segment.

    A segment runs from ``first`` to ``last`` and is either a pause or the interval between pauses.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    is_active = F.col("charges") > 0
    asc_window = series_window.orderBy("day")
    desc_window = series_window.orderBy(F.desc("day"))

    def latest_day_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("day"))).over(asc_window)

    def day_before_next(condition: Column) -> Column:
        lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            F.min(F.when(condition, F.col("day"))).over(lookahead_window) - 1,
            F.lit(last_day),
        )

    inactive_days = F.datediff(day_before_next(is_active), "active_on")
    is_segment_start = ~F.col("paused").eqNullSafe(F.lag("paused").over(asc_window))
    return (
        fill_missing_days(spend, _SERIES_KEYS, until=last_day)
        .join(users, [*REGION_KEYS, "day"], "left")
        .fillna(0, "new_users")
        .withColumn("active_on", latest_day_where(is_active))
        .dropna(subset="active_on")
        .withColumn("paused", ~is_active & (inactive_days >= MIN_PAUSE_DAYS))
        .withColumn("is_first", is_segment_start)
        .withColumns(
            {
                "first": latest_day_where(F.col("is_first")),
                "last": day_before_next(F.col("is_first")),
            }
        )
        .select(*_SERIES_KEYS, "day", "paused", "first", "last", *_MEASURES)
    )


def _aggregate_pauses(daily_series: DataFrame) -> DataFrame:
    baseline_window = (
        Window.partitionBy(*_SERIES_KEYS).orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    baseline_columns = {
        f"base_{name}": F.sum(name).over(baseline_window) for name in _MEASURES
    }
    baseline_columns["base_days"] = F.count("*").over(baseline_window)
    baseline_at_start = (F.min_by(name, "day").alias(name) for name in baseline_columns)
    return (
        daily_series.withColumns(baseline_columns)
        .filter("paused")
        .groupBy(
            *_SERIES_KEYS,
            F.col("first").alias("pause_start"),
            F.col("last").alias("pause_end"),
        )
        .agg(F.sum("new_users").alias("actual_users"), *baseline_at_start)
        .filter(F.col("base_days") == BASELINE_DAYS)
    )


def _aggregate_control_regions(
    daily_series: DataFrame, pause_periods: DataFrame
) -> DataFrame:
    """Compute the pooled growth of the regions unpaused throughout each pause and its baseline.

    Regions with the same segment are first aggregated into one cohort, and each cohort's running
    totals are looked up on only three boundary days. The work is therefore bounded by the date
    range, not by the number of regions in a country.
    """
    cohort_keys = [*_MARKET_KEYS, "first", "last"]
    unpaused = daily_series.filter("NOT paused").select(
        *cohort_keys, "day", *_MEASURES, F.lit(1).alias("regions")
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("day")
    running_totals = sum_by(unpaused, [*cohort_keys, "day"]).withColumns(
        {f"{name}_so_far": F.sum(name).over(cumulative_window) for name in _MEASURES}
    )
    baseline_start = F.date_sub("pause_start", BASELINE_DAYS)
    boundaries = F.posexplode(
        F.array(baseline_start, "pause_start", "pause_end")
    ).alias("mark", "day")
    covers_period = (F.col("first") <= baseline_start) & (
        F.col("last") >= F.col("pause_end")
    )
    boundary_days = pause_periods.select("*", boundaries)
    join_keys = [*_MARKET_KEYS, "day"]

    def sum_at_boundary(index: int, value: Column) -> Column:
        return total(F.when(F.col("mark") == index, value))

    def growth_ratio(name: str) -> Column:
        cumulative = F.col(f"{name}_so_far")
        before_baseline, before_pause = (
            sum_at_boundary(index, cumulative - F.col(name)) for index in (0, 1)
        )
        pause_total = sum_at_boundary(2, cumulative) - before_pause
        baseline_total = before_pause - before_baseline
        return safe_divide(pause_total, baseline_total).alias(f"{name}_growth")

    return (
        join_lookup(
            boundary_days, running_totals, join_keys, "inner", condition=covers_period
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(
            sum_at_boundary(0, F.col("regions")).alias("n_controls"),
            *map(growth_ratio, _MEASURES),
        )
    )


def estimate_pause_effects(
    spend: DataFrame, users: DataFrame, last_day: date
) -> DataFrame:
    """Estimate counterfactual users and cost for each pause in ``aggregate_by_region_day`` output.

    A pause is at least ``MIN_PAUSE_DAYS`` without spend after at least ``BASELINE_DAYS`` of history.
    Expected values scale the region's baseline by the growth of its country's unpaused regions.
    """
    daily_series = materialize(
        _segment_daily_series(spend.dropna(subset=REGION_KEYS), users, last_day)
    )
    pauses = materialize(_aggregate_pauses(daily_series))
    controls = _aggregate_control_regions(
        daily_series, pauses.select(*_PERIOD_KEYS).distinct()
    )
    expected_users = F.col("base_new_users") * F.col("new_users_growth")
    return join_lookup(pauses, controls, _PERIOD_KEYS).select(
        *_SERIES_KEYS,
        "pause_start",
        "pause_end",
        F.zeroifnull("n_controls").alias("n_controls"),
        "actual_users",
        expected_users.alias("expected_users"),
        (expected_users - F.col("actual_users")).alias("lost_users"),
        (F.col("base_cost") * F.col("cost_growth")).alias("expected_cost"),
    )


def spend_pause_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Estimate the new users lost and the cost saved whenever a region paused an engine."""
    tables = map(
        Inputs(spark, data_dir).read, ("region_spend", "region_users", "fx_rates")
    )
    period = before(run_date)
    return estimate_pause_effects(
        *aggregate_by_region_day(*tables, period, rules), period.last
    )
