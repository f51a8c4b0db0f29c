"""Spend analysis by period, hierarchy level, time series and ad slot."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import evaluate_once
from clickledger.functions.labels import TOP_SLOT, classify_device
from clickledger.functions.measures import safe_divide, total
from clickledger.functions.periods import Period, before, get_report_periods
from clickledger.operators.accounts import SPENDING_ACCOUNTS, select_accounts
from clickledger.operators.grouping import union_and_sum
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import fill_missing_days, rank_descending
from clickledger.operators.series import CAMPAIGN_KEYS, campaign_days, spend_aggregates
from clickledger.plans.views import Views
from clickledger.schemas import AMOUNT_SUM
from clickledger.settings import CURRENT_RULES, DEFAULT_RUN_DATE, BusinessRules
from clickledger.sources.folders import materialize

HIERARCHY_LEVELS = ("engine", "account", "campaign", "adgroup")
CPC_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Anomaly detection: trailing window size, and threshold in median absolute deviations (MAD).
ANOMALY_HISTORY_DAYS = 21
ANOMALY_DEVIATION_THRESHOLD = 5


def _month_column() -> Column:
    return F.trunc("day", "month").alias("month")


def aggregate_spend_by_period(
    adgroup_facts: DataFrame, accounts: DataFrame, periods: dict[str, Period]
) -> DataFrame:
    """Aggregate spend per spending account and named period, filling missing totals with zero."""
    keys = ["period", "engine", "account"]
    matching_periods = F.array(
        *(F.when(period.has_day(), name) for name, period in periods.items())
    )
    totals = (
        adgroup_facts.groupBy("engine", "account", "day")
        .agg(*spend_aggregates())
        .withColumn("period", F.explode(matching_periods))
        .groupBy(*keys)
        .agg(*spend_aggregates())
    )
    account_periods = select_accounts(accounts, SPENDING_ACCOUNTS).select(
        "customer_id",
        F.explode(F.lit(list(periods))).alias("period"),
        "engine",
        F.col("name").alias("account"),
    )
    zero_filled = {
        name: F.zeroifnull(name) for name in totals.columns if name not in keys
    }
    return join_lookup(account_periods, totals, keys).withColumns(zero_filled)


def account_period_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report each account's spend for yesterday, the last 7 and 14 days and the last six months."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    periods = get_report_periods(run_date)
    facts = views.adgroup_facts(
        Period(first=min(period.first for period in periods.values()))
    )
    return aggregate_spend_by_period(facts, views.read("ad_accounts"), periods)


def roll_up_spend_hierarchy(adgroup_facts: DataFrame) -> DataFrame:
    """Roll up monthly spend to each hierarchy ``depth``, with share and rank within the parent."""
    # Pre-aggregate by ad group so the grouping sets don't expand the raw facts five times.
    adgroup_totals = adgroup_facts.groupBy(_month_column(), *HIERARCHY_LEVELS).agg(
        *spend_aggregates()
    )
    grouping_sets = [
        ["month", *HIERARCHY_LEVELS[:depth]]
        for depth in range(len(HIERARCHY_LEVELS) + 1)
    ]
    depth = (len(HIERARCHY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    rollup = materialize(
        adgroup_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            depth, *spend_aggregates()
        )
    )

    def build_node_key(depth: Column) -> Column:
        path = (
            F.when(depth > level, F.col(name)).alias(name)
            for level, name in enumerate(HIERARCHY_LEVELS)
        )
        return F.struct("month", depth.alias("depth"), *path)

    parents = rollup.filter(F.col("depth") < len(HIERARCHY_LEVELS)).select(
        build_node_key(F.col("depth")).alias("parent"),
        F.col("cost_gbp").alias("parent_cost"),
    )
    children = rollup.withColumn("parent", build_node_key(F.col("depth") - 1))
    ranked = rank_descending(children, ["parent"], "cost_gbp", "cost_rank")
    return join_lookup(ranked, parents, ["parent"]).select(
        "month",
        "depth",
        *adgroup_totals.columns[1:],
        safe_divide("cost_gbp", "parent_cost").alias("parent_share"),
        "cost_rank",
    )


def spend_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report monthly spend from the grand total down to ad groups, with shares and ranks."""
    return roll_up_spend_hierarchy(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts()
    )


def compute_rolling_weekly_totals(adgroup_facts: DataFrame) -> DataFrame:
    """Compute rolling 7-day sums for every date between a campaign's first and last fact."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("day")
    current_week = campaign_window.rowsBetween(-6, 0)
    previous_week = campaign_window.rowsBetween(-13, -7)
    cost = F.sum("cost_gbp").over(current_week)
    conversions = F.sum("conversions").over(current_week)
    return fill_missing_days(campaign_days(adgroup_facts), CAMPAIGN_KEYS).select(
        *CAMPAIGN_KEYS,
        "day",
        "cost_gbp",
        cost.alias("cost_7d"),
        F.sum("clicks").over(current_week).alias("clicks_7d"),
        conversions.alias("conversions_7d"),
        safe_divide(cost, conversions).alias("cost_per_conversion_7d"),
        safe_divide(cost, F.sum("cost_gbp").over(previous_week)).alias("week_ratio"),
    )


def rolling_campaign_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report each campaign's rolling 7-day cost, conversions and week-over-week cost ratio."""
    return compute_rolling_weekly_totals(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts()
    )


def decompose_cost_change(adgroup_facts: DataFrame, last_day: date) -> DataFrame:
    """Decompose each campaign's week-over-week cost change into its drivers.

    Cost is impressions * CTR * CPC. The change is allocated in proportion to each factor's log
    growth. If either week has no impressions, clicks or cost, the whole change is attributed to
    ``from_start_or_stop``. The contributions therefore sum to the campaign's change, and a week's
    changes sum to the change in total cost. Facts with a null campaign id are grouped as one
    campaign per engine.
    """
    measures = ("impressions", "clicks", "cost_gbp")
    week = F.trunc("day", "week").alias("week")
    weekly_totals = adgroup_facts.groupBy(*CAMPAIGN_KEYS, week).agg(
        *(total(m).alias(m) for m in measures)
    )
    previous_totals = weekly_totals.withColumnsRenamed(
        {name: f"former_{name}" for name in measures}
    )
    week_pairs = union_and_sum(
        [*CAMPAIGN_KEYS, "week"],
        now=weekly_totals,
        former=previous_totals.withColumn("week", F.date_add("week", 7)),
    )

    def log_growth(name: str) -> Column:
        return F.log(safe_divide(name, f"former_{name}"))

    is_active_both_weeks = (
        F.least(*measures, *(f"former_{name}" for name in measures)) > 0
    )
    change = (F.col("cost_gbp") - F.col("former_cost_gbp")).cast(AMOUNT_SUM)
    weight = F.coalesce(
        safe_divide(change, log_growth("cost_gbp")), F.col("cost_gbp").cast("double")
    )
    drivers = {
        "from_impressions": log_growth("impressions"),
        "from_click_rate": log_growth("clicks") - log_growth("impressions"),
        "from_click_price": log_growth("cost_gbp") - log_growth("clicks"),
    }
    first_week = adgroup_facts.agg(F.min(week)).scalar()
    zero_filled = week_pairs.fillna(
        0, [name for name in week_pairs.columns if name.endswith(measures)]
    )
    return zero_filled.filter(
        (F.col("week") > first_week) & (F.col("week") <= last_day)
    ).select(
        *CAMPAIGN_KEYS,
        "week",
        F.col("cost_gbp").cast(AMOUNT_SUM),
        change.alias("change_gbp"),
        *(
            F.when(is_active_both_weeks, weight * growth).otherwise(0).alias(name)
            for name, growth in drivers.items()
        ),
        F.when(is_active_both_weeks, 0.0).otherwise(change).alias("from_start_or_stop"),
    )


def weekly_cost_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Break down each complete week's cost change by impressions, CTR, CPC and start or stop."""
    period = before(run_date - timedelta(run_date.weekday()))
    views = Views(spark, data_dir, warehouse_dir, rules)
    return decompose_cost_change(views.adgroup_facts(period), period.last)


def detect_cost_anomalies(adgroup_facts: DataFrame, last_day: date) -> DataFrame:
    """Return the days when a campaign's cost is an outlier against its trailing 3-week median.

    Using the median and MAD prevents one spike from masking the next. Days without facts count
    as zero spend, so a campaign that stops is also detected.
    """

    def median(costs: Column) -> Column:
        return F.get(F.sort_array(costs), ANOMALY_HISTORY_DAYS // 2)

    facts = adgroup_facts.filter(Period(last=last_day).has_day())
    trailing_window = (
        Window.partitionBy(*CAMPAIGN_KEYS)
        .orderBy("day")
        .rowsBetween(-ANOMALY_HISTORY_DAYS, -1)
    )
    abs_deviations = F.transform(
        "past", lambda cost: F.abs(cost - F.col("median_cost"))
    )
    deviation = F.col("cost_gbp") - F.col("median_cost")
    return (
        fill_missing_days(campaign_days(facts), CAMPAIGN_KEYS, until=last_day)
        .withColumn("past", F.collect_list("cost_gbp").over(trailing_window))
        .filter(F.size("past") == ANOMALY_HISTORY_DAYS)
        .select("*", evaluate_once(median_cost=median(F.col("past"))))
        .select("*", evaluate_once(mad=median(abs_deviations)))
        .filter(
            (F.abs(deviation) > F.col("mad") * ANOMALY_DEVIATION_THRESHOLD)
            & (F.col("mad") > 0)
        )
        .withColumn("score", safe_divide(deviation, "mad"))
        .select(*CAMPAIGN_KEYS, "day", "cost_gbp", "median_cost", "mad", "score")
    )


def spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Flag the days on which a campaign's spend spikes or drops sharply."""
    period = before(run_date)
    return detect_cost_anomalies(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts(period), period.last
    )


def compare_slots(slot_facts: DataFrame) -> DataFrame:
    """Compare CTR, CPC and position in the top slot vs. others, per campaign and device class."""
    is_top = F.col("slot").eqNullSafe(TOP_SLOT)
    segments = {"top": is_top, "other": ~is_top}

    def sum_segment(segment: str, measure: str) -> Column:
        return total(F.when(segments[segment], F.col(measure)))

    def build_ratios(name: str, numerator: str, denominator: str) -> list[Column]:
        return [
            safe_divide(sum_segment(s, numerator), sum_segment(s, denominator)).alias(
                f"{s}_{name}"
            )
            for s in segments
        ]

    return (
        slot_facts.dropna(subset=CAMPAIGN_KEYS)
        .groupBy(*CAMPAIGN_KEYS, classify_device(F.col("device")).alias("device"))
        .agg(
            *(
                sum_segment(segment, "impressions").alias(f"{segment}_impressions")
                for segment in segments
            ),
            safe_divide(sum_segment("top", "impressions"), total("impressions")).alias(
                "top_share"
            ),
            *build_ratios("ctr", "clicks", "impressions"),
            *build_ratios("cpc", "cost", "clicks"),
            *build_ratios("position", "position", "impressions"),
        )
        .withColumn("ctr_lift", safe_divide("top_ctr", "other_ctr"))
    )


def top_slot_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Report the top slot's CTR lift and CPC against other slots, per campaign."""
    return compare_slots(Views(spark, data_dir, warehouse_dir, rules).slot_facts())


def estimate_cpc_quantiles(adgroup_facts: DataFrame) -> DataFrame:
    """Estimate row-level CPC quantiles by month and account, with a rank error of at most 0.1%."""
    valid_facts = adgroup_facts.filter("clicks > 0 AND cost_gbp IS NOT NULL")
    quantiles = F.percentile_approx(
        safe_divide("cost_gbp", "clicks"), [*CPC_QUANTILES.values()], 1000
    )
    return valid_facts.groupBy(_month_column(), "engine", "account").agg(
        F.count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(CPC_QUANTILES)),
    )


def approx_cpc_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Estimate the CPC distribution per account and month, as a guide for bid limits."""
    return estimate_cpc_quantiles(
        Views(spark, data_dir, warehouse_dir, rules).adgroup_facts()
    )
