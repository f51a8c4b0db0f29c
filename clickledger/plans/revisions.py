"""Jobs that track how published metrics change between daily runs and under new business rules."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.periods import (
    Period,
    lookback_period,
    timestamp_lookback_period,
)
from clickledger.operators.grouping import union_and_sum
from clickledger.operators.joins import join_lookup
from clickledger.operators.summaries import CAMPAIGN_DEVICE_KEYS, build_value_report
from clickledger.plans.daily import run_day
from clickledger.plans.reports import get_touch_lookback_days
from clickledger.plans.views import Views
from clickledger.schemas import AMOUNT_SUM, DATE, DOUBLE, LONG, PAID_AT, TEXT, schema
from clickledger.settings import (
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    VALUE_REPORT_DAYS,
    BusinessRules,
)
from clickledger.sources.folders import materialize
from clickledger.sources.tables import partitions_in
from clickledger.sources.warehouse import Warehouse

LAST_RUN_DATES = tuple(DEFAULT_RUN_DATE - timedelta(days_ago) for days_ago in (2, 1, 0))

# Proposed changes to the business rules.
PROPOSED_CURRENCIES = {"EUR": 1}
PROPOSED_APP_REGIONS = {"CAN": "All", "IRL": "UK"}

_REVISION_MEASURES = dict(clicks=LONG, cost=AMOUNT_SUM, conversions=AMOUNT_SUM)
REVISIONS = schema(
    **dict(
        run_date=DATE,
        day=DATE,
        engine=TEXT,
        n_rows=LONG,
        **_REVISION_MEASURES,
        new_users=DOUBLE,
    ),
    **{f"{name}_change": data_type for name, data_type in _REVISION_MEASURES.items()},
)
_COMPARISON_COLUMNS = ("cost_gbp", "new_users", "ltr12")


class _RunViews(Views):
    """Point-in-time views for one run, reusing a touch-to-payer join that covers all runs.

    Touches and the user tables have no arrival timestamp, so the join is the same for every run.
    """

    def __init__(self, base_views: Views, run_date: date, joined_touches_df: DataFrame):
        super().__init__(
            base_views.spark,
            base_views.data_dir,
            rules=base_views.rules,
            known_until=run_date,
        )
        self._paired = joined_touches_df

    def paired_touches(self, paid: Period, strict: bool = False) -> DataFrame:
        if strict:
            return super().paired_touches(paid, strict)
        return self._paired.filter(paid.has_time(PAID_AT))


def compute_revised_totals(report: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the main report's totals by day and engine, with deltas from the previous totals."""
    keys = ["day", "engine"]
    sum_exprs = (F.sum(name).alias(name) for name in (*_REVISION_MEASURES, "new_users"))
    totals_df = report.groupBy(*keys).agg(F.count("*").alias("n_rows"), *sum_exprs)
    previous_totals_df = previous.select(
        *keys, F.struct(*_REVISION_MEASURES).alias("before")
    )
    delta_exprs = {
        f"{name}_change": F.col(name) - F.col(f"before.{name}")
        for name in _REVISION_MEASURES
    }
    return (
        join_lookup(totals_df, previous_totals_df, keys, nulls_match=True)
        .withColumns(delta_exprs)
        .drop("before")
    )


def report_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_dates: Sequence[date] = LAST_RUN_DATES,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Run the daily pipeline for each date in order and record how it revised the main report.

    Each run reads only the loads and exports that had arrived by its run date. Dates up to the last
    recorded run are skipped, so an interrupted job resumes from its first unfinished run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = warehouse.table("report_revisions", REVISIONS, "run_date")
    last_run = history_table.published().progress.get("last_run", "")
    pending_dates = sorted(
        {run_date for run_date in run_dates if str(run_date) > last_run}
    )
    if not pending_dates:
        return history_table.read()

    base_views = Views(spark, data_dir, rules=rules)
    first_lookback = timestamp_lookback_period(
        pending_dates[0], get_touch_lookback_days(warehouse, pending_dates[0])
    )
    joined_touches_df = materialize(
        base_views.paired_touches(replace(first_lookback, last=pending_dates[-1]))
    )
    for run_date in pending_dates:
        run_day(_RunViews(base_views, run_date, joined_touches_df), warehouse, run_date)
        totals_df = compute_revised_totals(
            warehouse.summary_v2.read(), history_table.read(partitions_in([last_run]))
        )
        last_run = str(run_date)
        history_table.append(
            totals_df.withColumn("run_date", F.lit(run_date)), {"last_run": last_run}
        )
    return history_table.read()


def find_changed_campaigns(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two value reports, returning both values where cost, users or revenue changed."""
    reports_by_suffix = {
        suffix: report_df.selectExpr(
            *CAMPAIGN_DEVICE_KEYS,
            *(f"{name} {name}_{suffix}" for name in _COMPARISON_COLUMNS),
        )
        for suffix, report_df in {"before": before, "after": after}.items()
    }
    is_unchanged = " AND ".join(
        f"{name}_before <=> {name}_after" for name in _COMPARISON_COLUMNS
    )
    changed_df = union_and_sum(CAMPAIGN_DEVICE_KEYS, **reports_by_suffix).filter(
        f"NOT ({is_unchanged})"
    )
    metric_columns = (
        f"{name}_{suffix}"
        for name in _COMPARISON_COLUMNS
        for suffix in reports_by_suffix
    )
    return changed_df.select(*CAMPAIGN_DEVICE_KEYS, *metric_columns)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rules: BusinessRules = CURRENT_RULES,
    new_currencies: Mapping[str, int] = PROPOSED_CURRENCIES,
    new_app_regions: Mapping[str, str] = PROPOSED_APP_REGIONS,
) -> DataFrame:
    """Return the campaigns whose cost, users or revenue would change under the proposed rules.

    Both value reports are computed from the inputs; nothing is stored or published.
    """
    payment_period = lookback_period(run_date, VALUE_REPORT_DAYS)

    def build_report(rules: BusinessRules) -> DataFrame:
        views = Views(spark, data_dir, rules=rules)
        facts_df = views.adgroup_facts(payment_period.onwards())
        attribution_df = views.visit_attribution(payment_period)
        return build_value_report(facts_df, attribution_df, views.read("user_ltv"))

    currencies = {**rules.currencies, **new_currencies}
    proposed_rules = BusinessRules(currencies, {**rules.app_regions, **new_app_regions})
    return find_changed_campaigns(build_report(rules), build_report(proposed_rules))
