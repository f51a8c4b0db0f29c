"""Data quality checks on staged spend: restatements, gaps, feed discrepancies and currencies."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.measures import total, sum_amount
from clickledger.functions.periods import Period, before, to_day
from clickledger.operators.facts import SLICE_KEYS, convert_currency
from clickledger.operators.grouping import deduplicate_by_key, sum_by, union_and_sum
from clickledger.operators.joins import join_lookup
from clickledger.plans.views import Views
from clickledger.schemas import AMOUNT_SUM
from clickledger.settings import CURRENT_RULES, DEFAULT_RUN_DATE, BusinessRules

CELL_KEYS = ("campaign_id", "adgroup_id", "device")
COMPLETENESS_THRESHOLD = 0.97

_COMPLETENESS_SCHEMA = pa.schema(
    {"engine": pa.string(), "age_days": pa.int32(), "n_loads": pa.int64()}
    | {
        "clicks_share": pa.float64(),
        "conversions_share": pa.float64(),
        "is_settled": pa.bool_(),
    }
)


def diff_consecutive_loads(stage: DataFrame) -> DataFrame:
    """Return the records added, removed or changed between consecutive loads of each slice.

    Each staged row is emitted twice: with sign +1 for its own load and with sign -1 for the
    slice's next load. A single aggregation then computes all deltas.
    """
    load_window = Window.partitionBy(*SLICE_KEYS).orderBy("loaded_at")
    loads = (
        stage.select(*SLICE_KEYS, "loaded_at")
        .distinct()
        .withColumns(
            {
                "earlier": F.lag("loaded_at").over(load_window),
                "later": F.lead("loaded_at").over(load_window),
            }
        )
    )
    signed_load_pairs = F.expr("stack(2, 1, loaded_at, earlier, -1, later, loaded_at)")
    load_pair_keys = ["loaded_at", "previous_loaded_at"]
    change_type = (
        F.when(F.min("sign") > 0, "added")
        .when(F.max("sign") < 0, "removed")
        .otherwise("changed")
    )
    return (
        join_lookup(stage, loads, [*SLICE_KEYS, "loaded_at"], "inner", nulls_match=True)
        .select(
            *SLICE_KEYS,
            *CELL_KEYS,
            "clicks",
            "conversions",
            "cost",
            signed_load_pairs.alias("sign", *load_pair_keys),
        )
        .dropna(subset=load_pair_keys)
        .groupBy(*SLICE_KEYS, *CELL_KEYS, *load_pair_keys)
        .agg(
            change_type.alias("change_type"),
            total(F.expr("sign * clicks")).alias("clicks_delta"),
            sum_amount(F.expr("sign * conversions")).alias("conversions_delta"),
            sum_amount(F.expr("sign * cost")).alias("cost_delta"),
        )
        .filter(
            "change_type != 'changed' OR clicks_delta != 0 OR conversions_delta != 0"
            " OR cost_delta != 0"
        )
    )


def restatement_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the records that each reload of ad-group spend added, removed or changed."""
    return diff_consecutive_loads(
        Views(spark, data_dir, warehouse_dir).loads("adgroup_stage")
    )


def _fit_shares_by_age(transitions: list[Row], measure: str) -> dict[int, float]:
    """Estimate the measure at each load age as a share of its value at the oldest age.

    Fits the log growth between pairs of ages by weighted least squares. Ages not connected to the
    oldest by a chain of restatements are excluded.
    """
    transitions = [t for t in transitions if min(t[measure], t[f"later_{measure}"]) > 0]
    ages = [max(t.later_age for t in transitions)] if transitions else []
    for age in ages:
        adjacent = (t for t in transitions if age in (t.age, t.later_age))
        ages += {endpoint for t in adjacent for endpoint in (t.age, t.later_age)} - set(
            ages
        )
    transitions = [t for t in transitions if t.age in ages]
    design_matrix = np.zeros((len(transitions), len(ages)))
    log_growth = np.zeros(len(transitions))
    for i, t in enumerate(transitions):
        weight = t.n_steps**0.5
        design_matrix[i, [ages.index(t.age), ages.index(t.later_age)]] = -weight, weight
        log_growth[i] = weight * np.log(t[f"later_{measure}"] / t[measure])
    log_shares = (
        np.linalg.lstsq(design_matrix[:, 1:], log_growth, rcond=None)[0]
        if transitions
        else []
    )
    return dict(zip(ages, np.exp([0, *log_shares]).tolist()))


def estimate_completeness_by_age(
    stage: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Estimate click and conversion completeness by engine and load age, relative to the oldest age.

    No load is assumed to be final. Each restatement gives the growth between two ages, and these
    transitions are chained. ``is_settled`` marks the ages from which both shares stay at or above
    ``threshold``. Only aggregates per engine and age pair are collected to the driver.
    """
    measures = ("clicks", "conversions")
    aggregates = (total(name).cast("double").alias(name) for name in measures)
    load_window = Window.partitionBy(*SLICE_KEYS).orderBy("loaded_at")
    lead_columns = {
        f"later_{name}": F.lead(name).over(load_window) for name in ("age", *measures)
    }
    loads = (
        stage.groupBy(*SLICE_KEYS, "loaded_at")
        .agg(*aggregates)
        .withColumn("age", F.datediff(to_day("loaded_at"), "day"))
        .withColumns(lead_columns)
        .select("engine", "age", *measures, *lead_columns, F.lit(1).alias("n_steps"))
    )
    transitions = sum_by(loads, ["engine", "age", "later_age"]).collect()
    rows = []
    for engine in {t.engine for t in transitions}:
        engine_transitions = [t for t in transitions if t.engine == engine]
        cross_age_transitions = [
            t for t in engine_transitions if t.later_age not in (None, t.age)
        ]
        curves = [_fit_shares_by_age(cross_age_transitions, name) for name in measures]
        unsettled_ages = [
            age for curve in curves for age in curve if curve[age] < threshold
        ]
        for age in {t.age for t in engine_transitions}:
            shares = [curve.get(age) for curve in curves]
            is_settled = (
                all(age > unsettled_age for unsettled_age in unsettled_ages)
                if any(shares)
                else None
            )
            n_loads = sum(t.n_steps for t in engine_transitions if t.age == age)
            rows.append(
                dict(
                    zip(
                        _COMPLETENESS_SCHEMA.names,
                        (engine, age, n_loads, *shares, is_settled),
                    )
                )
            )
    return stage.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _COMPLETENESS_SCHEMA)
    )


def restatement_maturity(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the completeness of daily metrics by load age, to size the restatement window."""
    return estimate_completeness_by_age(
        Views(spark, data_dir, warehouse_dir).loads("adgroup_stage")
    )


def find_load_gaps(stage: DataFrame, last_day: date) -> DataFrame:
    """Return date ranges with no loaded rows, from each account's first day to ``last_day``."""
    loaded_days = (
        stage.filter(Period(last=last_day).has_day())
        .select(*SLICE_KEYS)
        .dropna()
        .distinct()
    )
    next_day = F.lead("day").over(
        Window.partitionBy("engine", "account").orderBy("day")
    )
    gaps = loaded_days.select(
        "engine",
        "account",
        F.date_add("day", 1).alias("gap_start"),
        F.coalesce(F.date_sub(next_day, 1), F.lit(last_day)).alias("gap_end"),
    )
    return gaps.withColumn("n_days", F.datediff("gap_end", "gap_start") + 1).filter(
        "n_days > 0"
    )


def missing_load_days(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """List the days for which an account's spend was never loaded, so they can be backfilled."""
    views = Views(spark, data_dir, warehouse_dir)
    return find_load_gaps(views.loads("adgroup_stage"), before(run_date).last)


def find_slot_discrepancies(
    adgroup_facts: DataFrame, slot_facts: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Return ad-group days missing from one feed or differing in cost, for slices in both feeds."""
    keys = [*SLICE_KEYS, "campaign_id", "adgroup_id"]
    adgroups = adgroup_facts.select(
        *keys, F.zeroifnull("cost_gbp").alias("adgroup_cost")
    )
    slots = slot_facts.select(*keys, F.zeroifnull("cost").alias("slot_cost"))
    slices = union_and_sum(
        SLICE_KEYS,
        adgroups=adgroups.select(*SLICE_KEYS),
        slots=slots.select(*SLICE_KEYS),
    )

    cost_diff = F.abs(F.col("adgroup_cost") - F.col("slot_cost"))
    status = (
        F.when(~F.col("has_slots"), "adgroup_only")
        .when(~F.col("has_adgroups"), "slot_only")
        .when(cost_diff * 100 > F.abs("adgroup_cost") * tolerance_percent, "differs")
    )
    cost_columns = (
        F.col(name).cast(AMOUNT_SUM) for name in ("adgroup_cost", "slot_cost")
    )
    feed_totals = union_and_sum(keys, adgroups=adgroups, slots=slots)
    discrepancies = feed_totals.select(
        *keys, *cost_columns, status.alias("status")
    ).dropna(subset="status")
    common_slices = slices.filter("has_adgroups AND has_slots")
    return join_lookup(discrepancies, common_slices, SLICE_KEYS, "semi")


def reconcile_slot_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Find cost discrepancies between the slot and ad-group feeds, per ad group and day."""
    views = Views(spark, data_dir, warehouse_dir, rules)
    return find_slot_discrepancies(views.adgroup_facts(), views.slot_facts())


def compare_currency_conversions(
    current_stage: DataFrame, fx_rates: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Compare billed, reported and fully converted monthly spend per account and currency."""
    monthly_spend = (
        convert_currency(current_stage, fx_rates, rules)
        .groupBy(
            F.trunc("day", "month").alias("month"), "engine", "account", "currency"
        )
        .agg(
            sum_amount("cost").alias("cost_local"),
            sum_amount("cost_gbp").alias("reported_gbp"),
        )
    )
    rates = deduplicate_by_key(fx_rates, ["currency"], ["from_currency_id", "rate"])
    return (
        join_lookup(monthly_spend, rates.select("currency", "rate"), ["currency"])
        .withColumn("converted_gbp", F.expr("cost_local * rate").cast(AMOUNT_SUM))
        .withColumn("overstated_gbp", F.expr("reported_gbp - converted_gbp"))
    )


def spend_all_currencies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Compare reported spend, which converts only USD, with spend converted from all currencies."""
    views = Views(spark, data_dir, warehouse_dir)
    return compare_currency_conversions(
        views.current_rows("adgroup_stage"), views.read("fx_rates"), rules
    )
