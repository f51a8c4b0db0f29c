"""Jobs that attribute new paying users, store the results and update them with late-arriving data."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.periods import (
    Period,
    lookback_period,
    timestamp_lookback_period,
)
from clickledger.operators.facts import replace_window
from clickledger.operators.names import NAME_COLUMNS
from clickledger.operators.touches import join_touch_names, parse_paid_touches
from clickledger.operators.values import select_model_ltv, with_current_ltv
from clickledger.operators.visits import (
    CATEGORY_COLUMN,
    URL_COLUMN,
    app_install_names,
    attribute_visits,
    is_app_install,
    is_unresolved,
    retry_name_lookup,
    parse_paid_visits,
)
from clickledger.plans.coverage import coverage_after_run
from clickledger.plans.views import Views
from clickledger.schemas import PAID_AT
from clickledger.settings import (
    ATTRIBUTION_DAYS,
    CURRENT_RULES,
    DEFAULT_RUN_DATE,
    NAME_REPAIR_SINCE,
    SUMMARY_DAYS,
    BusinessRules,
)
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Progress, Table, partitions_in, partitions_since
from clickledger.sources.warehouse import Warehouse

WEEKLY_RUN_DATES = tuple(
    DEFAULT_RUN_DATE - timedelta(weeks=weeks_ago) for weeks_ago in (2, 1, 0)
)


def _overwrite_paid_period(
    table: Table, paid_period: Period, new_rows: DataFrame, progress: Progress
) -> None:
    """Overwrite the table from the start of ``paid_period`` onwards.

    Deleting by the same lower bound that selected ``new_rows`` avoids losing or duplicating rows in
    the boundary partition.
    """
    boundary_rows = table.read(partitions_in([paid_period.first]))
    merged = replace_window(
        boundary_rows, new_rows, paid_period.onwards().has_time(PAID_AT)
    )
    table.replace(partitions_since(paid_period.first), merged, progress)


def store_visit_attribution(
    inputs: Inputs,
    table: Table,
    elements: DataFrame,
    run_date: date,
    days: int,
    strict: bool = False,
) -> None:
    """Overwrite stored first-visit attribution from the first day of the lookback window onwards."""
    paid_period = lookback_period(run_date, days)
    new_rows = attribute_visits(
        inputs.read("first_visits"), elements, paid_period, strict, inputs.rules
    )
    _overwrite_paid_period(
        table, paid_period, new_rows, coverage_after_run(table, run_date, days)
    )


def store_touch_attribution(
    views: Views,
    table: Table,
    elements: DataFrame,
    run_date: date,
    days: int,
    strict: bool = False,
    replayed: Sequence[str] = (),
) -> None:
    """Overwrite stored touch attribution after the start of the lookback window.

    ``replayed`` lists the replay's run dates to checkpoint as completed, including this one.
    """
    paid_period = timestamp_lookback_period(run_date, days)
    new_rows = join_touch_names(views.paired_touches(paid_period, strict), elements)
    progress = {**coverage_after_run(table, run_date, days), "replayed": list(replayed)}
    _overwrite_paid_period(
        table, paid_period, new_rows.withColumn("run_date", F.lit(run_date)), progress
    )


def repair_names(
    table: Table, elements: DataFrame, paid_since: date = NAME_REPAIR_SINCE
) -> None:
    """Backfill unresolved names in stored first-visit attribution, rewriting only changed partitions."""
    unresolved = table.read(partitions_since(paid_since)).filter(
        is_unresolved(paid_since)
    )
    retried = retry_name_lookup(
        unresolved.withColumn("former", F.array(*NAME_COLUMNS)), elements, paid_since
    )
    changed_partitions = partitions_in(
        table.partitions_of(retried.filter(F.array(*NAME_COLUMNS) != F.col("former")))
    )
    if table.folders(changed_partitions):
        table.replace(
            changed_partitions,
            retry_name_lookup(table.read(changed_partitions), elements, paid_since),
        )


def refresh_stored_ltv(
    table: Table, user_ltv: DataFrame, run_date: date, days: int = SUMMARY_DAYS
) -> None:
    """Update the last ``days`` days of stored touch attribution with current lifetime values."""
    paid_period = timestamp_lookback_period(run_date, days).onwards()
    partitions = partitions_since(paid_period.first)
    table.replace(
        partitions,
        with_current_ltv(
            table.read(partitions), select_model_ltv(user_ltv), paid_period
        ),
    )


def attribution_v1(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = ATTRIBUTION_DAYS,
    strict: bool = False,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Attribute the users who recently made a first payment to the ad of their first visit."""
    inputs = Inputs(spark, data_dir, rules)
    warehouse = Warehouse(spark, warehouse_dir)
    elements = warehouse.all_loads(inputs, "ad_elements")
    store_visit_attribution(
        inputs, warehouse.attribution_v1, elements, run_date, days, strict
    )
    return warehouse.attribution_v1.read()


def attribution_v2(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = ATTRIBUTION_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Attribute the users who recently made a first payment to their weighted paid touches."""
    views = Views(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    elements = warehouse.all_loads(views, "ad_elements")
    store_touch_attribution(
        views, warehouse.attribution_v2, elements, run_date, days, strict
    )
    return warehouse.attribution_v2.read().drop("run_date")


def replay_attribution_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_dates: Sequence[date] = WEEKLY_RUN_DATES,
    days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """Replay missed touch attribution runs, using the names available as of each run date.

    ``run_date`` identifies the run that wrote each row. An interrupted replay resumes at its first
    incomplete run.
    """
    views = Views(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.attribution_v2
    elements = warehouse.all_loads(views, "ad_elements")
    planned = sorted({str(run_date) for run_date in run_dates})
    completed = table.published().progress.get("replayed", [])
    resume_index = len(completed) if completed == planned[: len(completed)] else 0
    for index in range(resume_index, len(planned)):
        run_date = date.fromisoformat(planned[index])
        elements_as_of = elements.filter(Period(last=run_date).has_time("loaded_at"))
        replayed = planned[: index + 1]
        store_touch_attribution(
            views, table, elements_as_of, run_date, days, replayed=replayed
        )
    return table.read()


def backfill_names(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    paid_since: date = NAME_REPAIR_SINCE,
) -> DataFrame:
    """Backfill names in stored first-visit attribution from late-arriving lookup rows.

    Returns every stored row, with its backfill result in ``outcome``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    elements = warehouse.all_loads(Inputs(spark, data_dir), "ad_elements")
    before_repair = warehouse.attribution_v1.read()
    repair_names(warehouse.attribution_v1, elements, paid_since)
    return retry_name_lookup(before_repair, elements, paid_since)


def refresh_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = SUMMARY_DAYS,
) -> DataFrame:
    """Overwrite the lifetime values in the recent partitions of stored touch attribution."""
    table = Warehouse(spark, warehouse_dir).attribution_v2
    refresh_stored_ltv(table, Inputs(spark, data_dir).read("user_ltv"), run_date, days)
    return table.read().drop("run_date")


def parse_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine and ids parsed from each paid-search signup's category and URL."""
    visits = parse_paid_visits(Inputs(spark, data_dir).read("first_visits"))
    id_cols = ("creative_id", "campaign_id", "adgroup_id")
    return visits.select("id_user", CATEGORY_COLUMN, URL_COLUMN, "engine", *id_cols)


def parse_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engine and ids parsed from each paid touch's ``source`` and ``campaign``."""
    touches = parse_paid_touches(Inputs(spark, data_dir).read("touches"))
    id_cols = ("campaign_id", "adgroup_id")
    return touches.select(
        "user_id", "touched_at", "source", "campaign", "engine", *id_cols
    )


def name_app_installs(
    spark: SparkSession, data_dir: str, *, rules: BusinessRules = CURRENT_RULES
) -> DataFrame:
    """Derive each app install's regional account and campaign names from its country and platform."""
    installs = parse_paid_visits(Inputs(spark, data_dir).read("first_visits")).filter(
        is_app_install()
    )
    install_attributes = installs.select(
        "id_user", "cntry_first_address", "creation_platform"
    )
    return install_attributes.withColumns(app_install_names(rules))
