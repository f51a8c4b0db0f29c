"""Jobs that incrementally load staged data into the fact tables and the name lookup.

Each table commits a checkpoint of the staged files and versions it has consumed along with its
rows. A run reads only unprocessed loads, so its cost scales with new data rather than history.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.periods import Period, to_day
from clickledger.operators.facts import (
    SLICE_KEYS,
    latest_loads,
    merge_staged_rows,
    to_adgroup_facts,
    to_geo_facts,
    to_slot_facts,
    apply_trailing_window_overwrites,
    with_row_hash,
)
from clickledger.operators.names import deduplicate_elements, build_name_lookup
from clickledger.plans.feeds import FeedRegistry, stage_feeds
from clickledger.plans.views import Views
from clickledger.settings import CURRENT_RULES, RESTATEMENT_DAYS, BusinessRules
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Table, partitions_in, partitions_since
from clickledger.sources.warehouse import Warehouse

# Each run that finds new names adds a folder to the lookup; compact above this threshold.
MAX_LOOKUP_FOLDERS = 32


def _day_in(days: set) -> Column:
    return F.expr("day IN (NULL{})".format("".join(f", DATE '{day}'" for day in days)))


def _merge_staged_loads(
    inputs: Inputs,
    warehouse: Warehouse,
    stage: str,
    fact_table: Table,
    to_facts: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge newly staged rows into a fact table, overwriting only the affected day partitions."""
    new_loads_df, progress = warehouse.new_loads(inputs, stage, fact_table)
    if new_loads_df is None:
        return
    new_facts_df = to_facts(with_row_hash(new_loads_df))
    if not fact_table.folders():
        fact_table.append(latest_loads(new_facts_df), progress)
        return

    load_keys_df = materialize(new_loads_df.select(*SLICE_KEYS, "loaded_at").distinct())
    affected_days = fact_table.partitions_of(load_keys_df)
    stored_df = fact_table.read(partitions_in(affected_days))
    if load_keys_df.intersect(
        stored_df.select(*load_keys_df.columns).distinct()
    ).isEmpty():
        fact_table.replace(
            partitions_in(affected_days),
            latest_loads(stored_df.unionByName(new_facts_df)),
            progress,
        )
        return

    # A stored load was redelivered or has new parts. Telling which requires all its staged rows.
    load_period = Period(first=load_keys_df.agg(F.min(to_day("loaded_at"))).first()[0])
    staged_df = warehouse.all_loads(inputs, stage).filter(
        _day_in(affected_days) & load_period.has_time("loaded_at")
    )
    merged_df = materialize(
        latest_loads(merge_staged_rows(stored_df, to_facts(with_row_hash(staged_df))))
    )
    changed_days = fact_table.partitions_of(merged_df.filter("NOT is_stored"))
    fact_table.replace(
        partitions_in(changed_days), merged_df.filter(_day_in(changed_days)), progress
    )


def store_adgroup_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge newly staged loads into the ad-group fact table."""

    def to_facts(loads_df: DataFrame) -> DataFrame:
        return to_adgroup_facts(loads_df, inputs.read("fx_rates"), inputs.rules)

    _merge_staged_loads(
        inputs, warehouse, "adgroup_stage", warehouse.adgroup_facts, to_facts
    )


def store_slot_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge newly staged loads into the slot fact table."""

    def to_facts(loads_df: DataFrame) -> DataFrame:
        return to_slot_facts(loads_df, inputs.read("fx_rates"), inputs.rules)

    _merge_staged_loads(inputs, warehouse, "slot_stage", warehouse.slot_facts, to_facts)


def store_quality_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Merge newly staged loads into the quality fact table."""
    _merge_staged_loads(
        inputs, warehouse, "quality_stage", warehouse.quality_facts, lambda df: df
    )


def store_geo_facts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Append the staged geo rows to the geo fact table, then clear the staging table.

    The rows are daily increments labeled by month, so a month is never overwritten.
    """
    staging_table = warehouse.geo_stage
    fact_table = warehouse.geo_facts
    staged_version = staging_table.published().version
    consumed_version = fact_table.published().progress.get("geo_stage", 0)
    if staging_table.folders(after_version=consumed_version):
        staged_df = staging_table.read(after_version=consumed_version)
        new_facts_df = to_geo_facts(
            staged_df, inputs.read("fx_rates"), inputs.read("geo_codes"), inputs.rules
        )
        fact_table.append(new_facts_df, {"geo_stage": staged_version})
    staging_table.discard_through(staged_version)


def store_elements(inputs: Inputs, warehouse: Warehouse) -> None:
    """Append rows from new loads that are not already in the name lookup."""
    lookup_table = warehouse.elements
    new_loads_df, progress = warehouse.new_loads(inputs, "ad_elements", lookup_table)
    if new_loads_df is not None:
        lookup_table.append(
            deduplicate_elements(new_loads_df).subtract(lookup_table.read()), progress
        )
        lookup_table.compact(MAX_LOOKUP_FOLDERS)


def load_adgroup_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Merge staged ad-group loads into GBP facts, keeping the latest load per account and day."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_adgroup_facts(Inputs(spark, data_dir, rules), warehouse)
    return warehouse.adgroup_facts.read().select(*schemas.ADGROUP_FACTS.names)


def load_slot_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Merge staged slot loads into GBP facts, keeping the latest load per account and day."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_slot_facts(Inputs(spark, data_dir, rules), warehouse)
    return warehouse.slot_facts.read().select(*schemas.SLOT_FACTS.names)


def load_quality_facts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge staged quality scores into the facts, keeping the latest load per account and day."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_quality_facts(Inputs(spark, data_dir), warehouse)
    return warehouse.quality_facts.read().select(*schemas.QUALITY_FACTS.names)


def load_geo_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Stage new geo exports and append them to the geo facts, with ISO codes and cost in GBP."""
    inputs = Inputs(spark, data_dir, rules)
    warehouse = Warehouse(spark, warehouse_dir)
    stage_feeds(inputs, warehouse, [FeedRegistry(inputs).geo()])
    store_geo_facts(inputs, warehouse)
    return warehouse.geo_facts.read()


def replace_trailing_window(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    stage: str = "quality_stage",
    days: int = RESTATEMENT_DAYS,
) -> DataFrame:
    """Maintain a table in which each load deletes the trailing window and inserts all its rows.

    Use this for feeds that always deliver every account. Otherwise an account missing from a load
    loses its rows in the window, and a backfill duplicates older days. The fact loads avoid both.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table_schema = schemas.extend_schema(
        schemas.INPUT_SCHEMAS[stage], digest=schemas.LONG
    )
    table = warehouse.table(f"{stage}_by_window", table_schema, "day")
    new_loads_df, progress = warehouse.new_loads(inputs, stage, table)
    if new_loads_df is not None and (
        min_load_date := new_loads_df.agg(F.min(to_day("loaded_at"))).first()[0]
    ):
        pending_df = warehouse.all_loads(inputs, stage).filter(
            Period(min_load_date).has_time("loaded_at")
        )
        partition_filter = partitions_since(
            min(
                min_load_date - timedelta(days), pending_df.agg(F.min("day")).first()[0]
            )
        )
        candidates_df = with_row_hash(pending_df)
        if table.folders(partition_filter):
            candidates_df = materialize(
                merge_staged_rows(table.read(partition_filter), candidates_df)
            )
        table.replace(
            partition_filter,
            apply_trailing_window_overwrites(candidates_df, days),
            progress,
        )
    return table.read().drop("digest")


def compact_elements(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the deduplicated name lookup, retaining every version of each name."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_elements(Inputs(spark, data_dir), warehouse)
    return warehouse.elements.read()


def element_names(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the names that attribution uses for each ad group, ad and app campaign."""
    return build_name_lookup(Views(spark, data_dir, warehouse_dir).loads("ad_elements"))
