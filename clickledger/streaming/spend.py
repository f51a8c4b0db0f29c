"""Streaming jobs for ad spend: staged loads, geo exports and the ad name lookup."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.measures import lowest, total, sum_amount
from clickledger.functions.periods import epoch_seconds
from clickledger.operators.cleaning import clean_geo
from clickledger.operators.facts import (
    latest_loads,
    to_adgroup_facts,
    to_geo_facts,
    to_slot_facts,
)
from clickledger.operators.names import NAME_COLUMNS
from clickledger.schemas import (
    ADGROUP_FACTS,
    ALL_FACTS,
    LONG,
    TEXT,
    TIME,
    conform_schema,
    schema,
)
from clickledger.session import run_concurrently
from clickledger.settings import CURRENT_RULES, MANAGED_ENGINES, BusinessRules
from clickledger.sources.folders import materialize
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Table, partitions_in
from clickledger.streaming.runner import (
    StreamSourceConfig,
    StreamRunner,
    append_batch,
    merge_batch,
    union_with_origin,
)

_AD_DETAIL_FIELDS = {
    **dict.fromkeys(NAME_COLUMNS, TEXT),
    "campaign_id": LONG,
    "adgroup_id": LONG,
}
CURRENT_ADS = schema(
    feed=TEXT, ad_id=LONG, **_AD_DETAIL_FIELDS, first_seen=TIME, last_seen=TIME
)


def stream_consume_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Convert staged ad-group rows to GBP and write them exactly once to an append-only log."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "staging_log")
    fx_rates = Inputs(spark, data_dir).read("fx_rates")
    facts_df = to_adgroup_facts(runner.read("adgroup_stage"), fx_rates, rules)
    return runner.append_to_log(
        facts_df.select(*ADGROUP_FACTS.names, "loaded_at"), "adgroup_log"
    )


def restate_batch(facts: Table, loads: DataFrame, batch_id: int) -> set[date]:
    """Merge a batch of staged rows into a fact table and return the affected dates.

    A load may span several batches, so existing rows from the same load are retained.
    """
    affected_dates = facts.partitions_of(loads)
    merge_batch(facts, batch_id, partitions_in(affected_dates), loads, latest_loads)
    return affected_dates


def stream_restate_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Incrementally update the ad-group facts; newer loads overwrite the dates they restate."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "facts")
    facts = runner.warehouse.adgroup_facts
    inputs = Inputs(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        restate_batch(
            facts, to_adgroup_facts(batch_df, inputs.read("fx_rates"), rules), batch_id
        )

    runner.for_each_batch(runner.read("adgroup_stage"), process_batch)
    return facts.read().select(*ADGROUP_FACTS.names)


def stream_csv_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    adgroup_dir: str | None = None,
    slot_dir: str | None = None,
    quality_dir: str | None = None,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Incrementally update the ad-group, slot and quality facts from incoming CSV files.

    A feed without its own directory uses the landing directory. Returns the union of the tables.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "csv_feeds")
    inputs = Inputs(spark, data_dir)
    feed_dirs = {"adgroup": adgroup_dir, "slot": slot_dir, "quality": quality_dir}
    tables = {feed: getattr(runner.warehouse, f"{feed}_facts") for feed in feed_dirs}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Parse the whole batch first so that a malformed file fails before any table is written.
        batch_df, fx_rates = materialize(batch_df), inputs.read("fx_rates")
        loads = {feed: batch_df.filter(F.col("origin") == feed) for feed in tables}
        loads["adgroup"] = to_adgroup_facts(loads["adgroup"], fx_rates, rules)
        loads["slot"] = to_slot_facts(loads["slot"], fx_rates, rules)
        tasks = (
            partial(restate_batch, tables[feed], loads[feed], batch_id)
            for feed in tables
        )
        run_concurrently(spark, *tasks)

    feed_streams = {
        feed: runner.read(f"{feed}_stage", csv_dir)
        for feed, csv_dir in feed_dirs.items()
    }
    runner.for_each_batch(union_with_origin(**feed_streams), process_batch)
    facts_by_feed = {
        feed: tables[feed].read().withColumnRenamed("cost", "cost_gbp")
        for feed in tables
    }
    return conform_schema(
        union_with_origin(**facts_by_feed).withColumnRenamed("origin", "feed"),
        ALL_FACTS,
    )


def stream_geo_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Clean incoming geo exports and maintain running totals per month and country."""
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "geo_spend")
    inputs = Inputs(spark, data_dir)
    geo_codes = inputs.read("geo_codes")
    staged_df = clean_geo(runner.report_lines(), inputs.read("ad_accounts"), geo_codes)
    keys = ["month", "code3"]
    totals_df = (
        to_geo_facts(staged_df, inputs.read("fx_rates"), geo_codes, rules)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            total("clicks").alias("clicks"),
            *(sum_amount(name).alias(name) for name in ("conversions", "cost_gbp")),
        )
    )
    return runner.upsert(
        totals_df, runner.warehouse.table("totals", totals_df.schema, "month"), keys
    )


def newest_ads(sightings: DataFrame) -> DataFrame:
    """Deduplicate ``CURRENT_ADS`` rows, keeping each ad's latest details and first/last seen times.

    The aggregation is associative, so it can be applied incrementally.
    """
    latest_details = lowest("age", *_AD_DETAIL_FIELDS)
    return (
        sightings.withColumn("age", -epoch_seconds("last_seen"))
        .groupBy("feed", "ad_id")
        .agg(
            *(latest_details[name].alias(name) for name in _AD_DETAIL_FIELDS),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def stream_element_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    intake: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Maintain a lookup of each ad's latest names and its first and last load timestamps.

    Batches are append-only, so readers must deduplicate the table with ``newest_ads``. The same
    function compacts the table once enough batches have accumulated.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, intake, "element_lookup")
    ads_table = runner.warehouse.table("ads", CURRENT_ADS)
    ad_records_df = (
        runner.read("ad_elements")
        .filter(F.col("feed").isin(*MANAGED_ENGINES) & F.col("ad_id").isNotNull())
        .withColumns(dict.fromkeys(("first_seen", "last_seen"), F.col("loaded_at")))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(ads_table, batch_id, newest_ads(batch_df), newest_ads)

    runner.for_each_batch(ad_records_df, process_batch)
    return newest_ads(ads_table.read())
