"""Transform raw report lines into staging rows, with one function per feed.

The two rollups shuffle once. Every other feed needs only a scan, a filter and a projection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.functions.fields import micros_to_units
from clickledger.functions.labels import classify_slot, standardize_device
from clickledger.functions.measures import weight_by_impressions
from clickledger.operators.accounts import (
    APP_NAME_ACCOUNTS,
    APP_SPEND_ACCOUNTS,
    BING_ACCOUNTS,
    GOOGLE_ACCOUNTS,
    filter_by_accounts,
)
from clickledger.operators.grouping import deduplicate_by_key, sum_by
from clickledger.operators.joins import join_lookup
from clickledger.schemas import conform_schema
from clickledger.sources.layouts import read_report

# The campaign report covers search accounts too, but their spend is already staged by ad group.
REPORT_ACCOUNTS = {
    "google_adgroup": GOOGLE_ACCOUNTS,
    "google_slot": GOOGLE_ACCOUNTS,
    "google_campaign": APP_SPEND_ACCOUNTS,
    "google_keyword": GOOGLE_ACCOUNTS,
    "google_geo": GOOGLE_ACCOUNTS,
    "google_ads": GOOGLE_ACCOUNTS,
    "google_apps": APP_NAME_ACCOUNTS,
    "bing_adgroup": BING_ACCOUNTS,
    "bing_ads": BING_ACCOUNTS,
}

# App campaigns have no ad groups, so their spend is assigned to this placeholder.
NO_ADGROUP_NAME = ""
NO_ADGROUP_ID = 0

_ROLLUP_KEYS = (
    "exported_at",
    "day",
    "account",
    "campaign",
    "adgroup",
    "campaign_id",
    "adgroup_id",
    "device",
)


def read_allowed_rows(lines: DataFrame, accounts: DataFrame, report: str) -> DataFrame:
    """Parse a report into typed rows, keeping only the accounts allowed for that report."""
    df = filter_by_accounts(
        read_report(lines, report), accounts, REPORT_ACCOUNTS[report]
    )
    if "cost_micros" in df.columns:
        return df.withColumn("cost", micros_to_units(F.col("cost_micros")))
    return df.withColumnRenamed("spend", "cost")


def filter_active_rows(df: DataFrame, metric: str) -> DataFrame:
    """Keep rows where ``metric`` is positive."""
    return df.filter(F.col(metric) > 0)


def _to_stage_schema(
    df: DataFrame, engine: str, target_schema: StructType
) -> DataFrame:
    metadata = {"engine": F.lit(engine), "loaded_at": F.col("exported_at")}
    return conform_schema(df.withColumns(metadata), target_schema)


def _to_elements_schema(
    df: DataFrame, feed: str, target_schema: StructType
) -> DataFrame:
    column_mapping = {
        name: f"{name}_name" for name in ("account", "campaign", "adgroup")
    }
    renamed = df.withColumnsRenamed({**column_mapping, "exported_at": "loaded_at"})
    return conform_schema(renamed.withColumn("feed", F.lit(feed)), target_schema)


def clean_google_adgroups(
    lines: DataFrame, accounts: DataFrame, days: Column
) -> DataFrame:
    """Return Google ad-group metrics matching the ``days`` filter, in the account's currency."""
    df = filter_active_rows(
        read_allowed_rows(lines, accounts, "google_adgroup"), "impressions"
    )
    return _to_stage_schema(df.filter(days), "google", schemas.ADGROUP_REPORT)


def clean_app_campaigns(
    lines: DataFrame, accounts: DataFrame, days: Column
) -> DataFrame:
    """Return Google app-campaign metrics matching the ``days`` filter, in the ad-group schema."""
    df = filter_active_rows(
        read_allowed_rows(lines, accounts, "google_campaign"), "impressions"
    )
    placeholders = {
        "adgroup": F.lit(NO_ADGROUP_NAME),
        "adgroup_id": F.lit(NO_ADGROUP_ID),
    }
    return _to_stage_schema(
        df.filter(days).withColumns(placeholders), "google", schemas.ADGROUP_REPORT
    )


def clean_bing_adgroups(
    lines: DataFrame, accounts: DataFrame, days: Column
) -> DataFrame:
    """Return Bing ad-group rows without nulls, with Google device labels and integer conversions."""
    df = filter_active_rows(
        read_allowed_rows(lines, accounts, "bing_adgroup").dropna(), "impressions"
    )
    standardized_cols = {
        "device": standardize_device(F.col("device")),
        "conversions": F.col("conversions").cast("long"),
    }
    return _to_stage_schema(
        df.filter(days).withColumns(standardized_cols), "bing", schemas.ADGROUP_REPORT
    )


def rollup_keywords(lines: DataFrame, accounts: DataFrame, days: Column) -> DataFrame:
    """Sum keyword impressions and weighted quality score by ad group, day and device.

    Rows with a null grouping key or quality score are dropped.
    """
    df = filter_active_rows(
        read_allowed_rows(lines, accounts, "google_keyword"), "impressions"
    )
    scored = (
        df.filter(days)
        .dropna(subset=[*_ROLLUP_KEYS, "quality_score"])
        .select(
            *_ROLLUP_KEYS,
            "impressions",
            weight_by_impressions("quality_score").alias("wqs"),
        )
    )
    return _to_stage_schema(
        sum_by(scored, _ROLLUP_KEYS), "google", schemas.QUALITY_STAGE
    )


def rollup_slots(lines: DataFrame, accounts: DataFrame, days: Column) -> DataFrame:
    """Sum traffic, cost and weighted position by ad group, day, device, currency and slot class.

    Rows with a null grouping key are dropped.
    """
    keys = (*_ROLLUP_KEYS, "currency", "slot")
    df = filter_active_rows(
        read_allowed_rows(lines, accounts, "google_slot"), "impressions"
    )
    classified = (
        df.filter(days)
        .withColumn("slot", classify_slot(F.col("slot")))
        .withColumn("position", weight_by_impressions("avg_pos"))
        .dropna(subset=keys)
        .select(*keys, "impressions", "clicks", "conversions", "cost", "position")
    )
    return _to_stage_schema(sum_by(classified, keys), "google", schemas.SLOT_STAGE)


def with_country_codes(
    df: DataFrame, geo_codes: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``country_code`` and ``iso_3``. An unknown id yields nulls, or raises if ``strict``."""
    lookup = deduplicate_by_key(geo_codes, ["country_id"], ["country_code", "iso_3"])
    joined = join_lookup(df, lookup.withColumn("_known", F.lit(True)), ["country_id"])
    if strict:
        unknown_id_error = F.raise_error(
            F.format_string("Unknown country id %s", "country_id")
        )
        validated_code = F.when(F.col("_known"), F.col("country_code")).otherwise(
            unknown_id_error
        )
        joined = joined.withColumn("country_code", validated_code)
    return joined.drop("_known")


def clean_geo(
    lines: DataFrame, accounts: DataFrame, geo_codes: DataFrame, strict: bool = False
) -> DataFrame:
    """Return Google spend by country for rows with clicks, enriched with country codes."""
    df = filter_active_rows(read_allowed_rows(lines, accounts, "google_geo"), "clicks")
    return _to_stage_schema(
        with_country_codes(df, geo_codes, strict), "google", schemas.GEO_STAGE
    )


def clean_google_elements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the names and ids of Google ads, excluding removed ads."""
    df = read_allowed_rows(lines, accounts, "google_ads")
    current_ads = df.filter(~F.col("status").eqNullSafe("REMOVED"))
    return _to_elements_schema(current_ads, "google", schemas.AD_ELEMENTS)


def clean_bing_elements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the names and ids of Bing ads, dropping rows with nulls."""
    df = read_allowed_rows(lines, accounts, "bing_ads").dropna()
    return _to_elements_schema(df, "bing", schemas.AD_ELEMENTS)


def clean_app_elements(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the names and ids of app campaigns with clicks."""
    df = filter_active_rows(read_allowed_rows(lines, accounts, "google_apps"), "clicks")
    return _to_elements_schema(df, "app", schemas.APP_ELEMENTS)
