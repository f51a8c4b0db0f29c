"""First-visit attribution: credit each paying user to the ad that led to their first visit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.app_names import (
    app_account_name,
    app_campaign_name,
    apply_region_overrides,
)
from clickledger.functions.periods import ALL_TIME, Period
from clickledger.functions.tracking import (
    APP_INSTALL_ID,
    creative_id,
    engine_from_visit,
    parse_id,
    extract_raw_visit_ids,
)
from clickledger.operators.cleaning import NO_ADGROUP_NAME
from clickledger.operators.joins import join_lookup
from clickledger.operators.names import NAME_COLUMNS, join_names, build_name_lookup
from clickledger.schemas import PAID_AT, VISIT_ATTRIBUTION
from clickledger.settings import CURRENT_RULES, MANAGED_ENGINES, BusinessRules

CATEGORY_COLUMN = "attr_category_level_3"
URL_COLUMN = "url_first_visit"


def filter_paid_search_visits(first_visits: DataFrame) -> DataFrame:
    """Keep only the signups that came through paid search."""
    return first_visits.filter(F.col("attr_category_level_2") == "Paid Search")


def parse_paid_visits(first_visits: DataFrame, strict: bool = False) -> DataFrame:
    """Filter to paid-search signups and parse the engine and ids from their category and URL."""
    category = F.col(CATEGORY_COLUMN)
    url = F.col(URL_COLUMN)
    ids = {
        field: parse_id(raw_id, strict)
        for field, raw_id in extract_raw_visit_ids(category, url).items()
    }
    source_cols = {
        "engine": engine_from_visit(category, url),
        "creative_id": creative_id(category, url),
    }
    return filter_paid_search_visits(first_visits).withColumns({**source_cols, **ids})


def is_app_install() -> Column:
    """Return a predicate matching parsed visits that are installs from an app campaign."""
    return F.col("campaign_id") == APP_INSTALL_ID


def app_install_names(rules: BusinessRules = CURRENT_RULES) -> dict[str, Column]:
    """Return an app install's account, campaign and ad-group names, matching app-campaign spend."""
    country = F.col("cntry_first_address")
    platform = F.col("creation_platform")
    regions = apply_region_overrides(rules.app_regions)
    return {
        "account_name": app_account_name(country, regions),
        "campaign_name": app_campaign_name(country, platform, regions),
        "adgroup_name": F.lit(NO_ADGROUP_NAME),
    }


def join_visit_names(
    visits: DataFrame, elements: DataFrame, rules: BusinessRules = CURRENT_RULES
) -> DataFrame:
    """Add account, campaign and ad-group names to parsed visits.

    The join key depends on which ids are present, with no fallback if the lookup fails. Visits with
    a campaign id are looked up by ad group, and all others by ad. For Bing ad-group names, the
    ad-group id determines the lookup instead. App installs get region-based names.
    """
    has_campaign = F.col("campaign_id").isNotNull()
    has_adgroup = F.col("adgroup_id").isNotNull()
    has_both_ids = has_campaign & has_adgroup
    kind = F.when(has_both_ids, "adgroup").otherwise("ad")
    joined = join_names(
        visits, build_name_lookup(elements, ("adgroup", "ad")), kind, "creative_id"
    )

    # A partial key cannot match an ad group, so visits with only one id were looked up by ad. Null
    # out each resulting name if the id that is present requires an ad-group lookup for that name.
    needs_adgroup_lookup = dict.fromkeys(NAME_COLUMNS, has_campaign)
    is_bing = F.col("engine") == "bing"
    needs_adgroup_lookup["adgroup_name"] = F.when(is_bing, has_adgroup).otherwise(
        has_campaign
    )
    lookup_names = {
        name: F.when(has_both_ids | ~needs_adgroup_lookup[name], F.col(name))
        for name in NAME_COLUMNS
    }

    app_names = app_install_names(rules)
    app_names["account_name"] = F.coalesce(
        app_names["account_name"], lookup_names["account_name"]
    )
    return joined.withColumns(
        {
            name: F.when(is_app_install(), app_names[name]).otherwise(
                lookup_names[name]
            )
            for name in NAME_COLUMNS
        }
    )


def attribute_visits(
    first_visits: DataFrame,
    elements: DataFrame,
    paid_period: Period = ALL_TIME,
    strict: bool = False,
    rules: BusinessRules = CURRENT_RULES,
) -> DataFrame:
    """Return one row, with names, per paid-search signup whose first payment falls in ``paid_period``."""
    payers = parse_paid_visits(
        first_visits.filter(paid_period.has_time(PAID_AT)), strict
    )
    attributed = join_visit_names(
        payers.withColumnRenamed("id_user", "user_id"), elements, rules
    )
    return attributed.select(*VISIT_ATTRIBUTION.names)


def is_unresolved(since: date) -> Column:
    """Return a predicate matching visits with missing names that late lookup data could resolve."""
    return (
        F.col("account_name").isNull()
        & F.col("campaign_id").isNotNull()
        & F.col("engine").isin(*MANAGED_ENGINES)
        & Period(first=since).has_time(PAID_AT)
    )


def retry_name_lookup(
    attribution: DataFrame, elements: DataFrame, since: date
) -> DataFrame:
    """Retry the lookup for unresolved rows, overwriting all three names even if there is no match.

    ``outcome`` is ``kept`` (not retried), ``found`` (matched) or ``missed`` (still unmatched).
    """
    adgroups = build_name_lookup(elements, ("adgroup",)).select(
        F.col("feed").alias("engine"),
        "campaign_id",
        "adgroup_id",
        F.struct(*NAME_COLUMNS).alias("fresh"),
    )
    retry_outcome = F.when(F.col("fresh").isNull(), "missed").otherwise("found")
    is_kept = F.col("outcome") == "kept"
    name_cols = {
        name: F.when(is_kept, F.col(name)).otherwise(F.col(f"fresh.{name}"))
        for name in NAME_COLUMNS
    }
    return (
        join_lookup(attribution, adgroups, ["engine", "campaign_id", "adgroup_id"])
        .withColumn(
            "outcome", F.when(is_unresolved(since), retry_outcome).otherwise("kept")
        )
        .withColumns(name_cols)
        .select(*attribution.columns, "outcome")
    )
