"""Multi-touch attribution: split the credit for each paying user across their paid touches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.labels import business_flag
from clickledger.functions.periods import Period
from clickledger.functions.tracking import (
    engine_from_source,
    is_app_source,
    parse_id,
    extract_raw_touch_ids,
)
from clickledger.operators.joins import broadcast_if_small, join_lookup
from clickledger.operators.names import NAME_COLUMNS, join_names, build_name_lookup
from clickledger.schemas import PAID_AT, TOUCH_ATTRIBUTION

# Weights assigned to each touch by the three upstream attribution models.
WEIGHT_COLUMNS = ("first_paid_touch", "even_weights", "first_team_touch")


def is_paid_touch() -> Column:
    """Return a predicate matching touches that are search ad clicks."""
    return F.col("medium") == "cpc"


def is_credited() -> Column:
    """Return a predicate matching touches that receive attribution credit in the reports."""
    return F.col("first_paid_touch") > 0


def tracking_columns(strict: bool = False) -> dict[str, Column]:
    """Return expressions for the engine, campaign id and ad-group id of a paid touch."""
    source = F.col("source")
    raw_ids = extract_raw_touch_ids(source, F.col("campaign"))
    ids = {field: parse_id(raw_id, strict) for field, raw_id in raw_ids.items()}
    return {"engine": engine_from_source(source), **ids}


def parse_paid_touches(touches: DataFrame) -> DataFrame:
    """Filter to paid touches and parse the engine and ids from ``source`` and ``campaign``."""
    return touches.filter(is_paid_touch()).withColumns(tracking_columns())


def filter_to_payers(
    df: DataFrame, user_meta: DataFrame, paid_period: Period
) -> DataFrame:
    """Keep only the rows of users whose first payment falls in ``paid_period``.

    The payer side is a plain filtered scan, which lets Spark derive a runtime filter that drops
    other users' rows from a large history before the shuffle.
    """
    payers = user_meta.filter(paid_period.has_time("transfer_date")).select("user_id")
    return join_lookup(df, payers, ["user_id"], "semi")


def get_paying_users(
    user_meta: DataFrame, first_visits: DataFrame, ltv: DataFrame, paid_period: Period
) -> DataFrame:
    """Return the profile, platform and LTV of users whose first payment falls in ``paid_period``.

    A user must have both a profile and a first visit. Visits are filtered to payers before
    deduplication. Both tables are deduplicated so that duplicate rows cannot fan out the touch join.
    """
    profiles = user_meta.filter(paid_period.has_time("transfer_date")).select(
        "user_id",
        F.col("transfer_date").alias(PAID_AT),
        "profile_country",
        business_flag(F.col("profile_type")).alias("business"),
    )
    visits = first_visits.select(F.col("id_user").alias("user_id"), "creation_platform")
    platforms = filter_to_payers(visits, user_meta, paid_period)
    return (
        profiles.distinct()
        .join(platforms.distinct(), "user_id")
        .join(ltv, "user_id", "left")
    )


def join_touches_to_payers(
    touches: DataFrame, payers: DataFrame, strict: bool = False
) -> DataFrame:
    """Join weighted paid touches to the output of ``get_paying_users`` and deduplicate them.

    Names are not looked up yet. ``as_app`` and ``as_adgroup`` flag which element types the ids
    referred to in each group of duplicates.
    """
    weighted = touches.filter(is_paid_touch() & F.col("first_paid_touch").isNotNull())
    # The join drops most of the touch history, so parse the tracking strings after it.
    payer_touches = join_lookup(weighted, payers, ["user_id"], "inner")
    is_app = is_app_source(F.col("source")).eqNullSafe(True)
    return (
        payer_touches.withColumns(tracking_columns(strict))
        .groupBy(
            *(name for name in TOUCH_ATTRIBUTION.names if name not in NAME_COLUMNS)
        )
        .agg(F.max(is_app).alias("as_app"), F.max(~is_app).alias("as_adgroup"))
    )


def join_touch_names(payer_touches: DataFrame, elements: DataFrame) -> DataFrame:
    """Add account, campaign and ad-group names to the output of ``join_touches_to_payers``.

    A row flagged as both app and ad group produces two rows if the two sets of names differ.
    """
    kinds = ("app", "adgroup")
    has_names = ~F.col("engine").eqNullSafe("quora")
    for kind in kinds:
        name_lookup = broadcast_if_small(build_name_lookup(elements, [kind]))
        joined = join_names(payer_touches, name_lookup, F.when(has_names, kind))
        payer_touches = joined.withColumn(
            kind, F.when(F.col(f"as_{kind}"), F.struct(*NAME_COLUMNS))
        ).drop(*NAME_COLUMNS)
    distinct_names = F.array_distinct(F.array_compact(F.array(*kinds)))
    return payer_touches.select("*", F.inline(distinct_names)).select(
        *TOUCH_ATTRIBUTION.names
    )


def attribute_touches(
    touches: DataFrame, payers: DataFrame, elements: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the distinct weighted paid touches of ``payers``, with names and lifetime values.

    Touches have no id and their timestamp is dropped, so they are deduplicated on all other columns.
    """
    return join_touch_names(join_touches_to_payers(touches, payers, strict), elements)
