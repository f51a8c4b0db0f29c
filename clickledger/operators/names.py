"""The id-to-name lookup: one deterministic set of names per ad group, ad and app campaign."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.grouping import deduplicate_by_key
from clickledger.operators.joins import join_lookup
from clickledger.schemas import ELEMENTS
from clickledger.settings import MANAGED_ENGINES

NAME_COLUMNS = ("account_name", "campaign_name", "adgroup_name")
APP_FEED = "app"

# The id columns that identify each kind of named element within its feed.
ID_COLUMNS_BY_KIND = {
    "adgroup": ("campaign_id", "adgroup_id"),
    "ad": ("ad_id",),
    "app": ("campaign_id",),
}

_ID_COLUMNS = ("campaign_id", "adgroup_id", "ad_id")
_JOIN_KEYS = ("kind", "feed", *_ID_COLUMNS)


def _when_kind_has_id(id_col: str, kind: Column, value: Column) -> Column:
    return F.when(
        kind.isin([name for name, ids in ID_COLUMNS_BY_KIND.items() if id_col in ids]),
        value,
    )


def deduplicate_elements(elements: DataFrame) -> DataFrame:
    """Return the distinct lookup rows. A renamed ad keeps one row per version."""
    return elements.select(*ELEMENTS.names).distinct()


def build_name_lookup(
    elements: DataFrame, kinds: Sequence[str] = tuple(ID_COLUMNS_BY_KIND)
) -> DataFrame:
    """Return one row of names per element of the given kinds.

    A renamed element has several rows. The first in sort order is kept, so all three names come
    from the same row and the result is deterministic across reruns.
    """

    def kind_if_eligible(kind: str) -> Column:
        is_eligible = F.col("feed").isin(
            [APP_FEED] if kind == "app" else list(MANAGED_ENGINES)
        )
        for name in ID_COLUMNS_BY_KIND[kind]:
            is_eligible &= F.col(name).isNotNull()
        return F.when(is_eligible, kind)

    kind = F.col("kind")
    candidates = (
        elements.withColumn("kind", F.explode(F.array(*map(kind_if_eligible, kinds))))
        .filter(kind.isNotNull())
        .withColumns(
            {name: _when_kind_has_id(name, kind, F.col(name)) for name in _ID_COLUMNS}
        )
        .withColumn("adgroup_name", F.when(kind != "app", F.col("adgroup_name")))
    )
    return deduplicate_by_key(candidates, _JOIN_KEYS, NAME_COLUMNS)


def join_names(
    df: DataFrame, name_lookup: DataFrame, kind: Column, ad_id_col: str | None = None
) -> DataFrame:
    """Left-join the three names from ``build_name_lookup`` on engine and ids; null if unmatched.

    ``kind`` selects the kind of element to look up for each row, so one join covers all kinds.
    ``ad_id_col`` is the name of the column that holds the ad id.
    """
    row_kind = F.col("_kind")
    ids = {name: F.col(name) for name in _ID_COLUMNS}
    ids["ad_id"] = F.col(ad_id_col) if ad_id_col else F.lit(None).cast("long")
    key_exprs = {
        f"_{name}": _when_kind_has_id(name, row_kind, value)
        for name, value in ids.items()
    }
    key_exprs["_feed"] = F.when(row_kind == "app", APP_FEED).otherwise(F.col("engine"))
    keyed_df = df.withColumn("_kind", kind).withColumns(key_exprs)
    keys = [f"_{key}" for key in _JOIN_KEYS]
    lookup = name_lookup.select(*_JOIN_KEYS, *NAME_COLUMNS).toDF(*keys, *NAME_COLUMNS)
    return join_lookup(keyed_df, lookup, keys, nulls_match=True).drop(*keys)
