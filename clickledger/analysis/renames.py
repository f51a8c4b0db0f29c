"""Name history and lineage for ad groups and campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.operators.components import find_connected_components
from clickledger.operators.grouping import deduplicate_by_key
from clickledger.operators.joins import join_lookup
from clickledger.operators.names import NAME_COLUMNS
from clickledger.operators.series import ADGROUP_KEYS
from clickledger.operators.visits import is_app_install, parse_paid_visits
from clickledger.plans.views import Views
from clickledger.schemas import PAID_AT
from clickledger.settings import MANAGED_ENGINES
from clickledger.sources.folders import materialize


def build_name_history(elements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad group's names, with versions and validity ranges."""
    keys = ["feed", "campaign_id", "adgroup_id"]
    valid_elements = elements.filter(F.col("feed").isin(*MANAGED_ENGINES)).dropna(
        subset=[*keys, *NAME_COLUMNS]
    )
    # After deduplication, an ad group's window holds one row per load, however many ads it has.
    adgroup_window = Window.partitionBy(*keys).orderBy("loaded_at")
    names = F.struct(*NAME_COLUMNS)
    return (
        deduplicate_by_key(valid_elements, [*keys, "loaded_at"], NAME_COLUMNS)
        .withColumn("is_renamed", ~names.eqNullSafe(F.lag(names).over(adgroup_window)))
        .filter("is_renamed")
        .select(
            *keys,
            F.row_number().over(adgroup_window).alias("version"),
            *NAME_COLUMNS,
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(adgroup_window).alias("valid_to"),
        )
    )


def element_name_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each ad group's name history from the lookup table loads."""
    return build_name_history(
        Views(spark, data_dir, warehouse_dir).loads("ad_elements")
    )


def join_names_as_of_payment(
    first_visits: DataFrame, name_history: DataFrame
) -> DataFrame:
    """Join converted visits to the ``build_name_history`` row that was valid at payment time.

    A payment before the ad group's first load gets the first version and is flagged ``backdated``.
    """
    payers = (
        parse_paid_visits(first_visits)
        .filter(F.col("engine").isin(*MANAGED_ENGINES) & ~is_app_install())
        .select("id_user", F.col(PAID_AT).alias("paid_at"), *ADGROUP_KEYS)
        .dropna(subset=["paid_at", "adgroup_id"])
    )
    is_valid_at_payment = F.expr(
        "(version = 1 OR valid_from <= paid_at) AND (valid_to IS NULL OR paid_at < valid_to)"
    )
    name_history = name_history.withColumnRenamed("feed", "engine")
    return join_lookup(
        payers, name_history, ADGROUP_KEYS, condition=is_valid_at_payment
    ).selectExpr(
        *payers.columns,
        "version",
        *NAME_COLUMNS,
        "(paid_at < valid_from) IS TRUE AS backdated",
    )


def names_at_payment(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up each paid-search user's ad group names as of their payment time."""
    views = Views(spark, data_dir, warehouse_dir)
    return join_names_as_of_payment(
        views.read("first_visits"), build_name_history(views.loads("ad_elements"))
    )


def group_campaigns_by_shared_name(elements: DataFrame) -> DataFrame:
    """Group each feed's campaigns into connected components, linking those that shared a name."""
    name_keys = ["feed", "account_name", "campaign_name"]
    campaign_names = materialize(
        elements.dropna(subset="campaign_id")
        .groupBy(*name_keys, F.struct("feed", "campaign_id").alias("node"))
        .agg(F.min("loaded_at").alias("seen"))
    )
    # Link each campaign to the lowest node with the same name to avoid generating all pairs.
    valid_names = campaign_names.dropna(subset=name_keys)
    min_nodes = valid_names.groupBy(*name_keys).agg(F.min("node").alias("first"))
    components = find_connected_components(
        join_lookup(valid_names, min_nodes, name_keys, "inner").select("node", "first")
    )

    campaigns = (
        campaign_names.groupBy("node")
        .agg(F.min("seen").alias("seen"))
        .join(components, "node", "left")
        .select(
            "node.*", F.coalesce("root", "node").campaign_id.alias("lineage_id"), "seen"
        )
    )
    lineage_keys = ["feed", "lineage_id"]
    lineage_stats = campaigns.groupBy(*lineage_keys).agg(
        F.count("*").alias("n_campaigns"), F.min("seen").alias("first_seen")
    )
    return join_lookup(campaigns.drop("seen"), lineage_stats, lineage_keys, "inner")


def campaign_lineage(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign a shared lineage ID to renamed or recreated campaigns so their history can be combined."""
    return group_campaigns_by_shared_name(
        Views(spark, data_dir, warehouse_dir).loads("ad_elements")
    )
